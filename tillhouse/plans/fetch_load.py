"""End-to-end ingestion from shop endpoints into the warehouse, for a scheduler to call every minute.

Responses are landed before loading, even while another job holds the warehouse lock. The load then processes
all landed responses not yet loaded, so if a run is interrupted or finds the warehouse locked, the next run
catches up without refetching. If some endpoints failed, the run fails after loading the rest.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, zeroifnull

from tillhouse.functions.fields import DEFAULT_FORMAT, FieldFormat
from tillhouse.plans import delivery_load, shop_snapshots
from tillhouse.sources.fetch import FeedUnavailableError, fetch_feed
from tillhouse.sources.http_client import Client, PerEndpointClient
from tillhouse.sources.landing import RUN_KEY, get_run_outcomes
from tillhouse.storage.warehouse import Warehouse


def fetch_and_load(
    warehouse: Warehouse,
    endpoints: DataFrame,
    client: Client | PerEndpointClient | None = None,
    field_format: FieldFormat = DEFAULT_FORMAT,
    scheduled_at: datetime | None = None,
    retry_delay: float = 5.0,
) -> None:
    """Fetch the feed, with one retry, and append new orders to the raw history and the refined tables."""

    def load() -> None:
        with delivery_load.PROGRESS.newly_landed(warehouse) as responses:
            delivery_load.load_deliveries(
                warehouse, responses, field_format, count_keys=True
            )

    _run_fetch_then_load(
        lambda: fetch_feed(warehouse, endpoints, client, scheduled_at, retry_delay),
        load,
    )


def fetch_and_report(
    warehouse: Warehouse,
    endpoints: DataFrame,
    client: Client | PerEndpointClient | None = None,
    field_format: FieldFormat = DEFAULT_FORMAT,
    scheduled_at: datetime | None = None,
) -> None:
    """Fetch each shop's full snapshot and replace its tables and reports. The next run serves as the retry."""

    def load() -> None:
        with shop_snapshots.PROGRESS.newly_landed(warehouse) as responses:
            shop_snapshots.load_shop_snapshots(warehouse, responses, field_format)

    _run_fetch_then_load(
        lambda: fetch_feed(warehouse, endpoints, client, scheduled_at, attempts=1), load
    )


def get_run_metrics(warehouse: Warehouse) -> DataFrame:
    """Return each run's response id, ``outcome`` and added row and key counts. Runs not yet loaded are ``landed``."""
    is_loaded = col("outcome") == "loaded"
    entries = warehouse.read(delivery_load.DELIVERY_LEDGER).groupBy("response_id")
    ledger = entries.agg(
        max_by("outcome", is_loaded).alias("verdict"),
        F.sum("added_rows").alias("added_rows"),
    )
    load_metrics = ledger.join(
        warehouse.read(delivery_load.DELIVERY_KEYS), "response_id", "left"
    )
    outcomes = get_run_outcomes(warehouse).select(*RUN_KEY, "response_id", "outcome")
    landed_runs = outcomes.filter(col("outcome") == "landed").join(
        load_metrics, "response_id", "left"
    )
    runs = landed_runs.unionByName(
        outcomes.filter(col("outcome") == "failed"), allowMissingColumns=True
    )
    counts = [
        zeroifnull(name).alias(name)
        for name in ("added_rows", *delivery_load.KEY_COUNTS)
    ]
    return runs.select(
        *RUN_KEY,
        "response_id",
        coalesce("verdict", "outcome").alias("outcome"),
        *counts
    )


def _run_fetch_then_load(fetch: Callable[[], None], load: Callable[[], None]) -> None:
    try:
        fetch()
    except FeedUnavailableError:
        load()
        raise
    load()
