"""Fetch the feed from the shops' endpoints in parallel across executors."""

from contextlib import suppress
from datetime import UTC, datetime

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, coalesce, xxhash64

from tillhouse.functions.values import present, request_failed, timestamp_ntz_literal
from tillhouse.schema import RESPONSE_TYPES, Table, to_ddl
from tillhouse.sources import http_client
from tillhouse.sources.landing import (
    FAILED_RUNS,
    MAX_ATTEMPTS,
    RUN_KEY,
    land_responses,
    filter_unlanded_runs,
)
from tillhouse.storage.lease import WarehouseBusyError
from tillhouse.storage.scratch import working_copy
from tillhouse.storage.warehouse import Warehouse

# Together with the landed responses, this table forms the full response history that the endpoint monitors read.
FAILED_ATTEMPTS = Table(
    "raw", "failed_attempts", RESPONSE_TYPES, key="scheduled_at", landing=True
)

# Serialize the client module with each task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(http_client)


class FeedUnavailableError(RuntimeError):
    """Raised when an endpoint returns no response, or a 4xx or 5xx status, on every attempt."""


def fetch_feed(
    warehouse: Warehouse,
    endpoints_df: DataFrame,
    client: http_client.Client | http_client.PerEndpointClient | None = None,
    scheduled_at: datetime | None = None,
    retry_delay: float = 5.0,
    attempts: int = MAX_ATTEMPTS,
) -> None:
    """Fetch each ``url`` in ``endpoints_df`` for the run at ``scheduled_at`` (UTC; defaults to the current minute).

    A ``scheduled_at`` column in ``endpoints_df`` takes precedence over the argument. Runs that have already
    landed are skipped. Successful responses are landed first, even while another job is writing to the
    warehouse. ``FeedUnavailableError`` is then raised if any endpoint failed on every attempt.
    """
    fetcher = http_client.PartitionFetcher(
        client or http_client.HttpsClient.from_environment(), attempts, retry_delay
    )
    if "scheduled_at" not in endpoints_df.columns:
        run_time = scheduled_at or datetime.now(UTC).replace(
            second=0, microsecond=0, tzinfo=None
        )
        endpoints_df = endpoints_df.withColumn(
            "scheduled_at", timestamp_ntz_literal(run_time)
        )

    # Repartition because the endpoint list is so small that Spark would otherwise run every request in one task.
    pending_df = filter_unlanded_runs(warehouse, endpoints_df.filter(present(*RUN_KEY)))
    pending_df = pending_df.repartition(
        warehouse.spark.sparkContext.defaultParallelism, *RUN_KEY
    ).dropDuplicates(RUN_KEY)
    fetched_df = pending_df.mapInArrow(
        fetcher, to_ddl({**RESPONSE_TYPES, "charset": "string"})
    )
    with_ids_df = fetched_df.withColumn(
        "response_id", coalesce("response_id", xxhash64(*RUN_KEY, "fetched_at"))
    )

    # Materialize the responses so that each action below does not repeat the HTTP requests.
    with working_copy(with_ids_df) as responses_df:
        _store_responses(warehouse, responses_df)
        n_failed = (
            responses_df.groupBy(RUN_KEY)
            .agg(bool_and(request_failed()).alias("failed"))
            .filter("failed")
            .count()
        )
    if n_failed:
        raise FeedUnavailableError(
            f"{n_failed} endpoints failed; {FAILED_RUNS} lists them"
        )


def _store_responses(warehouse: Warehouse, responses_df: DataFrame) -> None:
    """Store the responses, reacquiring the lease if it expires, because they are not persisted anywhere else."""
    while True:
        with suppress(WarehouseBusyError), warehouse.writing(landing=True):
            land_responses(warehouse, responses_df)
            warehouse.append({FAILED_ATTEMPTS: responses_df.filter(request_failed())})
            return
