"""The insert-only load as a stream.

Known orders are looked up in the raw history, not in streaming state. They never expire, so an
order that is sent again a year later is still stored once, and a new order is never too late.
"""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    col,
    collect_set,
    count,
    flatten,
    lit,
    when,
)

from tillhouse.functions.fields import DEFAULT_FORMAT, FieldFormat
from tillhouse.operators.joins import skew_join
from tillhouse.plans.delivery_load import load_deliveries
from tillhouse.plans.incremental import (
    load_batches,
    get_new_order_rows,
    refine,
    store_batches,
)
from tillhouse.schema import BATCH_TYPES, INGESTED_AT, RAW, RECEIVED_AT, TIME, Table
from tillhouse.storage.scratch import working_copy
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.runner import run_stream

BATCH_LEDGER = Table(
    "raw",
    "batch_ledger",
    {
        RECEIVED_AT: TIME,
        "outcome": "string",
        "missing_columns": "string",
        "offered_rows": "bigint",
        "added_rows": "bigint",
    },
)
REJECTED_BATCHES = Table(
    "raw", "rejected_batches", {**BATCH_TYPES, "missing_columns": "string"}
)
_BATCH_STREAM_NAME = "load_batches"


class PlannedStop(Exception):
    """Ends a stream in the middle of a micro-batch for a recovery drill."""


def stream_batches(
    warehouse: Warehouse, batches: DataFrame, every: str | None = None
) -> None:
    """Load typed batches into the raw history and the refined tables as they arrive.

    If the inbox reports missing columns, a batch that lacks any goes whole to ``raw.rejected_batches`` and makes no
    order known, and the stream goes on. Every batch is then entered in ``raw.batch_ledger``.
    """

    def load(rows: DataFrame, tag: str) -> None:
        if "missing_columns" in rows.columns:
            _load_complete_batches(warehouse, rows, tag)
        else:
            load_batches(warehouse, rows)

    run_stream(warehouse, _BATCH_STREAM_NAME, batches, load, every)


def _load_complete_batches(warehouse: Warehouse, rows: DataFrame, tag: str) -> None:
    """The ledger is published before the rows, so a retry that still has to write it finds their orders unknown."""
    lacking = array_intersect(
        lit(list(BATCH_TYPES)), flatten(collect_set("missing_columns"))
    )
    verdicts = rows.groupBy(RECEIVED_AT).agg(
        array_join(lacking, ",").alias("missing_columns"),
        count("*").alias("offered_rows"),
    )
    complete = col("missing_columns") == ""
    with working_copy(
        verdicts.withColumn("outcome", when(complete, "loaded").otherwise("rejected"))
    ) as batches:
        judged = skew_join(
            rows.drop("missing_columns"), batches, [RECEIVED_AT], nulls_match=True
        )
        added = get_new_order_rows(judged.filter(complete), warehouse.read(RAW))
        counts = added.groupBy(col(INGESTED_AT).alias(RECEIVED_AT)).agg(
            count("*").alias("added_rows")
        )
        ledger = batches.join(counts, RECEIVED_AT, "left").fillna({"added_rows": 0})
        warehouse.append(
            {
                REJECTED_BATCHES: judged.filter(~complete),
                BATCH_LEDGER: ledger,
                RAW: added,
            },
            tag,
        )
    refine(warehouse)


def stream_deliveries(
    warehouse: Warehouse,
    responses: DataFrame,
    every: str | None = None,
    field_format: FieldFormat = DEFAULT_FORMAT,
) -> None:
    """Load CSV deliveries as they arrive. A bad one is quarantined and does not stop the stream."""
    run_stream(
        warehouse,
        "load_deliveries",
        responses,
        lambda rows, _: load_deliveries(warehouse, rows, field_format),
        every,
    )


def simulate_crash_before_refining(warehouse: Warehouse, batches: DataFrame) -> None:
    """A recovery drill: run the stream of ``stream_batches``, but break off after its next raw append.

    That is the worst moment for a crash, as the retried micro-batch finds all its orders known.
    """

    def store_and_stop(rows: DataFrame, _tag: str) -> None:
        store_batches(warehouse, rows)
        raise PlannedStop

    try:
        run_stream(warehouse, _BATCH_STREAM_NAME, batches, store_and_stop, every=None)
    except StreamingQueryException as error:
        if PlannedStop.__name__ not in str(error):
            raise
