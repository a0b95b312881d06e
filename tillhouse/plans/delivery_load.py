"""Insert-only load from CSV deliveries, with a ledger of what each delivery added."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    lit,
    when,
    zeroifnull,
)

from tillhouse.functions.fields import DEFAULT_FORMAT, FieldFormat
from tillhouse.functions.values import present
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.keys import first_per_key
from tillhouse.operators.lookup import find_existing_ids
from tillhouse.operators.parallelism import run_concurrently
from tillhouse.plans.incremental import (
    find_first_deliveries,
    refine,
    select_delivery_rows,
)
from tillhouse.plans.progress import LoadCheckpoint
from tillhouse.schema import INGESTED_AT, KEYED_ENTITIES, RAW, RECEIVED_AT, Table
from tillhouse.sources.deliveries import (
    REJECTED_DELIVERIES,
    explode_records,
    get_new_rejections,
    type_deliveries,
    filter_new_rows,
)
from tillhouse.storage.scratch import working_copy
from tillhouse.storage.warehouse import Warehouse, WriteResult

DELIVERY_LEDGER = Table(
    "raw",
    "delivery_ledger",
    {
        "response_id": "bigint",
        "outcome": "string",
        "n_records": "bigint",
        "null_key_rows": "bigint",
        "skipped_rows": "bigint",
        "added_rows": "bigint",
    },
)
KEY_COUNTS = {f"added_{entity.name}": entity for entity in KEYED_ENTITIES}
DELIVERY_KEYS = Table(
    "raw", "delivery_keys", dict.fromkeys(("response_id", *KEY_COUNTS), "bigint")
)
PROGRESS = LoadCheckpoint("deliveries")


def load_deliveries(
    warehouse: Warehouse,
    responses: DataFrame,
    field_format: FieldFormat = DEFAULT_FORMAT,
    count_keys: bool = False,
) -> dict[Table, WriteResult]:
    """Load responses in fetch order and return the rows appended to each table.

    A delivery that failed, is unreadable or contains a malformed field is quarantined in full, with the
    reason. If it is later loaded with a corrected format, it gets a second ledger entry.

    Deliveries completed by an earlier run are not parsed again. With ``count_keys``, the customers,
    orders, products and payments first seen in each delivery are counted in ``raw.delivery_keys``.

    The ledger is published just before the raw rows. If the job fails between the two, a rerun still
    appends the rows; in the opposite order it would record them as skipped.
    """
    with (
        warehouse.writing(),
        PROGRESS.unfinished(warehouse, responses, field_format) as pending,
        working_copy(type_deliveries(pending, field_format)) as typed,
    ):
        deliveries = typed.withColumn("outcome", coalesce("fault", lit("loaded")))
        records = explode_records(deliveries)
        with working_copy(
            find_first_deliveries(
                records, warehouse.read(RAW), (RECEIVED_AT, "response_id")
            )
        ) as new_orders:
            new_rows = select_delivery_rows(records, new_orders)
            audit_rows = {
                REJECTED_DELIVERIES: get_new_rejections(warehouse, deliveries),
                DELIVERY_LEDGER: filter_new_rows(
                    warehouse,
                    DELIVERY_LEDGER,
                    _build_ledger_entries(deliveries, new_rows),
                    "outcome",
                ),
            }
            if count_keys:
                audit_rows[DELIVERY_KEYS] = filter_new_rows(
                    warehouse, DELIVERY_KEYS, _count_new_keys(warehouse, new_rows)
                )
            written = warehouse.append(
                {
                    **audit_rows,
                    RAW: new_rows,
                    **PROGRESS.entries(deliveries, field_format),
                }
            )
        return {**written, **refine(warehouse)}


def _count_new_keys(warehouse: Warehouse, new_rows: DataFrame) -> DataFrame:
    """Refresh the refined tables and count new keys per delivery against them, as they are far smaller than raw."""

    def find_new_keys(count_col: str) -> DataFrame:
        key = KEY_COUNTS[count_col].key
        first_seen = first_per_key(
            new_rows.filter(present(key)), [key], [INGESTED_AT, "response_id"]
        )
        existing_ids = find_existing_ids(
            warehouse.read(KEY_COUNTS[count_col].refined), new_rows, key
        )
        return first_seen.join(existing_ids, key, "left_anti").select(
            "response_id", lit(1).alias(count_col)
        )

    refine(warehouse)
    new_keys = union_by_name(
        run_concurrently(warehouse.spark, find_new_keys, KEY_COUNTS).values()
    )
    return new_keys.groupBy("response_id").agg(
        *(count(count_col).alias(count_col) for count_col in KEY_COUNTS)
    )


def _build_ledger_entries(deliveries: DataFrame, new_rows: DataFrame) -> DataFrame:
    input_counts = deliveries.select(
        "response_id",
        "outcome",
        array_size("records").alias("n_records"),
        array_size(array_compact("records.commande_id")).alias("keyed_rows"),
    )
    added_rows = when(col("outcome") == "loaded", zeroifnull("count"))
    return input_counts.join(
        new_rows.groupBy("response_id").count(), "response_id", "left"
    ).withColumns(
        {
            "null_key_rows": col("n_records") - col("keyed_rows"),
            "skipped_rows": col("keyed_rows") - added_rows,
            "added_rows": added_rows,
        }
    )
