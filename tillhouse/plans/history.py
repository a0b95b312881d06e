"""Change history that the first-seen and latest-only tables do not capture."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_or, col, explode, lit, struct, when

from tillhouse.functions.values import present
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.keys import first_per_key
from tillhouse.operators.ranking import with_row_numbers
from tillhouse.operators.timeline import Timelines
from tillhouse.schema import (
    CUSTOMERS,
    EXPORTED_AT,
    INGESTED_AT,
    KEYED_ENTITIES,
    RAW,
    TIME,
    Entity,
    Table,
    get_feed_types,
)
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse, WriteResult

CUSTOMER_HISTORY = Table(
    "refined",
    "clients_history",
    {
        "client_id": "bigint",
        "version_no": "int",
        **get_feed_types(*CUSTOMERS.attributes),
        "valid_from": TIME,
        "valid_to": TIME,
    },
)


def build_customer_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per customer version; the current version has a null ``valid_to``."""
    timelines = Timelines.measured(raw, "client_id", INGESTED_AT)
    states = first_per_key(
        raw.filter(present("client_id")),
        ["client_id", INGESTED_AT],
        CUSTOMERS.attributes,
    )
    attributes = struct(*CUSTOMERS.attributes)
    changes = timelines.with_neighbour(states, attributes, -1).filter(
        ~attributes.eqNullSafe(col("neighbour"))
    )
    return timelines.with_neighbour(
        changes.select(states.columns), col(INGESTED_AT), 1
    ).select(
        "client_id",
        col("place").alias("version_no"),
        *CUSTOMERS.attributes,
        col(INGESTED_AT).alias("valid_from"),
        col("neighbour").alias("valid_to"),
    )


def write_customer_history(warehouse: Warehouse) -> WriteResult:
    """Replace ``refined.clients_history`` with the versions found in the raw history."""
    with warehouse.writing():
        return warehouse.replace(
            {CUSTOMER_HISTORY: build_customer_history(warehouse.read(RAW))}
        )[CUSTOMER_HISTORY]


def diff_exports(exports: DataFrame) -> DataFrame:
    """Return the keys that each export ``added``, ``removed`` or ``changed`` relative to the previous export.

    A key's state is the set of its distinct rows, so exports with duplicate keys can also be compared.
    """
    export_pairs = materialize(_pair_consecutive_exports(exports))

    def diff_entity(entity: Entity) -> DataFrame:
        paired = exports.filter(present(entity.key)).join(export_pairs, EXPORTED_AT)
        versions = paired.groupBy("compared_at", *entity.columns).agg(
            bool_or("is_later").alias("in_later"),
            bool_or(~col("is_later")).alias("in_earlier"),
        )
        keys = versions.groupBy("compared_at", entity.key).agg(
            bool_or("in_later").alias("in_later"),
            bool_or("in_earlier").alias("in_earlier"),
            bool_or(col("in_later") != col("in_earlier")).alias("differs"),
        )
        change_type = (
            when(~col("in_earlier"), "added")
            .when(~col("in_later"), "removed")
            .otherwise("changed")
        )
        return keys.filter("differs").select(
            col("compared_at").alias(EXPORTED_AT),
            lit(entity.name).alias("table_name"),
            col(entity.key).alias("key_value"),
            change_type.alias("change_type"),
        )

    return union_by_name(map(diff_entity, KEYED_ENTITIES))


def _pair_consecutive_exports(exports: DataFrame) -> DataFrame:
    """Return two rows per pair of consecutive exports, one per export, keyed by the later export's timestamp."""
    numbered = with_row_numbers(
        exports.select(EXPORTED_AT).distinct(), [col(EXPORTED_AT)]
    )
    next_exports = numbered.select(
        (col("row_no") - 1).alias("row_no"), col(EXPORTED_AT).alias("compared_at")
    )
    export_pairs = numbered.join(next_exports, "row_no").select(
        "compared_at", explode(array(EXPORTED_AT, "compared_at")).alias(EXPORTED_AT)
    )
    return export_pairs.withColumn("is_later", col(EXPORTED_AT) == col("compared_at"))
