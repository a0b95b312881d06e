"""Primary and foreign key checks, since Parquet tables cannot enforce these constraints."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from tillhouse.functions.values import present
from tillhouse.operators.joins import skew_join, union_by_name
from tillhouse.operators.keys import violates_primary_key, count_versions_per_key
from tillhouse.operators.lookup import find_existing_ids
from tillhouse.schema import (
    CUSTOMERS,
    ENTITIES,
    EXPORTED_AT,
    KEYED_ENTITIES,
    LINES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RAW,
    RECEIVED_AT,
    Entity,
    Table,
)

# (child, parent) pairs, where the child references the parent's key.
FOREIGN_KEYS = (
    (ORDERS, CUSTOMERS),
    (LINES, ORDERS),
    (LINES, PRODUCTS),
    (PAYMENTS, ORDERS),
)


class KeyViolationError(RuntimeError):
    """Raised when a load fails strict key validation."""


def find_key_violations(exports: DataFrame) -> DataFrame:
    """Return each export's keys that are null or have multiple distinct rows. Exact duplicates are allowed."""

    def find_entity_violations(entity: Entity) -> DataFrame:
        version_counts = count_versions_per_key(
            exports, [EXPORTED_AT, entity.key], entity.attributes
        )
        return version_counts.filter(violates_primary_key(entity.key)).select(
            EXPORTED_AT,
            lit(entity.name).alias("table_name"),
            col(entity.key).alias("key_value"),
            when(present(entity.key), "repeated_key")
            .otherwise("null_key")
            .alias("violation"),
            "n_versions",
            "n_rows",
        )

    return union_by_name(map(find_entity_violations, KEYED_ENTITIES))


def find_orphan_keys(read_table: Callable[[Table], DataFrame]) -> DataFrame:
    """Return the null or orphaned foreign keys in the refined tables, with a row count for each."""

    def find_orphans(child: Entity, parent: Entity) -> DataFrame:
        key_counts = (
            read_table(child.refined)
            .groupBy(parent.key)
            .agg(count("*").alias("n_rows"))
        )
        return key_counts.join(
            read_table(parent.refined), parent.key, "left_anti"
        ).select(
            lit(child.name).alias("table_name"),
            lit(parent.key).alias("column_name"),
            col(parent.key).alias("missing_id"),
            "n_rows",
        )

    return union_by_name(find_orphans(child, parent) for child, parent in FOREIGN_KEYS)


def strict_preflight(
    batches: DataFrame, read_table: Callable[[Table], DataFrame]
) -> DataFrame:
    """Simulate loading each batch independently into each table, with a ``NOT IN`` filter and enforced keys.

    Every row passes the filter if the table is empty, and none pass if it contains a null key. A null or
    duplicate key among the passing rows fails the write.
    """
    checks = [
        (RAW, "commande_id", True),
        *((entity.refined, entity.key, entity.unique) for entity in ENTITIES),
    ]
    return union_by_name(
        _check_table_keys(batches, table.name, read_table(table), key, unique)
        for table, key, unique in checks
    )


def require_strict_keys(
    batches: DataFrame, read_table: Callable[[Table], DataFrame]
) -> None:
    """Raise ``KeyViolationError`` if any batch fails ``strict_preflight``, listing the affected tables."""
    failing = (
        strict_preflight(batches, read_table)
        .filter("would_fail")
        .select("table_name")
        .distinct()
    )
    if tables := sorted(row.table_name for row in failing.collect()):
        raise KeyViolationError(f"null or repeated keys for {', '.join(tables)}")


def _check_table_keys(
    batches: DataFrame, table_name: str, stored: DataFrame, key: str, unique: bool
) -> DataFrame:
    # Emulate NOT IN, because Spark's implementation broadcasts the stored keys regardless of size.
    has_null_key = stored.agg(bool_or(col(key).isNull())).scalar()
    existing_keys = find_existing_ids(stored, batches, key).withColumn(
        "known", lit(True)
    )
    incoming_keys = skew_join(
        batches.groupBy(RECEIVED_AT, key).count(), existing_keys, [key], "left"
    )
    is_new = present(key) & col("known").isNull()
    flagged = incoming_keys.withColumn(
        "passes", has_null_key.isNull() | (is_new & ~has_null_key)
    )
    is_violation = (
        col("passes") & lit(unique) & (col(key).isNull() | (col("count") > 1))
    )
    return flagged.groupBy(RECEIVED_AT).agg(
        lit(table_name).alias("table_name"),
        F.sum("count").alias("offered_rows"),
        F.sum(when(col("passes"), col("count")).otherwise(0)).alias("passed_rows"),
        count_if(is_violation).alias("offending_keys"),
        bool_or(is_violation).alias("would_fail"),
    )
