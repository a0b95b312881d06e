"""Merge loads for data the insert-only load ignores: updated values and late-arriving order lines and payments.

The refined tables do not record when a value arrived, so backlogs must be merged oldest first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tillhouse.functions.values import any_of, descending_time_key, present
from tillhouse.operators.joins import skew_join, union_by_name
from tillhouse.operators.keys import first_per_key
from tillhouse.operators.lookup import filter_by_batch_ids
from tillhouse.plans.incremental import find_first_deliveries
from tillhouse.schema import (
    BATCH_TYPES,
    INGESTED_AT,
    ORDERS,
    PRODUCTS,
    RAW,
    RECEIVED_AT,
    Entity,
    Table,
    conform_to_schema,
)
from tillhouse.storage import bookmarks
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse

ROW_KEY = ["commande_id", "produit_id", "paiement_id"]


def upsert_changes(
    warehouse: Warehouse,
    table: Table,
    key: str,
    changes: DataFrame,
    may_append: bool = False,
) -> DataFrame:
    """Upsert ``changes`` into ``table``, matching on ``key``.

    ``changes`` has the table's columns, an ``action`` column and optional metadata columns. Returns the
    updated table with those extra columns; rows not in ``changes`` get the action ``unchanged``. The
    write is skipped if no row changes. Insert-only changes are appended if ``may_append`` is true.
    """
    changes = materialize(changes)
    stored = warehouse.read(table)
    action_counts = dict(changes.groupBy("action").count().collect())
    # A rebuilt table may hold several versions of a key, which the merge deduplicates.
    needs_rewrite = "updated" in action_counts or filter_by_batch_ids(
        stored, changes, key
    ).count() > action_counts.get("unchanged", 0)
    if needs_rewrite or ("inserted" in action_counts and not may_append):
        warehouse.replace(
            {table: union_by_name([stored.join(changes, key, "left_anti"), changes])}
        )
    elif "inserted" in action_counts:
        warehouse.append({table: changes.filter(col("action") == "inserted")})
    change_metadata = changes.drop(*(name for name in table.types if name != key))
    return (
        warehouse.read(table)
        .join(change_metadata, key, "left")
        .fillna({"action": "unchanged"})
    )


def merge_orders(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Upsert each order's latest delivery, overwriting all columns. Returns the table with each row's action."""
    feed = conform_to_schema(batches, BATCH_TYPES).filter(present(ORDERS.key))
    with warehouse.writing():
        latest = first_per_key(
            feed, [ORDERS.key], ORDERS.attributes, by=[descending_time_key(RECEIVED_AT)]
        )
        changes = _with_stored_row(warehouse, ORDERS, latest, feed).withColumn(
            "action", _merge_action(ORDERS)
        )
        return _merge_into_refined(warehouse, ORDERS, changes)


def merge_products(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Upsert each product's latest non-null name, price and stock. Nulls never overwrite existing values.

    Returns the table with each row's ``last_seen`` and action.
    """
    feed = conform_to_schema(batches, BATCH_TYPES).filter(present(PRODUCTS.key))

    def latest_non_null(name: str) -> Column:
        return F.min(
            when(present(name), struct(descending_time_key(RECEIVED_AT), name))
        )[name].alias(name)

    with warehouse.writing():
        latest = feed.groupBy(PRODUCTS.key).agg(
            *map(latest_non_null, PRODUCTS.attributes),
            F.max(RECEIVED_AT).alias("last_seen"),
        )
        filled = _with_stored_row(warehouse, PRODUCTS, latest, feed).withColumns(
            {name: coalesce(name, f"stored.{name}") for name in PRODUCTS.attributes}
        )
        changes = filled.withColumn("action", _merge_action(PRODUCTS))
        return _merge_into_refined(warehouse, PRODUCTS, changes)


def store_unseen_rows(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Append rows with a new composite key (order, product, payment) to the raw history.

    Returns the appended rows. ``is_late`` flags rows whose order already existed before their batch,
    which the insert-only load would have skipped.
    """
    feed = conform_to_schema(batches, BATCH_TYPES).filter(present("commande_id"))
    with warehouse.writing():
        existing_keys = materialize(
            filter_by_batch_ids(warehouse.read(RAW), feed, "commande_id")
            .select(ROW_KEY)
            .distinct()
        )
        first_seen = feed.groupBy(ROW_KEY).agg(F.min(RECEIVED_AT).alias(RECEIVED_AT))
        new_keys = skew_join(
            first_seen, existing_keys, ROW_KEY, "left_anti", nulls_match=True
        )
        new_rows = skew_join(
            feed, new_keys, new_keys.columns, "left_semi", nulls_match=True
        )

        new_orders = find_first_deliveries(feed, existing_keys).withColumn(
            "is_late", lit(False)
        )
        flagged = skew_join(
            new_rows, new_orders, ["commande_id", RECEIVED_AT], "left"
        ).fillna({"is_late": True})
        added = materialize(flagged.withColumnRenamed(RECEIVED_AT, INGESTED_AT))
        warehouse.append({RAW: added})
    return added


def _merge_into_refined(
    warehouse: Warehouse, entity: Entity, changes: DataFrame
) -> DataFrame:
    """Upsert and preserve the table's bookmark. Merges never delete keys, so the next load needs no full history scan."""
    with bookmarks.kept_through(warehouse, RAW, [entity.refined]):
        return upsert_changes(
            warehouse,
            entity.refined,
            entity.key,
            changes.drop("stored"),
            may_append=True,
        )


def _with_stored_row(
    warehouse: Warehouse, entity: Entity, incoming: DataFrame, feed: DataFrame
) -> DataFrame:
    """Add a ``stored`` struct column with each key's current attributes, or null for new keys."""
    stored = filter_by_batch_ids(warehouse.read(entity.refined), feed, entity.key)
    current = first_per_key(stored, [entity.key], entity.attributes)
    return incoming.join(
        current.select(entity.key, struct(*entity.attributes).alias("stored")),
        entity.key,
        "left",
    )


def _merge_action(entity: Entity) -> Column:
    has_changed = any_of(
        ~col(name).eqNullSafe(col(f"stored.{name}")) for name in entity.attributes
    )
    return (
        when(col("stored").isNull(), "inserted")
        .when(has_changed, "updated")
        .otherwise("unchanged")
    )
