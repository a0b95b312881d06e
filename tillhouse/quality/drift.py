"""Detect drift caused by insert-only loading: skipped updates and stale rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.values import descending_time_key, present
from tillhouse.operators.joins import skew_join, union_by_name
from tillhouse.operators.keys import first_per_key
from tillhouse.operators.lookup import filter_by_batch_ids
from tillhouse.plans.incremental import find_first_deliveries, select_delivery_rows
from tillhouse.schema import (
    CUSTOMERS,
    ENTITIES,
    INGESTED_AT,
    ORDERS,
    RAW,
    RECEIVED_AT,
    Entity,
    Table,
)
from tillhouse.storage.scratch import materialize

_RESEND_KEY = ["commande_id", RECEIVED_AT]
_FACT_COLUMNS = ["header", "produit_id", "paiement_id"]


def audit_skipped_resends(batches: DataFrame, raw: DataFrame) -> DataFrame:
    """Report changed order values, new products and new payments for each order and batch the load skips."""
    feed = batches.filter(present("commande_id"))
    stored = materialize(
        filter_by_batch_ids(raw, feed, "commande_id").select(
            *ORDERS.columns, "produit_id", "paiement_id"
        )
    )
    first_deliveries = find_first_deliveries(feed, stored)
    skipped = skew_join(feed, first_deliveries, _RESEND_KEY, "left_anti")
    loaded = union_by_name([stored, select_delivery_rows(feed, first_deliveries)])

    loaded_facts = loaded.select("commande_id", _explode_facts()).distinct()
    resent_facts = (
        skipped.select(*_RESEND_KEY, _explode_facts())
        .groupBy(*_RESEND_KEY, *_FACT_COLUMNS)
        .count()
    )
    compared = skew_join(
        resent_facts,
        loaded_facts.withColumn("kept", lit(True)),
        ["commande_id", *_FACT_COLUMNS],
        "left",
        nulls_match=True,
    )
    is_new = col("kept").isNull()
    return compared.groupBy(_RESEND_KEY).agg(
        F.sum(when(present("header"), col("count"))).alias("skipped_rows"),
        bool_or(is_new & present("header")).alias("order_changed"),
        count_if(is_new & present("produit_id")).alias("new_products"),
        count_if(is_new & present("paiement_id")).alias("new_payments"),
    )


def _explode_facts() -> Column:
    """Explode a feed row into three rows, each populating one of ``_FACT_COLUMNS``, so one join compares all three."""
    values = {
        name: struct(*ORDERS.attributes) if name == "header" else col(name)
        for name in _FACT_COLUMNS
    }
    facts = [
        struct(
            *[
                when(lit(name == populated_col), value).alias(name)
                for name, value in values.items()
            ]
        )
        for populated_col in _FACT_COLUMNS
    ]
    return inline(array(*facts))


def find_stale_customer_values(customers: DataFrame, raw: DataFrame) -> DataFrame:
    """Return one row per customer and column whose stored value differs from the customer's latest raw record."""
    columns = CUSTOMERS.attributes
    records = raw.filter(present("client_id"))
    latest = first_per_key(
        records,
        ["client_id"],
        [*columns, INGESTED_AT],
        by=[descending_time_key(INGESTED_AT)],
    )
    comparisons = [
        struct(
            lit(name).alias("column_name"),
            col(f"stored.{name}").alias("stored_value"),
            col(f"latest.{name}").alias("latest_value"),
        )
        for name in columns
    ]
    joined = customers.alias("stored").join(latest.alias("latest"), "client_id")
    values = joined.select(
        "client_id", inline(array(*comparisons)), col(INGESTED_AT).alias("seen_at")
    )
    return values.filter(~col("stored_value").eqNullSafe(col("latest_value")))


def compare_with_rebuild(read_table: Callable[[Table], DataFrame]) -> DataFrame:
    """Count each entity's distinct rows that are stored, would be rebuilt from the raw history, or both."""

    def compare_entity(entity: Entity) -> DataFrame:
        stored = read_table(entity.refined).withColumn("is_stored", lit(True))
        rebuilt = read_table(RAW).select(*entity.columns, lit(False).alias("is_stored"))
        grouped = union_by_name([stored, rebuilt]).groupBy(*entity.columns)
        row_presence = grouped.agg(
            count_if("is_stored").alias("copies"),
            bool_or(~col("is_stored")).alias("is_rebuilt"),
        )
        is_stored = col("copies") > 0
        is_rebuilt = col("is_rebuilt")
        return row_presence.agg(
            lit(entity.name).alias("table_name"),
            zeroifnull(F.sum("copies")).alias("stored_rows"),
            count_if(is_rebuilt).alias("rebuilt_rows"),
            count_if(is_stored & is_rebuilt).alias("in_both"),
            count_if(~is_rebuilt).alias("only_stored"),
            count_if(~is_stored).alias("only_rebuilt"),
        )

    return union_by_name(map(compare_entity, ENTITIES))
