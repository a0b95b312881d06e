"""Approximate reports that use bounded-size sketches to avoid shuffling the full history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from tillhouse.functions.values import present
from tillhouse.operators import bloom
from tillhouse.operators.lookup import find_existing_ids
from tillhouse.operators.trailing import AGE, aggregate_trailing_days
from tillhouse.reports.sales import orders_with_country
from tillhouse.schema import KEYED_ENTITIES, ORDERS, RAW, Table
from tillhouse.storage import bookmarks
from tillhouse.storage.refined import read_refined
from tillhouse.storage.warehouse import Warehouse

# With 2**14 entries a distinct count has a standard error of 0.8%.
_SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_ID_COLUMNS = [entity.key for entity in KEYED_ENTITIES]

DAILY_BUYERS = Table(
    "report",
    "daily_buyers",
    {"date_commande": "date", "n_orders": "bigint", "buyers": "binary"},
)
KNOWN_ORDER_FILTER = Table("report", "known_order_filter", bloom.FILTER_TYPES)


def estimate_product_reach(raw: DataFrame) -> DataFrame:
    """Estimate each product's distinct orders and customers.

    A theta sketch is exact at low cardinality and, unlike HyperLogLog's running estimator, gives the
    same estimate regardless of row order, duplicates or partitioning.
    """

    def estimate_distinct(col_name: str) -> Column:
        return theta_sketch_estimate(theta_sketch_agg(col_name, _SKETCH_BITS))

    return (
        raw.filter(present("produit_id"))
        .groupBy("produit_id")
        .agg(
            count("*").alias("n_rows"),
            estimate_distinct("commande_id").alias("approx_orders"),
            estimate_distinct("client_id").alias("approx_clients"),
        )
    )


def update_daily_buyers(warehouse: Warehouse) -> None:
    """Incrementally update the daily HLL sketches of buyers, reading only orders loaded since the last update."""

    def build_daily_sketches(orders: DataFrame) -> DataFrame:
        orders_by_day = orders.filter(present("client_id", "date_commande")).groupBy(
            "date_commande"
        )
        return orders_by_day.agg(
            count("*").alias("n_orders"),
            hll_sketch_agg("client_id", _SKETCH_BITS).alias("buyers"),
        )

    with warehouse.writing():
        new_orders = bookmarks.read_since_bookmark(
            warehouse, ORDERS.refined, DAILY_BUYERS
        )
        if new_orders is None:
            daily_sketches = build_daily_sketches(read_refined(warehouse, ORDERS))
        else:
            combined = (
                warehouse.read(DAILY_BUYERS)
                .unionByName(build_daily_sketches(new_orders))
                .groupBy("date_commande")
            )
            daily_sketches = combined.agg(
                F.sum("n_orders").alias("n_orders"),
                hll_union_agg("buyers").alias("buyers"),
            )
        warehouse.replace({DAILY_BUYERS: daily_sketches})
        bookmarks.update_bookmark(warehouse, ORDERS.refined, DAILY_BUYERS)


def estimate_active_customers(warehouse: Warehouse) -> DataFrame:
    """Estimate daily and trailing 30-day active customers from the stored sketches."""

    def estimate_buyers(sketch: Column) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch))

    is_same_day = col(AGE) == 0
    return aggregate_trailing_days(
        warehouse.read(DAILY_BUYERS),
        "date_commande",
        30,
        F.sum(when(is_same_day, col("n_orders"))).alias("n_orders"),
        estimate_buyers(when(is_same_day, col("buyers"))).alias("approx_clients_1d"),
        estimate_buyers(col("buyers")).alias("approx_clients_30d"),
    )


def estimate_order_value_quantiles(
    orders: DataFrame, customers: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate order total percentiles per country. Estimates are observed values, without interpolation."""
    approx_totals = percentile_approx(
        "montant_total",
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    orders_by_country = orders_with_country(
        orders.filter(present("montant_total")), customers
    ).groupBy("pays")
    country_stats = orders_by_country.agg(
        count("*").alias("n_orders"), approx_totals.alias("approx_total")
    )
    quantiles = inline(arrays_zip(lit(list(percentiles)).alias("pct"), "approx_total"))
    return country_stats.select("pays", "n_orders", quantiles).select(
        "pays", "pct", "n_orders", "approx_total"
    )


def find_hot_keys(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the customer, order, product and payment ids that appear in at least ``min_share`` of all rows.

    The first pass uses a fixed number of counters to find candidates, with no false negatives.
    The second pass counts only those candidates to remove false positives.
    """
    frequent_items = raw.stat.freqItems(_ID_COLUMNS, min_share / 2).first()
    candidates = [
        when(col(name).isin(values), col(name)).alias(name)
        for name, values in zip(_ID_COLUMNS, frequent_items)
    ]
    values = (
        raw.select(candidates)
        .unpivot([], _ID_COLUMNS, "column_name", "key_value")
        .filter(present("key_value"))
    )
    counts = values.groupBy("column_name", "key_value").agg(
        count("*").alias("approx_rows")
    )
    return counts.filter(col("approx_rows") / lit(raw.count()) >= min_share)


def update_known_order_filter(warehouse: Warehouse) -> None:
    """Rebuild the stored Bloom filter from all order ids in the raw history."""
    with warehouse.writing():
        warehouse.replace(
            {KNOWN_ORDER_FILTER: bloom.build_filter(warehouse.read(RAW), "commande_id")}
        )
        bookmarks.update_bookmark(warehouse, RAW, KNOWN_ORDER_FILTER)


def screen_orders(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Check incoming orders against the stored Bloom filter. If ``maybe_known`` is false, the order is definitely new.

    Also check rows appended since the filter was built, or all rows if the raw history was overwritten.
    """
    if not warehouse.version(KNOWN_ORDER_FILTER):
        raise LookupError(f"{KNOWN_ORDER_FILTER} has not been built yet")
    incoming = (
        batches.filter(present("commande_id"))
        .groupBy("commande_id")
        .agg(count("*").alias("n_rows"))
    )
    appended_rows = bookmarks.read_since_bookmark(warehouse, RAW, KNOWN_ORDER_FILTER)
    existing_ids = find_existing_ids(
        warehouse.read(RAW) if appended_rows is None else appended_rows,
        batches,
        "commande_id",
    )
    probed = bloom.probe_filter(
        incoming, "commande_id", warehouse.read(KNOWN_ORDER_FILTER), "in_filter"
    )
    return probed.join(
        existing_ids.withColumn("stored", lit(True)), "commande_id", "left"
    ).select(*incoming.columns, coalesce("stored", "in_filter").alias("maybe_known"))
