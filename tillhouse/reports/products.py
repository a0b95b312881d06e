"""Product reports: best sellers, ABC classification, price changes and days of stock cover."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, lag, lit, row_number, when

from tillhouse.functions.values import (
    money_sum,
    descending_time_key,
    present,
    safe_divide,
)
from tillhouse.operators.joins import skew_join
from tillhouse.operators.keys import first_per_key
from tillhouse.operators.ranking import with_running_total
from tillhouse.reports.sales import orders_with_country
from tillhouse.schema import INGESTED_AT, LINES

CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95
SALES_RATE_DAYS = 28


def best_sellers_per_country(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    top_n: int = 10,
) -> DataFrame:
    """Return the ``top_n`` products by revenue in each country, breaking ties by lowest product id."""
    order_countries = (
        orders_with_country(orders, customers)
        .filter(present("pays"))
        .select("commande_id", "pays")
    )
    order_product_revenue = (
        lines.filter(present("produit_id", "sous_total"))
        .groupBy("commande_id", "produit_id")
        .agg(F.sum("sous_total").alias("revenue"))
    )
    sales = (
        skew_join(order_product_revenue, order_countries, ["commande_id"])
        .groupBy("pays", "produit_id")
        .agg(money_sum("revenue").alias("revenue"), count("*").alias("n_orders"))
    )
    # Spark applies the rank limit in each task before the shuffle, so each country's window partition stays small.
    revenue_window = Window.partitionBy("pays").orderBy(desc("revenue"), "produit_id")
    top_products = sales.withColumn(
        "rank_no", row_number().over(revenue_window)
    ).filter(col("rank_no") <= top_n)
    with_product_names = top_products.join(products, "produit_id", "left")
    return with_product_names.select(
        "pays", "rank_no", "produit_id", "nom_produit", "revenue", "n_orders"
    )


def abc_classes(lines: DataFrame) -> DataFrame:
    """Rank products by revenue and classify by cumulative share: A for the first 80%, B the next 15%, C the rest."""
    revenues = (
        lines.filter(present("produit_id"))
        .groupBy("produit_id")
        .agg(money_sum("sous_total").alias("revenue"))
    )
    sort_keys = [desc("revenue"), col("produit_id")]
    ranked = with_running_total(
        revenues.filter(col("revenue") > 0), sort_keys, "revenue"
    )
    preceding_revenue = col("total_before")
    total_revenue = col("grand_total")
    abc_class = (
        when(preceding_revenue * 100 < total_revenue * CLASS_A_PERCENT, "A")
        .when(preceding_revenue * 100 < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "produit_id",
        "revenue",
        col("row_no").alias("rank_no"),
        safe_divide(preceding_revenue + col("revenue"), total_revenue).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def price_changes(raw: DataFrame) -> DataFrame:
    """Return changes in each product's maximum daily price between consecutive order dates."""
    daily_prices = (
        raw.filter(present("produit_id", "date_commande", "prix_unitaire"))
        .groupBy("produit_id", "date_commande")
        .agg(F.max("prix_unitaire").alias("prix_unitaire"))
    )
    # Each product has at most one row per day, which bounds the window partition size even for hot keys.
    date_window = Window.partitionBy("produit_id").orderBy("date_commande")
    price = col("prix_unitaire")
    previous_price = col("previous_price")
    with_previous_price = daily_prices.select(
        "produit_id",
        "date_commande",
        lag("date_commande").over(date_window).alias("previous_date"),
        lag(price).over(date_window).alias("previous_price"),
        price,
    )
    return with_previous_price.filter(price != previous_price).withColumn(
        "change_ratio", safe_divide(price - previous_price, previous_price)
    )


def days_of_stock(raw: DataFrame, as_of: date) -> DataFrame:
    """Compute days of cover from each product's latest stock and its sales rate in the 28 days before ``as_of``."""
    product_rows = raw.filter(present("produit_id"))
    stock_history = product_rows.withColumn(
        "stock_seen_at", when(present("stock"), col(INGESTED_AT))
    )
    latest_stock = first_per_key(
        stock_history,
        ["produit_id"],
        ["stock", "stock_seen_at"],
        by=[descending_time_key("stock_seen_at")],
    )

    in_lookback = (col("date_commande") >= as_of - timedelta(days=SALES_RATE_DAYS)) & (
        col("date_commande") < as_of
    )
    # Deduplicate because the raw history repeats each line for every payment on its order.
    recent_lines = product_rows.filter(in_lookback).select(*LINES.columns).distinct()
    units_sold = recent_lines.groupBy("produit_id").agg(
        F.sum("quantite").alias("units_28d")
    )

    on_hand = greatest(col("stock").cast("bigint"), lit(0))
    days_of_cover = when(
        present("stock") & (col("units_28d") > 0),
        safe_divide(on_hand * SALES_RATE_DAYS, col("units_28d")),
    )
    return (
        latest_stock.join(units_sold, "produit_id", "left")
        .fillna({"units_28d": 0})
        .withColumn("days_of_cover", days_of_cover)
    )
