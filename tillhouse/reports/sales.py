"""Sales reports by day and by location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    grouping,
    lit,
    trunc,
    when,
    zeroifnull,
)

from tillhouse.functions.values import money_sum, normalize_location, present
from tillhouse.operators.joins import skew_join, union_by_name
from tillhouse.operators.trailing import of_the_day, aggregate_trailing_days


def orders_with_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's ``pays`` to each order; null if the customer is unknown."""
    return skew_join(
        orders,
        customers.select("client_id", normalize_location("pays").alias("pays")),
        ["client_id"],
        "left",
    )


def sales_per_day(orders: DataFrame) -> DataFrame:
    """Aggregate orders, buyers and sales per order date, with trailing seven-day and month-to-date sales."""
    daily_totals = (
        orders.filter(present("date_commande"))
        .groupBy("date_commande")
        .agg(
            count("*").alias("n_orders"),
            count_distinct("client_id").alias("n_clients"),
            money_sum("montant_total").alias("ventes"),
        )
    )
    same_day_metrics = map(of_the_day, ["n_orders", "n_clients", "ventes"])
    trailing_totals = aggregate_trailing_days(
        daily_totals,
        "date_commande",
        7,
        *same_day_metrics,
        money_sum("ventes").alias("ventes_7d")
    )
    mtd_window = Window.partitionBy(trunc("date_commande", "month")).orderBy(
        "date_commande"
    )
    return trailing_totals.withColumn("ventes_mtd", F.sum("ventes").over(mtd_window))


def sales_per_location(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Roll up orders, buyers and sales at the ``city``, ``country`` and ``total`` levels.

    Orders are pre-aggregated per customer. Each customer has a single location, so distinct buyer
    counts are additive at every level.
    """
    customer_totals = orders.groupBy("client_id").agg(
        count("*").alias("n_orders"), F.sum("montant_total").alias("ventes")
    )
    locations = customers.select(
        "client_id",
        normalize_location("pays").alias("pays"),
        normalize_location("ville").alias("ville"),
    )
    metrics = [
        zeroifnull(F.sum("n_orders")).alias("n_orders"),
        count("client_id").alias("n_clients"),
        money_sum("ventes").alias("ventes"),
    ]
    geo_level = (
        when(grouping("ville") == 0, "city").otherwise("country").alias("geo_level")
    )
    with_location = customer_totals.join(locations, "client_id", "left")
    regional_totals = with_location.groupingSets(
        [["pays", "ville"], ["pays"]], "pays", "ville"
    ).agg(geo_level, *metrics)
    grand_total = customer_totals.agg(lit("total").alias("geo_level"), *metrics)
    return union_by_name([regional_totals, grand_total]).select(
        "geo_level", "pays", "ville", "n_orders", "n_clients", "ventes"
    )
