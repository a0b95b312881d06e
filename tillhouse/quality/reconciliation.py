"""Reconcile order totals, lines and payments. The loads copy amounts from the feed without validating them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    when,
)

from tillhouse.functions.values import normalize_label, money_sum, present
from tillhouse.schema import LINES


def reconcile_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each order's stated total with its lines, and each line's total with quantity times price.

    The verdict ``repeated_lines`` means that the total matches only after deduplicating the lines.
    """
    copies = col("copies")
    order_total = col("montant_total")
    is_mispriced = col("sous_total") != col("quantite") * col("prix_unitaire")
    per_order = _count_line_copies(lines).groupBy("commande_id")
    totals = per_order.agg(
        F.sum(copies).alias("n_lines"),
        money_sum(col("sous_total") * copies).alias("lines_total"),
        money_sum("sous_total").alias("distinct_total"),
        F.sum(when(is_mispriced, copies)).alias("mispriced_lines"),
        bool_or(col("sous_total").isNull()).alias("incomplete"),
    )
    verdict = (
        when(col("n_lines") == 0, "no_lines")
        .when(order_total.isNull() | col("incomplete"), "unknown")
        .when(col("lines_total") == order_total, "match")
        .when(col("distinct_total") == order_total, "repeated_lines")
        .otherwise("mismatch")
    )
    joined = orders.select("commande_id", order_total).join(
        totals, "commande_id", "left"
    )
    return (
        joined.fillna(0, ["n_lines", "mispriced_lines"])
        .withColumn("verdict", verdict)
        .drop("incomplete")
    )


def reconcile_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Join orders to payments and classify each as paid, unpaid, paid twice, cancelled or paid but cancelled."""
    is_paid = normalize_label("statut_paiement") == "paid"
    payment_stats = payments.groupBy("commande_id").agg(
        count("*").alias("n_payments"),
        count_if(is_paid).alias("n_paid"),
        F.min(when(is_paid, col("date_paiement"))).alias("first_paid_on"),
    )
    n_paid = col("n_paid")
    is_cancelled = normalize_label("statut") == "cancelled"
    verdict = (
        when(n_paid > 1, "paid_twice")
        .when((n_paid == 1) & is_cancelled, "paid_but_cancelled")
        .when(n_paid == 1, "paid")
        .when(is_cancelled, "cancelled")
        .otherwise("unpaid")
    )
    joined = orders.join(payment_stats, "commande_id", "left").fillna(
        0, ["n_payments", "n_paid"]
    )
    return joined.select(
        "commande_id",
        "montant_total",
        "n_payments",
        "n_paid",
        "first_paid_on",
        datediff("first_paid_on", "date_commande").alias("days_to_pay"),
        verdict.alias("verdict"),
    )


def compute_duplicate_surplus(lines: DataFrame) -> DataFrame:
    """Compute the excess units and revenue from duplicate order lines for each affected product."""
    duplicate_count = when(col("copies") > 1, col("copies") - 1)
    per_product = _count_line_copies(lines.filter(present("produit_id"))).groupBy(
        "produit_id"
    )
    return per_product.agg(
        F.sum("copies").alias("n_lines"),
        F.sum(duplicate_count).alias("surplus_lines"),
        count_distinct(when(duplicate_count > 0, col("commande_id"))).alias(
            "affected_orders"
        ),
        F.sum(col("quantite") * duplicate_count).alias("surplus_units"),
        money_sum(col("sous_total") * duplicate_count).alias("surplus_revenue"),
        money_sum("sous_total").alias("distinct_revenue"),
    ).filter(col("surplus_lines") > 0)


def _count_line_copies(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*LINES.columns).agg(count("*").alias("copies"))
