"""Payment reports: status counts and failure rates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, trunc

from tillhouse.functions.values import normalize_label, safe_divide
from tillhouse.operators.joins import skew_join

PAYMENT_STATUSES = ("paid", "pending", "failed", "refunded")


def outcomes_per_method(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Count payments by status for each order month and method, with the failure rate: failed / (paid + failed)."""
    order_months = orders.select(
        "commande_id", trunc("date_commande", "month").alias("order_month")
    )
    normalized_payments = payments.select(
        "commande_id",
        normalize_label("mode_paiement").alias("mode_paiement"),
        normalize_label("statut_paiement").alias("status"),
    )
    status_counts = (
        skew_join(normalized_payments, order_months, ["commande_id"], "left")
        .groupBy("order_month", "mode_paiement")
        .agg(
            count("*").alias("n_payments"),
            *[
                count_if(col("status") == status).alias(f"n_{status}")
                for status in PAYMENT_STATUSES
            ],
        )
    )
    return status_counts.withColumns(
        {
            "n_other": col("n_payments")
            - sum(col(f"n_{status}") for status in PAYMENT_STATUSES),
            "failure_rate": safe_divide(
                col("n_failed"), col("n_paid") + col("n_failed")
            ),
        }
    )
