"""Order anomaly detection using the histogram-based outlier score (Goldstein and Dengel, 2012).

The model is one histogram per feature, with bins that double in width. It is unsupervised, robust
to extreme values, and reports which feature contributed most to an order's score.
"""

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    ceil,
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    element_at,
    least,
    lit,
    log2,
    map_from_arrays,
    signum,
    when,
)

from tillhouse.functions.values import normalize_label
from tillhouse.operators.ranking import with_row_numbers
from tillhouse.schema import LINES
from tillhouse.storage.scratch import materialize

ORDER_FEATURES = (
    "montant_total",
    "total_gap",
    "n_lines",
    "largest_quantity",
    "returned_units",
    "n_paid",
    "n_failed",
    "days_to_pay",
)
_UNKNOWN_BIN = 9999


def rank_anomalous_orders(
    orders: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Rank all orders by descending anomaly ``score``, with all features and the top contributor as ``reason``.

    Each feature contributes the log ratio of the largest bin count to the count of the order's bin.
    """
    features = materialize(build_order_features(orders, lines, payments))
    binned = features.select(
        [_log_scale_bin(name).alias(name) for name in ORDER_FEATURES]
    )
    # Safe to collect: a 64-bit number spans at most 130 bins, regardless of the number of orders.
    histograms = (
        binned.unpivot([], list(ORDER_FEATURES), "trait", "bin")
        .groupBy("trait", "bin")
        .count()
        .collect()
    )

    def score_feature(name: str) -> Column:
        counts = {
            row["bin"]: row["count"] for row in histograms if row["trait"] == name
        } or {_UNKNOWN_BIN: 1}
        bin_scores = [log(max(counts.values()) / count) for count in counts.values()]
        return map_from_arrays(lit(list(counts)), lit(bin_scores))[_log_scale_bin(name)]

    scores = col("surprises")
    top_feature = element_at(
        lit(list(ORDER_FEATURES)), array_position(scores, array_max(scores)).cast("int")
    )
    scored = (
        features.withColumn("surprises", array(*map(score_feature, ORDER_FEATURES)))
        .withColumn("score", sum(scores[index] for index in range(len(ORDER_FEATURES))))
        .withColumn("reason", when(col("score") > 0, top_feature))
        .drop("surprises")
    )
    ranked = with_row_numbers(scored, [desc("score"), col("commande_id")])
    return ranked.select(
        col("row_no").alias("rank_no"),
        "commande_id",
        "score",
        "reason",
        *ORDER_FEATURES
    )


def build_order_features(
    orders: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute ``ORDER_FEATURES`` per order. ``total_gap`` is the order total minus the sum of its distinct lines."""
    line_stats = (
        lines.select(*LINES.columns)
        .distinct()
        .groupBy("commande_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.sum("sous_total").alias("lines_total"),
            F.max("quantite").alias("largest_quantity"),
            (-F.sum(least("quantite", lit(0)))).alias("returned_units"),
        )
    )
    payment_stats = payments.groupBy("commande_id").agg(
        count_if(normalize_label("statut_paiement") == "paid").alias("n_paid"),
        count_if(normalize_label("statut_paiement") == "failed").alias("n_failed"),
        F.max("date_paiement").alias("last_payment"),
    )
    joined = orders.join(line_stats, "commande_id", "left").join(
        payment_stats, "commande_id", "left"
    )
    derived_columns = {
        "total_gap": col("montant_total") - col("lines_total"),
        "days_to_pay": datediff("last_payment", "date_commande"),
    }
    filled = joined.fillna(0, ["n_lines", "returned_units", "n_paid", "n_failed"])
    return filled.withColumns(derived_columns).select("commande_id", *ORDER_FEATURES)


def _log_scale_bin(name: str) -> Column:
    value = col(name).cast("double")
    return coalesce(
        (signum(value) * ceil(log2(1 + F.abs(value)))).cast("int"), lit(_UNKNOWN_BIN)
    )
