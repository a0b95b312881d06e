"""Payment failure prediction."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    zeroifnull,
)

from tillhouse.functions.values import normalize_label, present
from tillhouse.models.backtest import BacktestResult
from tillhouse.models.linear import area_under_roc, fit_probability
from tillhouse.operators.joins import skew_join
from tillhouse.reports.sales import orders_with_country
from tillhouse.storage.scratch import materialize

_FEATURES = ("log_total", "no_total", "method_risk", "pays_risk")
# Pseudo-count that smooths each category's failure rate toward the overall rate, stabilizing rare categories.
_PRIOR_PAYMENTS = 50


def predict_payment_failures(
    payments: DataFrame, orders: DataFrame, customers: DataFrame, cutoff: date
) -> BacktestResult:
    """Predict the failure probability of each payment on or after ``cutoff`` from its method, amount and country.

    The baseline is the payment method's failure rate before the cutoff.
    """
    attempts = materialize(_get_settled_attempts(payments, orders, customers))
    is_before_cutoff = col("date_paiement") < cutoff
    encoded = _with_target_encoding(
        attempts, attempts.filter(is_before_cutoff), "method", "pays"
    )
    probability = fit_probability(
        materialize(encoded.filter(is_before_cutoff)), "failed", _FEATURES
    )

    scored = materialize(
        encoded.filter(~is_before_cutoff).select(
            "paiement_id", "failed", probability.alias("probability"), "method_rate"
        )
    )
    auc_scores = area_under_roc(
        scored, "failed", col("probability"), col("method_rate")
    )
    return BacktestResult(
        "payment_failure",
        cutoff,
        scored.drop("method_rate"),
        "area_under_roc",
        *auc_scores,
    )


def _get_settled_attempts(
    payments: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    settled = payments.filter(
        present("date_paiement")
        & normalize_label("statut_paiement").isin("paid", "failed")
    )
    total = greatest(col("montant_total").cast("double"), lit(0.0))
    return skew_join(
        settled, orders_with_country(orders, customers), ["commande_id"], "left"
    ).select(
        "paiement_id",
        "date_paiement",
        (normalize_label("statut_paiement") == "failed").alias("failed"),
        normalize_label("mode_paiement").alias("method"),
        "pays",
        log1p(total).alias("log_total"),
        (total == 0).cast("int").alias("no_total"),
    )


def _with_target_encoding(
    attempts: DataFrame, training: DataFrame, *categorical_cols: str
) -> DataFrame:
    """Target-encode each column as its training failure rate (``_rate``) and smoothed log odds (``_risk``).

    Null is treated as its own category, and unseen categories fall back to the overall statistics.
    """
    n_examples, n_failures = training.agg(count("*"), count_if("failed")).first()
    overall_rate = n_failures / max(n_examples, 1)
    prior = (n_failures + 1) / (n_examples + 2)
    smoothed_rate = (zeroifnull("failures") + _PRIOR_PAYMENTS * prior) / (
        zeroifnull("examples") + _PRIOR_PAYMENTS
    )
    for name in categorical_cols:
        counts = training.groupBy(name).agg(
            count("*").alias("examples"), count_if("failed").alias("failures")
        )
        attempts = skew_join(
            attempts, materialize(counts), [name], "left", nulls_match=True
        ).select(
            *attempts.columns,
            coalesce(col("failures") / col("examples"), lit(overall_rate)).alias(
                f"{name}_rate"
            ),
            log(smoothed_rate / (1 - smoothed_rate)).alias(f"{name}_risk"),
        )
    return attempts
