"""Customer reports: RFM (recency, frequency, monetary) scores, cohort retention and identity resolution."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    datediff,
    expr,
    lit,
    month,
    posexplode,
    trunc,
    when,
    year,
    zeroifnull,
)

from tillhouse.functions.values import normalize_label, money_sum, present, safe_divide
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import with_running_total
from tillhouse.storage.scratch import materialize

TOP_SCORE = 5


def build_rfm_profiles(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute ``recency_days``, ``n_orders`` and ``spend`` per customer from orders placed before ``as_of``."""
    return (
        orders.filter(present("client_id") & (col("date_commande") < as_of))
        .groupBy("client_id")
        .agg(
            datediff(lit(as_of), F.max("date_commande")).alias("recency_days"),
            count("*").alias("n_orders"),
            money_sum(zeroifnull("montant_total")).alias("spend"),
        )
    )


def compute_rfm_scores(orders: DataFrame, as_of: date) -> DataFrame:
    """Return RFM profiles with each metric scored from 1 to 5 by the share of customers ranked strictly lower.

    Exact score thresholds are computed first. Scoring then compares each row with at most
    fifteen literals, which avoids shuffling tied customers into one partition.
    """
    profiles = materialize(build_rfm_profiles(orders, as_of))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("n_orders"),
        "m_score": col("spend"),
    }
    thresholds = _compute_score_thresholds(profiles, list(metrics.values())).collect()

    def score_metric(index: int, metric: Column) -> Column:
        eligible_scores = [
            when(metric >= row.merit, row.score)
            for row in thresholds
            if row.measure == index
        ]
        return array_max(array(lit(1), *eligible_scores))

    return profiles.withColumns(
        {
            name: score_metric(index, metric)
            for index, (name, metric) in enumerate(metrics.items())
        }
    )


def _compute_score_thresholds(profiles: DataFrame, metrics: list[Column]) -> DataFrame:
    """Return the minimum metric value (``merit``) for each metric index (``measure``) and ``score``."""
    values = profiles.select(posexplode(array(*metrics)).alias("measure", "merit"))
    ranked = with_running_total(
        values.groupBy("measure", "merit").count(),
        [col("measure"), col("merit")],
        "count",
    )
    # Every metric counts each customer once, so the modulo removes earlier metrics from the running total.
    n_customers_sql = f"(grand_total div {len(metrics)})"
    score = expr(
        f"1 + {TOP_SCORE} * (total_before % {n_customers_sql}) div {n_customers_sql}"
    )
    return ranked.groupBy("measure", score.alias("score")).agg(
        F.min("merit").alias("merit")
    )


def retention_by_cohort(orders: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and sales for cohorts defined by first order month."""
    activity = (
        orders.filter(present("client_id", "date_commande"))
        .groupBy("client_id", trunc("date_commande", "month").alias("month"))
        .agg(F.sum("montant_total").alias("ventes"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("client_id"))
        )
    )
    months_since = (
        12 * (year("month") - year("cohort_month"))
        + month("month")
        - month("cohort_month")
    )
    cohort_activity = activity.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(count("*").alias("active_clients"), money_sum("ventes").alias("ventes"))
    # The whole cohort is active in its first month, so the maximum active count is the cohort size.
    with_cohort_size = cohort_activity.withColumn(
        "cohort_size", F.max("active_clients").over(Window.partitionBy("cohort_month"))
    )
    retention = safe_divide(col("active_clients"), col("cohort_size")).alias(
        "retention"
    )
    return with_cohort_size.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_clients",
        retention,
        "ventes",
    )


def resolve_customer_identities(raw: DataFrame) -> DataFrame:
    """Group customer ids into connected components based on shared email addresses.

    Each id is linked only to the smallest id with the same address. This keeps the edge count
    linear rather than quadratic, even when millions of customers share a placeholder address.
    """
    customer_emails = materialize(
        raw.filter(present("client_id"))
        .select("client_id", normalize_label("email").alias("email"))
        .distinct()
    )
    nonempty_emails = customer_emails.filter(col("email") != "")
    min_id_per_email = nonempty_emails.groupBy("email").agg(
        F.min("client_id").alias("first_user")
    )
    components = find_connected_components(
        skew_join(nonempty_emails, min_id_per_email, ["email"]),
        "client_id",
        "first_user",
    )

    customers = customer_emails.select("client_id").distinct()
    customer_groups = customers.join(
        components, col("client_id") == col("node"), "left"
    ).select("client_id", coalesce("root", "client_id").alias("group_id"))
    group_sizes = components.groupBy(col("root").alias("group_id")).agg(
        (count("*") + 1).alias("group_size")
    )
    return skew_join(customer_groups, group_sizes, ["group_id"], "left").fillna(
        {"group_size": 1}
    )
