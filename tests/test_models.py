"""Evaluate models on holdout periods and check for data leakage from those periods."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.comparison import connect_duckdb
from tests.harness import values
from tests.made_up import make_df, line
from tillhouse.models import queries
from tillhouse.models.anomalies import rank_anomalous_orders
from tillhouse.models.backtest import MODEL_QUALITY, record_quality
from tillhouse.models.demand import forecast_demand
from tillhouse.models.payment_failure import predict_payment_failures
from tillhouse.models.queries import FORECAST_START_DATE, HOLDOUT_START_DATE
from tillhouse.models.recommendations import recommend_products
from tillhouse.models.repeat_purchase import predict_repeat_purchases
from tillhouse.models.segments import segment_customers
from tillhouse.schema import CUSTOMERS, LINES, ORDERS, PAYMENTS
from tillhouse.sources.dataset import Dataset

PURCHASES = f"""
SELECT client_id, list(DISTINCT produit_id) FILTER (date_commande < '{HOLDOUT_START_DATE}') AS earlier,
    coalesce(list(produit_id) FILTER (date_commande >= '{HOLDOUT_START_DATE}'), []) AS later
FROM refined_details_commandes JOIN refined_commandes USING (commande_id)
WHERE client_id IS NOT NULL AND produit_id IS NOT NULL GROUP BY ALL HAVING earlier IS NOT NULL
"""


@pytest.fixture
def data(spark, large_data):
    return Dataset(spark, large_data)


def pairwise_auc(scores, labels):
    positive = scores[labels].to_numpy()[:, None]
    negative = scores[~labels].to_numpy()
    return (positive > negative).mean() + (positive == negative).mean() / 2


def test_segments_have_lower_inertia_than_spend_quintiles(spark, large_data):
    customers_pdf = (
        queries.customer_segments(spark, large_data)
        .orderBy("spend", "client_id")
        .toPandas()
    )
    features = np.log1p(
        customers_pdf[["recency_days", "n_orders", "spend"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(customers_pdf.segment).mean()
    nearest_centroid = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        centroids.spend + centroids.n_orders - centroids.recency_days
    ).is_monotonic_increasing
    assert (nearest_centroid == customers_pdf.segment).mean() > 0.97
    assert compute_inertia(customers_pdf.segment) < 0.8 * compute_inertia(
        features.index * 5 // len(features)
    )


def test_repeat_purchase_auc_and_calibration(data, warehouse):
    backtest = predict_repeat_purchases(data.refined(ORDERS), HOLDOUT_START_DATE)
    predictions_pdf = backtest.predictions.toPandas()
    assert backtest.score == pytest.approx(
        pairwise_auc(predictions_pdf.probability, predictions_pdf.bought)
    )
    assert backtest.baseline == pytest.approx(
        pairwise_auc(-predictions_pdf.recency_days, predictions_pdf.bought)
    )
    assert backtest.score > backtest.baseline - 0.01
    assert predictions_pdf.probability.mean() == pytest.approx(
        predictions_pdf.bought.mean(), abs=0.08
    )

    record_quality(warehouse, backtest)
    assert values(warehouse.read(MODEL_QUALITY), "score", "baseline") == [
        (backtest.score, backtest.baseline)
    ]


def test_payment_failure_auc_exceeds_payment_method_baseline(data):
    backtest = predict_payment_failures(
        *map(data.refined, (PAYMENTS, ORDERS, CUSTOMERS)), HOLDOUT_START_DATE
    )
    predictions_pdf = backtest.predictions.toPandas()
    assert backtest.score == pytest.approx(
        pairwise_auc(predictions_pdf.probability, predictions_pdf.failed)
    )
    assert backtest.score > backtest.baseline + 0.05


def test_recommendations_outperform_popularity_baseline(data, large_data):
    backtest = recommend_products(
        data.refined(LINES), data.refined(ORDERS), HOLDOUT_START_DATE
    )
    purchases = connect_duckdb(large_data).sql(PURCHASES).fetchall()
    products, buyer_counts = np.unique(
        np.concatenate([train for _, train, _ in purchases]), return_counts=True
    )
    popular = products[np.argsort(-buyer_counts, kind="stable")]
    holdout = {user: test for user, _, test in purchases}
    baseline_hits = sum(
        np.isin(popular[~np.isin(popular, train)][:5], test).any()
        for _, train, test in purchases
    )

    assert backtest.baseline == baseline_hits
    assert backtest.score == len(
        {
            user
            for user, _, item in values(backtest.predictions)
            if item in holdout[user]
        }
    )
    assert backtest.score > 1.05 * backtest.baseline


def test_recommends_up_to_five_unpurchased_products_per_customer(spark, data_dir):
    purchased = {
        user: set(train)
        for user, train, _ in connect_duckdb(data_dir).sql(PURCHASES).fetchall()
    }
    catalog = set().union(*purchased.values())
    recommended = values(queries.product_recommendations(spark, data_dir))
    expected = [
        (user, rank)
        for user in sorted(purchased)
        for rank in range(1, min(5, len(catalog - purchased[user])) + 1)
    ]
    assert [(user, rank) for user, rank, _ in recommended] == expected
    assert len(
        {
            (user, item)
            for user, _, item in recommended
            if item in catalog - purchased[user]
        }
    ) == len(expected)


def test_forecast_outperforms_naive_last_week_baseline(data):
    backtest = forecast_demand(
        data.refined(LINES), data.refined(ORDERS), FORECAST_START_DATE
    )
    forecast_pdf = backtest.predictions.toPandas()
    error = (
        (
            np.log1p(forecast_pdf.forecast_units)
            - np.log1p(forecast_pdf.actual_units.clip(lower=0))
        )
        ** 2
    ).sum()
    assert backtest.score == pytest.approx(error) and error < 0.7 * backtest.baseline


def test_forecast_covers_each_product_and_week(spark, data_dir):
    actual_demand = connect_duckdb(data_dir).sql(f"""WITH sold AS (
            FROM (SELECT DISTINCT * FROM refined_details_commandes) JOIN refined_commandes USING (commande_id)
            WHERE produit_id IS NOT NULL AND quantite IS NOT NULL)
        SELECT produit_id, DATE '{FORECAST_START_DATE}' + days AS week_start,
            coalesce(sum(quantite) FILTER (date_commande - DATE '{FORECAST_START_DATE}' BETWEEN days AND days + 6), 0)
        FROM sold, unnest([0, 7, 14, 21]) AS weeks(days) GROUP BY produit_id, days
        HAVING min(date_commande) < '{FORECAST_START_DATE}' ORDER BY ALL""")
    forecast = values(queries.demand_forecast(spark, data_dir))
    assert [row[:3] for row in forecast] == actual_demand.fetchall()
    assert all(0 <= row[3] < np.inf for row in forecast)


def test_no_data_leakage_from_holdout_period(spark, sample_data):
    dataset = Dataset(spark, sample_data)
    cutoff = date(2024, 12, 2)
    lines, orders, payments, customers = map(
        dataset.refined, (LINES, ORDERS, PAYMENTS, CUSTOMERS)
    )

    def get_predictions(input_orders, input_payments):
        return [
            values(
                predict_repeat_purchases(input_orders, cutoff).predictions.drop(
                    "bought"
                )
            ),
            values(recommend_products(lines, input_orders, cutoff).predictions),
            values(
                forecast_demand(lines, input_orders, cutoff).predictions.drop(
                    "actual_units"
                )
            ),
            values(
                predict_payment_failures(
                    input_payments, orders, customers, cutoff
                ).predictions.drop("failed")
            ),
        ]

    status = col("statut_paiement")
    paid_in_holdout = (col("date_paiement") >= cutoff) & (status == "paid")
    relabeled = payments.withColumn(
        "statut_paiement", when(paid_in_holdout, "failed").otherwise(status)
    )
    assert get_predictions(
        orders.where(col("date_commande") < cutoff), relabeled
    ) == get_predictions(orders, payments)


@pytest.mark.parametrize("tables", ["awkward_data", "empty_data"])
@pytest.mark.parametrize(
    ("query", "valid"),
    [
        (queries.customer_segments, "segment BETWEEN 0 AND 4"),
        (queries.repeat_purchase_model, "probability BETWEEN 0 AND 1"),
        (queries.payment_failure_model, "probability BETWEEN 0 AND 1"),
        (queries.unusual_orders, "score BETWEEN 0 AND 100"),
    ],
)
def test_all_rows_get_valid_scores_with_little_or_no_training_data(
    spark, request, tables, query, valid
):
    scored_df = query(spark, request.getfixturevalue(tables))
    assert scored_df.where(valid).count() == scored_df.count()


@pytest.mark.parametrize(
    ("totals", "segments"),
    [([5], [0]), ([5] * 8, [0] * 8), ([9, 5], [1, 0]), ([5, 900, 5, 70], [0, 2, 0, 1])],
)
def test_small_input_gets_one_segment_per_distinct_feature_vector(
    spark, totals, segments
):
    rows = [
        line(i, client_id=i, montant_total=Decimal(total))
        for i, total in enumerate(totals)
    ]
    segmented_df = segment_customers(
        make_df(spark, rows, ORDERS.refined.types), date(2025, 4, 1)
    )
    assert values(segmented_df, "client_id", "segment") == list(enumerate(segments))


def test_injected_anomalies_rank_in_top_five_percent(spark, data):
    # Synthetic anomalies: an order total far above the sum of its lines, an extreme quantity, and five payments.
    anomalies = [
        line(1, montant_total=Decimal("9000000.00")),
        line(2, quantite=5000),
        *(line(3, paiement_id=payment_id) for payment_id in range(5)),
    ]
    input_dfs = [
        data.refined(entity).union(
            make_df(spark, anomalies, entity.refined.types).distinct()
        )
        for entity in (ORDERS, LINES, PAYMENTS)
    ]
    ranked_df = rank_anomalous_orders(*input_dfs)
    detected = values(
        ranked_df.where("commande_id <= 3"), "commande_id", "reason", "rank_no"
    )
    assert [reason for _, reason, _ in detected] == [
        "total_gap",
        "largest_quantity",
        "n_paid",
    ]
    assert max(rank for _, _, rank in detected) <= ranked_df.count() / 20
