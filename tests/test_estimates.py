"""Test approximate queries against exact results."""

from bisect import bisect_left, bisect_right

from pyspark.sql.functions import col

from tests.comparison import connect_duckdb
from tests.harness import values
from tests.made_up import make_df, line
from tillhouse.reports import estimates, queries
from tillhouse.schema import ORDERS


def assert_counts_close(estimated, exact):
    """Assert that the first two columns match and the remaining counts are within 3% or 1 (zeros must be exact)."""
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        for estimated_count, exact_count in zip(estimated_row[2:], exact_row[2:]):
            assert abs(estimated_count - exact_count) <= max(
                0.03 * exact_count, min(exact_count, 1)
            )


def test_product_reach(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT produit_id, count(*), count(DISTINCT commande_id), count(DISTINCT client_id)
        FROM raw_ecom_db WHERE produit_id IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    )
    assert_counts_close(
        values(queries.approx_product_reach(spark, data_dir)), exact.fetchall()
    )


def test_high_cardinality_product_reach_is_independent_of_duplicates_and_partitioning(
    spark,
):
    df = spark.range(200_000, numPartitions=1).selectExpr(
        "1 AS produit_id", "id AS commande_id", "-id AS client_id"
    )
    baseline, duplicated = (
        values(estimates.estimate_product_reach(raw))
        for raw in (df, df.union(df).repartition(7))
    )
    assert_counts_close(baseline, [(1, 200_000, 200_000, 200_000)])
    assert baseline[0][2:] == duplicated[0][2:]


def test_product_reach_is_zero_when_order_and_customer_ids_are_null(spark):
    assert values(
        estimates.estimate_product_reach(make_df(spark, [line(None, client_id=None)]))
    ) == [(10, 1, 0, 0)]


def test_active_customers(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT date_commande, count(*), count(DISTINCT client_id),
            (SELECT count(DISTINCT client_id) FROM refined_commandes
                WHERE date_commande BETWEEN o.date_commande - 29 AND o.date_commande)
        FROM refined_commandes o WHERE client_id IS NOT NULL AND date_commande IS NOT NULL
        GROUP BY date_commande ORDER BY date_commande"""
    )
    assert_counts_close(
        values(queries.approx_active_customers(spark, data_dir)), exact.fetchall()
    )


def test_incremental_loads_update_daily_sketches(spark, warehouse):
    for orders in (
        [line(1), line(2, client_id=2)],
        [line(3), line(4, client_id=3)],
        [],
    ):
        warehouse.append({ORDERS.refined: make_df(spark, orders)})
        estimates.update_daily_buyers(warehouse)
    assert values(
        estimates.estimate_active_customers(warehouse).drop("date_commande")
    ) == [(4, 3, 3)]


def test_order_value_quantiles(spark, data_dir):
    totals = connect_duckdb(data_dir).sql(
        """SELECT upper(trim(pays, ' ')), list(montant_total ORDER BY montant_total)
        FROM refined_commandes LEFT JOIN refined_clients USING (client_id)
        WHERE montant_total IS NOT NULL GROUP BY ALL"""
    )
    by_country = dict(totals.fetchall())
    estimated = values(queries.approx_order_value_quantiles(spark, data_dir))
    assert len(estimated) == 3 * len(by_country)
    for country, percentile, n_orders, total in estimated:
        min_rank = bisect_left(by_country[country], total) + 1
        max_rank = bisect_right(by_country[country], total)
        tolerance = n_orders / 1000 + 1
        assert n_orders == len(by_country[country]) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= n_orders * percentile / 100 <= max_rank + tolerance
        )


def test_hot_keys(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT name, value, count(*) AS n
        FROM (UNPIVOT raw_ecom_db ON client_id, commande_id, produit_id, paiement_id)
        GROUP BY ALL HAVING 100 * n >= (SELECT count(*) FROM raw_ecom_db) ORDER BY ALL"""
    )
    assert values(queries.approx_hot_keys(spark, data_dir)) == exact.fetchall()


def test_known_orders(spark, data_dir):
    exact = (
        connect_duckdb(data_dir)
        .sql(
            """SELECT commande_id, count(*), EXISTS (FROM raw_ecom_db WHERE commande_id = f.commande_id)
        FROM feed_batches f WHERE commande_id IS NOT NULL GROUP BY commande_id ORDER BY commande_id"""
        )
        .fetchall()
    )
    estimated = values(
        queries.approx_known_orders(spark, data_dir).filter(
            col("maybe_known").isNotNull()
        )
    )
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert all(
        estimated_row[2]
        for estimated_row, exact_row in zip(estimated, exact)
        if exact_row[2]
    )
    false_positive_flags = [
        estimated_row[2]
        for estimated_row, exact_row in zip(estimated, exact)
        if not exact_row[2]
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 1
