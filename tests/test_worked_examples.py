"""Tests for reports and quality checks against hand-computed results, covering ties, nulls and boundary values."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.harness import values
from tests.made_up import BASE_TIME, make_arrow_table, at_minute, line
from tillhouse.inventory import QUERIES
from tillhouse.schema import BATCH_TYPES, ENTITIES, EXPORT_TYPES, RAW, TEXT_TYPES

FILES = {
    "raw": ("raw_ecom_db", RAW.types),
    "batches": ("feed_batches", BATCH_TYPES),
    "exports": ("feed_snapshots", EXPORT_TYPES),
    "text": ("feed_text", TEXT_TYPES),
    **{
        entity.name: (f"refined_{entity.name}", entity.refined.types)
        for entity in ENTITIES
    },
}


@pytest.fixture
def result(spark, tmp_path):
    """Provide a function that runs a query on the given tables, leaving all other tables empty."""

    def run_query(query_name, **tables):
        for name, (file_stem, types) in FILES.items():
            pq.write_table(
                make_arrow_table(tables.pop(name, []), types),
                tmp_path / f"{file_stem}.parquet",
            )
        assert not tables
        return values(QUERIES[query_name](spark, str(tmp_path)))

    return run_query


def rows(columns, *records):
    return [dict(zip(columns.split(), record, strict=True)) for record in records]


def make_date(month, day, year=2025):
    return date(year, month, day)


def test_daily_sales_rolls_over_calendar_days_and_resets_month_to_date(result):
    orders = rows(
        "commande_id client_id date_commande montant_total",
        (1, 1, make_date(1, 26), 1),
        (2, 1, make_date(1, 26), 2),
        (3, None, make_date(2, 1), 10),
        (4, 2, make_date(2, 2), None),
        (5, 2, make_date(2, 20), None),
        (6, 2, None, 1000),
    )
    assert result("daily_sales", commandes=orders) == [
        (make_date(1, 26), 2, 1, 3, 3, 3),
        (make_date(2, 1), 1, 0, 10, 13, 10),
        (make_date(2, 2), 1, 1, None, 10, 10),
        (make_date(2, 20), 1, 1, None, None, 10),
    ]


def test_geography_rollup_normalizes_locations_and_separates_nulls_from_subtotals(
    result,
):
    customers = rows(
        "client_id pays ville",
        (1, "fr ", "Orléans"),
        (2, "FR", " ORLÉANS"),
        (3, "FR", None),
    )
    orders = rows(
        "commande_id client_id montant_total",
        (1, 1, 1),
        (2, 2, 2),
        (3, 3, None),
        (4, 9, 4),
        (5, None, 8),
    )
    assert result("sales_by_geography", commandes=orders, clients=customers) == [
        ("city", "FR", "ORLÉANS", 2, 2, 3),
        ("city", "FR", None, 1, 1, None),
        ("city", None, None, 2, 1, 12),
        ("country", "FR", None, 3, 3, 3),
        ("country", None, None, 2, 1, 12),
        ("total", None, None, 5, 4, 15),
    ]


def test_failure_rate_counts_only_paid_and_failed_payments(result):
    payments = rows(
        "paiement_id commande_id mode_paiement statut_paiement",
        (1, 1, "Card ", " PAID"),
        (2, 1, "card", "failed"),
        (3, 1, "card", None),
        (4, 9, None, "pending"),
        (5, None, None, "refunded"),
    )
    orders = rows("commande_id date_commande", (1, make_date(3, 31)))
    assert result("payment_method_summary", paiements=payments, commandes=orders) == [
        (make_date(3, 1), "card", 3, 1, 0, 1, 0, 1, 0.5),
        (None, None, 2, 0, 1, 0, 1, 0, None),
    ]


def test_cohorts_use_calendar_months_across_year_boundary(result):
    orders = rows(
        "commande_id client_id date_commande montant_total",
        (1, 1, make_date(12, 31, 2024), 1),
        (2, 2, make_date(12, 1, 2024), 2),
        (3, 1, make_date(1, 1), None),
        (4, 1, make_date(1, 31), None),
        (5, None, make_date(1, 1), 5),
        (6, 3, None, 5),
    )
    december = make_date(12, 1, 2024)
    assert result("cohort_retention", commandes=orders) == [
        (december, 0, 2, 2, 1, 3),
        (december, 1, 2, 1, 0.5, None),
    ]


def test_abc_classes_end_exactly_at_cumulative_share_thresholds(result):
    lines = rows(
        "produit_id sous_total",
        (2, 40),
        (1, 20),
        (1, 20),
        (3, 15),
        (4, 5),
        (5, 0),
        (6, -9),
        (None, 7),
    )
    assert result("product_abc", details_commandes=lines) == [
        (1, 40, 1, 0.4, "A"),
        (2, 40, 2, 0.8, "A"),
        (3, 15, 3, 0.95, "B"),
        (4, 5, 4, 1, "C"),
    ]


def test_stock_cover_uses_latest_non_null_stock_and_28_day_window(result):
    raw = [
        line(1, date_commande=make_date(3, 3), quantite=100),
        *[line(2, date_commande=make_date(3, 4), quantite=3)] * 2,
        line(
            3,
            date_commande=make_date(3, 31),
            quantite=4,
            stock=9,
            datetime_ingestion=at_minute(1),
        ),
        line(
            4,
            date_commande=make_date(4, 1),
            quantite=100,
            stock=2,
            datetime_ingestion=at_minute(1),
        ),
        line(5, stock=None, datetime_ingestion=at_minute(2)),
        line(6, produit_id=11, date_commande=make_date(3, 9), stock=-1),
        line(7, produit_id=12, stock=None),
    ]
    assert result("stock_cover", raw=raw) == [
        (10, 2, at_minute(1), 7, 8),
        (11, -1, BASE_TIME, 1, 0),
        (12, None, None, 0, None),
    ]


def test_price_changes_compare_daily_max_with_previous_priced_day(result):
    prices = [(1, 0), (2, 4), (2, 3), (3, 4), (4, None), (9, 5)]
    raw = [
        line(1, date_commande=make_date(3, day), prix_unitaire=price)
        for day, price in prices
    ]
    assert result("product_price_changes", raw=raw) == [
        (10, make_date(3, 2), make_date(3, 1), 0, 4, None),
        (10, make_date(3, 9), make_date(3, 3), 4, 5, 0.25),
    ]


def test_top_products_breaks_tie_at_rank_ten_by_lowest_product_id(result):
    order_lines = [(1, product_id, 5) for product_id in range(1, 12)] + [
        (1, 12, None),
        (1, None, 99),
        (2, 1, 99),
        (9, 1, 99),
    ]
    ranking = result(
        "top_products_by_country",
        details_commandes=rows("commande_id produit_id sous_total", *order_lines),
        commandes=rows("commande_id client_id", (1, 1), (2, 2)),
        clients=rows("client_id pays", (1, " fr"), (2, None)),
        produits=rows("produit_id nom_produit", (1, "Stylo")),
    )
    assert ranking == [
        ("FR", n, n, "Stylo" if n == 1 else None, 5, 1) for n in range(1, 11)
    ]


def test_transition_duration_starts_at_last_record_of_previous_status(result):
    updates = [
        line(1, statut="OPEN ", received_at=at_minute(60)),
        line(1, statut=None, received_at=at_minute(90)),
        line(1, statut="shipped", received_at=at_minute(120)),
        line(2, statut="shipped", received_at=at_minute(180)),
        line(2, statut="waiting", received_at=at_minute(180)),
    ]
    assert result(
        "order_status_transitions", raw=[line(1), line(2)], batches=updates
    ) == [("open", "shipped", 2, 2, 2)]


def test_reverting_to_previous_address_creates_new_customer_version(result):
    cities = [(0, "Lille"), (1, "Lille"), (1, None), (2, None), (3, None), (4, "Lille")]
    history = result(
        "customer_history",
        raw=[
            line(1, ville=city, datetime_ingestion=at_minute(n)) for n, city in cities
        ],
    )
    assert [(row[1], row[4], *row[-2:]) for row in history] == [
        (1, "Lille", at_minute(0), at_minute(2)),
        (2, None, at_minute(2), at_minute(4)),
        (3, "Lille", at_minute(4), None),
    ]


def test_snapshot_changes_compare_distinct_rows_with_previous_export_only(result):
    snapshots = {
        0: [(1, "a"), (2, None)],
        1: [(2, None), (2, None), (None, "a")],
        2: [(1, "a"), (2, None), (2, "")],
    }
    exports = [
        line(order_id, statut=status, paiement_id=None, exported_at=at_minute(n))
        for n in snapshots
        for order_id, status in snapshots[n]
    ]
    assert result("snapshot_changes", exports=exports) == [
        (at_minute(1), "commandes", 1, "removed"),
        (at_minute(2), "commandes", 1, "added"),
        (at_minute(2), "commandes", 2, "changed"),
    ]


def test_key_violations_flag_only_null_keys_and_conflicting_rows_within_an_export(
    result,
):
    exports = [
        line(1),
        line(1),
        line(2, ville="lille"),
        line(3, paiement_id=None),
        line(1, stock=0, exported_at=at_minute(1)),
    ]
    assert result("key_violations", exports=exports) == [
        (BASE_TIME, "clients", 1, "repeated_key", 2, 4),
        (BASE_TIME, "paiements", None, "null_key", 1, 1),
    ]


def test_row_violating_two_foreign_keys_is_counted_for_each(result):
    lines = rows("commande_id produit_id", (9, None), (9, None), (1, 10))
    actual = result(
        "orphan_references",
        details_commandes=lines,
        commandes=[line(1)],
        produits=[line(1)],
    )
    assert actual == [
        ("commandes", "client_id", 1, 1),
        ("details_commandes", "commande_id", 9, 2),
        ("details_commandes", "produit_id", None, 2),
    ]


def test_strict_preflight_excludes_all_rows_for_stored_null_key_and_none_for_empty_table(
    result,
):
    batch = [line(1), line(2), line(2), line(None)]
    actual = result(
        "strict_load_preflight",
        batches=batch,
        raw=[line(None)],
        commandes=[line(1)],
        clients=[line(1)],
    )
    assert [row[1:] for row in actual] == [
        ("clients", 4, 0, 0, False),
        ("commandes", 4, 2, 1, True),
        ("details_commandes", 4, 4, 0, False),
        ("ecom_db", 4, 0, 0, False),
        ("paiements", 4, 4, 1, True),
        ("produits", 4, 4, 1, True),
    ]


def test_column_profile_separates_nulls_from_null_tokens_and_breaks_ties_by_code_point(
    result,
):
    cities = [None, "", "NA", "a", "a", "Z", "Z", "🙂🙂"]
    profiles = result(
        "feed_column_profile", text=rows("row_id ville", *enumerate(cities))
    )
    assert len(profiles) == 20
    assert {
        ("ville", 1, 2, 5, 3, 2, "Z", 2),
        ("pays", 8, 0, 0, 0, None, None, None),
    } <= set(profiles)


def test_late_arrivals_flag_lag_over_seven_days_and_use_lower_median(result):
    dates = [
        (1, make_date(3, 31)),
        (2, make_date(3, 23)),
        (3, make_date(3, 22)),
        (3, make_date(3, 29)),
        (4, make_date(3, 1)),
        (5, None),
    ]
    raw = [
        line(None),
        *(line(order_id, date_commande=order_date) for order_id, order_date in dates),
    ]
    resent_line = line(1, date_commande=None, datetime_ingestion=datetime(2025, 4, 1))
    assert result("late_arrivals", raw=[*raw, resent_line]) == [
        (make_date(3, 30), 5, 1, 1, 2, 7, 29)
    ]


def test_skipped_changes_compare_each_resend_with_stored_rows(result):
    updates = [
        line(
            1,
            statut="shipped",
            produit_id=11,
            paiement_id=None,
            received_at=at_minute(n),
        )
        for n in (1, 1, 2)
    ]
    batches = [
        *updates,
        line(2, statut=None),
        line(2, statut=None, received_at=at_minute(1)),
        line(None),
    ]
    assert result("skipped_changes", raw=[line(1)], batches=batches) == [
        (1, at_minute(1), 2, True, 1, 0),
        (1, at_minute(2), 1, True, 1, 0),
        (2, at_minute(1), 1, False, 0, 0),
    ]


def test_stale_customer_comparison_is_null_safe_and_case_sensitive(result):
    cities = ["LILLE", "Lille", None]
    latest = [
        line(1, email=None, genre=None, ville=city, datetime_ingestion=at_minute(1))
        for city in cities
    ]
    actual = result(
        "stale_customers",
        raw=[line(1), *latest, line(2, client_id=2)],
        clients=[line(1, genre=None)],
    )
    assert actual == [
        (1, "email", "un@shop.example", None, at_minute(1)),
        (1, "ville", "Lille", "LILLE", at_minute(1)),
    ]


def test_rebuild_drift_compares_distinct_rows_on_all_columns(result):
    stored = [line(1, quantite=None), line(1, quantite=None), line(7)]
    actual = result(
        "rebuild_drift",
        raw=[line(1, quantite=None), line(None), line(None)],
        details_commandes=stored,
    )
    assert actual == [
        ("clients", 0, 1, 0, 0, 1),
        ("commandes", 0, 2, 0, 0, 2),
        ("details_commandes", 3, 2, 1, 1, 1),
        ("paiements", 0, 2, 0, 0, 2),
        ("produits", 0, 1, 0, 0, 1),
    ]


def test_order_total_reconciliation_assigns_first_matching_status(result):
    lines = [
        line(2),
        line(2, sous_total=None),
        line(3),
        line(4),
        line(4),
        line(5, sous_total=Decimal("5.01")),
        line(9),
    ]
    assert result(
        "order_total_reconciliation",
        commandes=map(line, range(1, 6)),
        details_commandes=lines,
    ) == [
        (1, 5, 0, None, None, 0, "no_lines"),
        (2, 5, 2, 5, 5, 0, "unknown"),
        (3, 5, 1, 5, 5, 0, "match"),
        (4, 5, 2, 10, 5, 0, "repeated_lines"),
        (5, 5, 1, Decimal("5.01"), Decimal("5.01"), 1, "mismatch"),
    ]


def test_payment_reconciliation_assigns_first_matching_status(result):
    orders = [
        line(1, statut="cancelled"),
        line(2, statut=" Cancelled"),
        line(3),
        line(4, statut="cancelled"),
        line(5),
    ]
    payments = rows(
        "paiement_id commande_id statut_paiement date_paiement",
        (1, 1, "paid", make_date(3, 5)),
        (2, 1, "PAID ", make_date(2, 28)),
        (3, 2, "paid", None),
        (4, 3, "paid", make_date(3, 1)),
        (5, 5, None, make_date(3, 1)),
    )
    assert result("payment_reconciliation", commandes=orders, paiements=payments) == [
        (1, 5, 2, 2, make_date(2, 28), -1, "paid_twice"),
        (2, 5, 1, 1, None, None, "paid_but_cancelled"),
        (3, 5, 1, 1, make_date(3, 1), 0, "paid"),
        (4, 5, 0, 0, None, None, "cancelled"),
        (5, 5, 1, 0, None, None, "unpaid"),
    ]


def test_duplicate_lines_beyond_the_first_count_as_surplus(result):
    lines = [
        *[line(1)] * 3,
        *[line(None, sous_total=None)] * 2,
        line(2),
        line(2, produit_id=11),
    ]
    assert result("repeated_lines_impact", details_commandes=lines) == [
        (10, 6, 3, 1, 3, 10, 10)
    ]
