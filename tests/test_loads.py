"""Test load plans for idempotency, crash recovery and file layout."""

from datetime import date, datetime
from decimal import Decimal
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from tests.harness import LARGE_SCALE_CONF, crash_after, settings, values
from tests.made_up import HEADER, at_minute, csv_body, make_df, line, response
from tillhouse.plans import compaction, incremental, merges, rebuild, snapshot
from tillhouse.plans.delivery_load import DELIVERY_LEDGER, load_deliveries
from tillhouse.plans.refresh import load_and_refresh
from tillhouse.quality.keys import KeyViolationError, require_strict_keys
from tillhouse.reports.orders import publish_order_line_mart
from tillhouse.reports.queries import daily_sales
from tillhouse.reports.summaries import PRODUCT_PERFORMANCE, SALES_SUMMARY
from tillhouse.schema import (
    CORE_TABLES,
    CUSTOMERS,
    ENTITIES,
    EXPORT_TYPES,
    KEYED_ENTITIES,
    ORDERS,
    PRODUCTS,
    RAW,
    RESPONSE_TYPES,
    ColumnError,
)
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.deliveries import REJECTED_DELIVERIES
from tillhouse.sources.queries import MONTH_FIRST_FORMAT
from tillhouse.storage import bookmarks

# A two-line order, a returning customer, and a duplicate order line.
FEED = [
    line(100),
    line(100, produit_id=11),
    line(101),
    line(102, client_id=2),
    line(102, client_id=2),
]
MONTH_FIRST_DELIVERY = response(1, csv_body(line(7, date_commande="3/27/2025")))


def count_table_rows(warehouse, tables=CORE_TABLES):
    return [warehouse.read(table).count() for table in tables]


def column_in_file_order(df, column_name):
    files = sorted(urlsplit(uri).path for uri in df.inputFiles())
    assert len(files) > 1
    return [
        value
        for path in files
        for value in pq.read_table(path)[column_name].to_pylist()
    ]


def test_load_modes_differ_only_in_order_line_deduplication(spark, warehouse):
    appended = incremental.load_batches(warehouse, make_df(spark, FEED))
    assert (
        count_table_rows(warehouse)
        == [appended[table].count for table in CORE_TABLES]
        == [5, 2, 3, 5, 2, 3]
    )
    rebuild.rebuild_tables(warehouse)
    assert count_table_rows(warehouse) == [5, 2, 3, 4, 2, 3]
    snapshot.load_exports(warehouse, make_df(spark, FEED, EXPORT_TYPES))
    assert count_table_rows(warehouse, [entity.snapshot for entity in ENTITIES]) == [
        2,
        3,
        4,
        2,
        3,
    ]


@pytest.mark.parametrize("publications", range(len(CORE_TABLES)))
def test_rerun_completes_load_after_crash_at_any_write(spark, warehouse, publications):
    incremental.load_batches(warehouse, make_df(spark, FEED[2:3]))
    with crash_after(publications):
        incremental.load_batches(warehouse, make_df(spark, FEED))
    incremental.load_batches(warehouse, make_df(spark, FEED))
    assert count_table_rows(warehouse) == [5, 2, 3, 5, 2, 3]


def test_store_batches_accounts_for_all_input_rows_without_rewriting_files(
    spark, warehouse
):
    incremental.store_batches(warehouse, make_df(spark, FEED))
    files = set(warehouse.read(RAW).inputFiles())
    next_batch = [
        line(100, statut="shipped"),
        line(None),
        line(103),
        line(103),
        line(103, received_at=at_minute(1)),
    ]
    report = incremental.store_batches(warehouse, make_df(spark, next_batch))
    assert (report.added.count, report.skipped_rows, report.dropped_rows) == (2, 2, 1)
    assert files < set(warehouse.read(RAW).inputFiles())


def test_missing_column_fails_load_before_any_write(spark, warehouse):
    with pytest.raises(ColumnError, match="email"):
        incremental.store_batches(warehouse, make_df(spark, FEED).drop("email"))
    assert not warehouse.location.exists()


def test_strict_keys_reject_batch_with_duplicate_new_keys(spark, warehouse):
    require_strict_keys(make_df(spark, FEED[:1]), warehouse.read)
    with pytest.raises(KeyViolationError, match="for clients, produits$"):
        require_strict_keys(make_df(spark, [line(1), line(2)]), warehouse.read)


@pytest.mark.parametrize("publications", [1, 2, 3])
def test_ledger_is_consistent_after_crash_recovery(spark, warehouse, publications):
    deliveries = [
        response(1, csv_body(*FEED)),
        response(2, "<html>"),
        response(3, csv_body(line(100), line(None))),
    ]
    with crash_after(publications):
        load_deliveries(warehouse, make_df(spark, deliveries, RESPONSE_TYPES))
    load_deliveries(warehouse, make_df(spark, deliveries, RESPONSE_TYPES))
    assert values(warehouse.read(DELIVERY_LEDGER)) == [
        (1, "loaded", 5, 0, 0, 5),
        (2, "unreadable", None, None, None, None),
        (3, "loaded", 2, 1, 1, 0),
    ]
    assert values(warehouse.read(REJECTED_DELIVERIES), "body") == ["<html>"]
    assert count_table_rows(warehouse) == [5, 2, 3, 5, 2, 3]


def test_quarantined_delivery_can_be_reprocessed_with_correct_format(spark, warehouse):
    load_deliveries(warehouse, make_df(spark, [MONTH_FIRST_DELIVERY], RESPONSE_TYPES))
    load_deliveries(warehouse, warehouse.read(REJECTED_DELIVERIES), MONTH_FIRST_FORMAT)
    assert values(warehouse.read(RAW), "date_commande") == [date(2025, 3, 27)]
    assert values(warehouse.read(DELIVERY_LEDGER), "outcome", "added_rows") == [
        ("loaded", 1),
        ("malformed", None),
    ]


def test_reload_with_wrong_format_preserves_current_snapshot(spark, warehouse):
    deliveries_df = make_df(spark, [MONTH_FIRST_DELIVERY], RESPONSE_TYPES)
    snapshot.load_snapshot_deliveries(warehouse, deliveries_df, MONTH_FIRST_FORMAT)
    snapshot.load_snapshot_deliveries(warehouse, deliveries_df)
    assert values(warehouse.read(ORDERS.snapshot), "commande_id") == [7]


def test_only_newer_valid_export_replaces_snapshot(spark, warehouse):
    def load_orders(*rows):
        snapshot.load_exports(
            warehouse, make_df(spark, rows, EXPORT_TYPES), summaries=()
        )
        return values(warehouse.read(ORDERS.snapshot), "commande_id")

    assert load_orders(line(1, exported_at=at_minute(1))) == [1]
    assert load_orders(
        line(2, exported_at=at_minute(2)),
        line(None, ville="Metz", exported_at=at_minute(2)),
    ) == [1]
    assert load_orders(line(3, exported_at=at_minute(0))) == [1]
    assert load_orders(line(4, exported_at=at_minute(3))) == [4]
    rejected_df = warehouse.read(snapshot.EXPORT_LOG).filter("outcome = 'bad_key'")
    assert values(rejected_df, "exported_at", "reason") == [
        (at_minute(2), "null commande_id, repeated client_id")
    ]


def test_resending_accepted_export_with_invalid_keys_preserves_snapshot(
    spark, warehouse
):
    for rows in ([line(1)], [line(1), line(None)]):
        snapshot.load_exports(
            warehouse, make_df(spark, rows, EXPORT_TYPES), summaries=()
        )
    assert values(warehouse.read(ORDERS.snapshot), "commande_id") == [1]


def test_rerun_completes_snapshot_after_crash_between_tables(spark, warehouse):
    with crash_after(3):
        snapshot.load_exports(warehouse, make_df(spark, FEED, EXPORT_TYPES))
    snapshot.load_exports(warehouse, make_df(spark, FEED, EXPORT_TYPES))
    assert count_table_rows(
        warehouse, [snapshot.EXPORT_LOG, *(entity.snapshot for entity in ENTITIES)]
    ) == [1, 2, 3, 4, 2, 3]


def test_snapshot_deliveries_populate_reports_and_header_only_delivery_clears_them(
    spark, warehouse
):
    deliveries = [
        response(1, csv_body(line(7))),
        response(2, csv_body(*FEED)),
        response(3, csv_body(line(None))),
    ]
    snapshot.load_snapshot_deliveries(
        warehouse, make_df(spark, deliveries, RESPONSE_TYPES)
    )
    assert values(warehouse.read(SALES_SUMMARY.table)) == [
        (1, "Client Un", 2, 10),
        (2, "Client Un", 1, 5),
    ]
    assert values(warehouse.read(PRODUCT_PERFORMANCE.table)) == [
        (10, "Stylo", 3, 15, 3),
        (11, "Stylo", 1, 5, 1),
    ]
    snapshot.load_snapshot_deliveries(
        warehouse, make_df(spark, [response(4, HEADER)], RESPONSE_TYPES)
    )
    assert count_table_rows(warehouse, [ORDERS.snapshot, SALES_SUMMARY.table]) == [0, 0]


def test_rejected_or_stale_snapshot_leaves_tables_and_reports_unchanged(
    spark, warehouse
):
    tables = [
        *(entity.snapshot for entity in ENTITIES),
        SALES_SUMMARY.table,
        PRODUCT_PERFORMANCE.table,
    ]
    snapshot.load_latest_export_with_quarantine(
        warehouse, make_df(spark, [line(9, exported_at=at_minute(5))], EXPORT_TYPES)
    )
    load_and_refresh(warehouse, make_df(spark, FEED))
    versions_before = [warehouse.version(table) for table in tables]

    snapshot.load_snapshot_deliveries(
        warehouse, make_df(spark, [response(1, "<html>")], RESPONSE_TYPES)
    )
    snapshot.load_exports(
        warehouse,
        make_df(spark, [line(None, exported_at=at_minute(6)), line(1)], EXPORT_TYPES),
    )
    snapshot.load_latest_export_with_quarantine(
        warehouse, make_df(spark, [line(1)], EXPORT_TYPES)
    )
    assert [warehouse.version(table) for table in tables] == versions_before
    assert count_table_rows(warehouse, tables) == [1, 1, 1, 1, 1, 2, 2]


def test_reports_count_each_key_once_after_rebuild(spark, warehouse):
    updated_row = line(
        1, nom_client="Autre", montant_total=Decimal(9), nom_produit="Zèbre", quantite=2
    )
    warehouse.append(
        {
            RAW: make_df(
                spark, [line(1), updated_row, line(None, client_id=None)], RAW.types
            )
        }
    )
    rebuild.rebuild_and_report(warehouse)
    assert values(warehouse.read(SALES_SUMMARY.table)) == [(1, "Autre", 1, 5)]
    assert values(warehouse.read(PRODUCT_PERFORMANCE.table)) == [
        (10, "Stylo", 4, 15, 1)
    ]
    assert values(publish_order_line_mart(warehouse).rows, "nom_client") == [
        "Autre",
        "Autre",
        None,
    ]
    assert values(
        daily_sales(spark, str(warehouse.location)), "n_orders", "ventes"
    ) == [(1, 5)]
    load_and_refresh(warehouse, make_df(spark, [line(2)]))
    assert values(warehouse.read(SALES_SUMMARY.table)) == [(1, "Autre", 2, 10)]


def test_merge_avoids_unnecessary_file_rewrites(spark, warehouse):
    incremental.load_batches(warehouse, make_df(spark, FEED))
    files = set(warehouse.read(ORDERS.refined).inputFiles())
    merges.merge_orders(warehouse, make_df(spark, FEED))
    assert set(warehouse.read(ORDERS.refined).inputFiles()) == files
    merges.merge_orders(warehouse, make_df(spark, [line(100), line(200)]))
    assert set(warehouse.read(ORDERS.refined).inputFiles()) > files
    merges.merge_orders(warehouse, make_df(spark, [line(100, statut="shipped")]))
    assert values(warehouse.read(ORDERS.refined), "statut") == [
        "open",
        "open",
        "open",
        "shipped",
    ]
    assert bookmarks.is_caught_up(warehouse, RAW, ORDERS.refined)


def test_rebuilt_tables_are_sorted_across_files(spark, awkward_data):
    warehouse = Dataset(spark, awkward_data).sandbox(RAW)
    with settings(spark, LARGE_SCALE_CONF):
        rebuilt = rebuild.rebuild_tables(warehouse)
        sorted_orders = rebuild.write_sorted_orders(warehouse)
    assert column_in_file_order(sorted_orders.rows, "row_no") == list(
        range(1, sorted_orders.count + 1)
    )
    for entity in KEYED_ENTITIES:
        keys = column_in_file_order(rebuilt[entity.refined].rows, entity.key)
        assert keys[-1] is None and keys == sorted(
            keys, key=lambda key: (key is None, key)
        )


@pytest.mark.parametrize(
    ("merge", "table"),
    [
        (merges.merge_orders, ORDERS.refined),
        (merges.merge_products, PRODUCTS.refined),
        (merges.store_unseen_rows, RAW),
    ],
)
def test_merge_is_idempotent(spark, awkward_data, merge, table):
    dataset = Dataset(spark, awkward_data)
    warehouse = dataset.sandbox(table)
    merge(warehouse, dataset.batches())
    first_result = values(warehouse.read(table))
    merge(warehouse, dataset.batches())
    assert values(warehouse.read(table)) == first_result != values(dataset.table(table))


def test_refresh_counts_each_order_once_across_appends_reruns_and_crashes(
    spark, warehouse
):
    def run_refresh(*rows):
        report_df = load_and_refresh(warehouse, make_df(spark, rows), [SALES_SUMMARY])[
            SALES_SUMMARY
        ]
        return values(report_df, "client_id", "totale_commandes", "action")

    warehouse.append({ORDERS.refined: make_df(spark, [line(1, client_id=2)])})
    assert run_refresh(*FEED) == [(1, 2, "inserted"), (2, 2, "inserted")]
    assert run_refresh(*FEED) == [(1, 2, "unchanged"), (2, 2, "unchanged")]
    with crash_after(2):
        run_refresh(line(103, montant_total=None))
    assert run_refresh() == [(1, 3, "updated"), (2, 2, "unchanged")]
    recomputed_df = SALES_SUMMARY.compute(
        warehouse.read(CUSTOMERS.refined), warehouse.read(ORDERS.refined)
    )
    assert values(warehouse.read(SALES_SUMMARY.table)) == values(recomputed_df)
    assert values(recomputed_df, "totale_ventes") == [Decimal(10), Decimal(10)]


def test_compaction_preserves_rows_and_partitions_by_month(spark, warehouse):
    def append_order(order_id, month):
        rows = [line(order_id, datetime_ingestion=datetime(2025, month, 1))] * 2
        warehouse.append({RAW: make_df(spark, rows, RAW.types)})

    for order_id, month in [(1, 1), (None, 1), (2, 2), (3, 2)]:
        append_order(order_id, month)
    rows_before = values(warehouse.read(RAW))
    for _ in range(2):
        compacted_df = compaction.compact_raw(warehouse).rows
        assert (
            values(compacted_df) == rows_before and len(compacted_df.inputFiles()) == 2
        )
    append_order(4, 2)
    february_df = compaction.read_month(warehouse, date(2025, 2, 14))
    assert values(february_df, "commande_id") == [2, 2, 3, 3, 4, 4]
    assert not any("2025-01-01" in path for path in february_df.inputFiles())
