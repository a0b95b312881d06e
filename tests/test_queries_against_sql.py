"""Compare each query that has an exact result with its reference SQL on sample, edge-case and empty tables."""

import pytest

from tests.comparison import assert_matches_sql
from tillhouse.inventory import QUERIES
from tillhouse.plans import sql as plans
from tillhouse.quality import sql as quality
from tillhouse.reports import sql as reports
from tillhouse.sources import sql as sources
from tillhouse.streaming import sql as streaming

REFERENCE_SQL = {
    "land_feed_responses": sources.RUN_OUTCOMES,
    "check_feed_headers": sources.HEADER_CHECKS,
    "parse_feed_csv": sources.PARSED_RECORDS,
    "blank_null_tokens": sources.NULLIFIED_RECORDS,
    "cast_failures": sources.MALFORMED_FIELDS,
    "cast_feed_rows": sources.TYPED_RECORDS,
    "reload_with_feed_options": sources.MONTH_FIRST_RECORDS,
    "bootstrap_warehouse": plans.WAREHOUSE_COLUMNS,
    "store_new_orders": plans.RAW_AFTER_LOAD,
    "load_metrics": plans.BATCH_METRICS,
    "refine_after_stop": plans.NEW_REFINED_ROWS,
    "incremental_load": plans.REFINED_AFTER_LOAD,
    "csv_incremental_load": plans.TABLES_FROM_DELIVERIES,
    "csv_snapshot_load": plans.SNAPSHOT_RUNS,
    "snapshot_load": plans.SNAPSHOT_TABLES,
    "export_audit": plans.EXPORT_AUDIT_RESULTS,
    "snapshot_sales_summary": plans.SNAPSHOT_SALES,
    "snapshot_product_performance": plans.SNAPSHOT_PRODUCTS,
    "snapshot_load_with_quarantine": plans.SNAPSHOT_WITH_QUARANTINE,
    "snapshot_changes": plans.EXPORT_CHANGES,
    "rebuild_refined": plans.REBUILT_TABLES,
    "rebuild_reports": plans.REBUILT_REPORTS,
    "retract_loads": plans.TABLES_AFTER_ROLLBACK,
    "erase_customers": plans.CUSTOMERS_AFTER_ERASURE,
    "sorted_orders_table": plans.SORTED_ORDERS,
    "customer_history": plans.CUSTOMER_VERSIONS,
    "compact_raw_history": plans.MONTHLY_CONTROL_TOTALS,
    "upsert_orders": plans.MERGED_ORDERS,
    "upsert_products": plans.MERGED_PRODUCTS,
    "merge_late_lines": plans.UNSEEN_ROWS,
    "refresh_sales_summary": plans.REFRESHED_SALES,
    "refresh_product_performance": plans.REFRESHED_PRODUCTS,
    "key_violations": quality.KEY_VIOLATIONS,
    "orphan_references": quality.ORPHAN_KEYS,
    "strict_load_preflight": quality.STRICT_OUTCOMES,
    "feed_column_profile": quality.COLUMN_PROFILES,
    "feed_layout_changes": quality.SCHEMA_DRIFT,
    "late_arrivals": quality.ARRIVAL_LAGS,
    "skipped_changes": quality.SKIPPED_RESENDS,
    "stale_customers": quality.STALE_CUSTOMER_VALUES,
    "rebuild_drift": quality.REBUILD_COMPARISON,
    "order_total_reconciliation": quality.RECONCILED_TOTALS,
    "payment_reconciliation": quality.RECONCILED_PAYMENTS,
    "repeated_lines_impact": quality.DUPLICATE_SURPLUS,
    "sales_summary": reports.SALES_SUMMARY,
    "product_performance": reports.PRODUCT_PERFORMANCE,
    "order_line_mart": reports.DENORMALIZED_ORDER_LINES,
    "order_status_transitions": reports.STATUS_TRANSITIONS,
    "daily_sales": reports.SALES_PER_DAY,
    "sales_by_geography": reports.SALES_PER_LOCATION,
    "payment_method_summary": reports.OUTCOMES_PER_METHOD,
    "customer_rfm": reports.RFM_SCORES,
    "cohort_retention": reports.RETENTION_BY_COHORT,
    "customer_identity_groups": reports.IDENTITY_GROUPS,
    "top_products_by_country": reports.BEST_SELLERS_PER_COUNTRY,
    "product_abc": reports.ABC_CLASSES,
    "product_price_changes": reports.PRICE_CHANGES,
    "stock_cover": reports.DAYS_OF_STOCK,
    "basket_pairs": reports.PRODUCT_PAIRS,
    "frequent_baskets": reports.BUNDLE_CANDIDATES,
    "product_copurchase_rank": reports.CENTRAL_PRODUCTS,
    "stream_incremental_load": streaming.TABLES_FROM_BATCHES,
    "stream_restart_replay": streaming.ROWS_PER_ORDER,
    "stream_csv_load": streaming.DELIVERY_LEDGER,
    "stream_sales_summary": streaming.LIVE_SALES_SUMMARY,
    "stream_product_performance": streaming.LIVE_PRODUCT_PERFORMANCE,
    "stream_daily_sales": streaming.LIVE_DAILY_SALES,
    "stream_feed_health": streaming.ENDPOINT_HEALTH,
    "stream_feed_gaps": streaming.ENDPOINT_GAPS,
    "stream_unpaid_orders": streaming.UNPAID_ORDER_ALERTS,
    "stream_stockouts": streaming.STOCKOUTS,
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), REFERENCE_SQL[name], data_dir)
