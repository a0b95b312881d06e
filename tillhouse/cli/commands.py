"""CLI command handlers. Each reads its input and calls one of the library's jobs."""

from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame

from tillhouse import inventory
from tillhouse.functions.fields import ISO_DATE, NULL_TOKENS, FieldFormat
from tillhouse.models import demand, payment_failure, recommendations, repeat_purchase
from tillhouse.models.backtest import record_quality
from tillhouse.operators.joins import union_by_name
from tillhouse.plans import (
    compaction,
    delivery_load,
    erasure,
    history,
    incremental,
    merges,
    retraction,
)
from tillhouse.plans.bootstrap import create_core_tables
from tillhouse.plans.fetch_load import fetch_and_load, fetch_and_report
from tillhouse.plans.rebuild import (
    rebuild_and_report,
    rebuild_tables,
    write_sorted_orders,
)
from tillhouse.plans.refresh import load_and_refresh
from tillhouse.plans.snapshot import (
    load_exports,
    load_latest_export_with_quarantine,
    load_snapshot_deliveries,
)
from tillhouse.quality.keys import require_strict_keys
from tillhouse.reports import estimates, orders, summaries
from tillhouse.schema import (
    BATCH_TYPES,
    CUSTOMERS,
    LINES,
    ORDERS,
    PAYMENTS,
    RESPONSE_TYPES,
    Table,
    conform_to_schema,
)
from tillhouse.sources import csv_files, deliveries, landing, text
from tillhouse.sources.fetch import FAILED_ATTEMPTS, fetch_feed
from tillhouse.sources.http_client import HttpsClient
from tillhouse.storage.refined import read_refined
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import alerts, loads, monitors, reports
from tillhouse.streaming.runner import stream_appends, read_inbox

MERGES = {
    "orders": merges.merge_orders,
    "products": merges.merge_products,
    "late-lines": merges.store_unseen_rows,
}
PUBLICATIONS = {
    "summaries": summaries.publish_from_refined,
    "order-lines": orders.publish_order_line_mart,
    "customer-history": history.write_customer_history,
    "sorted-orders": write_sorted_orders,
    "daily-buyers": estimates.update_daily_buyers,
    "known-orders": estimates.update_known_order_filter,
}
BATCH_STREAMS = {
    "load": loads.stream_batches,
    "sales-summary": partial(reports.stream_summary, summary=summaries.SALES_SUMMARY),
    "product-performance": partial(
        reports.stream_summary, summary=summaries.PRODUCT_PERFORMANCE
    ),
    "daily-sales": reports.stream_sales_per_day,
    "unpaid-orders": alerts.stream_payment_alerts,
    "stockouts": alerts.stream_stock_alerts,
}
MONITORS = {
    "health": monitors.stream_endpoint_health,
    "gaps": monitors.stream_endpoint_gaps,
}
MODELS = {
    "repeat-purchase": (repeat_purchase.predict_repeat_purchases, [ORDERS]),
    "payment-failure": (
        payment_failure.predict_payment_failures,
        [PAYMENTS, ORDERS, CUSTOMERS],
    ),
    "recommendations": (recommendations.recommend_products, [LINES, ORDERS]),
    "demand": (demand.forecast_demand, [LINES, ORDERS]),
}


def bootstrap(warehouse: Warehouse, _options: Namespace) -> None:
    """Create the warehouse layers and the six core tables if they do not exist."""
    create_core_tables(warehouse)


def fetch(warehouse: Warehouse, options: Namespace) -> None:
    """Fetch the current minute's delivery from every endpoint and land the responses."""
    fetch_feed(warehouse, *_load_endpoints_and_client(warehouse, options))


def fetch_load(warehouse: Warehouse, options: Namespace) -> None:
    """Fetch and land the current minute's deliveries, then store and refine all pending deliveries."""
    fetch_and_load(
        warehouse,
        *_load_endpoints_and_client(warehouse, options),
        _build_field_format(options)
    )


def fetch_snapshots(warehouse: Warehouse, options: Namespace) -> None:
    """Fetch and land each shop's full snapshot, then overwrite that shop's tables and summaries."""
    fetch_and_report(
        warehouse,
        *_load_endpoints_and_client(warehouse, options),
        _build_field_format(options)
    )


def land(warehouse: Warehouse, options: Namespace) -> None:
    """Land recorded responses, one per scheduled run."""
    landing.land_responses(warehouse, _read_feed(warehouse, options))


def parse_csv(warehouse: Warehouse, options: Namespace) -> None:
    """Parse CSV deliveries into records with string fields."""
    deliveries.store_parsed_deliveries(warehouse, _read_deliveries(warehouse, options))


def type_records(warehouse: Warehouse, options: Namespace) -> None:
    """Cast string records to the feed schema and quarantine those that fail to convert."""
    text.store_typed_records(
        warehouse, _read_feed(warehouse, options), _build_field_format(options)
    )


def store(warehouse: Warehouse, options: Namespace) -> None:
    """Append new orders from typed batches to the raw history."""
    incremental.store_batches(warehouse, _read_feed(warehouse, options))


def refine(warehouse: Warehouse, _options: Namespace) -> None:
    """Incrementally update the refined tables from the raw history."""
    incremental.refine(warehouse)


def load(warehouse: Warehouse, options: Namespace) -> None:
    """Store and refine typed batches."""
    batches = conform_to_schema(_read_feed(warehouse, options), BATCH_TYPES)
    with warehouse.writing():
        if options.strict:
            require_strict_keys(batches, warehouse.read)
        incremental.load_batches(warehouse, batches)


def load_csv(warehouse: Warehouse, options: Namespace) -> None:
    """Validate, store and refine CSV deliveries."""
    delivery_load.load_deliveries(
        warehouse, _read_deliveries(warehouse, options), _build_field_format(options)
    )


def load_bulk_csv(warehouse: Warehouse, options: Namespace) -> None:
    """Store and refine large CSV files as a single batch."""
    batch = csv_files.read_bulk_csv(
        warehouse.spark,
        options.feed,
        _build_field_format(options),
        line_breaks_in_fields=not options.single_line,
    )
    incremental.load_batches(warehouse, batch)


def snapshot(warehouse: Warehouse, options: Namespace) -> None:
    """Overwrite the raw entity tables with the latest valid export and recompute both summaries."""
    if options.quarantine:
        load_latest_export_with_quarantine(
            warehouse, _read_feed(warehouse, options), summaries.SUMMARIES
        )
    else:
        load_exports(warehouse, _read_feed(warehouse, options))


def snapshot_csv(warehouse: Warehouse, options: Namespace) -> None:
    """Run the snapshot load on CSV deliveries."""
    load_snapshot_deliveries(
        warehouse, _read_deliveries(warehouse, options), _build_field_format(options)
    )


def rebuild(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild the refined tables from the raw history, keeping every version of a row."""
    (rebuild_and_report if options.reports else rebuild_tables)(warehouse)


def retract(warehouse: Warehouse, options: Namespace) -> None:
    """Roll back the raw history loads within a time range and repair the refined tables."""
    print(
        retraction.roll_back_loads(warehouse, options.start, options.end),
        "rows withdrawn",
    )


def erase(warehouse: Warehouse, options: Namespace) -> None:
    """Erase the PII of customers in a table of erasure requests and list the folders that still contain it."""
    for folder in erasure.erase(
        warehouse, _read_feed(warehouse, options), inventory.TABLES
    ):
        print(folder)


def merge(warehouse: Warehouse, options: Namespace) -> None:
    """Merge changed orders or products, or late-arriving order lines and payments."""
    MERGES[options.what](warehouse, _read_feed(warehouse, options))


def refresh(warehouse: Warehouse, options: Namespace) -> None:
    """Load typed batches and incrementally refresh both summaries."""
    load_and_refresh(warehouse, _read_feed(warehouse, options))
    incremental.refine(warehouse)


def publish(warehouse: Warehouse, options: Namespace) -> None:
    """Recompute a derived table."""
    PUBLICATIONS[options.what](warehouse)


def screen(warehouse: Warehouse, options: Namespace) -> None:
    """Check the orders in typed batches against the published filter of known orders."""
    _write_or_show(
        estimates.screen_orders(warehouse, _read_feed(warehouse, options)), options
    )


def compact(warehouse: Warehouse, options: Namespace) -> None:
    """Compact the tables that loads append to into a few large files and list the superseded folders."""
    compaction.compact_raw(warehouse)
    for table in inventory.COMPACTED_TABLES:
        compaction.compact(warehouse, table)
    for table in inventory.TABLES:
        for folder in warehouse.superseded(table, options.landed):
            print(folder)


def stream(warehouse: Warehouse, options: Namespace) -> None:
    """Run a streaming load, report or alert job on typed batches as they arrive in a folder."""
    batches = read_inbox(
        warehouse.spark,
        options.feed,
        BATCH_TYPES,
        report_missing=options.what == "load",
    )
    BATCH_STREAMS[options.what](warehouse, batches, every=options.every)


def stream_csv(warehouse: Warehouse, options: Namespace) -> None:
    """Run a streaming load of CSV deliveries."""
    if options.files:
        responses = csv_files.read_delivery_files(
            warehouse.spark, options.files, streaming=True
        )
    else:
        responses = _read_response_stream(warehouse, options, landing.LANDED_RESPONSES)
    loads.stream_deliveries(
        warehouse, responses, options.every, _build_field_format(options)
    )


def monitor(warehouse: Warehouse, options: Namespace) -> None:
    """Monitor the endpoints using the stream of their responses."""
    responses = _read_response_stream(
        warehouse, options, landing.LANDED_RESPONSES, FAILED_ATTEMPTS
    )
    MONITORS[options.what](warehouse, responses, options.every)


def backtest(warehouse: Warehouse, options: Namespace) -> None:
    """Predict from the data before a cutoff and record model and baseline metrics on the data after it."""
    predict, entities = MODELS[options.what]
    result = predict(
        *(read_refined(warehouse, entity) for entity in entities), options.cutoff
    )
    record_quality(warehouse, result)
    _write_or_show(result.predictions, options)


def sql(warehouse: Warehouse, options: Namespace) -> None:
    """Run a Spark SQL statement on the warehouse's tables."""
    inventory.register_tables(warehouse)
    _write_or_show(warehouse.spark.sql(options.statement), options)


def query(warehouse: Warehouse, options: Namespace) -> None:
    """Run a named read-only query on a data folder or warehouse."""
    date_args = [options.date] if options.date else []
    _write_or_show(
        inventory.QUERIES[options.what](
            warehouse.spark, str(warehouse.location), *date_args
        ),
        options,
    )


def _load_endpoints_and_client(
    warehouse: Warehouse, options: Namespace
) -> tuple[DataFrame, HttpsClient]:
    endpoints = warehouse.spark.read.csv(
        options.endpoints, "url string", sep="\t", comment="#"
    )
    return endpoints, HttpsClient.from_environment(options.timeout)


def _read_feed(warehouse: Warehouse, options: Namespace) -> DataFrame:
    # Reading with an explicit schema would fill a missing column with nulls instead of raising an error.
    return warehouse.spark.read.parquet(options.feed, recursiveFileLookup=True)


def _read_deliveries(warehouse: Warehouse, options: Namespace) -> DataFrame:
    if options.files:
        return csv_files.read_delivery_files(warehouse.spark, options.files)
    return (
        _read_feed(warehouse, options)
        if options.feed
        else warehouse.read(landing.LANDED_RESPONSES)
    )


def _read_response_stream(
    warehouse: Warehouse, options: Namespace, *default_tables: Table
) -> DataFrame:
    if options.feed:
        return read_inbox(warehouse.spark, options.feed, RESPONSE_TYPES)
    return union_by_name(stream_appends(warehouse, table) for table in default_tables)


def _build_field_format(options: Namespace) -> FieldFormat:
    exemptions = [tuple(pair) for pair in options.keep]
    null_tokens = {
        name: tuple(token for token in NULL_TOKENS if (name, token) not in exemptions)
        for name, _ in exemptions
    }
    return FieldFormat(
        column_null_tokens=null_tokens, date_formats=(ISO_DATE, *options.date_format)
    )


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)
