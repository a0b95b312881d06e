"""Registry of the job output tables and named queries available to the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import queries as model_queries
from tillhouse.models.backtest import MODEL_QUALITY
from tillhouse.plans import (
    delivery_load,
    erasure,
    history,
    rebuild,
    shop_snapshots,
    snapshot,
)
from tillhouse.plans import queries as plan_queries
from tillhouse.quality import queries as quality_queries
from tillhouse.reports import estimates, orders
from tillhouse.reports import queries as report_queries
from tillhouse.reports.summaries import SUMMARIES
from tillhouse.schema import ENTITIES, RAW
from tillhouse.sources import deliveries, fetch, landing, text
from tillhouse.sources import queries as source_queries
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import alerts, loads, monitors
from tillhouse.streaming import queries as stream_queries
from tillhouse.streaming.reports import LIVE_DAILY_SALES, counted_orders, live_summary

_LIVE_REPORTS = (*map(live_summary, SUMMARIES), LIVE_DAILY_SALES)
LIVE_TABLES = (
    *_LIVE_REPORTS,
    monitors.FEED_HEALTH,
    monitors.FEED_GAPS,
    alerts.STOCKOUTS,
    alerts.AWAITING_PAYMENT,
)

# Every load appends a folder to these tables. The raw history grows the same way but is compacted separately.
COMPACTED_TABLES = (
    *(entity.refined for entity in ENTITIES),
    *map(counted_orders, _LIVE_REPORTS),
    landing.LANDED_RESPONSES,
    landing.FAILED_RUNS,
    fetch.FAILED_ATTEMPTS,
    deliveries.PARSED_RECORDS,
    deliveries.REJECTED_DELIVERIES,
    delivery_load.DELIVERY_LEDGER,
    delivery_load.DELIVERY_KEYS,
    *(job.PROGRESS.table for job in (delivery_load, snapshot, shop_snapshots)),
    loads.BATCH_LEDGER,
    loads.REJECTED_BATCHES,
    shop_snapshots.SHOP_SNAPSHOT_LOG,
    snapshot.EXPORT_LOG,
    snapshot.SNAPSHOT_LOG,
    alerts.UNPAID_ORDER_ALERTS,
    MODEL_QUALITY,
)
TABLES = (
    RAW,
    *COMPACTED_TABLES,
    *(live_table.log for live_table in LIVE_TABLES),
    *(entity.snapshot for entity in ENTITIES),
    *shop_snapshots.SHOP_TABLES.values(),
    *(summary.table for summary in (*SUMMARIES, *shop_snapshots.SHOP_SUMMARIES)),
    text.TYPED_RECORDS,
    text.REJECTED_RECORDS,
    snapshot.QUARANTINED_ROWS,
    history.CUSTOMER_HISTORY,
    rebuild.SORTED_ORDERS,
    orders.ORDER_LINE_MART,
    estimates.DAILY_BUYERS,
    estimates.KNOWN_ORDER_FILTER,
    erasure.ERASED_IDENTITIES,
    erasure.UNSEARCHABLE_DELIVERIES,
)
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        source_queries,
        plan_queries,
        quality_queries,
        report_queries,
        stream_queries,
        model_queries,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}


def register_tables(warehouse: Warehouse) -> None:
    """Register every existing warehouse table in this session's SQL catalog."""
    warehouse.create(*(table for table in TABLES if warehouse.folder(table).exists()))
    for live_table in LIVE_TABLES:
        if warehouse.folder(live_table.log).exists():
            live_table.declare(warehouse)
