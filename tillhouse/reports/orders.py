"""Order reports: the denormalized order line mart and status transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct

from tillhouse.functions.values import (
    normalize_label,
    present,
    safe_divide,
    seconds_between,
)
from tillhouse.operators.joins import skew_join
from tillhouse.operators.timeline import Timelines
from tillhouse.schema import (
    CUSTOMERS,
    INGESTED_AT,
    LINES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RECEIVED_AT,
    Table,
    get_feed_types,
)
from tillhouse.storage.refined import read_refined
from tillhouse.storage.warehouse import Warehouse, WriteResult

_ORDER_COLUMNS = ("client_id", "date_commande", "statut")
_CUSTOMER_COLUMNS = ("nom_client", "pays")
_PAYMENT_COLUMNS = ("paiement_id", "mode_paiement", "statut_paiement")
_SECONDS_PER_HOUR = 3600

ORDER_LINE_MART = Table(
    "report",
    "order_lines",
    get_feed_types(
        *LINES.columns,
        *_ORDER_COLUMNS,
        *_CUSTOMER_COLUMNS,
        "nom_produit",
        *_PAYMENT_COLUMNS
    ),
)


def denormalize_order_lines(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Return one row per order line, enriched with its order, customer, product and the order's latest payment."""
    # Nulls sort first, so max prefers a dated payment over one with a null date.
    latest_payments = payments.groupBy("commande_id").agg(
        F.max(struct("date_paiement", *_PAYMENT_COLUMNS)).alias("payment")
    )
    orders_with_customer = skew_join(orders, customers, ["client_id"], "left")
    # Join all order-level attributes first, so the lines are shuffled by order id only once.
    enriched_orders = orders_with_customer.join(
        latest_payments.select("commande_id", "payment.*"), "commande_id", "full"
    )
    lines_with_product = skew_join(
        lines, products.select("produit_id", "nom_produit"), ["produit_id"], "left"
    )
    return skew_join(
        lines_with_product, enriched_orders, ["commande_id"], "left"
    ).select(*ORDER_LINE_MART.types)


def publish_order_line_mart(warehouse: Warehouse) -> WriteResult:
    """Replace ``report.order_lines`` from the five refined tables. Of a key's several versions the first counts."""
    with warehouse.writing():
        tables = [
            read_refined(warehouse, entity)
            for entity in (LINES, ORDERS, CUSTOMERS, PRODUCTS, PAYMENTS)
        ]
        return warehouse.replace({ORDER_LINE_MART: denormalize_order_lines(*tables)})[
            ORDER_LINE_MART
        ]


def status_transitions(raw: DataFrame, batches: DataFrame) -> DataFrame:
    """Compute the count and mean duration of each status transition between consecutive observations of an order."""

    def extract_status_events(df: DataFrame, timestamp_col: str) -> DataFrame:
        valid_rows = df.filter(present("commande_id", "statut"))
        return valid_rows.select(
            "commande_id",
            col(timestamp_col).alias("seen_at"),
            normalize_label("statut").alias("status"),
        )

    events = extract_status_events(raw, INGESTED_AT).union(
        extract_status_events(batches, RECEIVED_AT)
    )
    deduplicated_events = events.groupBy("commande_id", "seen_at").agg(
        F.min("status").alias("status")
    )
    timelines = Timelines.measured(events, "commande_id", "seen_at")
    transitions = timelines.with_neighbour(
        deduplicated_events, struct("status", "seen_at"), -1
    ).select(
        "commande_id",
        col("neighbour.status").alias("from_status"),
        col("status").alias("to_status"),
        seconds_between(col("neighbour.seen_at"), col("seen_at")).alias("seconds"),
    )
    return (
        transitions.filter(col("from_status") != col("to_status"))
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("n_transitions"),
            count_distinct("commande_id").alias("n_orders"),
            safe_divide(F.sum("seconds"), count("*") * _SECONDS_PER_HOUR).alias(
                "mean_hours"
            ),
        )
    )
