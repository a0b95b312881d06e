"""Materialized summary reports: sales per customer and performance per product."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from tillhouse.schema import (
    CUSTOMERS,
    LINES,
    MONEY_TOTAL,
    ORDERS,
    PRODUCTS,
    Entity,
    Table,
    conform_to_schema,
    get_feed_types,
)
from tillhouse.storage import bookmarks
from tillhouse.storage.refined import read_refined
from tillhouse.storage.warehouse import Warehouse


@dataclass(frozen=True)
class SummaryReport:
    """A report with one row per ``subject`` and the ``totals`` of its ``facts``, across all statuses and dates.

    Facts are aggregated before the join to the dimension, so a high-volume customer or product does
    not skew it. The ``within`` columns are additional grouping and join keys.
    """

    table: Table
    subject: Entity
    facts: Entity
    totals: Mapping[str, str] = field(compare=False)
    order_count: str
    within: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.subject.key

    @property
    def sources(self) -> tuple[Entity, Entity]:
        return self.subject, self.facts

    def compute(self, dimension_df: DataFrame, facts_df: DataFrame) -> DataFrame:
        """Compute the report from deduplicated inputs. Keys without facts get an order count of 0 and null sums."""
        joined_df = dimension_df.join(
            self._totals(facts_df), [*self.within, self.key], "left"
        ).fillna({self.order_count: 0})
        return conform_to_schema(joined_df, self.table.types)

    def add(self, report_df: DataFrame, new_facts_df: DataFrame) -> DataFrame:
        """Return the rows of ``report_df`` affected by ``new_facts_df``, with updated totals.

        The new facts must belong to orders not yet counted in the report, because distinct order
        counts are only additive over disjoint sets of orders.
        """
        deltas_df = self._totals(new_facts_df).select(
            *self.within, self.key, struct(*self.totals).alias("gain")
        )
        sums = {
            name: coalesce(col(name) + col(f"gain.{name}"), name, f"gain.{name}")
            for name in self.totals
        }
        return conform_to_schema(
            report_df.join(deltas_df, [*self.within, self.key]).withColumns(sums),
            self.table.types,
        )

    def _totals(self, facts_df: DataFrame) -> DataFrame:
        agg_exprs = [
            expr(sql_expr).alias(name) for name, sql_expr in self.totals.items()
        ]
        return facts_df.groupBy(*self.within, self.key).agg(*agg_exprs)


SALES_SUMMARY = SummaryReport(
    Table(
        "refined",
        "sales_summary",
        {
            **get_feed_types("client_id", "nom_client"),
            "totale_commandes": "bigint",
            "totale_ventes": MONEY_TOTAL,
        },
    ),
    subject=CUSTOMERS,
    facts=ORDERS,
    totals={
        "totale_commandes": "count(commande_id)",
        "totale_ventes": "sum(montant_total)",
    },
    order_count="totale_commandes",
)
PRODUCT_PERFORMANCE = SummaryReport(
    Table(
        "refined",
        "product_performance",
        {
            **get_feed_types("produit_id", "nom_produit"),
            "totale_quantite_par_produit": "bigint",
            "totale_revenue": MONEY_TOTAL,
            "nombre_commande": "bigint",
        },
    ),
    subject=PRODUCTS,
    facts=LINES,
    totals={
        "totale_quantite_par_produit": "sum(quantite)",
        "totale_revenue": "sum(sous_total)",
        "nombre_commande": "count(DISTINCT commande_id)",
    },
    order_count="nombre_commande",
)
SUMMARIES = (SALES_SUMMARY, PRODUCT_PERFORMANCE)


def publish_from_refined(
    warehouse: Warehouse, summaries: Sequence[SummaryReport] = SUMMARIES
) -> None:
    """Recompute and overwrite the summaries from the refined tables, using the first version of each key."""

    def build_report(summary: SummaryReport) -> DataFrame:
        return summary.compute(
            *(read_refined(warehouse, entity) for entity in summary.sources)
        )

    with warehouse.writing():
        warehouse.replace(
            {summary.table: build_report(summary) for summary in summaries}
        )
        for summary in summaries:
            for entity in summary.sources:
                bookmarks.update_bookmark(warehouse, entity.refined, summary.table)


def combine_summaries(
    sales_df: DataFrame, products_df: DataFrame, *leading_columns: str
) -> DataFrame:
    """Union both reports as ``table_name``, ``key_value``, ``name``, ``n_orders``, ``units`` and ``amount``."""
    sales_columns = [
        "client_id",
        "nom_client",
        "totale_commandes",
        lit(None).cast("bigint"),
        "totale_ventes",
    ]
    product_columns = [
        "produit_id",
        "nom_produit",
        "nombre_commande",
        "totale_quantite_par_produit",
        "totale_revenue",
    ]
    return (
        sales_df.select(*leading_columns, lit(SALES_SUMMARY.table.name), *sales_columns)
        .union(
            products_df.select(
                *leading_columns, lit(PRODUCT_PERFORMANCE.table.name), *product_columns
            )
        )
        .toDF(
            *leading_columns,
            "table_name",
            "key_value",
            "name",
            "n_orders",
            "units",
            "amount",
        )
    )
