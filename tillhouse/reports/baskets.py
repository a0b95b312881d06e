"""Market basket analysis. A basket is the set of distinct products in an order, with no size limit."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, size

from tillhouse.functions.values import safe_divide
from tillhouse.operators.centrality import basket_pagerank
from tillhouse.operators.cooccurrence import (
    get_basket_members,
    count_partners,
    find_cooccurring_pairs,
)
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.joins import skew_join


def find_product_pairs(lines: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with confidence and lift."""
    basket_items = get_basket_members(lines, "commande_id", "produit_id")
    support_counts = basket_items.groupBy("item").count()
    pairs = find_cooccurring_pairs(basket_items).toDF(
        "produit_a", "produit_b", "n_orders"
    )
    for side in "ab":
        pairs = skew_join(
            pairs,
            support_counts.toDF(f"produit_{side}", f"orders_{side}"),
            [f"produit_{side}"],
        )
    pair_count = col("n_orders").cast("double")
    return pairs.withColumns(
        {
            "confidence": safe_divide(pair_count, col("orders_a")),
            "lift": safe_divide(
                pair_count * _count_baskets(basket_items),
                col("orders_a").cast("double") * col("orders_b"),
            ),
        }
    )


def find_bundle_candidates(
    lines: DataFrame, min_orders: int = 3, support_denominator: int = 10_000
) -> DataFrame:
    """Return all frequent itemsets of three or more products.

    An itemset must appear in at least ``min_orders`` baskets and have a support of at least
    ``1 / support_denominator``.
    """
    basket_items = get_basket_members(lines, "commande_id", "produit_id")
    itemsets = find_frequent_itemsets(
        basket_items,
        max(min_orders, ceil(_count_baskets(basket_items) / support_denominator)),
    )
    return itemsets.filter(size("items") >= 3).select(
        array_join(col("items").cast("array<string>"), ",").alias("produit_ids"),
        size("items").alias("n_products"),
        col("n_baskets").alias("n_orders"),
    )


def compute_product_centrality(
    lines: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's degree and PageRank in the co-purchase graph."""
    basket_items = get_basket_members(lines, "commande_id", "produit_id")
    centrality = count_partners(basket_items).join(
        basket_pagerank(basket_items, iterations, damping), "item"
    )
    return centrality.withColumnRenamed("item", "produit_id")


def _count_baskets(basket_items: DataFrame) -> int:
    return basket_items.select("basket").distinct().count()
