"""Item-based recommendations of products a customer has not purchased yet.

Each product has a list of co-purchased products ranked by strength, and one more list ranks all products
by popularity. Candidates come from the popularity list and the lists of the customer's purchases, and each
takes its maximum score across those lists. For a customer who purchased ``n`` products, the first ``n + 5``
entries of each list therefore give the exact top five, which avoids a cross join with the catalogue.
"""

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from tillhouse.functions.values import present
from tillhouse.models.backtest import BacktestResult
from tillhouse.operators.cooccurrence import get_basket_members, find_cooccurring_pairs
from tillhouse.operators.joins import skew_join, union_by_name
from tillhouse.operators.ranking import with_row_numbers
from tillhouse.storage.scratch import materialize

# Smoothing term for co-purchase strength: shared orders / (source product's orders + _PRIOR_ORDERS).
_PRIOR_ORDERS = 5
# Weight of the popularity list, relative to a product that accounts for all of a customer's purchases.
_POPULARITY_WEIGHT = 0.1
_ROWS_PER_SPAN = 1024
# Target candidate rows (one per customer and list entry) per task, used to choose the partition count.
_OFFERS_PER_TASK = 500_000
# Candidates grow quadratically with products purchased, so customers above this threshold are salted across tasks.
_MOST_OWNED_IN_ONE_TASK = 256


def recommend_products(
    lines: DataFrame, orders: DataFrame, cutoff: date, top: int = 5
) -> BacktestResult:
    """Recommend ``top`` unpurchased products for each customer, training on orders before ``cutoff``.

    A hit is a customer who later buys a recommended product. The baseline uses only the popularity list.
    """
    valid_orders = orders.filter(present("client_id", "date_commande"))
    joined = skew_join(
        lines.filter(present("produit_id")), valid_orders, ["commande_id"]
    )
    purchases = materialize(
        joined.select(
            "client_id", "commande_id", "produit_id", "date_commande"
        ).distinct()
    )
    is_before_cutoff = col("date_commande") < cutoff
    training = purchases.filter(is_before_cutoff)
    holdout = purchases.filter(~is_before_cutoff)

    purchase_counts = materialize(
        training.groupBy("client_id", "produit_id").agg(count("*").alias("n_orders"))
    )
    ranked_lists = materialize(_build_ranked_lists(training, purchase_counts))
    ranges = materialize(_get_candidate_ranges(purchase_counts, ranked_lists, top))
    purchased = ranges.filter(present("source")).select(
        "client_id", "is_spread", col("source").alias("produit_id")
    )
    recommendations = materialize(
        _rank_unpurchased_products(ranges, ranked_lists, purchased, top)
    )
    baseline = _rank_unpurchased_products(
        ranges.filter(col("source").isNull()), ranked_lists, purchased, top
    )
    hits = [
        _count_hits(predictions, holdout) for predictions in (recommendations, baseline)
    ]
    return BacktestResult("recommendations", cutoff, recommendations, "hits", *hits)


def _build_ranked_lists(training: DataFrame, purchase_counts: DataFrame) -> DataFrame:
    """Build all ranked lists as one table with global row numbers. The popularity list has a null ``source``."""
    product_stats = purchase_counts.groupBy("produit_id").agg(
        count("*").alias("n_buyers"), F.sum("n_orders").alias("n_orders")
    )
    pairs = find_cooccurring_pairs(
        get_basket_members(training, "commande_id", "produit_id")
    )
    directed_pairs = pairs.select(
        "*", explode(array("item", "partner")).alias("source")
    ).withColumn(
        "produit_id",
        when(col("source") == col("item"), col("partner")).otherwise(col("item")),
    )
    copurchases = skew_join(
        directed_pairs,
        product_stats.withColumnRenamed("produit_id", "source"),
        ["source"],
    ).select(
        "source",
        "produit_id",
        (col("n_baskets") / (col("n_orders") + _PRIOR_ORDERS)).alias("strength"),
    )
    n_customers = purchase_counts.select("client_id").distinct().count()
    popularity = product_stats.select(
        "produit_id", (col("n_buyers") / n_customers).alias("strength")
    )
    return with_row_numbers(
        union_by_name([copurchases, popularity]),
        [col("source"), desc("strength"), col("produit_id")],
    )


def _get_candidate_ranges(
    purchase_counts: DataFrame, ranked_lists: DataFrame, top: int
) -> DataFrame:
    """Return the ``weight`` and candidate range (``first_row`` to ``last_row``) for each customer and list.

    Every purchased product appears as a ``source``; one without a co-purchase list yields no candidates.
    """
    customer_stats = purchase_counts.groupBy("client_id").agg(
        count("*").alias("n_owned"), F.sum("n_orders").alias("n_purchases")
    )
    product_sources = skew_join(
        purchase_counts, customer_stats, ["client_id"]
    ).withColumns(
        {"source": col("produit_id"), "weight": col("n_orders") / col("n_purchases")}
    )
    sources = union_by_name(
        [product_sources, customer_stats.withColumn("weight", lit(_POPULARITY_WEIGHT))]
    )
    list_bounds = ranked_lists.groupBy("source").agg(
        F.min("row_no").alias("first_row"), F.max("row_no").alias("last_row")
    )
    range_end = least("last_row", col("first_row") + col("n_owned") + (top - 1))
    is_skewed = col("n_owned") > _MOST_OWNED_IN_ONE_TASK
    return skew_join(sources, list_bounds, ["source"], "left", nulls_match=True).select(
        "client_id",
        is_skewed.alias("is_spread"),
        "source",
        "weight",
        "first_row",
        range_end.alias("last_row"),
    )


def _rank_unpurchased_products(
    ranges: DataFrame, ranked_lists: DataFrame, purchased: DataFrame, top: int
) -> DataFrame:
    # Spark would size partitions by compressed bytes, which puts millions of candidates into one hash table.
    n_candidates = (
        ranges.agg(F.sum(col("last_row") - col("first_row") + 1)).first()[0] or 0
    )
    n_partitions = max(
        math.ceil(n_candidates / _OFFERS_PER_TASK),
        ranges.sparkSession.sparkContext.defaultParallelism,
    )
    candidates = union_by_name(
        [
            _score_candidates(ranges, ranked_lists, n_partitions),
            purchased.withColumn("is_owned", lit(True)),
        ]
    )
    salt = when(col("is_spread"), col("produit_id"))
    repartitioned = candidates.withColumn("lane", salt).repartition(
        n_partitions, "client_id", "lane"
    )
    scored = repartitioned.groupBy("client_id", "lane", "produit_id").agg(
        F.max("score").alias("score"), F.max("is_owned").alias("is_owned")
    )
    unpurchased = scored.filter(col("is_owned").isNull())
    # Spark applies the limit in each task before the shuffle, so each customer's window partition stays small.
    rank = row_number().over(
        Window.partitionBy("client_id").orderBy(desc("score"), "produit_id")
    )
    return unpurchased.select("client_id", rank.alias("rank_no"), "produit_id").filter(
        col("rank_no") <= top
    )


def _score_candidates(
    ranges: DataFrame, ranked_lists: DataFrame, n_partitions: int
) -> DataFrame:
    # Explode ranges in fixed-size spans, since a guest account may have purchased most of the catalogue.
    spans = ranges.withColumn(
        "span", explode(sequence("first_row", "last_row", lit(_ROWS_PER_SPAN)))
    )
    row_numbers = explode(
        sequence("span", least("last_row", col("span") + (_ROWS_PER_SPAN - 1)))
    )
    repartitioned = spans.repartition(n_partitions, "client_id", "span")
    candidates = repartitioned.select(
        "client_id", "is_spread", "weight", row_numbers.alias("row_no")
    )
    # Every row matches, but use a left join because Spark underestimates exploded rows and would broadcast them.
    return skew_join(candidates, ranked_lists, ["row_no"], "left").select(
        "client_id",
        "is_spread",
        "produit_id",
        (col("weight") * col("strength")).alias("score"),
    )


def _count_hits(recommendations: DataFrame, holdout: DataFrame) -> int:
    purchased = holdout.select("client_id", "produit_id").distinct()
    return (
        recommendations.join(purchased, ["client_id", "produit_id"], "left_semi")
        .select("client_id")
        .distinct()
        .count()
    )
