"""Frequent itemset mining by pattern growth, one itemset size at a time.

MLlib's FP-growth recurses once per item of a basket, so a single very wide basket causes a stack
overflow. Here every step is a join or an aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from tillhouse.operators.cooccurrence import find_cooccurring_pairs
from tillhouse.operators.joins import skew_join, union_by_name
from tillhouse.storage.scratch import materialize

# Baskets up to this size are expanded within a single row, at a cost quadratic in the basket size.
MAX_NARROW_BASKET_SIZE = 256


def find_frequent_itemsets(members: DataFrame, min_baskets: int) -> DataFrame:
    """Return sorted ``items`` and ``n_baskets`` for itemsets of two or more items in at least ``min_baskets`` baskets.

    ``members`` comes from ``get_basket_members``. Arrays hold only frequent items, of which there are at
    most ``len(members) / min_baskets``: a constant when the minimum support is a fraction of the baskets.
    """
    if min_baskets < 2:
        raise ValueError("min_baskets must be at least 2")
    frequent_items = members.groupBy("item").count().filter(col("count") >= min_baskets)
    pairs = find_cooccurring_pairs(
        skew_join(members, frequent_items, ["item"], "left_semi")
    )
    itemsets = materialize(
        pairs.filter(col("n_baskets") >= min_baskets).select(
            array("item").alias("prefix"), col("partner").alias("item"), "n_baskets"
        )
    )
    is_wide = col("size") > MAX_NARROW_BASKET_SIZE
    narrow_tails = _extend_prefixes(
        _build_tails_from_baskets(members.filter(~is_wide), itemsets)
    )
    tails = narrow_tails.unionByName(
        _build_tails_from_pairs(members.filter(is_wide), itemsets)
    )
    levels = [itemsets]
    while not itemsets.isEmpty():
        tails = _extend_prefixes(materialize(_frequent_tails(tails, itemsets)))
        itemsets = materialize(
            _count_extensions(tails).filter(col("n_baskets") >= min_baskets)
        )
        levels.append(itemsets)
    return union_by_name(levels).select(
        array_append("prefix", col("item")).alias("items"), "n_baskets"
    )


def _build_tails_from_baskets(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build a tail with an empty prefix per basket. Only items in two or more frequent pairs can form a triple."""
    pair_items = pairs.select(
        explode(array_append("prefix", col("item"))).alias("item")
    )
    candidates = skew_join(
        members,
        pair_items.groupBy("item").count().filter(col("count") >= 2),
        ["item"],
        "left_semi",
    )
    baskets = candidates.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("tail")
    )
    return baskets.filter(size("tail") >= 3).select(
        F.slice("tail", 1, 0).alias("prefix"), "tail", lit(1).alias("n_baskets")
    )


def _build_tails_from_pairs(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Use each basket member as a prefix, with its frequent partners in the same basket as the tail.

    The join keys are item and (basket, item), so even a single basket is distributed across all tasks.
    """
    partners = pairs.select(
        col("prefix")[0].alias("item"), "prefix", col("item").alias("partner")
    )
    candidates = skew_join(members, partners, ["item"]).select(
        "basket", "prefix", col("partner").alias("item")
    )
    matched = candidates.join(members, ["basket", "item"], "left_semi")
    tails = matched.groupBy("basket", "prefix").agg(collect_list("item").alias("tail"))
    return tails.select("prefix", "tail", lit(1).alias("n_baskets"))


def _extend_prefixes(tails: DataFrame) -> DataFrame:
    """Emit one row per tail item, appending it to the prefix; the items after it form the new tail."""
    return tails.select("*", posexplode("tail").alias("place", "item")).select(
        array_append("prefix", col("item")).alias("prefix"),
        F.slice("tail", col("place") + 2, size("tail")).alias("tail"),
        "n_baskets",
    )


def _frequent_tails(tails: DataFrame, found: DataFrame) -> DataFrame:
    """Prune tails to the items that extend their prefix to a frequent itemset, then merge identical tails."""
    extensions = found.groupBy("prefix").agg(collect_list("item").alias("frequent"))
    extendable = skew_join(tails, extensions.filter(size("frequent") >= 2), ["prefix"])
    pruned = extendable.withColumn("tail", array_intersect("tail", "frequent")).filter(
        size("tail") >= 2
    )
    return pruned.groupBy("prefix", sort_array("tail").alias("tail")).agg(
        F.sum("n_baskets").alias("n_baskets")
    )


def _count_extensions(tails: DataFrame) -> DataFrame:
    extensions = tails.select("prefix", explode("tail").alias("item"), "n_baskets")
    return extensions.groupBy("prefix", "item").agg(
        F.sum("n_baskets").alias("n_baskets")
    )
