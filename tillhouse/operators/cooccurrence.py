"""Exact item co-occurrence counts, without enumerating every pair in every basket.

Each item's largest basket is excluded from pair generation and only probed by key (prefix filtering,
Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning", 2006). A basket that
contains most of the catalogue is the largest for all its items and so generates no pairs. The remaining
baskets are split into blocks, which distributes even a large one across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillhouse.functions.values import present
from tillhouse.operators.joins import skew_join
from tillhouse.storage.scratch import materialize

BLOCK_SIZE = 64


def get_basket_members(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Return distinct, non-null (``basket``, ``item``) pairs with the basket ``size``, materialized for reuse."""
    basket_items = df.filter(present(basket_col, item_col)).select(
        col(basket_col).alias("basket"), col(item_col).alias("item")
    )
    members = basket_items.distinct()
    sizes = members.groupBy("basket").agg(count("*").alias("size"))
    return materialize(skew_join(members, sizes, ["basket"]))


def find_cooccurring_pairs(members: DataFrame) -> DataFrame:
    """Return pairs (``item`` < ``partner``) that share at least two baskets, with the count as ``n_baskets``.

    The smaller of two shared baskets is neither item's largest, so every such pair is found. Of a pair's
    two excluded baskets, only the smaller can contain both items, so one lookup completes the count.
    """
    prefix_members = _exclude_largest_baskets(members)
    pairs = _pair_within_baskets(prefix_members, prefix_members).filter(
        col("one.item") < col("other.item")
    )
    pair_counts = pairs.groupBy("one", "other").agg(count("*").alias("n_baskets"))
    # Member structs are compared by their largest basket first.
    candidates = pair_counts.select(
        col("one.item").alias("smaller_item"),
        col("other.item").alias("partner"),
        "n_baskets",
        least("one", "other")["largest"]["basket"].alias("basket"),
        greatest("one", "other")["item"].alias("item"),
    )
    probed = skew_join(candidates, members, ["basket", "item"], "left")
    return probed.select(
        col("smaller_item").alias("item"),
        "partner",
        (col("n_baskets") + col("size").isNotNull().cast("int")).alias("n_baskets"),
    ).filter(col("n_baskets") >= 2)


def count_partners(members: DataFrame) -> DataFrame:
    """Count the distinct co-occurring items per ``item`` as ``n_partners``, omitting items that have none."""
    multi_item_members = members.select(
        "basket", "size", col("item").alias("member")
    ).filter(col("size") > 1)
    pairs = _pair_within_baskets(
        _exclude_largest_baskets(members), multi_item_members
    ).select(
        col("one.item").alias("owner"),
        col("one.largest.basket").alias("basket"),
        col("other").alias("item"),
    )
    candidates = pairs.filter(col("owner") != col("item")).distinct()
    outside_largest = skew_join(candidates, members, ["basket", "item"], "left_anti")
    largest_basket_counts = _get_largest_baskets(members).select(
        "item", (col("largest.size") - 1).alias("n_partners")
    )
    extra_counts = outside_largest.select(
        col("owner").alias("item"), lit(1).alias("n_partners")
    )
    return (
        largest_basket_counts.unionByName(extra_counts)
        .groupBy("item")
        .agg(F.sum("n_partners").alias("n_partners"))
    )


def _get_largest_baskets(members: DataFrame) -> DataFrame:
    multi_item_members = members.filter(col("size") > 1)
    return multi_item_members.groupBy("item").agg(
        F.max(struct("size", "basket")).alias("largest")
    )


def _exclude_largest_baskets(members: DataFrame) -> DataFrame:
    joined = skew_join(
        members.filter(col("size") > 1), _get_largest_baskets(members), ["item"]
    )
    prefix_members = joined.filter(col("basket") != col("largest.basket"))
    return prefix_members.select(
        "basket", "size", struct("largest", "item").alias("member")
    )


def _pair_within_baskets(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pair members of ``left`` (as ``one``) with members of ``right`` (as ``other``), once per shared basket."""
    block_pairs = _blocks(left, "ones", "row", "column").join(
        _blocks(right, "others", "column", "row"), ["basket", "row", "column"]
    )
    return block_pairs.select(explode("ones").alias("one"), "others").select(
        "one", explode("others").alias("other")
    )


def _blocks(
    members: DataFrame, output_col: str, block_col: str, other_block_col: str
) -> DataFrame:
    """Hash each basket's members into blocks of about ``BLOCK_SIZE``, replicated per block on the other join side."""
    with_block_count = members.withColumn("n_blocks", ceil(col("size") / BLOCK_SIZE))
    with_block_id = with_block_count.withColumn(
        block_col, pmod(xxhash64("member"), "n_blocks")
    )
    blocks = with_block_id.groupBy("basket", "n_blocks", block_col).agg(
        collect_list("member").alias(output_col)
    )
    other_block_ids = explode(sequence(lit(0), col("n_blocks") - 1))
    return blocks.select(
        "basket", block_col, output_col, other_block_ids.alias(other_block_col)
    )
