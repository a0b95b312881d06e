"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge list never
grows, and long paths halve with each iteration instead of shrinking by one edge.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillhouse.operators.joins import skew_join
from tillhouse.storage.scratch import materialize


def find_connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes have no row of their own."""
    edges = df.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "root")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node to its parent's minimum parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = skew_join(edges, grandparents, ["parent"], "left")
    return joined.select(
        "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to the node's minimum parent."""
    joined = skew_join(edges, _get_min_parents(edges), ["node"])
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return joined.select(child.alias("node"), col("lowest").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("end", "id"))
    node_stats = endpoints.groupBy("id").agg(
        count("*").alias("edges"), bool_or(col("end") == 0).alias("is_child")
    )
    return node_stats.filter(col("is_child") & (col("edges") > 1)).isEmpty()
