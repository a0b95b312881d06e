"""PageRank on the item co-occurrence graph, without materializing its edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.operators.joins import skew_join
from tillhouse.storage.scratch import materialize

_ITERATIONS_PER_CHECKPOINT = 4


def basket_pagerank(members: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return ``item`` and PageRank ``score`` for each non-isolated item, weighting edges by shared basket count.

    ``members`` comes from ``get_basket_members``. Each item sends its score, divided by its weighted
    degree, to each of its baskets and receives each basket's total. This costs two rows per member,
    whereas explicit edges would cost one per pair. The totals include the item's own contributions,
    so a negatively weighted self-loop (``private``) cancels them.
    """
    multi_item_members = members.filter(col("size") > 1)
    item_stats = multi_item_members.groupBy("item").agg(
        count("*").alias("n_baskets"), (1 / F.sum(col("size") - 1)).alias("share")
    )
    basket_links = skew_join(multi_item_members, item_stats, ["item"]).select(
        "item",
        "share",
        col("basket").alias("pool"),
        lit(False).alias("private"),
        lit(1).alias("draw"),
    )
    self_loops = item_stats.select(
        "item",
        "share",
        col("item").alias("pool"),
        lit(True).alias("private"),
        (-col("n_baskets")).alias("draw"),
    )
    links = materialize(basket_links.unionByName(self_loops))
    nodes = links.filter("private")
    uniform_score = 1 / max(nodes.count(), 1)

    scores = nodes.select("item", lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        outgoing = skew_join(links, scores, ["item"]).groupBy("pool", "private")
        totals = outgoing.agg(F.sum(col("score") * col("share")).alias("amount"))
        incoming_score = F.sum(col("amount") * col("draw"))
        incoming = skew_join(links, totals, ["pool", "private"]).groupBy("item")
        scores = incoming.agg(
            ((1 - damping) * uniform_score + damping * incoming_score).alias("score")
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return scores
