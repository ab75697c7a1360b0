"""Connected components of a graph of 64-bit ids, for links found by pairwise comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.staging import Staged


def label_components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of the links (a, b): the smallest node it can reach.

    Each round takes the smallest label among a node's neighbours and then that
    label's own label, so long chains shrink quickly. It ends when nothing moves.
    """
    both = Staged(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = Staged(both.df.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    while True:
        near = (both.df.join(labels.df, both.df["b"] == F.col("node")).groupBy("a").agg(F.min("label").alias("near")))
        stepped = (labels.df.join(near, F.col("node") == F.col("a"))
                   .select("node", F.col("label").alias("old"), F.least("label", "near").alias("label")))
        far = labels.df.select(F.col("node").alias("label"), F.col("label").alias("far"))
        moved = Staged(stepped.join(far, "label", "left").select(
            "node", "old", F.least("label", F.coalesce("far", "label")).alias("label")), "labels")
        labels.release()
        labels = moved
        if not moved.df.filter("label < old").limit(1).count():
            both.release()
            return moved.df.select("node", "label")
