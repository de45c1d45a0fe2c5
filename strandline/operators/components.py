"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.session import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for all nodes of the links ``(a, b)``; a component's name is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours,
    then its smaller ones, to the smallest node it knows.  Nodes with many links are
    reduced to a minimum before the shuffle and joined back, never gathered in a group.
    """
    def flat(edges: DataFrame) -> DataFrame:
        return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    edges = reliable_checkpoint(flat(links))
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = flat(larger)
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        smaller = edges.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = reliable_checkpoint(flat(smaller.union(least)))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
