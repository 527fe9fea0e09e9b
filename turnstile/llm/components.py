"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.tables import saved


def _to_smallest(links: DataFrame, keep: str) -> DataFrame:
    """Hang neighbours on the smallest node of each node's neighbourhood; ``keep`` says which ones."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = links.join(least, "a")
    moved = joined.where(keep).select(F.col("b").alias("a"), F.col("m").alias("b"))
    if keep == "b > a":
        return moved.where("a <> b").distinct()
    return moved.union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of a link; the component is its smallest node.

    Nodes may be of any type that sorts. Links that are null, repeated or join a node to itself
    do no harm. Each round is written out, so a lost executor repeats one round at most, and
    no node's neighbours are gathered in one place: the smallest is found by aggregation.
    """
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    edges = saved(edges, "links")
    before = _digest(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = saved(_to_smallest(_to_smallest(both, "b > a"), "b < a"), "links")
        now = _digest(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
