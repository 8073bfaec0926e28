"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.common import drop_stored, stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Connect each node's larger neighbours, or the others and itself, to the smallest of them."""
    both = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if large else both.filter("b < a")
    low = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    to = near.filter("b > a") if large else near
    moved = to.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return (moved if large else moved.unionAll(low.select("a", F.col("m").alias("b")))).filter("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (a, b), except the smallest of its component: ``id`` and the smallest, ``component``.

    Alternates large and small stars until nothing changes, a number of rounds
    that grows with the logarithm of a component's size.  Each round is stored.
    """
    edges, before = stored(edges.filter("a <> b").select("a", "b"), "edges"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        if before is not None or now[0]:
            last, edges = edges, stored(_star(_star(edges, True), False), "edges")
            drop_stored(last)
        before = now
