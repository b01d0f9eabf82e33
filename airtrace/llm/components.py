"""Connected components of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtrace.llm.common import written


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours to the smallest one: the larger neighbours, or the smaller ones and the node."""
    sides = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    if large:
        sides = sides.unionAll(edges.select("a", "b"))
    least = written(sides.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "star-centres")
    joined = sides.join(least, "u")
    links = joined.where("v > u") if large else joined
    out = links.where("v != m").select(F.col("m").alias("a"), F.col("v").alias("b"))
    if not large:
        out = out.unionAll(least.where("u != m").select(F.col("m").alias("a"), F.col("u").alias("b")))
    return out.distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component, as ``node`` and ``component``.

    ``edges`` has comparable columns ``a`` and ``b``. Links to itself and
    repeated links change nothing. Each step is written, so a lost executor
    repeats one step only.
    """
    edges = written(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                    .distinct(), "links")
    mark = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = mark(edges)
    while True:
        edges = written(_star(written(_star(edges, True), "links"), False), "links")
        now = mark(edges)
        if now == before:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).unionAll(
                edges.select("a", "a").toDF("node", "component").distinct())
        before = now
