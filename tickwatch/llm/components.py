"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.common import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("root"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("root").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("root"))
    moved = down.join(least, "u").filter("v <> root").select(F.col("v").alias("u"), F.col("root").alias("v"))
    return moved.union(least.select("u", F.col("root").alias("v")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for linked nodes.

    ``links`` has two columns of comparable ids.  Links with a null end or from
    a node to itself are ignored; nodes without links, and roots, don't appear.
    """
    first, second = links.columns
    edges = stored(
        links.select(F.col(first).alias("u"), F.col(second).alias("v")).filter("u <> v").distinct(),
        "links",
    )
    state = None
    while True:
        edges = stored(_small_star(_large_star(edges).distinct()).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
