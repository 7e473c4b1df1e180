"""Exact per-group percentiles without buffering a group in one task.

``F.percentile`` is exact but merges every distinct value of a group in a
single task, which fails for a group holding a large share of all rows.  This
module selects the order statistics instead, by histogram refinement: each
pass is one aggregation over the rows (partial aggregation, one small
shuffle) giving counts per (group, bucket); the bucket holding the wanted
rank becomes the next search interval.  An interval that holds few values has
them listed, and the rank is read off.  The search state is a table with at most
two rows for each group, so the number of groups isn't bounded by the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.session import join_small, materialize

_SEARCH = ["_g", "_rank", "_part", "_lo", "_hi", "_below", "_count"]


def _within(values: DataFrame, searches: DataFrame, rows: int) -> DataFrame:
    """The values inside each search interval of their group; ``searches`` has up to ``rows``."""
    inside = F.col("_v").between(F.col("_lo"), F.col("_hi"))
    return join_small(values, searches, "_g", small_rows=rows).where(inside)


def _narrowed(values: DataFrame, searches: DataFrame, rows: int, buckets: int) -> DataFrame:
    """Each search continued in the bucket of its interval that holds its rank."""
    share = (F.col("_v") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))
    bucket = F.least(F.floor(share * buckets).cast("int"), F.lit(buckets - 1))
    counts = (
        _within(values, searches, rows)
        .groupBy("_g", "_rank", "_part", "_below", bucket.alias("_bucket"))
        .agg(F.count(F.lit(1)).alias("_count"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    )
    # A search has at most ``buckets`` rows here.
    running = F.sum("_count").over(Window.partitionBy("_g", "_rank").orderBy("_bucket"))
    end = F.col("_below") + F.col("_running")
    return (
        counts.withColumn("_running", running)
        .where((F.col("_rank") < end) & (F.col("_rank") >= end - F.col("_count")))
        .withColumn("_below", end - F.col("_count"))
        .select(*_SEARCH)
    )


def exact_percentiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    fraction: float,
    buckets: int = 4096,
    list_limit: int = 1000,
) -> DataFrame:
    """Linear-interpolation percentile of ``value_col`` per ``group_col``.

    With a group's values sorted as s_0..s_(n-1) and h = fraction * (n - 1),
    the result is s_floor(h) + (h - floor(h)) * (s_ceil(h) - s_floor(h)), the
    definition of ``F.percentile``.  Null values are ignored.  Returns
    ``group_col, percentile``.  ``df`` is scanned once per pass, so callers
    pass a materialised frame.  A search lists its values once its interval
    holds at most ``list_limit`` of them.
    """
    values = df.select(
        F.col(group_col).alias("_g"), F.col(value_col).cast("double").alias("_v")
    ).where(F.col("_v").isNotNull())
    place = F.lit(fraction) * (F.col("_count") - 1)
    ranks = F.array_distinct(F.array(F.floor(place), F.ceil(place)))
    searches = materialize(
        values.groupBy("_g")
        .agg(F.count(F.lit(1)).alias("_count"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
        .withColumn("_part", place - F.floor(place))
        .withColumn("_below", F.lit(0).cast("long"))
        .withColumn("_rank", F.explode(ranks))
        .select(*_SEARCH)
    )
    one_value = F.col("_lo") == F.col("_hi")
    wide = ~one_value & (F.col("_count") > list_limit)
    rows = searches.count()
    while not searches.where(wide).isEmpty():
        narrowed = _narrowed(values, searches.where(wide), rows, buckets)
        searches = materialize(searches.where(~wide).unionByName(narrowed))

    listed = (
        _within(values, searches.where(~one_value), rows)
        .groupBy("_g", "_rank", "_part", "_below")
        .agg(F.sort_array(F.collect_list("_v")).alias("_values"))
        .select("_g", "_part", F.get("_values", (F.col("_rank") - F.col("_below")).cast("int")).alias("_s"))
    )
    low, high = F.min("_s"), F.max("_s")
    return (
        searches.where(one_value)
        .select("_g", "_part", F.col("_lo").alias("_s"))
        .unionByName(listed)
        .groupBy(F.col("_g").alias(group_col))
        .agg((low + F.max("_part") * (high - low)).alias("percentile"))
    )
