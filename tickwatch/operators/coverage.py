"""Whether the feeds deliver: bars, gaps and delay of every universe symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def universe_coverage(universe: DataFrame, bars: DataFrame) -> DataFrame:
    """First and last bar, missing trading days and days behind of each symbol.

    ``universe`` has distinct ``market`` and ``symbol``; ``bars`` has ``market``,
    ``symbol`` and ``date`` of every delivered bar, repeated as often as it was
    delivered.  A market's trading days are those on which any of its symbols
    has a bar.  They are numbered, so gaps become differences of numbers.  A
    symbol without bars has none (``bar_days`` 0) and null elsewhere.
    """
    delivered = bars.distinct().join(universe, ["market", "symbol"], "left_semi")
    in_order = Window.partitionBy("market").orderBy("date")
    days = delivered.select("market", "date").distinct().withColumn("day", F.row_number().over(in_order))
    last = days.groupBy("market").agg(F.max("day").alias("last_day"))
    symbols = (
        delivered.join(days, ["market", "date"])
        .groupBy("market", "symbol")
        .agg(
            F.count(F.lit(1)).alias("bar_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.min("day").alias("from_day"),
            F.max("day").alias("to_day"),
        )
        .join(last, "market")
    )
    return universe.join(symbols, ["market", "symbol"], "left").select(
        "market",
        "symbol",
        F.coalesce("bar_days", F.lit(0).cast("long")).alias("bar_days"),
        "first_date",
        "last_date",
        (F.col("to_day") - F.col("from_day") + 1 - F.col("bar_days")).cast("long").alias("missing_days"),
        (F.col("last_day") - F.col("to_day")).cast("long").alias("days_behind"),
    )
