"""Price moves that dividends, splits and corrections cause, not trading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.functions.dates import epoch_to_date
from tickwatch.functions.numeric import round_half_away
from tickwatch.operators.bars import latest_landing_bars, prices_nan_to_null
from tickwatch.operators.features import percent_change

CLOSES = ["market", "ticker", "date", "close", "adj_close"]


def adjusted_closes(us_quotes: DataFrame, br_quotes: DataFrame) -> DataFrame:
    """One close and adjusted close for each market, ticker and date.

    US bars are the latest landings.  Of several Brazilian bars for one day the
    one with the greatest close counts, then the greatest adjusted close.
    """
    us = latest_landing_bars(us_quotes).select(
        F.lit("eua").alias("market"), "ticker", F.col("date").cast("date").alias("date"), "close", "adj_close"
    )
    br = (
        prices_nan_to_null(br_quotes.select("ticker", "date", "close", "adjustedClose"))
        .groupBy("ticker", epoch_to_date("date").alias("date"))
        .agg(F.max(F.struct("close", F.col("adjustedClose").alias("adj_close"))).alias("bar"))
    )
    return us.unionByName(br.select(F.lit("brasil").alias("market"), "ticker", "date", "bar.*")).select(*CLOSES)


def adjustment_moves(closes: DataFrame, min_gap: float = 1.0) -> DataFrame:
    """Days whose change differs between closes and adjusted closes.

    ``closes`` is the result of :func:`adjusted_closes`.  ``adjustment_pct`` is the
    part of the change in percent that trading doesn't explain; days where it is
    under ``min_gap`` either way, or where a change is missing, are left out.
    """
    series = Window.partitionBy("market", "ticker").orderBy("date")
    change = lambda c: percent_change(F.col(c), F.col(f"previous_{c}"))
    return (
        closes.withColumns({f"previous_{c}": F.lag(c).over(series) for c in ("close", "adj_close")})
        .select("market", "ticker", "date", change("close").alias("raw_pct"), change("adj_close").alias("adjusted_pct"))
        .withColumn("adjustment_pct", round_half_away(F.col("raw_pct") - F.col("adjusted_pct")))
        .where(F.abs("adjustment_pct") >= min_gap)
    )
