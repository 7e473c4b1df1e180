"""Daily move features: percent change and two z-scores of it.

A *series* is one ticker's bars ordered by date, then market.  For each bar:

- ``daily_variation_pct`` (x): the percent change from the previous row's
  close, rounded with :func:`round_half_away`.  Later statistics use the
  rounded value, so one wrong digit would spread to the next 14 rows and to
  all of that day's peers.
- ``self_zscore``: x against the mean and sample deviation of the up-to-14
  previous changes of the series (current row excluded, nulls skipped).
- ``daily_market_zscore``: x against the mean and population deviation of the
  other non-null changes of the same market and day (leave-one-out).

Statistics are exact: x is held as integer hundredths in a wide decimal, so
sums, sums of squares and the variance numerators carry no rounding error
and are exactly zero when the values are equal.  Only the final square root
and division run in double precision.

Plan shape: the bars are reduced to one row per (market, ticker, date) with
map-side combining, then hash-partitioned once by ticker for every series
window.  Market-day moments are
a ``groupBy(market, date)`` with map-side partial aggregation, joined back to
the rows as a broadcast (its size is counted first).  No window ever spans a
whole market-day, so a market holding most of the tickers never lands in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.functions.numeric import HUNDREDTHS, nan_to_null, round_half_away, to_hundredths
from tickwatch.session import BROADCAST_ROW_LIMIT, join_small, shuffle_partitions

# Number of previous rows in the rolling frame of the self z-score.
ROLLING_ROWS = 14

FEATURE_COLUMNS = [
    "market",
    "ticker",
    "date",
    "today_close",
    "daily_variation_pct",
    "self_zscore",
    "rolling_observation",
    "daily_market_zscore",
]


def reduce_daily_bars(bars: DataFrame, series_key: str = "ticker") -> DataFrame:
    """One bar per (market, ticker, date), keeping the greatest close.

    NaN closes count as null, and null loses to any number.  The aggregate
    combines on the map side first, so repeated copies of a bar collapse
    before any shuffle, however many there are.  The reduced bars are then
    hash-partitioned by the series key with the session's shuffle partition
    count, which every series window reuses and which keeps the per-series
    work parallel even when the input is small.
    """
    partitions = shuffle_partitions(bars.sparkSession)
    return (
        bars.select("market", "ticker", "date", nan_to_null("close").alias("close"))
        .groupBy("market", "ticker", "date")
        .agg(F.max("close").alias("close"))
        .repartition(partitions, series_key)
    )


def _series_window(series_key: str) -> Window:
    return Window.partitionBy(series_key).orderBy("date", "market")


def percent_change(now: Column, before: Column) -> Column:
    """Rounded change in percent; null when either value is null or ``before`` is 0."""
    valid = now.isNotNull() & before.isNotNull() & (before != 0)
    return F.when(valid, round_half_away((now - before) / before * 100))


def with_daily_variation(reduced: DataFrame, series_key: str = "ticker") -> DataFrame:
    """Add ``previous_close`` and the rounded ``daily_variation_pct``.

    The previous close is that of the previous row of the series, whatever the
    calendar gap.  The change is null on the first row, when either close is
    null, and when the previous close is 0.
    """
    prev = F.lag("close").over(_series_window(series_key))
    return reduced.withColumn("previous_close", prev).withColumn(
        "daily_variation_pct", percent_change(F.col("close"), F.col("previous_close"))
    )


def _hundredths() -> Column:
    return to_hundredths("daily_variation_pct")


def with_rolling_stats(df: DataFrame, series_key: str = "ticker") -> DataFrame:
    """Add the prior-frame statistics and the self z-score.

    Columns: ``rolling_observation`` (non-null changes among the previous 14
    rows), ``rolling_avg_variation``, ``rolling_stddev_variation`` (sample)
    and ``self_zscore``.  With n, S and Q the count, sum and sum of squares of
    the prior changes in hundredths, the z-score is
    ``(n*x - S) / sqrt((n*Q - S*S) * n / (n - 1))``.

    The frame sums are differences of exact running totals: the totals up to
    the previous row minus those up to 15 rows back.  Running totals cost one
    addition per row, where a sliding frame would re-add all 14 rows.
    """
    w = _series_window(series_key)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    xh = F.col("_xh")

    def prior(total: str) -> Column:
        return (
            F.coalesce(F.lag(total, 1).over(w), F.lit(0))
            - F.coalesce(F.lag(total, ROLLING_ROWS + 1).over(w), F.lit(0))
        )

    out = (
        df.withColumn("_xh", _hundredths())
        .withColumn("_run_n", F.count(xh).over(running))
        .withColumn("_run_s", F.coalesce(F.sum(xh).over(running), F.lit(0)).cast(HUNDREDTHS))
        .withColumn(
            "_run_q",
            F.coalesce(F.sum((xh * xh).cast(HUNDREDTHS)).over(running), F.lit(0)).cast(HUNDREDTHS),
        )
        .withColumn("rolling_observation", prior("_run_n").cast("bigint"))
        .withColumn("_roll_sum", prior("_run_s").cast(HUNDREDTHS))
        .withColumn("_roll_sq", prior("_run_q").cast(HUNDREDTHS))
    )
    n = F.col("rolling_observation")
    s = F.col("_roll_sum")
    q = F.col("_roll_sq")
    out = out.withColumn("_roll_spread", (n * q - s * s).cast(HUNDREDTHS))
    spread = F.col("_roll_spread")  # n*Q - S*S, exact
    radicand = (spread * n).cast("double") / (n - 1)
    numerator = (n * xh - s).cast("double")
    z = F.when(xh.isNotNull() & (n >= 2) & (spread != 0), numerator / F.sqrt(radicand))
    mean = F.when(n > 0, s.cast("double") / (n * 100))
    stddev = F.when(n >= 2, F.sqrt(spread.cast("double") / (n * (n - 1))) / 100)
    return out.select(
        *[c for c in df.columns],
        "rolling_observation",
        mean.alias("rolling_avg_variation"),
        stddev.alias("rolling_stddev_variation"),
        round_half_away(z).alias("self_zscore"),
        "_xh",
    )


def market_day_moments(changes: DataFrame) -> DataFrame:
    """Exact count, sum and sum of squares of the changes per market and day.

    Returns ``market, date, _n, _s, _q`` with the sums in integer hundredths;
    warm-up rows count.  Partial aggregation runs before the shuffle.
    """
    xh = F.col("_xh")
    return changes.groupBy("market", "date").agg(
        F.count(xh).alias("_n"),
        F.sum(xh).cast(HUNDREDTHS).alias("_s"),
        F.sum((xh * xh).cast(HUNDREDTHS)).cast(HUNDREDTHS).alias("_q"),
    )


def moments_as_columns(moments: DataFrame) -> DataFrame:
    """Market-day moments in the units of the change: sum_x, count_x, sum_sq_x."""
    return moments.select(
        "market",
        "date",
        (F.col("_s").cast("double") / 100).alias("sum_x"),
        F.col("_n").alias("count_x"),
        (F.col("_q").cast("double") / 10000).alias("sum_sq_x"),
    )


def with_peer_stats(
    changes: DataFrame,
    moments: DataFrame,
    moments_rows: int | None = None,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Add the leave-one-out peer statistics and the market z-score.

    With N, S and Q the market-day count, sum and sum of squares, the others
    of a row are m = N - 1 values with sum S' = S - x and sum of squares
    Q' = Q - x*x.  Their population variance is (m*Q' - S'*S') / m^2, and the
    z-score is ``(m*x - S') / sqrt(m*Q' - S'*S')``.
    """
    joined = join_small(
        changes,
        moments,
        ["market", "date"],
        "left",
        small_rows=moments_rows,
        limit=broadcast_limit,
    )
    xh = F.col("_xh")
    m = F.col("_n") - 1
    s_other = (F.col("_s") - xh).cast(HUNDREDTHS)
    q_other = (F.col("_q") - xh * xh).cast(HUNDREDTHS)
    has_others = xh.isNotNull() & (m >= 1)
    spread = F.when(has_others, (m * q_other - s_other * s_other).cast(HUNDREDTHS))
    z = F.when(
        has_others & (spread != 0),
        (m * xh - s_other).cast("double") / F.sqrt(spread.cast("double")),
    )
    return joined.select(
        *[c for c in changes.columns if c != "_xh"],
        F.col("_n").alias("market_day_count"),
        F.when(has_others, s_other.cast("double") / (m * 100)).alias("peer_mean"),
        (spread.cast("double") / (m * m * 10000)).alias("peer_variance"),
        (F.sqrt(spread.cast("double")) / (m * 100)).alias("peer_stddev"),
        round_half_away(z).alias("daily_market_zscore"),
    )


def feature_frame(
    bars: DataFrame,
    series_key: str = "ticker",
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Every intermediate column of the features, one row per reduced bar.

    Columns: market, ticker, date, close, previous_close, daily_variation_pct,
    rolling_observation, rolling_avg_variation, rolling_stddev_variation,
    self_zscore, market_day_count, peer_mean, peer_variance, peer_stddev,
    daily_market_zscore.  Selecting a subset lets Catalyst prune the rest.
    """
    changes = with_rolling_stats(
        with_daily_variation(reduce_daily_bars(bars, series_key), series_key), series_key
    )
    # The moments side has one row per (market, date) of the input; count
    # those keys on the two pruned columns to decide on a broadcast.
    moments_rows = bars.select("market", "date").distinct().count()
    return with_peer_stats(
        changes,
        market_day_moments(changes),
        moments_rows=moments_rows,
        broadcast_limit=broadcast_limit,
    )


def stock_features(
    bars: DataFrame,
    series_key: str = "ticker",
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """The gold feature table: one row per (market, ticker, date) of the bars."""
    frame = feature_frame(bars, series_key, broadcast_limit)
    return frame.select(
        "market",
        "ticker",
        "date",
        F.col("close").alias("today_close"),
        "daily_variation_pct",
        "self_zscore",
        "rolling_observation",
        "daily_market_zscore",
    )


def market_day_breadth(changes: DataFrame) -> DataFrame:
    """How broadly each market moved each day.

    Per (market, date): ``tickers`` with a non-null change, their exact mean
    change, the counts of advancing and declining tickers and the breadth
    (advancers - decliners) / tickers.  Market-wide moves show as a large
    mean change with a breadth near 1 or -1.  One partially aggregated
    ``groupBy``; ``changes`` needs ``daily_variation_pct``.
    """
    x = F.col("daily_variation_pct")
    xh = to_hundredths("daily_variation_pct")
    daily = changes.groupBy("market", "date").agg(
        F.count(x).alias("tickers"),
        F.sum(xh).cast(HUNDREDTHS).alias("_s"),
        F.count_if(x > 0).cast("bigint").alias("advancers"),
        F.count_if(x < 0).cast("bigint").alias("decliners"),
    )
    tickers = F.col("tickers")
    return daily.select(
        "market",
        "date",
        "tickers",
        F.when(tickers > 0, F.col("_s").cast("double") / (tickers * 100)).alias("mean_change"),
        "advancers",
        "decliners",
        F.when(tickers > 0, (F.col("advancers") - F.col("decliners")) / tickers).alias("breadth"),
    )
