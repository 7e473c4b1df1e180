"""Report queries over the stored features and scores.

Every report reads the inner join of features and scores on (ticker, date)
(:func:`join_features_scores`), so warm-up rows without a score are absent
from all of them.  Selections are applied after features and scoring, so a
user's choice never changes a value.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.operators.filters import filter_anomalies
from tickwatch.operators.ranking import global_rank

JOINED_COLUMNS = [
    "ticker",
    "date",
    "market",
    "today_close",
    "daily_variation_pct",
    "self_zscore",
    "daily_market_zscore",
    "anomaly_flag",
    "anomaly_score",
]
TABLE_COLUMNS = [
    "ticker",
    "date",
    "today_close",
    "daily_variation_pct",
    "self_zscore",
    "daily_market_zscore",
    "anomaly_score",
]


def join_features_scores(features: DataFrame, scores: DataFrame) -> DataFrame:
    """Inner join on ticker and date only: market, close and features from the
    features row, flag and score from the scores row.  A ticker listed in two
    markets pairs each of its features rows of a day with both score rows."""
    f = features.select(
        "ticker", "date", "market", "today_close",
        "daily_variation_pct", "self_zscore", "daily_market_zscore",
    )
    s = scores.select("ticker", "date", "anomaly_flag", "anomaly_score")
    return f.join(s, ["ticker", "date"], "inner").select(*JOINED_COLUMNS)


def anomaly_counts(joined: DataFrame) -> DataFrame:
    """Total, Brazilian and US anomaly counts over all joined rows; 0 when none."""
    flagged = F.col("anomaly_flag") == -1
    return joined.agg(
        F.count_if(flagged).cast("bigint").alias("total_anomalies"),
        F.count_if(flagged & (F.col("market") == "brasil")).cast("bigint").alias("brasil_anomalies"),
        F.count_if(flagged & (F.col("market") == "eua")).cast("bigint").alias("eua_anomalies"),
    )


def distinct_markets(scored: DataFrame) -> DataFrame:
    """Markets with at least one scored row."""
    return scored.select("market").distinct()


def distinct_tickers(scored: DataFrame, market: str = "eua") -> DataFrame:
    """Scored tickers of one market, compared exactly."""
    return scored.where(F.col("market") == F.lit(market)).select("ticker").distinct()


def date_bounds(scored: DataFrame) -> DataFrame:
    """First and last scored date over all markets (null when none)."""
    return scored.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def selection_options(scored: DataFrame) -> DataFrame:
    """Per scored market: its sorted tickers, whether it is the default market
    (first in code-point order) and the default date range."""
    bounds = scored.agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min("market").alias("first_market"),
    ).first()
    per_market = (
        scored.select("market", "ticker")
        .distinct()
        .groupBy("market")
        .agg(F.array_sort(F.collect_list("ticker")).alias("tickers"))
    )
    first_market = bounds["first_market"]
    return per_market.select(
        "market",
        "tickers",
        (F.col("market") == F.lit(first_market)).alias("is_default"),
        F.lit(bounds["first_date"]).cast("date").alias("first_date"),
        F.lit(bounds["last_date"]).cast("date").alias("last_date"),
    )


@dataclass(frozen=True)
class Selection:
    """The user's choice: market, tickers (None for every scored ticker of the
    market) and an inclusive date range."""

    market: str | None = None
    tickers: Sequence[str] | None = None
    first_date: dt.date | None = None
    last_date: dt.date | None = None


def resolve_selection(scored: DataFrame, selection: Selection) -> tuple[str | None, DataFrame | list, object, object]:
    """Fill the selection's defaults from the scored rows.

    The default market is the first scored market in code-point order, the
    default tickers every scored ticker of it (kept as a DataFrame, joined
    rather than collected) and the default range the scored date bounds.
    """
    market = selection.market
    if market is None:
        market = scored.agg(F.min("market").alias("m")).first()["m"]
    first, last = selection.first_date, selection.last_date
    if first is None or last is None:
        bounds = date_bounds(scored).first()
        first = bounds["first_date"] if first is None else first
        last = bounds["last_date"] if last is None else last
    if selection.tickers is None:
        tickers = distinct_tickers(scored, market) if market is not None else []
    else:
        tickers = list(selection.tickers)
    return market, tickers, first, last


def apply_selection(joined: DataFrame, scored: DataFrame, selection: Selection) -> DataFrame:
    """Joined rows of the selection: market equal, ticker listed, date within
    the inclusive range.  An empty ticker list gives no rows."""
    market, tickers, first, last = resolve_selection(scored, selection)
    if market is None or first is None or last is None:
        return joined.where(F.lit(False))
    rows = joined.where(
        (F.col("market") == F.lit(market))
        & F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    )
    if isinstance(tickers, DataFrame):
        return rows.join(tickers, "ticker", "left_semi").select(*joined.columns)
    if not tickers:
        return joined.where(F.lit(False))
    return rows.where(F.col("ticker").isin(tickers))


def anomaly_table(selected: DataFrame) -> DataFrame:
    """Flagged rows of a selection, most anomalous first, with ``position``."""
    flagged = filter_anomalies(selected).select(*TABLE_COLUMNS)
    return global_rank(
        flagged,
        [F.col("anomaly_score").asc(), F.col("ticker").asc(), F.col("date").asc()],
        "position",
    )


def price_series(selected: DataFrame) -> DataFrame:
    """Close by day per selected ticker, ``anomaly_close`` set on flagged days."""
    return selected.select(
        "ticker",
        "date",
        "today_close",
        F.when(F.col("anomaly_flag") == -1, F.col("today_close")).alias("anomaly_close"),
    )


def unusual_moves_ranked(warmed_up: DataFrame) -> DataFrame:
    """Warmed-up moves ranked by absolute self z-score, largest first.

    Rows with a null self z-score come last; ties go to ticker, date, then
    market.  Ranks are global, gap-free and computed without a
    single-partition window.
    """
    order = [
        F.abs(F.col("self_zscore")).desc_nulls_last(),
        F.col("ticker").asc(),
        F.col("date").asc(),
        F.col("market").asc(),
    ]
    return global_rank(warmed_up, order, "move_rank").select(
        "market", "ticker", "date", "daily_variation_pct", "self_zscore",
        "daily_market_zscore", "move_rank",
    )


def feature_drift(scored: DataFrame) -> DataFrame:
    """Per market and calendar month of the scored rows: their count and the
    mean and population deviation of each model feature.

    A refit each day sees the whole window, so a month whose moves differ
    from the rest shifts every threshold; this shows when that happens.
    """
    month = F.trunc("date", "month").alias("month")
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in ["daily_variation_pct", "self_zscore", "daily_market_zscore"]:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_pop(c).alias(f"{c}_stddev")]
    return scored.groupBy("market", month).agg(*aggs)


def anomaly_rate_by_ticker(joined: DataFrame) -> DataFrame:
    """Per market and ticker of the joined rows: scored days, flagged days,
    the flagged share and the lowest anomaly score."""
    flagged = F.col("anomaly_flag") == -1
    return joined.groupBy("market", "ticker").agg(
        F.count(F.lit(1)).alias("scored_days"),
        F.count_if(flagged).cast("bigint").alias("flagged_days"),
        (F.count_if(flagged) / F.count(F.lit(1))).alias("flagged_share"),
        F.min("anomaly_score").alias("lowest_score"),
    )
