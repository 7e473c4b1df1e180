"""Row filters of the pipeline and the report."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Months of history kept per market (12 for the US, 3 for Brazil).
DEFAULT_LOOKBACK_MONTHS = {"eua": 12, "brasil": 3}
MODEL_FEATURES = ["daily_variation_pct", "self_zscore", "daily_market_zscore"]
WARMED_UP_OBSERVATIONS = 14


class EmptySelectionError(ValueError):
    """Raised before any write when a selection of bars has no row."""


def lookback_window(
    bars: DataFrame,
    as_of: dt.date | str,
    months: Mapping[str, int] | None = None,
    date_column: str = "date",
) -> DataFrame:
    """Keep each market's recent history ending at ``as_of``.

    A row is kept when ``add_months(as_of, -months) < date <= as_of`` with its
    market's months (the day clamped to the month's end).  Markets without a
    setting keep every row dated up to ``as_of``.  A plain filter, pushed to
    the Parquet scan where the date is a column of the files.
    """
    months = DEFAULT_LOOKBACK_MONTHS if months is None else months
    # A timestamp's day is the one it is written with, in any session time zone.
    as_of = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    as_of_col = F.lit(as_of).cast("date")
    day = F.col(date_column).cast("date")
    cutoff = None
    for market, n in months.items():
        bound = F.add_months(as_of_col, -int(n))
        cutoff = (
            F.when(F.col("market") == F.lit(market), bound)
            if cutoff is None
            else cutoff.when(F.col("market") == F.lit(market), bound)
        )
    keep = day <= as_of_col
    if cutoff is not None:
        keep = keep & (cutoff.isNull() | (day > cutoff))
    return bars.where(keep)


def require_non_empty(df: DataFrame, what: str) -> DataFrame:
    """Return ``df`` unchanged, or raise :class:`EmptySelectionError` naming
    the selection when it has no row.  Uses ``isEmpty``, which stops at the
    first row found."""
    if df.isEmpty():
        raise EmptySelectionError(f"no rows in {what}; nothing was written")
    return df


def filter_market(bars: DataFrame, market: str) -> DataFrame:
    """Rows whose market equals ``market`` exactly."""
    return bars.where(F.col("market") == F.lit(market))


def filter_warmed_up(features: DataFrame, observations: int = WARMED_UP_OBSERVATIONS) -> DataFrame:
    """Feature rows whose previous 14 changes are all present."""
    return features.where(F.col("rolling_observation") == observations).select(
        "market", "ticker", "date", *MODEL_FEATURES
    )


def eligible_rows(features: DataFrame, observations: int = WARMED_UP_OBSERVATIONS) -> DataFrame:
    """Rows the forest fits and scores: warmed up, with no null feature."""
    warmed = filter_warmed_up(features, observations)
    return warmed.where(F.greatest(*[F.col(c).isNull() for c in MODEL_FEATURES]) == F.lit(False))


def split_by_market(rows: DataFrame, markets: Sequence[str] = ("brasil", "eua")) -> DataFrame:
    """Rows of the listed markets (compared exactly), tagged with ``part``.

    The market then serves as the grouping key of every per-market step, so
    the markets are modelled apart without separate DataFrames.
    """
    return rows.where(F.col("market").isin(list(markets))).withColumn("part", F.col("market"))


def filter_anomalies(rows: DataFrame) -> DataFrame:
    """Rows the model flagged (``anomaly_flag = -1``)."""
    return rows.where(F.col("anomaly_flag") == -1)
