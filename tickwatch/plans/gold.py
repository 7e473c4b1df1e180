"""Gold layer: features of every bar and the per-market anomaly scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.operators.features import stock_features
from tickwatch.operators.filters import MODEL_FEATURES, eligible_rows
from tickwatch.operators.forest import ForestParams, ForestRun, run_forest

SCORE_COLUMNS = [
    "market",
    "ticker",
    "date",
    *MODEL_FEATURES,
    "anomaly_flag",
    "anomaly_score",
]


def gold_stock_features(bars: DataFrame) -> DataFrame:
    """Percent change and both z-scores of every (market, ticker, date) bar."""
    return stock_features(bars)


def forest_over_features(
    features: DataFrame, params: ForestParams = ForestParams(), exact: bool = True
) -> ForestRun:
    """Run the per-market forest over the eligible rows of ``features``."""
    return run_forest(eligible_rows(features), params, exact=exact)


def gold_anomalies(
    features: DataFrame, params: ForestParams = ForestParams(), exact: bool = True
) -> DataFrame:
    """Scores and flags of the eligible feature rows, one forest per market."""
    run = forest_over_features(features, params, exact)
    return run.scored.select(*SCORE_COLUMNS)


def union_scored_markets(
    features: DataFrame, params: ForestParams = ForestParams()
) -> DataFrame:
    """The scores of all markets in one table.

    Every step of the forest is keyed by market, so one run samples, fits and
    scores each market apart, as separate runs would.
    """
    return gold_anomalies(features, params)


def flag_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Rows scored in both runs whose anomaly flag differs.

    Each run refits the forest on its whole window, so adding a day moves
    every market's trees and threshold and can change the flag of a past
    day.  Returns the key, both flags and both scores.
    """
    key = ["market", "ticker", "date"]
    a = earlier.select(*key, F.col("anomaly_flag").alias("earlier_flag"), F.col("anomaly_score").alias("earlier_score"))
    b = later.select(*key, F.col("anomaly_flag").alias("later_flag"), F.col("anomaly_score").alias("later_score"))
    return a.join(b, key, "inner").where(F.col("earlier_flag") != F.col("later_flag"))
