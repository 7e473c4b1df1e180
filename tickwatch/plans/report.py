"""The dashboard's data: counts, choices, price series and ranked anomalies."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.operators.filters import eligible_rows
from tickwatch.operators.reports import (
    Selection,
    anomaly_counts,
    anomaly_table,
    apply_selection,
    join_features_scores,
    price_series,
    selection_options,
)
from tickwatch.session import materialize


SECTION_COLUMNS = [
    "section", "total_anomalies", "brasil_anomalies", "eua_anomalies", "market", "tickers", "is_default",
    "first_date", "last_date", "ticker", "date", "today_close", "anomaly_close", "daily_variation_pct",
    "self_zscore", "daily_market_zscore", "anomaly_score", "position",
]


@dataclass
class AnomalyReport:
    """Every dataset the dashboard shows for one selection."""

    counts: DataFrame
    options: DataFrame
    series: DataFrame
    table: DataFrame

    def sections(self) -> DataFrame:
        """All datasets in one table: ``section`` names each row's dataset, and
        the columns of the others are null."""
        counts, *others = (
            getattr(self, name).withColumn("section", F.lit(name)) for name in ("counts", "options", "series", "table")
        )
        for other in others:
            counts = counts.unionByName(other, allowMissingColumns=True)
        return counts.select(*SECTION_COLUMNS)

    def ticker_summary(self) -> DataFrame:
        """One row per selected ticker: days shown, anomalies, date span and
        the lowest anomaly score among its flagged days."""
        per_ticker = self.series.groupBy("ticker").agg(
            F.count(F.lit(1)).alias("days"),
            F.count("anomaly_close").alias("anomalies"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        worst = self.table.groupBy("ticker").agg(F.min("anomaly_score").alias("lowest_score"))
        return per_ticker.join(worst, "ticker", "left")


def anomaly_report(features: DataFrame, scores: DataFrame, selection: Selection = Selection()) -> AnomalyReport:
    """Build the report from stored features and scores.

    The join is computed once and materialised, since the counts, the
    selection and both views read it.  Counts are taken before the
    selection.
    """
    joined = materialize(join_features_scores(features, scores))
    scored = eligible_rows(features)
    selected = materialize(apply_selection(joined, scored, selection))
    return AnomalyReport(
        counts=anomaly_counts(joined),
        options=selection_options(scored),
        series=price_series(selected),
        table=anomaly_table(selected),
    )
