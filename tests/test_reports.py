"""Laws of the report queries over one run of features and scores."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from tickwatch.operators import reports
from tickwatch.operators.features import stock_features
from tickwatch.operators.filters import eligible_rows
from tickwatch.plans.gold import gold_anomalies
from tickwatch.session import materialize
from tickwatch.sources.tables import read_table


@pytest.fixture(scope="module")
def run(spark):
    features = materialize(stock_features(read_table(spark, data_dir("sf0.01"), "daily_bars")))
    scores = materialize(gold_anomalies(features))
    joined = materialize(reports.join_features_scores(features, scores))
    return features, scores, joined


def test_counts_follow_the_flag_law(run):
    _, scores, joined = run
    counts = reports.anomaly_counts(joined).first()
    assert counts["total_anomalies"] >= counts["brasil_anomalies"] + counts["eua_anomalies"]
    per_market = scores.groupBy("market").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("anomaly_flag") == -1).alias("flags")
    )
    for r in per_market.collect():
        assert r["flags"] == math.ceil(0.03 * (r["n"] - 1))


def test_counts_are_zero_without_flags(run):
    _, _, joined = run
    counts = reports.anomaly_counts(joined.where(F.col("anomaly_flag") == 1)).first()
    assert tuple(counts) == (0, 0, 0)


def test_anomaly_table_ranks_and_series_marks(run):
    features, _, joined = run
    scored = eligible_rows(features)
    selected = reports.apply_selection(joined, scored, reports.Selection())
    table = reports.anomaly_table(selected).orderBy("position").collect()
    assert [r["position"] for r in table] == list(range(1, len(table) + 1))
    keys = [(r["anomaly_score"], r["ticker"], r["date"]) for r in table]
    assert keys == sorted(keys)
    series = reports.price_series(selected)
    marked = series.where(F.col("anomaly_close").isNotNull()).count()
    assert marked == len(table)
    default_market = scored.agg(F.min("market")).first()[0]
    assert selected.where(F.col("market") != default_market).count() == 0


def test_empty_ticker_list_selects_nothing(run):
    features, _, joined = run
    chosen = reports.Selection(market="eua", tickers=[])
    assert reports.apply_selection(joined, eligible_rows(features), chosen).count() == 0


def test_rates_add_up_to_counts(run):
    _, _, joined = run
    rates = reports.anomaly_rate_by_ticker(joined)
    total = rates.agg(F.sum("flagged_days")).first()[0]
    assert total == reports.anomaly_counts(joined).first()["total_anomalies"]


def test_selection_options_agree_with_bounds(run):
    features, _, _ = run
    scored = eligible_rows(features)
    options = reports.selection_options(scored).collect()
    bounds = reports.date_bounds(scored).first()
    assert sum(r["is_default"] for r in options) == 1
    for r in options:
        assert r["tickers"] == sorted(r["tickers"])
        assert (r["first_date"], r["last_date"]) == (bounds["first_date"], bounds["last_date"])


def test_markets_scored_apart_equal_scored_together(spark, run):
    from tickwatch.plans.gold import union_scored_markets

    features, scores, _ = run
    apart = spark_rows_of(union_scored_markets(features))
    together = spark_rows_of(scores)
    assert apart == together


def spark_rows_of(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.select(*sorted(df.columns)).collect())
