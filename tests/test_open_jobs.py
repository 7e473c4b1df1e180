"""Laws of the jobs whose output is not fixed row by row."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import data_dir
from tickwatch.operators.reports import Selection, join_features_scores
from tickwatch.plans import jobs
from tickwatch.plans.report import anomaly_report
from tickwatch.operators.features import stock_features
from tickwatch.plans.gold import gold_anomalies
from tickwatch.session import materialize
from tickwatch.sources.tables import read_table
from tickwatch.sources.universe import ticker_universe

SMALL = "sf0.01"


def test_wide_scan_keeps_universe_columns_and_every_row(spark):
    tables = data_dir(SMALL)
    panels = read_table(spark, tables, "us_panels")
    got = jobs.scan_wide_quotes_job(spark, tables)
    symbols = {r["symbol"] for r in ticker_universe(read_table(spark, tables, "watchlists"), "eua").collect()}
    expected = sorted(c for c in panels.columns if c not in ("panel_id", "date") and c.upper().replace("_", "-") in symbols)
    assert got.columns == ["panel_id", "date", *expected]
    assert got.count() == panels.count()


def test_report_sections_agree(spark):
    bars = read_table(spark, data_dir(SMALL), "daily_bars")
    features = materialize(stock_features(bars))
    scores = materialize(gold_anomalies(features))
    report = anomaly_report(features, scores, Selection(market="eua"))
    summary = report.ticker_summary()
    assert summary.agg(F.sum("anomalies")).first()[0] == report.table.count()
    assert summary.agg(F.sum("days")).first()[0] == report.series.count()
    counts = report.counts.first()
    joined = join_features_scores(features, scores)
    assert counts["eua_anomalies"] == joined.where("market = 'eua' AND anomaly_flag = -1").count()
