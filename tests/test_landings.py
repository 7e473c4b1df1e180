"""Versions of landed bars and report sections, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from helpers import assert_same_rows, data_dir, spark_rows
from tickwatch.operators.adjustments import adjustment_moves
from tickwatch.operators.bars import latest_landing_bars
from tickwatch.operators.landings import add_landings, bar_versions, run_readiness, stored_versions
from tickwatch.plans import jobs
from tickwatch.sources.store import TableStore
from tickwatch.sources.tables import read_table

QUOTES = (
    "ticker string, date timestamp_ntz, close double, high double, low double, open double, "
    "volume long, adj_close double, fetched_at timestamp"
)
DAY = dt.datetime(2024, 5, 6)


def landing(ticker, close, hours, days=0):
    """A bar of ``DAY`` plus ``days`` that lands ``hours`` after that day's midnight in UTC."""
    date = DAY + dt.timedelta(days=days)
    at = (date + dt.timedelta(hours=hours)).replace(tzinfo=dt.UTC)
    return (ticker, date, close, close, close, close, None if close is None else 10, close, at)


def test_late_landings_split_versions_in_any_order(spark, scratch_dir):
    closes = [1.0, 1.0, 2.0, 1.0, None, None, float("nan"), 3.0]
    landings = [landing(t, c, h, d) for t, d in [("A", 0), ("B", 0), ("A", 1)] for h, c in enumerate(closes)]
    whole = spark.createDataFrame(landings, QUOTES)
    expected = spark_rows(bar_versions(whole))
    first = sorted((r.version, r.close, r.valid_to is None) for r in bar_versions(whole).where("ticker = 'B'").collect() if r.close)
    assert first == [(1, 1.0, False), (2, 2.0, False), (3, 1.0, False), (6, 3.0, True)]
    random.Random(3).shuffle(landings)
    store = TableStore(spark, f"{scratch_dir}/versions")
    added = [add_landings(store, spark.createDataFrame(part * 2, QUOTES)) for part in itertools.batched(landings, 9)]
    assert sum(added) == len(landings)
    assert add_landings(store, whole) == 0
    assert_same_rows(spark_rows(stored_versions(store)), expected)


def test_versions_give_the_bars_known_at_any_time(spark):
    quotes = read_table(spark, data_dir("odd"), "us_quotes")
    versions = bar_versions(quotes)
    for at in ("2024-03-01 15:00:00Z", "2024-12-31 23:59:00Z"):
        known = latest_landing_bars(quotes.where(f"fetched_at <= timestamp'{at}'")).drop("fetched_at")
        current = versions.where(f"valid_from <= timestamp'{at}' AND (valid_to IS NULL OR valid_to > timestamp'{at}')")
        assert_same_rows(spark_rows(current, known.columns), spark_rows(known))


def test_readiness_counts_bars_at_each_run(spark):
    rows = [
        landing("A", 1.0, 20), landing("A", 1.0, 20), landing("B", 1.0, 21), landing("B", 2.0, 70),
        landing("C", 1.0, 22), landing("D", 1.0, 20), landing("D", None, 23), landing("A", None, 30, 1),
    ]
    got = run_readiness(spark.createDataFrame(rows, QUOTES)).collect()
    day = DAY.date()
    assert sorted(map(tuple, got)) == [
        (day, 0, 3, 2, 1), (day, 1, 3, 3, 2), (day, 3, 3, 3, 3), (day + dt.timedelta(days=1), 0, 0, 0, 0),
    ]
    assert run_readiness(spark.createDataFrame([], QUOTES)).collect() == []


def test_a_dividend_is_an_adjustment(spark):
    closes = [("eua", "A", DAY.date(), 100.0, 50.0), ("eua", "A", DAY.date() + dt.timedelta(days=3), 50.0, 50.0),
              ("eua", "B", DAY.date(), 100.0, 100.0), ("eua", "B", DAY.date() + dt.timedelta(days=1), 50.0, None)]
    got = adjustment_moves(spark.createDataFrame(closes, "market string, ticker string, date date, close double, adj_close double"))
    assert [tuple(r)[3:] for r in got.collect()] == [(-50.0, 0.0, -50.0)]


def test_report_sections_hold_the_reports_datasets(spark):
    sections = jobs.anomaly_report_sections_job(spark, data_dir("sf0.001")).collect()
    by_name = {name: [r for r in sections if r.section == name] for name in ("counts", "options", "series", "table")}
    assert sum(map(len, by_name.values())) == len(sections) and len(by_name["counts"]) == 1
    default = next(r for r in by_name["options"] if r.is_default)
    assert {r.ticker for r in by_name["series"]} == set(default.tickers)
    flagged = {(r.ticker, r.date) for r in by_name["series"] if r.anomaly_close is not None}
    assert flagged and flagged == {(r.ticker, r.date) for r in by_name["table"]}
    assert by_name["counts"][0].total_anomalies >= len(by_name["table"])
    assert all(r.total_anomalies is None for r in by_name["table"])
