"""Ingestion rules: universe cleaning, dates, lookback, feed unions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickwatch.functions.dates import epoch_to_date
from tickwatch.operators.bars import latest_landing_bars, merge_latest, union_feeds
from tickwatch.operators.filters import EmptySelectionError, lookback_window, require_non_empty
from tickwatch.operators.reshape import drop_adjusted_close, lowercase_columns, unpivot_quotes
from tickwatch.plans.bronze import bronze_us_quotes
from tickwatch.sources.universe import ticker_universe


def test_universe_cleaning(spark):
    rows = [
        (1, "eua", [" abc ", "ABC", None, "", "  ", "x-y"], dt.datetime(2024, 1, 1)),
        (2, "brasil", ["abc"], dt.datetime(2024, 1, 2)),
        (3, None, ["zzz"], dt.datetime(2024, 1, 3)),
        (4, "eua", [], dt.datetime(2024, 1, 4)),
        (5, "eua", ["abc"], dt.datetime(2024, 1, 5)),
    ]
    df = spark.createDataFrame(rows, "list_id bigint, market string, symbols array<string>, updated_at timestamp")
    got = sorted(tuple(r) for r in ticker_universe(df).collect())
    assert got == [("brasil", "ABC"), ("eua", "ABC"), ("eua", "X-Y")]
    assert [tuple(r) for r in ticker_universe(df, "brasil").collect()] == [("brasil", "ABC")]


@pytest.mark.parametrize("session_zone", ["UTC", "America/Sao_Paulo", "Asia/Tokyo"])
def test_epoch_dates_ignore_the_session_zone(spark, session_zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.createDataFrame([(1704160800,), (None,)], "s bigint")
        got = df.select(
            epoch_to_date("s").alias("utc"), epoch_to_date("s", "America/Sao_Paulo").alias("sp")
        ).collect()
        assert (got[0]["utc"], got[0]["sp"]) == (dt.date(2024, 1, 2), dt.date(2024, 1, 1))
        assert got[1]["utc"] is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_lookback_clamps_to_month_end(spark):
    days = [dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1), dt.date(2024, 5, 31), dt.date(2024, 6, 1)]
    rows = [(m, d) for m in ["brasil", "arg"] for d in days]
    df = spark.createDataFrame(rows, "market string, date date")
    got = sorted(tuple(r) for r in lookback_window(df, dt.date(2024, 5, 31)).collect())
    assert ("brasil", dt.date(2024, 2, 29)) not in got
    assert ("brasil", dt.date(2024, 3, 1)) in got
    assert ("arg", dt.date(2024, 2, 28)) in got
    assert all(d <= dt.date(2024, 5, 31) for _, d in got)


def test_require_non_empty(spark):
    df = spark.createDataFrame([("eua",)], "market string")
    assert require_non_empty(df, "bars").count() == 1
    with pytest.raises(EmptySelectionError, match="bars of nothing"):
        require_non_empty(df.where(F.lit(False)), "bars of nothing")


def test_union_feeds_fails_on_column_mismatch(spark):
    us = spark.createDataFrame([(dt.date(2024, 1, 2), 1.0, "A", "eua")], "date date, close double, ticker string, market string")
    br = us.withColumn("extra", F.lit(1))
    assert union_feeds(us, us).count() == 2
    with pytest.raises(ValueError, match="extra"):
        union_feeds(us, br)


def test_drop_adjusted_close_and_lowercase(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "Close double, `Adj Close` double")
    assert drop_adjusted_close(df).columns == ["Close"]
    plain = spark.createDataFrame([(1.0,)], "close double")
    assert drop_adjusted_close(plain).columns == ["close"]
    assert lowercase_columns(df).columns == ["close", "adj close"]


def test_unpivot_keeps_null_structs(spark):
    bar = "struct<close: double, high: double, low: double, open: double, volume: bigint, adj_close: double>"
    df = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 2), (1.0, 1.0, 1.0, 1.0, 5, None), None)],
        f"panel_id bigint, date timestamp_ntz, aaa_b {bar}, ccc {bar}",
    )
    got = {r["ticker"]: r["close"] for r in unpivot_quotes(df).collect()}
    assert got == {"AAA-B": 1.0, "CCC": None}


def test_latest_landing_merge_is_order_free(spark):
    schema = "ticker string, date timestamp_ntz, close double, high double, low double, open double, volume bigint, adj_close double, fetched_at timestamp"
    day = dt.datetime(2024, 1, 2)
    rows = [
        ("A", day, 1.0, 1.0, 1.0, 1.0, 1, 1.0, dt.datetime(2024, 1, 2, 15)),
        ("A", day, 2.0, 2.0, 1.0, 1.0, 9, 2.0, dt.datetime(2024, 1, 2, 22)),
        ("A", day, float("nan"), None, None, None, None, None, dt.datetime(2024, 1, 5)),
    ]
    whole = latest_landing_bars(spark.createDataFrame(rows, schema)).collect()
    assert whole[0]["close"] is None and whole[0]["fetched_at"].day == 5
    first = latest_landing_bars(spark.createDataFrame(rows[2:], schema))
    merged = merge_latest(first, spark.createDataFrame(rows[:2], schema)).collect()
    assert [tuple(r) for r in merged] == [tuple(r) for r in whole]


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Tokyo"])
def test_last_day_survives_in_any_session_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        bar = "struct<open: double, high: double, low: double, close: double, volume: long, adj_close: double>"
        panels = spark.sql(
            f"""SELECT 1L AS panel_id, CAST(day AS timestamp) AS date,
                       CAST(named_struct('open', 1, 'high', 1, 'low', 1, 'close', 1, 'volume', 1, 'adj_close', 1) AS {bar}) AS aaa
                FROM VALUES ('2024-12-30'), ('2024-12-31') AS days(day)"""
        )
        universe = spark.createDataFrame([("eua", "AAA")], "market string, symbol string")
        days = {str(r.day) for r in bronze_us_quotes(panels, universe).select(F.col("date").cast("date").alias("day")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert days == {"2024-12-30", "2024-12-31"}
