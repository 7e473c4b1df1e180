"""Worked examples of rounding, warm-up and both z-scores."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tickwatch.functions.numeric import to_hundredths
from tickwatch.operators.features import (
    feature_frame,
    market_day_moments,
    with_peer_stats,
    with_rolling_stats,
)
from tickwatch.operators.forest_kernels import average_path_length

DAY = dt.date(2024, 1, 1)


def _bars(spark, rows):
    schema = "index bigint, date date, open double, high double, low double, close double, volume bigint, ticker string, market string"
    return spark.createDataFrame(
        [(0, d, None, None, None, c, None, t, m) for (m, t, d, c) in rows], schema
    )


@pytest.mark.parametrize(
    "previous, close, expected",
    [
        (200.00, 200.25, 0.13),  # an exact tie rounds away from zero
        (1.60, 0.63, -60.63),  # a negative tie
        (8.00, 9.01, 12.63),  # 15 significant digits, not the raw double
        (8.00, 8.01, 0.12),  # stays below the tie at 15 digits
        (0.00, 5.00, None),  # zero previous close gives null
    ],
)
def test_percent_change_rounding(spark, previous, close, expected):
    bars = _bars(spark, [("eua", "A", DAY, previous), ("eua", "A", DAY + dt.timedelta(days=1), close)])
    rows = feature_frame(bars).orderBy("date").collect()
    assert rows[0]["daily_variation_pct"] is None
    assert rows[1]["daily_variation_pct"] == expected


def test_self_zscore_warm_up(spark):
    changes = [None] + [1.0, -1.0] * 7 + [5.0]
    rows = [("eua", "A", DAY + dt.timedelta(days=i), 10.0, x) for i, x in enumerate(changes)]
    df = spark.createDataFrame(rows, "market string, ticker string, date date, close double, daily_variation_pct double")
    got = with_rolling_stats(df).orderBy("date").collect()
    observations = [r["rolling_observation"] for r in got]
    z = [r["self_zscore"] for r in got]
    assert observations[:5] == [0, 0, 1, 2, 3]
    assert observations[14] == 13 and observations[15] == 14
    assert z[:3] == [None, None, None]
    assert z[3] == 0.71 and z[4] == -1.15 and z[14] == -1.04 and z[15] == 4.82


@pytest.mark.parametrize(
    "changes, expected",
    [
        ([1, 2, 3, 10], [-1.12, -0.69, -0.33, 9.80]),
        ([1, 2, 3, 10, None], [-1.12, -0.69, -0.33, 9.80, None]),
        ([0.3, 0.3, 0.3, 5], [-0.71, -0.71, -0.71, None]),
        ([1, 2], [None, None]),
        ([1], [None]),
    ],
)
def test_market_zscore_examples(spark, changes, expected):
    rows = [("eua", f"T{i}", DAY, float(x) if x is not None else None) for i, x in enumerate(changes)]
    df = spark.createDataFrame(rows, "market string, ticker string, date date, daily_variation_pct double")
    df = df.withColumn("_xh", to_hundredths("daily_variation_pct"))
    got = with_peer_stats(df, market_day_moments(df)).orderBy("ticker").collect()
    assert [r["daily_market_zscore"] for r in got] == expected


def test_identical_peers_have_zero_deviation(spark):
    rows = [("eua", f"T{i}", DAY, 0.1) for i in range(5)]
    df = spark.createDataFrame(rows, "market string, ticker string, date date, daily_variation_pct double")
    df = df.withColumn("_xh", to_hundredths("daily_variation_pct"))
    got = with_peer_stats(df, market_day_moments(df)).collect()
    assert all(r["peer_variance"] == 0.0 and r["peer_stddev"] == 0.0 for r in got)
    assert all(r["daily_market_zscore"] is None for r in got)


def test_average_path_length_constants():
    assert average_path_length(1) == 0
    assert average_path_length(2) == 1
    assert math.isclose(average_path_length(3), 1.207392, abs_tol=1e-6)
    assert math.isclose(average_path_length(256), 10.244771, abs_tol=1e-6)


def test_null_close_holds_back_warm_up(spark):
    closes = [100.0 + i for i in range(40)]
    closes[10] = None
    bars = _bars(spark, [("eua", "A", DAY + dt.timedelta(days=i), c) for i, c in enumerate(closes)])
    got = feature_frame(bars).orderBy("date").collect()
    x = [r["daily_variation_pct"] for r in got]
    assert x[10] is None and x[11] is None
    observations = [r["rolling_observation"] for r in got]
    # The null close at row 10 keeps the 15 rows after it below 14.
    assert all(o < 14 for o in observations[11:26])
    assert observations[26] == 14


def test_same_symbol_in_two_markets_interleaves(spark):
    bars = _bars(
        spark,
        [
            ("eua", "X", DAY, 10.0),
            ("brasil", "X", DAY, 20.0),
            ("eua", "X", DAY + dt.timedelta(days=1), 11.0),
        ],
    )
    got = {(r["market"], r["date"]): r["previous_close"] for r in feature_frame(bars).collect()}
    assert got[("brasil", DAY)] is None
    assert got[("eua", DAY)] == 20.0  # series order is date, then market
    assert got[("eua", DAY + dt.timedelta(days=1))] == 10.0


def test_nan_close_loses_to_number(spark):
    bars = _bars(spark, [("eua", "A", DAY, float("nan")), ("eua", "A", DAY, 5.0)])
    got = feature_frame(bars).collect()
    assert len(got) == 1 and got[0]["close"] == 5.0
