"""Properties: the z-scores equal brute-force definitions, and neither row
order nor partitioning changes any feature."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import data_dir
from helpers import assert_same_rows, spark_rows
from tickwatch.functions.numeric import to_hundredths
from tickwatch.operators.features import market_day_moments, stock_features, with_peer_stats, with_rolling_stats
from tickwatch.sources.tables import read_table

DAY = dt.date(2024, 3, 1)
changes = st.lists(
    st.one_of(st.none(), st.integers(min_value=-5000, max_value=5000).map(lambda h: h / 100)),
    min_size=1,
    max_size=12,
)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


def r2(value: float) -> float:
    return float(Decimal(f"{value:.14e}").quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) + 0.0


def brute_market_z(xs):
    out = []
    for i, x in enumerate(xs):
        others = [Fraction(v).limit_denominator(100) for j, v in enumerate(xs) if j != i and v is not None]
        if x is None or not others:
            out.append(None)
            continue
        mean = sum(others) / len(others)
        var = sum((o - mean) ** 2 for o in others) / len(others)
        if var == 0:
            out.append(None)
            continue
        out.append(r2(float(Fraction(x).limit_denominator(100) - mean) / math.sqrt(var)))
    return out


def brute_self_z(xs):
    out = []
    for i, x in enumerate(xs):
        prior = [Fraction(v).limit_denominator(100) for v in xs[max(0, i - 14):i] if v is not None]
        if x is None or len(prior) < 2:
            out.append(None)
            continue
        mean = sum(prior) / len(prior)
        var = sum((p - mean) ** 2 for p in prior) / (len(prior) - 1)
        if var == 0:
            out.append(None)
            continue
        out.append(r2(float(Fraction(x).limit_denominator(100) - mean) / math.sqrt(var)))
    return out


@SETTINGS
@given(xs=changes)
def test_market_zscore_equals_brute_force(spark, xs):
    rows = [("eua", f"T{i:02d}", DAY, x) for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "market string, ticker string, date date, daily_variation_pct double")
    df = df.withColumn("_xh", to_hundredths("daily_variation_pct"))
    got = [r["daily_market_zscore"] for r in with_peer_stats(df, market_day_moments(df)).orderBy("ticker").collect()]
    assert got == brute_market_z(xs)


@SETTINGS
@given(xs=st.lists(st.one_of(st.none(), st.integers(-3000, 3000).map(lambda h: h / 100)), min_size=1, max_size=30))
def test_self_zscore_equals_brute_force(spark, xs):
    rows = [("eua", "A", DAY + dt.timedelta(days=i), 1.0, x) for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "market string, ticker string, date date, close double, daily_variation_pct double")
    got = [r["self_zscore"] for r in with_rolling_stats(df).orderBy("date").collect()]
    assert got == brute_self_z(xs)


def test_row_order_and_partitioning_change_nothing(spark):
    bars = read_table(spark, data_dir("sf0.001"), "daily_bars")
    expected = spark_rows(stock_features(bars))
    shuffled = bars.repartition(5, F.rand(3)).orderBy(F.rand(9))
    assert_same_rows(spark_rows(stock_features(shuffled)), expected)



def test_later_rows_never_change_earlier_features(spark):
    bars = read_table(spark, data_dir("sf0.001"), "daily_bars")
    cut = F.col("date") <= F.lit("2024-10-01").cast("date")
    early = spark_rows(stock_features(bars.where(cut)))
    assert_same_rows(early, spark_rows(stock_features(bars).where(cut)))


@SETTINGS
@given(
    values=st.lists(
        st.one_of(st.floats(-1, 0, allow_nan=False), st.sampled_from([-0.5, -0.25, -0.75])),
        min_size=1,
        max_size=400,
    ),
    fraction=st.sampled_from([0.0, 0.03, 0.5, 0.97, 1.0]),
)
def test_exact_percentile_equals_numpy(spark, values, fraction):
    import numpy as np

    from tickwatch.operators.quantile import exact_percentiles

    df = spark.createDataFrame([("m", float(v)) for v in values], "market string, v double")
    got = exact_percentiles(df, "market", "v", fraction, buckets=4, list_limit=8).first()["percentile"]
    expected = float(np.percentile(np.array(values, dtype=float), fraction * 100, method="linear"))
    assert math.isclose(got, expected, rel_tol=0, abs_tol=1e-12)


def test_global_rank_equals_pandas_over_many_partitions(spark):
    import random

    import pandas as pd

    from tickwatch.operators.ranking import global_rank

    rng = random.Random(4)
    rows = [(i, rng.choice([None, 1.0, 2.0, 2.0, 3.5])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id bigint, v double").repartition(7)
    ranked = global_rank(df, [F.col("v").desc_nulls_last(), F.col("id").asc()], "rank").toPandas()
    pdf = pd.DataFrame(rows, columns=["id", "v"])
    pdf["_null"] = pdf.v.isna()
    pdf = pdf.sort_values(["_null", "v", "id"], ascending=[True, False, True]).reset_index(drop=True)
    pdf["rank"] = range(1, len(pdf) + 1)
    merged = ranked.merge(pdf[["id", "rank"]], on="id", suffixes=("", "_expected"))
    assert len(merged) == 3000
    assert (merged["rank"] == merged["rank_expected"]).all()
