"""Laws of the per-market isolation forest."""

from __future__ import annotations

import datetime as dt
import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickwatch.operators import forest, forest_kernels
from tickwatch.operators.forest import ForestParams, raw_scores, run_forest
from tickwatch.operators.quantile import exact_percentiles

DAY = dt.date(2024, 1, 1)
SCHEMA = "market string, ticker string, date date, daily_variation_pct double, self_zscore double, daily_market_zscore double"


def _rows(spark, points, market="eua"):
    rows = [
        (market, f"T{i % 50}", DAY + dt.timedelta(days=i // 50), float(a), float(b), float(c))
        for i, (a, b, c) in enumerate(points)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_percentile_of_worked_example(spark):
    df = spark.createDataFrame([("m", v) for v in [1.0, 2.0, 4.0, 8.0]], "market string, v double")
    got = exact_percentiles(df, "market", "v", 0.03).collect()
    assert math.isclose(got[0]["percentile"], 1.09)


def test_exact_percentile_matches_pandas_with_refinement(spark):
    rng = random.Random(7)
    values = [rng.random() ** 3 for _ in range(5000)] + [0.5] * 300
    df = spark.createDataFrame([("m", v) for v in values], "market string, v double")
    got = exact_percentiles(df, "market", "v", 0.03, buckets=8, list_limit=100).collect()[0]
    s = sorted(values)
    h = 0.03 * (len(s) - 1)
    lo = math.floor(h)
    expected = s[lo] + (h - lo) * (s[math.ceil(h)] - s[lo])
    assert got["percentile"] == pytest.approx(expected, rel=0, abs=1e-15)


def test_flag_count_and_planted_outliers(spark):
    rng = random.Random(1)
    cluster = [(rng.gauss(0, 0.1), rng.gauss(0, 0.1), rng.gauss(0, 0.1)) for _ in range(500)]
    outliers = [(50.0 + i, -40.0 - i, 30.0 + i) for i in range(5)]
    df = _rows(spark, cluster + outliers)
    scored = run_forest(df).scored.toPandas()
    n = len(scored)
    assert n == 505
    flagged = scored[scored.anomaly_flag == -1]
    assert len(flagged) == math.ceil(0.03 * (n - 1))
    outlier_keys = {(f"T{i % 50}", DAY + dt.timedelta(days=i // 50)) for i in range(500, 505)}
    worst = scored.nsmallest(5, "raw_score")
    assert set(zip(worst.ticker, worst.date)) == outlier_keys
    assert ((scored.raw_score >= -1) & (scored.raw_score < 0)).all()


def test_identical_rows_are_never_flagged(spark):
    df = _rows(spark, [(1.0, 2.0, 3.0)] * 300)
    scored = run_forest(df).scored.toPandas()
    assert (scored.anomaly_score == 0).all()
    assert (scored.anomaly_flag == 1).all()


def test_markets_are_independent_and_order_free(spark):
    rng = random.Random(3)
    a = [(rng.gauss(0, 1), rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(400)]
    b = [(rng.gauss(5, 2), rng.gauss(0, 3), rng.gauss(1, 1)) for _ in range(300)]
    alone = run_forest(_rows(spark, a, "eua")).scored.select("ticker", "date", "anomaly_score").toPandas()
    both_df = _rows(spark, a, "eua").unionByName(_rows(spark, b, "brasil"))
    shuffled = both_df.repartition(7, F.rand(11)).orderBy(F.rand(5))
    both = run_forest(shuffled).scored.where("market = 'eua'").select("ticker", "date", "anomaly_score").toPandas()
    merged = alone.merge(both, on=["ticker", "date"], suffixes=("_a", "_b"))
    assert len(merged) == 400
    assert (merged.anomaly_score_a == merged.anomaly_score_b).all()


def test_sample_holds_psi_distinct_rows_per_tree(spark):
    rng = random.Random(5)
    df = _rows(spark, [(rng.random(), rng.random(), rng.random()) for _ in range(2000)])
    params = ForestParams(trees=10)
    sample = run_forest(df, params).sample.toPandas()
    sizes = sample.groupby("tree").size()
    assert len(sizes) == 10 and (sizes == 256).all()
    assert not sample.duplicated(["tree", "ticker", "date"]).any()


def test_small_market_puts_every_row_in_every_tree(spark):
    df = _rows(spark, [(float(i), 0.0, 1.0) for i in range(40)])
    sample = run_forest(df, ForestParams(trees=5)).sample.toPandas()
    assert (sample.groupby("tree").size() == 40).all()


def test_hundred_distinct_scores_give_three_flags(spark):
    rng = random.Random(9)
    df = _rows(spark, [(rng.random(), rng.random() * 3, rng.random() * 7) for _ in range(100)])
    scored = run_forest(df).scored.toPandas()
    if scored.raw_score.nunique() == 100:
        assert (scored.anomaly_flag == -1).sum() == 3


@pytest.mark.parametrize("rows_beside_trees", [200_000, 60])
def test_scoring_beside_the_trees_changes_nothing(spark, monkeypatch, rows_beside_trees):
    monkeypatch.setattr(forest, "ROWS_BESIDE_TREES", rows_beside_trees)
    rng = random.Random(13)
    rows = _rows(spark, [(rng.random(), rng.random(), rng.random()) for _ in range(300)], "eua")
    for k in range(40):
        points = [(rng.random(), rng.random(), rng.random()) for _ in range(k + 1)]
        rows = rows.unionByName(_rows(spark, points, f"market {k}"))
    rows = rows.withColumn("row", F.lit("extra"))
    run = run_forest(rows, ForestParams(trees=5))
    whole = raw_scores(rows, run.nodes, ForestParams(trees=5)).toPandas()
    beside = raw_scores(rows, run.nodes, ForestParams(trees=5), node_limit=1).toPandas()
    merged = whole.merge(beside, on=["market", "ticker", "date"])
    assert len(merged) == len(whole) == len(beside) == 300 + 820
    assert (merged.raw_score_x == merged.raw_score_y).all()


def test_one_market_of_trees_is_held_at_a_time(monkeypatch):
    held = []
    pack = forest_kernels.pack_market
    monkeypatch.setattr(forest_kernels, "pack_market", lambda n, t: held.append(len(n)) or pack(n, t))
    leaf = {"tree": 0, "node": 0, "feature": -1, "threshold": 0.0, "path": 0.0, "size": 1}
    row = {"a": 1.0}
    groups = [
        [{"market": f"m{k}", "group": 0, "node": leaf, "row": None}]
        + [{"market": f"m{k}", "group": 0, "node": None, "row": row}] * 3
        for k in range(50)
    ]
    table = pa.Table.from_pylist([r for group in groups for r in group])
    got = list(forest_kernels.score_sorted(table.to_batches(max_chunksize=7), ["a"], 1))
    assert sum(len(b) for b in got) == 150 and held == [1] * 50


def test_flag_changes_lists_exactly_the_changed_rows(spark):
    from tickwatch.plans.gold import flag_changes

    rng = random.Random(17)
    points = [(rng.gauss(0, 1), rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(400)]
    earlier = run_forest(_rows(spark, points[:350]), ForestParams(trees=20)).scored
    later = run_forest(_rows(spark, points), ForestParams(trees=20)).scored
    got = flag_changes(earlier, later).toPandas()
    a, b = earlier.toPandas(), later.toPandas()
    merged = a.merge(b, on=["market", "ticker", "date"])
    changed = merged[merged.anomaly_flag_x != merged.anomaly_flag_y]
    assert len(got) == len(changed)
    assert set(zip(got.ticker, got.date)) == set(zip(changed.ticker, changed.date))


def test_approximate_threshold_laws(spark):
    rng = random.Random(23)
    df = _rows(spark, [(rng.gauss(0, 1), rng.gauss(0, 2), rng.gauss(0, 3)) for _ in range(3000)])
    scored = run_forest(df, ForestParams(trees=20), exact=False).scored.toPandas()
    offsets = (scored.anomaly_score - scored.raw_score).round(12).unique()
    assert len(offsets) == 1
    share = (scored.anomaly_flag == -1).mean()
    assert 0.02 <= share <= 0.04


def test_null_features_stay_out_and_a_third_market_is_scored(spark):
    from tickwatch.operators.filters import eligible_rows

    rng = random.Random(31)
    rows = [
        ("arg", f"A{i % 10}", DAY + dt.timedelta(days=i // 10), rng.random(), rng.random(), rng.random(), 14)
        for i in range(300)
    ] + [("arg", "NULLZ", DAY, None, 1.0, 1.0, 14), ("arg", "WARM", DAY, 1.0, 1.0, 1.0, 13)]
    features = spark.createDataFrame(
        rows, SCHEMA + ", rolling_observation bigint"
    )
    eligible = eligible_rows(features)
    assert eligible.count() == 300
    scored = run_forest(eligible, ForestParams(trees=10)).scored.toPandas()
    assert set(scored.market) == {"arg"} and len(scored) == 300
    assert (scored.anomaly_flag == -1).sum() == math.ceil(0.03 * 299)


def test_percentiles_of_many_groups(spark):
    df = spark.range(6000).select(
        (F.col("id") % 60).cast("string").alias("market"), F.pmod(F.xxhash64("id"), F.lit(997)).cast("double").alias("v")
    )
    got = exact_percentiles(df, "market", "v", 0.03, buckets=8, list_limit=150)
    expected = df.groupBy("market").agg(F.percentile("v", 0.03).alias("p"))
    rows = got.join(expected, "market").collect()
    assert len(rows) == 60 and all(abs(r["percentile"] - r["p"]) < 1e-9 for r in rows)
