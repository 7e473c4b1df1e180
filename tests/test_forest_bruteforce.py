"""The distributed forest equals a naive evaluation of the same definition."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import data_dir
from tickwatch.operators.features import stock_features
from tickwatch.operators.filters import MODEL_FEATURES, eligible_rows
from tickwatch.operators.forest import ForestParams, fit_model, forest_sample, market_sizes, run_forest, score_with_model, uniform_hash
from tickwatch.operators.forest_kernels import average_path_length, grow_tree, max_depth_for
from tickwatch.sources.tables import read_table

PARAMS = ForestParams(trees=20)


@pytest.fixture(scope="module")
def run(spark):
    bars = read_table(spark, data_dir("sf0.01"), "daily_bars")
    rows = eligible_rows(stock_features(bars))
    return rows, run_forest(rows, PARAMS)


def smallest_hashes(rows, params):
    """Each tree's sample as a plain ranking of all rows of its market."""
    every = rows.join(market_sizes(rows, params), "market").withColumn(
        "tree", F.explode(F.sequence(F.lit(0), F.lit(params.trees - 1)))
    )
    ranked = every.withColumn("_u", uniform_hash(params.seed)).withColumn(
        "_r", F.row_number().over(Window.partitionBy("market", "tree").orderBy("_u", "ticker", "date"))
    ).where(F.col("_r") <= F.col("psi"))
    return {tuple(r) for r in ranked.select("market", "tree", "ticker", "date").collect()}


def test_sample_is_the_smallest_hashes_of_the_market(run):
    rows, result = run
    expected = smallest_hashes(rows, PARAMS)
    got = {tuple(r) for r in result.sample.select("market", "tree", "ticker", "date").collect()}
    assert got == expected


def _walk(nodes, x):
    node = 0
    while nodes[node][0] >= 0:
        feature, threshold, _ = nodes[node]
        node = 2 * node + 1 if x[feature] <= threshold else 2 * node + 2
    return nodes[node][2]


def test_scores_equal_naive_traversal(run):
    _, result = run
    sample = result.sample.toPandas()
    scored = result.scored.toPandas()
    for market, group in scored.groupby("market"):
        market_sample = sample[sample.market == market]
        psi = int(market_sample.psi.iloc[0])
        forest = []
        for tree in range(PARAMS.trees):
            rows = market_sample[market_sample.tree == tree].sort_values(["ticker", "date"], kind="mergesort")
            x = rows[MODEL_FEATURES].to_numpy(dtype=np.float64)
            grown = grow_tree(x, market, tree, PARAMS.seed, max_depth_for(psi))
            forest.append({node: (f, t, p) for node, f, t, p, _ in grown})
        points = group[MODEL_FEATURES].to_numpy(dtype=np.float64)
        expected = []
        for x in points:
            mean_h = sum(_walk(nodes, x) for nodes in forest) / PARAMS.trees
            expected.append(-(2.0 ** (-mean_h / average_path_length(psi))) if psi > 1 else -0.5)
        np.testing.assert_allclose(group.raw_score.to_numpy(), np.array(expected), rtol=0, atol=1e-12)
        threshold = np.percentile(group.raw_score.to_numpy(), 3, method="linear")
        np.testing.assert_allclose(group.anomaly_score.to_numpy(), group.raw_score.to_numpy() - threshold, atol=1e-12)
        flags = np.where(group.raw_score.to_numpy() - threshold < 0, -1, 1)
        assert (group.anomaly_flag.to_numpy() == flags).all()
        assert (flags == -1).sum() == math.ceil(0.03 * (len(group) - 1)) or group.raw_score.nunique() < len(group)


def test_large_market_is_sampled_from_all_its_rows(spark):
    import random

    rng = random.Random(21)
    rows = spark.createDataFrame(
        [
            ("eua", f"T{i % 997}", i // 997, rng.random(), rng.random(), rng.random())
            for i in range(60_000)
        ],
        "market string, ticker string, day int, daily_variation_pct double, self_zscore double, daily_market_zscore double",
    ).withColumn("date", F.date_add(F.lit("2020-01-01").cast("date"), F.col("day"))).drop("day")
    params = ForestParams(trees=10, sample_size=64)
    for oversample in (4.0, 0.5):
        tight = ForestParams(trees=10, sample_size=64, oversample=oversample)
        got = {tuple(r) for r in forest_sample(rows, tight).select("market", "tree", "ticker", "date").collect()}
        assert got == smallest_hashes(rows, params)


def test_model_scores_markets_in_groups(run):
    rows, result = run
    model = fit_model(rows, PARAMS, node_limit=1)
    got = {(r.market, r.ticker, r.date): r.anomaly_flag for r in score_with_model(rows, model, PARAMS).collect()}
    assert got == {(r.market, r.ticker, r.date): r.anomaly_flag for r in result.scored.collect()}
