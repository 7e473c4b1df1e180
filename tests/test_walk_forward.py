"""Scores by forests that know only earlier months."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from tickwatch.operators import forest_kernels
from tickwatch.operators.filters import MODEL_FEATURES
from tickwatch.operators.forest import ForestParams
from tickwatch.operators.walk_forward import WALK_FORWARD_COLUMNS, walk_forward_scores

PARAMS = ForestParams(trees=8, sample_size=32)
SCHEMA = "market string, ticker string, date date, daily_variation_pct double, self_zscore double, daily_market_zscore double"
LOOKBACK = {"eua": 12, "brasil": 3}


def eligible():
    """Made-up rows: 16 months of two markets, one without a lookback, and a gap in one."""
    rng = random.Random(4)
    rows = []
    for market, first, months in (("eua", 0, 16), ("brasil", 2, 9), ("arg", 5, 5)):
        for k in range(first, first + months):
            if (market, k) == ("brasil", 6):
                continue
            for i in range(rng.randrange(3, 30)):
                date = dt.date(2023 + k // 12, k % 12 + 1, i % 28 + 1)
                values = [round(rng.gauss(0, 2), 2) for _ in range(3)]
                rows.append((market, f"T{i}", date, *values))
    return rows


@pytest.fixture(scope="module")
def scores(spark):
    return walk_forward_scores(spark.createDataFrame(eligible(), SCHEMA), params=PARAMS).toPandas()


def training_rows(rows, market, fit_before):
    reach = LOOKBACK.get(market)
    first = pd.Timestamp(fit_before) - pd.DateOffset(months=reach or 999)
    return [r for r in rows if r[0] == market and first.date() <= r[2] < fit_before]


def test_each_month_learns_from_its_lookback(scores):
    rows = eligible()
    expected = {}
    for market, ticker, date, *_ in rows:
        n = len(training_rows(rows, market, date.replace(day=1)))
        if n:
            expected[(market, ticker, date)] = (date.replace(day=1), n)
    got = {(r.market, r.ticker, r.date): (r.fit_before, r.training_rows) for r in scores.itertuples()}
    assert list(scores.columns) == WALK_FORWARD_COLUMNS and len(scores) == len(expected)
    assert got == expected


def test_later_rows_change_nothing(spark, scores):
    for last in (dt.date(2023, 7, 31), dt.date(2024, 1, 31)):
        known = [r for r in reversed(eligible()) if r[2] <= last]
        earlier = walk_forward_scores(spark.createDataFrame(known, SCHEMA).repartition(5), params=PARAMS).toPandas()
        both = earlier.merge(scores[scores.date <= last], on=["market", "ticker", "date"], how="outer")
        assert len(both) == len(earlier) and (both.anomaly_score_x == both.anomaly_score_y).all()


def test_small_training_sets_give_the_forest_of_all_their_rows(scores):
    """With no more rows than a sample takes, every tree is grown on all of them."""
    rows = eligible()
    checked = 0
    for (market, fit_before), month in scores.groupby(["market", "fit_before"]):
        known = pd.DataFrame(training_rows(rows, market, fit_before), columns=["market", "ticker", "date", *MODEL_FEATURES])
        if len(known) > PARAMS.sample_size:
            continue
        known["market"] = f"{market}/{fit_before}"
        nodes = [
            forest_kernels.fit_group(known.assign(tree=t, psi=len(known)), PARAMS.seed, MODEL_FEATURES)
            for t in range(PARAMS.trees)
        ]
        trees = forest_kernels.pack_market(pd.concat(nodes), PARAMS.trees)
        score = lambda frame: forest_kernels.raw_scores(
            forest_kernels.mean_path_lengths(frame[MODEL_FEATURES].to_numpy(), trees), len(known)
        )
        expected = score(month) - np.percentile(score(known), 3)
        assert np.allclose(month.anomaly_score, expected, atol=1e-12)
        assert ((month.anomaly_flag == -1) == (month.anomaly_score < 0)).all()
        checked += 1
    assert checked >= 3


def test_no_rows(spark):
    assert walk_forward_scores(spark.createDataFrame([], SCHEMA), params=PARAMS).count() == 0
