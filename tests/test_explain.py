"""Reasons of flagged moves and what followed them, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

from helpers import assert_same_rows, rows_of, spark_rows
from tickwatch.operators.explain import anomaly_aftermath, anomaly_reasons
from tickwatch.operators.filters import MODEL_FEATURES

SCORES = (
    "market string, ticker string, date date, daily_variation_pct double, self_zscore double, "
    "daily_market_zscore double, anomaly_flag long, anomaly_score double"
)
DAY = dt.date(2024, 1, 1)


def made_up_scores():
    """Scored rows with many ties, zero moves and large values, made up for the test."""
    rng = random.Random(21)
    rows = []
    for market, count in (("eua", 600), ("brasil", 90), ("arg", 1)):
        for i in range(count):
            values = [round(rng.choice([0.0, -0.0, 1.5, -1.5, rng.gauss(0, 3), rng.gauss(0, 90)]), 2) for _ in range(3)]
            flag = -1 if rng.random() < 0.1 or market == "arg" else 1
            rows.append((market, f"{market}{i % 6}", DAY + dt.timedelta(days=i // 6), *values, flag, rng.random() - 1))
    return rows


def test_reasons_match_counts_over_the_market(spark):
    rows = made_up_scores()
    expected = []
    for row in rows:
        if row[6] == -1:
            market = [r for r in rows if r[0] == row[0]]
            rarity = [sum(abs(r[c]) >= abs(row[c]) for r in market) / len(market) for c in (3, 4, 5)]
            expected.append((*row[:3], row[7], *rarity, MODEL_FEATURES[rarity.index(min(rarity))]))
    got = anomaly_reasons(spark.createDataFrame(rows, SCORES))
    assert got.columns[-4:] == ["variation_rarity", "self_rarity", "market_rarity", "main_feature"]
    assert_same_rows(spark_rows(got), rows_of([dict(zip(got.columns, r)) for r in expected], got.columns))


def test_rarities_of_the_worked_example(spark):
    rows = [("m", "T", DAY + dt.timedelta(days=k), v, 0.0, 0.0, -1, -1.0) for k, v in enumerate([1.0, -2.0, 2.0, 5.0])]
    got = anomaly_reasons(spark.createDataFrame(rows, SCORES)).orderBy("date").collect()
    assert [r.variation_rarity for r in got] == [1, 0.75, 0.75, 0.25]
    assert [r.main_feature for r in got] == ["daily_variation_pct"] * 4


def test_aftermath_matches_the_later_closes(spark):
    rng = random.Random(8)
    scores = made_up_scores()
    # Closes of every day, unscored days among them; some are missing or zero.
    series = {
        ticker: [(DAY + dt.timedelta(days=k), rng.choice([None, 0.0, 10.0, 11.0, 9.5, 12.0])) for k in range(110)]
        for ticker in {r[1] for r in scores}
    }
    features = [(ticker.rstrip("0123456789"), ticker, d, c) for ticker, days in series.items() for d, c in days]
    groups = defaultdict(list)
    for market, ticker, date, x, _, _, flag, _ in scores:
        at = (date - DAY).days
        close = series[ticker][at][1]
        for horizon in (1, 5, 20):
            later = series[ticker][at + horizon][1] if at + horizon < 110 else None
            if close and later is not None:
                pct = (later - close) / close * 100
                direction = "up" if x > 0 else "down" if x < 0 else "flat"
                groups[(market, direction, horizon)].append((pct, pct * x < 0, flag == -1))

    def summary(moves, direction):
        if not moves:
            return 0, None, None
        reversed_share = None if direction == "flat" else sum(m[1] for m in moves) / len(moves)
        return len(moves), math.fsum(m[0] for m in moves) / len(moves), reversed_share

    expected = [
        (*key, *summary(moves, key[1]), *summary([m for m in moves if m[2]], key[1])) for key, moves in groups.items()
    ]
    got = anomaly_aftermath(
        spark.createDataFrame(features, "market string, ticker string, date date, today_close double"),
        spark.createDataFrame(scores, SCORES),
    )
    assert_same_rows(spark_rows(got), rows_of([dict(zip(got.columns, r)) for r in expected], got.columns))
