"""Features that late and corrected landings change."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import assert_same_rows, data_dir, duck_for, rows_of, spark_rows
from tickwatch.operators.features import FEATURE_COLUMNS, stock_features
from tickwatch.operators.restatements import VALUES, closes_then_and_now, feature_changes, update_features
from tickwatch.plans import jobs
from tickwatch.plans.sql import load_sql
from tickwatch.sources.store import TableStore
from tickwatch.sources.tables import read_table

# The feature SQL reads this view: the latest landing of each bar known at a time.
BARS_KNOWN_AT = """
CREATE OR REPLACE VIEW daily_bars AS
SELECT 'eua' AS market, ticker, CAST(date AS DATE) AS date, close
FROM us_quotes
WHERE fetched_at <= TIMESTAMPTZ '{known_at}'
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC) = 1
"""


def features_known_at(con, known_at):
    con.execute(BARS_KNOWN_AT.format(known_at=known_at))
    result = con.sql(load_sql("gold_stock_features"))
    rows = [dict(zip(result.columns, row)) for row in result.fetchall()]
    return {(r["ticker"], r["date"]): {c: r[c] for c in VALUES} for r in rows}


@pytest.mark.parametrize("folder, known_at", [("sf0.01", "2024-12-01"), ("odd", "2024-12-01"), ("sf0.01", "2023-06-01")])
def test_changes_match_both_feature_sets(spark, folder, known_at):
    con = duck_for(data_dir(folder))
    old = features_known_at(con, f"{known_at} 00:00:00+00")
    new = features_known_at(con, "9999-01-01 00:00:00+00")
    last = max(date for _, date in old)
    rows = [
        {"ticker": key[0], "date": key[1], "change": "revised" if key in old else "added"}
        | {f"old_{c}": old[key][c] if key in old else None for c in VALUES}
        | {f"new_{c}": values[c] for c in VALUES}
        for key, values in new.items()
        if key[1] <= last and old.get(key) != values
    ]
    assert rows
    at = dt.datetime.fromisoformat(known_at).replace(tzinfo=dt.UTC)
    got = jobs.restated_features_job(spark, data_dir(folder), at)
    assert_same_rows(spark_rows(got), rows_of(rows, got.columns))


def test_update_gives_the_new_features_once(spark, scratch_dir):
    quotes = read_table(spark, data_dir("sf0.001"), "us_quotes")
    then, now = closes_then_and_now(quotes, dt.datetime(2024, 3, 1, tzinfo=dt.UTC))
    old, new = stock_features(then), stock_features(now)
    store = TableStore(spark, f"{scratch_dir}/restated")
    store.overwrite_partitions("features", old, "date")
    assert update_features(store, "features", new).count() == feature_changes(old, new).count() > 0
    last = old.selectExpr("max(date)").first()[0]
    stored = store.read_partitioned("features").select(*FEATURE_COLUMNS)
    assert_same_rows(spark_rows(stored), spark_rows(new.where(f"date <= '{last}'").select(*FEATURE_COLUMNS)))
    written = store._current_partitions("features")
    assert update_features(store, "features", new).count() == 0
    assert store._current_partitions("features") == written
