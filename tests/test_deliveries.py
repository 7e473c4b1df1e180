"""The accumulated history and the coverage of the feeds, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pyarrow.parquet as pq
import pytest
from test_payloads_bruteforce import _universe, expected

from helpers import assert_same_rows, data_dir, rows_of, spark_rows
from tickwatch.plans import jobs
from tickwatch.plans.history import KEY, PRICES, add_deliveries, price_history
from tickwatch.sources.store import TableStore
from tickwatch.sources.universe import ticker_universe, universe_from_json


def present(price):
    return price is not None and not math.isnan(price)


def delivered_bars(folder):
    """(market, symbol, date, order of delivery, bar) of every delivered close."""
    panels = pq.read_table(os.path.join(folder, "us_panels.parquet")).to_pylist()
    columns = {s.lower().replace("-", "_"): s for s in _universe(folder, "eua")}
    ends = {}
    for row in panels:
        if row["date"]:
            ends[row["panel_id"]] = max(ends.get(row["panel_id"], row["date"]), row["date"])
    for row in panels:
        for column in columns.keys() & row.keys():
            bar = row[column]
            if row["date"] and bar and present(bar["close"]):
                order = (ends[row["panel_id"]], row["panel_id"])
                yield "eua", columns[column], row["date"].date(), order, bar
    responses = {
        r["response_id"]: r for r in pq.read_table(os.path.join(folder, "br_responses.parquet")).to_pylist()
    }
    symbols = _universe(folder, "brasil")
    for bar in expected(folder)[0]:
        response = responses[bar["response_id"]]
        symbol = (bar["ticker"] or "").strip().upper()
        if response["status"] == 200 and symbol in symbols and bar["date"] is not None and present(bar["close"]):
            day = (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=bar["date"])).date()
            yield "brasil", symbol, day, (response["requested_at"], bar["response_id"], bar["position"]), bar


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_holds_the_latest_delivery_of_each_day(spark, folder):
    latest = {}
    for market, symbol, day, order, bar in delivered_bars(data_dir(folder)):
        key = (market, symbol, day)
        if key not in latest or order > latest[key][0]:
            latest[key] = (order, bar)
    rows = [dict(zip(KEY, key)) | {c: bar[c] for c in PRICES} for key, (_, bar) in latest.items()]
    got = jobs.accumulated_price_history_job(spark, data_dir(folder))
    assert_same_rows(spark_rows(got), rows_of(rows, [*KEY, *PRICES]))


def test_history_is_the_same_in_any_order_of_deliveries(spark, scratch_dir):
    """Made-up deliveries of overlapping windows, some with corrected bars."""
    chance = random.Random(6)
    deliveries = [
        [
            ("eua", ticker, dt.date(2024, 1, 20) + dt.timedelta(days=start + k), *[float(chance.randrange(9))] * 4, 1, start, n, 0)
            for ticker in ("AAA", "BBB")
            for k in range(12)
            if chance.random() < 0.8
        ]
        for n, start in enumerate([0, 5, 5, 9, 20])
    ]
    schema = (
        "market string, ticker string, date date, open double, high double, low double, close double, "
        "volume long, delivered long, delivery_id long, position long"
    )
    frames = [spark.createDataFrame(rows, schema) for rows in deliveries]
    best = {}
    for row in sorted(sum(deliveries, []), key=lambda row: row[8:]):
        best[row[:3]] = row[:8]
    for at, order in enumerate([range(5), [4, 2, 0, 3, 1], [3, 3, 1, 4, 2, 0, 1]]):
        store = TableStore(spark, f"{scratch_dir}/history-{at}")
        for n in order:
            add_deliveries(store, frames[n])
        assert sorted(tuple(r) for r in price_history(store).collect()) == sorted(best.values())
        before = store._current_partitions("price_history")
        assert add_deliveries(store, frames[1].unionByName(frames[4])) == 0
        assert store._current_partitions("price_history") == before


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_coverage_matches_plain_python(spark, folder):
    tables = data_dir(folder)
    lists = pq.read_table(os.path.join(tables, "watchlists.parquet")).to_pylist()
    symbols = {(m, s) for m in {r["market"] for r in lists} - {None} for s in _universe(tables, m)}
    days = {key: set() for key in symbols}
    for market, symbol, day, _, _ in delivered_bars(tables):
        days[(market, symbol)].add(day)
    quotes = pq.read_table(os.path.join(tables, "us_quotes.parquet"), columns=["ticker", "date", "close"])
    for row in quotes.to_pylist():
        key = ("eua", (row["ticker"] or "").strip().upper())
        if key in days and row["date"] and present(row["close"]):
            days[key].add(row["date"].date())
    rows = []
    for (market, symbol), own in days.items():
        trading = set().union(*[d for (m, _), d in days.items() if m == market])
        first, last = min(own, default=None), max(own, default=None)
        missing = sum(first <= d <= last for d in trading) - len(own) if own else None
        behind = sum(d > last for d in trading) if own else None
        rows.append((market, symbol, len(own), first, last, missing, behind))
    got = jobs.universe_coverage_job(spark, tables)
    assert_same_rows(spark_rows(got), rows_of([dict(zip(got.columns, row)) for row in rows], got.columns))


def test_universe_file(spark, scratch_dir):
    path = f"{scratch_dir}/universe.json"
    with open(path, "w") as file:
        file.write('{\n "eua": [" aaa ", null, "AAA",\n "b-b", ""], "brasil": ["aaa"],\n "arg": []}\n')
    lists = [("eua", [" aaa ", None, "AAA", "b-b", ""]), ("brasil", ["aaa"]), ("arg", [])]
    watchlists = spark.createDataFrame(lists, "market string, symbols array<string>")
    assert_same_rows(spark_rows(universe_from_json(spark, path)), spark_rows(ticker_universe(watchlists)))
    assert [tuple(r) for r in universe_from_json(spark, path, "brasil").collect()] == [("brasil", "AAA")]
    assert universe_from_json(spark, path, "arg").count() == 0
    with pytest.raises(ValueError, match="chile"):
        universe_from_json(spark, path, "chile")
