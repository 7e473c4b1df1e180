"""Parsing of the recorded provider answers equals Python's JSON parser."""

from __future__ import annotations

import json
import math
import os

import pyarrow.parquet as pq
import pytest

from helpers import data_dir
from helpers import assert_same_rows, rows_of, spark_rows
from tickwatch.sources.payloads import flatten_quote_json, quarantine_bad_responses, tag_ticker
from tickwatch.sources.tables import read_table

FIELDS = ["date", "open", "high", "low", "close", "volume", "adjustedClose"]


def _number(value, integer):
    if value is None or isinstance(value, bool):
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if integer:
        return int(value) if value == int(value) else None
    return float(value) if isinstance(value, (int, float)) else None


def _parse(payload):
    try:
        return True, json.loads(payload)
    except ValueError:
        return False, None


def expected(folder):
    table = pq.read_table(os.path.join(folder, "br_responses.parquet")).to_pylist()
    bars, bad, tags = [], [], []
    for row in table:
        valid, doc = _parse(row["payload"])
        results = doc.get("results") if isinstance(doc, dict) else None
        results = results if isinstance(results, list) else None
        first = results[0] if results else None
        data = first.get("data") if isinstance(first, dict) else None
        items = data.get("historicalDataPrice") if isinstance(data, dict) else None
        items = items if isinstance(items, list) else None
        reason = None
        if row["status"] != 200:
            reason = "http_status"
        elif not valid:
            reason = "malformed"
        elif not results:
            reason = "no_results"
        elif not items:
            reason = "no_bars"
        if reason:
            bad.append({"response_id": row["response_id"], "reason": reason})
        if valid and results:
            symbol = first.get("symbol") if isinstance(first, dict) else None
            tags.append({"response_id": row["response_id"], "ticker": row["ticker"],
                         "response_symbol": symbol if isinstance(symbol, str) else None,
                         "bars": len(items) if items else 0})
        if valid and items:
            for position, item in enumerate(items):
                item = item if isinstance(item, dict) else {}
                out = {"response_id": row["response_id"], "ticker": row["ticker"], "position": position}
                for f in FIELDS:
                    out[f] = _number(item.get(f), f in ("date", "volume"))
                bars.append(out)
    return bars, bad, tags


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parsing_matches_python_json(spark, folder):
    tables = data_dir(folder)
    bars, bad, tags = expected(tables)
    responses = read_table(spark, tables, "br_responses")
    flat = flatten_quote_json(responses)
    columns = ["response_id", "ticker", "position", *FIELDS]
    assert_same_rows(spark_rows(flat, columns), rows_of(bars, columns))
    assert_same_rows(
        spark_rows(quarantine_bad_responses(responses), ["response_id", "reason"]),
        rows_of(bad, ["response_id", "reason"]),
    )
    tag_columns = ["response_id", "ticker", "response_symbol", "bars"]
    assert_same_rows(spark_rows(tag_ticker(responses), tag_columns), rows_of(tags, tag_columns))


def _universe(folder, market):
    lists = pq.read_table(os.path.join(folder, "watchlists.parquet")).to_pylist()
    out = set()
    for row in lists:
        if row["market"] != market:
            continue
        for s in row["symbols"] or []:
            if s is not None and s.strip():
                out.add(s.strip().upper())
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_batches_and_bronze_match_python(spark, folder):
    from tickwatch.plans.bronze import bronze_br_quotes
    from tickwatch.sources.payloads import union_ticker_batches
    from tickwatch.sources.universe import ticker_universe

    tables = data_dir(folder)
    responses = pq.read_table(os.path.join(tables, "br_responses.parquet")).to_pylist()
    bars, bad, _ = expected(tables)
    bars_by_response = {}
    for b in bars:
        bars_by_response.setdefault(b["response_id"], []).append(b)
    reason_of = {b["response_id"]: b["reason"] for b in bad}

    # Latest answer yielding bars, per requested ticker text.
    latest_good = {}
    for r in responses:
        if r["response_id"] in bars_by_response:
            key = (r["requested_at"], r["response_id"])
            if r["ticker"] not in latest_good or key > latest_good[r["ticker"]][0]:
                latest_good[r["ticker"]] = (key, r["response_id"])
    batches = [
        {**{k: b[k] for k in ["position", *FIELDS]}, "ticker": t}
        for t, (_, rid) in latest_good.items()
        for b in bars_by_response[rid]
    ]
    got = union_ticker_batches(read_table(spark, tables, "br_responses"))
    columns = ["ticker", "position", *FIELDS]
    assert_same_rows(spark_rows(got, columns), rows_of(batches, columns))

    # Bronze: each universe symbol's latest answer, whatever its quality.
    symbols = _universe(tables, "brasil")
    latest = {}
    for r in responses:
        symbol = r["ticker"].strip().upper() if r["ticker"] else None
        if symbol in symbols:
            key = (r["requested_at"], r["response_id"])
            if symbol not in latest or key > latest[symbol][0]:
                latest[symbol] = (key, r["response_id"])
    bronze_rows, quarantined = [], []
    for symbol, (_, rid) in latest.items():
        if rid in reason_of:
            quarantined.append({"symbol": symbol, "reason": reason_of[rid]})
        else:
            for b in bars_by_response[rid]:
                bronze_rows.append({**{f: b[f] for f in FIELDS}, "index": b["position"], "ticker": symbol})
    universe = ticker_universe(read_table(spark, tables, "watchlists"))
    result = bronze_br_quotes(read_table(spark, tables, "br_responses"), universe, on_bad="quarantine")
    bronze_columns = ["index", *FIELDS, "ticker"]
    assert_same_rows(spark_rows(result.bars, bronze_columns), rows_of(bronze_rows, bronze_columns))
    assert_same_rows(
        spark_rows(result.quarantine, ["symbol", "reason"]), rows_of(quarantined, ["symbol", "reason"])
    )
