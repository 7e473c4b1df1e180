"""Provider answers: parsing, validation reasons, flattening and bronze rows.

All answers below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tickwatch.plans.bronze import BadResponsesError, bronze_br_quotes
from tickwatch.sources.payloads import (
    flatten_quote_json,
    quarantine_bad_responses,
    tag_ticker,
    union_ticker_batches,
)

T0 = dt.datetime(2024, 1, 2, 21, 0, tzinfo=dt.timezone.utc)
GOOD = '{"results":[{"symbol":"AAAA3","data":{"historicalDataPrice":[{"date":1704200400,"open":1.0,"high":2.0,"low":0.5,"close":1.5,"volume":10,"adjustedClose":1.4},{"date":1704286800,"open":1.5,"high":2.5,"low":1.0,"close":NaN,"volume":11,"extra":7}]}},{}]}'
NO_ADJ = '{"results":[{"symbol":"bbbb3 ","data":{"historicalDataPrice":[{"date":1704200400,"open":3.0,"high":3.0,"low":3.0,"close":3.0,"volume":1}]}}]}'
RESPONSES = [
    (1, "AAAA3", T0, 200, GOOD),
    (2, " bbbb3", T0, 200, NO_ADJ),
    (3, "CCCC3", T0, 429, '{"error":"Too many requests"}'),
    (4, "DDDD3", T0, 200, '{"results":[{"symbol":"DDDD3","data":{"historicalDataPrice":[{"date":1,'),
    (5, "EEEE3", T0, 200, '{"results":[]}'),
    (6, "FFFF3", T0, 200, '{"results":[{"symbol":"FFFF3","data":{}}]}'),
    (7, "GGGG3", T0, 502, "<html>bad gateway</html>"),
    (8, "AAAA3", T0 - dt.timedelta(days=1), 200, NO_ADJ),
    (9, "HHHH3", T0, 200, '{"results":{"symbol":"HHHH3"}}'),
]
SCHEMA = "response_id bigint, ticker string, requested_at timestamp, status int, payload string"


@pytest.fixture
def responses(spark):
    return spark.createDataFrame(RESPONSES, SCHEMA)


def test_reasons(responses):
    got = {r["response_id"]: r["reason"] for r in quarantine_bad_responses(responses).collect()}
    assert got == {
        3: "http_status",
        4: "malformed",
        5: "no_results",
        6: "no_bars",
        7: "http_status",
        9: "no_results",
    }


def test_flatten_keeps_first_result_and_nulls_nan(responses):
    rows = flatten_quote_json(responses).orderBy("response_id", "position").collect()
    assert [(r["response_id"], r["position"]) for r in rows] == [(1, 0), (1, 1), (2, 0), (8, 0)]
    second = rows[1]
    assert second["close"] is None and second["adjustedClose"] is None and second["volume"] == 11
    assert rows[2]["ticker"] == " bbbb3" and rows[2]["adjustedClose"] is None


def test_every_response_is_bad_or_yields_bars(responses):
    bad = {r["response_id"] for r in quarantine_bad_responses(responses).collect()}
    good = {r["response_id"] for r in flatten_quote_json(responses).collect()}
    assert bad | good == {r[0] for r in RESPONSES}


def test_tag_ticker_keeps_requested_text(responses):
    got = {r["response_id"]: (r["ticker"], r["response_symbol"], r["bars"]) for r in tag_ticker(responses).collect()}
    assert got[2] == (" bbbb3", "bbbb3 ", 1)
    assert got[6] == ("FFFF3", "FFFF3", 0)
    assert 5 not in got and 4 not in got


def test_latest_good_batch_per_ticker(responses):
    rows = union_ticker_batches(responses).collect()
    by_ticker = {}
    for r in rows:
        by_ticker.setdefault(r["ticker"], []).append(r)
    assert sorted(by_ticker) == [" bbbb3", "AAAA3"]
    assert len(by_ticker["AAAA3"]) == 2  # response 1 is newer than response 8


def test_bronze_fail_mode_names_bad_symbols(spark, responses):
    universe = spark.createDataFrame(
        [("brasil", s) for s in ["AAAA3", "BBBB3", "CCCC3", "EEEE3", "ZZZZ3"]], "market string, symbol string"
    )
    with pytest.raises(BadResponsesError, match="CCCC3, EEEE3"):
        bronze_br_quotes(responses, universe, on_bad="fail")
    result = bronze_br_quotes(responses, universe, on_bad="quarantine")
    bars = result.bars.orderBy("ticker", "index").collect()
    assert [(r["ticker"], r["index"]) for r in bars] == [("AAAA3", 0), ("AAAA3", 1), ("BBBB3", 0)]
    assert {r["symbol"]: r["reason"] for r in result.quarantine.collect()} == {
        "CCCC3": "http_status",
        "EEEE3": "no_results",
    }


def test_any_single_json_value_is_valid(spark):
    payloads = ["", "null", "12", '"text"', "[]", '{"results": []} tail', "{", "{}, {}", " {} "]
    rows = [(i, "X", None, 200, payload) for i, payload in enumerate(payloads)]
    responses = spark.createDataFrame(
        rows, "response_id long, ticker string, requested_at timestamp, status int, payload string"
    )
    got = {r.response_id: r.reason for r in quarantine_bad_responses(responses).collect()}
    malformed, empty = "malformed", "no_results"
    assert list(got.values()) == [malformed, empty, empty, empty, empty, malformed, malformed, malformed, empty]


def test_whole_numbers_may_have_a_decimal_point(spark):
    bar = '{"date": 1704200400.0, "close": 2, "volume": 1.5e3}'
    payload = '{"results": [{"data": {"historicalDataPrice": [%s]}}]}' % bar
    responses = spark.createDataFrame([(1, "X", 200, payload)], "response_id long, ticker string, status int, payload string")
    (row,) = flatten_quote_json(responses).collect()
    assert (row.date, row.close, row.volume) == (1704200400, 2.0, 1500)
