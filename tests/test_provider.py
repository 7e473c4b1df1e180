"""Provider calls run once per universe symbol through the given transport."""

from __future__ import annotations

from tickwatch.sources.provider import fetch_quote_payloads

# Made-up address and token; the transport below answers locally.
URL = "https://quotes.invalid/history?symbols={symbol}&range={range}"
TOKEN = "made-up-token"


def make_transport(token):
    """A local stand-in for the provider; shipped to tasks by value."""

    def answer(url, headers):
        symbol = url.split("symbols=")[1].split("&")[0]
        if headers.get("Authorization") != f"Bearer {token}":
            return 401, '{"error":"unauthorized"}'
        if symbol == "BAD3":
            return 502, "<html>bad gateway</html>"
        return 200, '{"results":[{"symbol":"%s","data":{"historicalDataPrice":[]}}]}' % symbol

    return answer


def test_one_call_per_symbol(spark):
    universe = spark.createDataFrame(
        [("brasil", "AAA3"), ("brasil", "BAD3"), ("brasil", "CCC4"), ("eua", "ZZZ")],
        "market string, symbol string",
    )
    rows = fetch_quote_payloads(universe, make_transport(TOKEN), URL, token=TOKEN, partitions=3).collect()
    got = {r["ticker"]: (r["status"], r["payload"]) for r in rows}
    assert sorted(got) == ["AAA3", "BAD3", "CCC4"]
    assert got["BAD3"][0] == 502 and got["AAA3"][0] == 200
    assert '"symbol":"CCC4"' in got["CCC4"][1]
    assert all(r["requested_at"] is not None for r in rows)


def test_missing_token_is_reported_by_status(spark):
    universe = spark.createDataFrame([("brasil", "AAA3")], "market string, symbol string")
    rows = fetch_quote_payloads(universe, make_transport(TOKEN), URL).collect()
    assert rows[0]["status"] == 401
