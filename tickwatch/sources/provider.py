"""Requests to the Brazilian quote provider, distributed over executors.

Each universe symbol is one authenticated HTTP call.  The symbols are spread
over ``partitions`` tasks and each task calls the provider for its symbols
inside ``mapInPandas``, so the calls run in parallel across the cluster
instead of one after another.  The transport is injected: production passes
an HTTP client, tests a recorded one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("payload", T.StringType()),
    ]
)


class Transport(Protocol):
    """Answers one request: ``(url, headers) -> (status, body)``."""

    def __call__(self, url: str, headers: dict[str, str]) -> tuple[int, str]: ...


def http_transport(timeout: float = 30.0) -> Callable[[str, dict[str, str]], tuple[int, str]]:
    """A transport over ``urllib``; errors become their HTTP status."""
    import urllib.error
    import urllib.request

    def call(url: str, headers: dict[str, str]) -> tuple[int, str]:
        request = urllib.request.Request(url, headers=headers)
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, response.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")

    return call


def request_quotes(
    tickers,
    transport: Callable[[str, dict[str, str]], tuple[int, str]],
    url_template: str,
    token: str | None = None,
    history_range: str = "3mo",
) -> pd.DataFrame:
    """One request for each of ``tickers``, with the columns of ``PAYLOAD_SCHEMA``."""
    headers = {"Authorization": f"Bearer {token}"} if token else {}
    out = []
    for ticker in tickers:
        url = url_template.format(symbol=ticker, range=history_range)
        requested_at = dt.datetime.now(dt.timezone.utc)
        status, body = transport(url, headers)
        out.append((ticker, requested_at, int(status), body))
    return pd.DataFrame(out, columns=["ticker", "requested_at", "status", "payload"])


def fetch_quote_payloads(
    universe: DataFrame,
    transport: Callable[[str, dict[str, str]], tuple[int, str]],
    url_template: str,
    token: str | None = None,
    history_range: str = "3mo",
    market: str = "brasil",
    partitions: int | None = None,
) -> DataFrame:
    """One request per universe symbol of ``market``: ticker, time, status, body.

    ``url_template`` is the provider's history address with ``{symbol}`` and
    ``{range}`` fields; ``token`` is sent as a bearer token.  The answers are kept raw; parsing
    and validation are separate steps.
    """
    symbols = universe.where(F.col("market") == F.lit(market)).select(F.col("symbol").alias("ticker"))
    if partitions:
        symbols = symbols.repartition(partitions, "ticker")

    def fetch(batches):
        for pdf in batches:
            yield request_quotes(pdf["ticker"], transport, url_template, token, history_range)

    return symbols.mapInPandas(fetch, PAYLOAD_SCHEMA)
