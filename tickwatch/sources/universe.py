"""The ticker universe: market -> symbols, read from saved watchlists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.functions.symbols import clean_symbol


def ticker_universe(watchlists: DataFrame, market: str | None = None) -> DataFrame:
    """One row per distinct (market, symbol) over all watchlists.

    List entries are trimmed and upper-cased; null, empty or blank entries,
    rows without a market and empty lists give nothing.  ``market`` is kept
    as stored.  A symbol in lists of two markets gives a row per market.
    ``market`` restricts the result to one market, compared exactly.
    """
    lists = watchlists.where(F.col("market").isNotNull())
    if market is not None:
        lists = lists.where(F.col("market") == F.lit(market))
    entries = lists.select("market", F.explode("symbols").alias("raw_symbol"))
    return (
        entries.select("market", clean_symbol("raw_symbol").alias("symbol"))
        .where(F.col("symbol").isNotNull())
        .distinct()
    )


def universe_from_json(spark: SparkSession, path: str, market: str | None = None) -> DataFrame:
    """The universe in a file shaped as ``{"market": ["SYMBOL", ...], ...}``.

    One row per distinct (market, symbol), cleaned as in :func:`ticker_universe`.
    ``market`` asks for one market: a :class:`ValueError` names it when the file
    lacks it, while an empty list gives no rows.
    """
    text = spark.read.text(path, wholetext=True)
    parsed = text.select(F.from_json("value", "map<string, array<string>>").alias("lists"))
    if parsed.where("lists IS NOT NULL").isEmpty():
        raise ValueError(f"{path} doesn't hold a JSON object of symbol lists")
    if market is not None and parsed.where(F.map_contains_key("lists", market)).isEmpty():
        raise ValueError(f"{path} has no market {market!r}")
    return ticker_universe(parsed.select(F.explode("lists").alias("market", "symbols")), market)
