"""Bronze layer: raw feeds to long bar rows, one table per feed."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.symbols import clean_symbol, symbol_column_key
from tickwatch.operators.bars import prices_nan_to_null
from tickwatch.operators.filters import EmptySelectionError, lookback_window
from tickwatch.schemas import BAR_FIELDS
from tickwatch.sources.payloads import parse_responses, parsed_bars

class BadResponsesError(ValueError):
    """Raised when the latest answer of one or more symbols is unusable."""


def latest_panel_id(panels: DataFrame) -> int | None:
    """The download whose last date is greatest; ties go to the greatest id."""
    best = (
        panels.groupBy("panel_id")
        .agg(F.max("date").alias("last_date"))
        .agg(F.max(F.struct("last_date", "panel_id")).alias("best"))
        .first()["best"]
    )
    return None if best is None else best["panel_id"]


def panel_symbol_columns(panels: DataFrame, universe: DataFrame, market: str = "eua") -> list[tuple[str, str]]:
    """(universe symbol, panel column) pairs for the market's symbols that are
    columns of the download.  The candidate columns come from the schema, so
    the collected result is bounded by the download's width."""
    spark = panels.sparkSession
    columns = [c for c in panels.columns if c not in ("panel_id", "date")]
    names = spark.createDataFrame([(c,) for c in columns], "column string")
    symbols = universe.where(F.col("market") == F.lit(market)).select("symbol")
    keyed = symbols.withColumn("column", symbol_column_key("symbol"))
    matched = keyed.join(F.broadcast(names), "column", "inner").select("symbol", "column")
    return sorted((r["symbol"], r["column"]) for r in matched.collect())


def bronze_us_quotes(
    panels: DataFrame,
    universe: DataFrame,
    as_of: dt.date | None = None,
    months: int = 12,
) -> DataFrame:
    """Long bronze rows of the latest wide download for the US universe.

    One row per date of the chosen download within (as_of - months, as_of]
    and per universe symbol that is a column of it, all-null days included.
    ``ticker`` is the universe symbol; NaN prices become null.  Raises
    :class:`EmptySelectionError` when no row results, before anything is
    written.
    """
    if as_of is None:
        as_of = panels.agg(F.max("date").cast("date")).first()[0]
    panel_id = latest_panel_id(panels)
    pairs = panel_symbol_columns(panels, universe)
    if panel_id is None or not pairs or as_of is None:
        raise EmptySelectionError("the wide US download gives no universe rows")
    chosen = panels.where(F.col("panel_id") == F.lit(panel_id)).withColumn("market", F.lit("eua"))
    chosen = lookback_window(chosen, as_of, {"eua": months}).drop("market")
    by_symbol = chosen.select("date", *[F.col(f"`{column}`").alias(symbol) for symbol, column in pairs])
    long = by_symbol.unpivot(["date"], [symbol for symbol, _ in pairs], "ticker", "bar")
    rows = long.select(
        "date", "ticker", *[F.col("bar").getField(f).alias(f) for f in BAR_FIELDS]
    )
    rows = prices_nan_to_null(rows)
    if rows.isEmpty():
        raise EmptySelectionError("the wide US download gives no rows in the lookback window")
    return rows


def scan_wide_quotes(panels: DataFrame, universe: DataFrame) -> DataFrame:
    """The wide download restricted to the universe's US symbols, one struct
    column per symbol (named as the provider names it), every download kept."""
    pairs = panel_symbol_columns(panels, universe)
    columns = sorted({column for _, column in pairs})
    return panels.select("panel_id", "date", *[F.col(f"`{c}`") for c in columns])


@dataclass
class BronzeBrazil:
    """Bars of the good answers and the quarantined bad ones."""

    bars: DataFrame
    quarantine: DataFrame


def latest_responses(responses: DataFrame, universe: DataFrame, market: str = "brasil") -> DataFrame:
    """Each universe symbol's latest answer (greatest requested_at, then
    response_id), matched on the trimmed, upper-cased requested ticker.

    The choice is an aggregate of a struct carrying the payload, combined on
    the map side, so symbols requested very often are reduced before the
    shuffle.
    """
    symbols = universe.where(F.col("market") == F.lit(market)).select("symbol")
    keyed = responses.withColumn("symbol", clean_symbol("ticker"))
    matched = keyed.join(symbols, "symbol", "left_semi")
    latest = matched.groupBy("symbol").agg(
        F.max(F.struct("requested_at", "response_id", "status", "payload", "ticker")).alias("r")
    )
    return latest.select(
        F.col("r.response_id").alias("response_id"),
        F.col("symbol"),
        F.col("r.ticker").alias("requested_ticker"),
        F.col("r.requested_at").alias("requested_at"),
        F.col("r.status").alias("status"),
        F.col("r.payload").alias("payload"),
    )


def bronze_br_quotes(
    responses: DataFrame, universe: DataFrame, on_bad: str = "fail"
) -> BronzeBrazil:
    """Flatten each Brazilian universe symbol's latest answer into bars.

    ``on_bad='fail'`` raises :class:`BadResponsesError` naming every symbol
    whose latest answer is bad, before anything is written;
    ``on_bad='quarantine'`` keeps those answers apart with their reason.
    ``index`` is the bar's position in the answer and ``ticker`` the universe
    symbol, never the provider's echo.
    """
    if on_bad not in ("fail", "quarantine"):
        raise ValueError("on_bad must be 'fail' or 'quarantine'")
    latest = latest_responses(responses, universe)
    parsed = parse_responses(latest)
    bad = parsed.where(F.col("reason").isNotNull())
    quarantine = bad.select(
        "symbol", "response_id", F.col("requested_ticker").alias("ticker"),
        "requested_at", "status", "reason",
    )
    if on_bad == "fail":
        names = sorted(r["symbol"] for r in bad.select("symbol").collect())
        if names:
            raise BadResponsesError(f"bad latest responses for: {', '.join(names)}")
    good = parsed.where(F.col("reason").isNull())
    bars = parsed_bars(good, ["symbol"]).select(
        F.col("position").alias("index"),
        "date", "open", "high", "low", "close", "volume", "adjustedClose",
        F.col("symbol").alias("ticker"),
    )
    return BronzeBrazil(bars=bars, quarantine=quarantine)
