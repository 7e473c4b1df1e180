"""Parsing and validation of the Brazilian provider's JSON answers.

A good answer looks like
``{"results": [{"symbol": ..., "data": {"historicalDataPrice": [bar, ...]}}]}``.
Parsing goes one level at a time, each nested value read back as text first,
so that every kind of bad answer keeps its own reason and one odd bar never
spoils its neighbours:

1. the payload as ``struct<results: string>`` (malformed text is caught here;
   NaN is accepted as a number),
2. ``results`` as ``array<string>`` (missing, non-array or empty: no results),
3. the first result as ``struct<symbol, data: struct<historicalDataPrice: string>>``,
4. the bar array as ``array<string>`` (missing, non-array or empty: no bars),
5. each bar against the declared bar schema; a missing field or NaN is null
   and extra fields are ignored.

Everything is a column expression, so parsing runs inside whole-stage code
generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwatch.functions.numeric import nan_to_null
from tickwatch.schemas import PROVIDER_BAR

_CORRUPT = "_corrupt_record"
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowNonNumericNumbers": "true",
}
_TOP = T.StructType(
    [T.StructField("results", T.StringType()), T.StructField(_CORRUPT, T.StringType())]
)
_FIRST_RESULT = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField(
            "data", T.StructType([T.StructField("historicalDataPrice", T.StringType())])
        ),
    ]
)
_TEXT_ARRAY = T.ArrayType(T.StringType())

BAR_COLUMNS = ["date", "open", "high", "low", "close", "volume", "adjustedClose"]
_PRICE_COLUMNS = ["open", "high", "low", "close", "adjustedClose"]

def parse_responses(responses: DataFrame) -> DataFrame:
    """Add the parse levels of each answer.

    Added columns: ``json_valid`` (the payload is valid JSON), ``results_items``
    (results as an array of texts, null when missing or not an array),
    ``response_symbol`` (the first result's symbol), ``bar_items`` (the bar
    array as texts, null when missing or not an array) and ``reason`` (null for
    a good answer, otherwise the first of http_status, malformed, no_results,
    no_bars that applies).
    """
    top = F.from_json("payload", _TOP, _JSON_OPTIONS)
    parsed = responses.withColumn("_top", top)
    # One JSON value, of any type and with nothing after it, makes an array of one.
    alone = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), _TEXT_ARRAY, _JSON_OPTIONS)
    json_valid = F.coalesce(F.size(alone) == 1, F.lit(False))
    results_items = F.when(
        json_valid & F.col(f"_top.{_CORRUPT}").isNull(),
        F.from_json(F.col("_top.results"), _TEXT_ARRAY, _JSON_OPTIONS),
    )
    parsed = parsed.withColumn("json_valid", json_valid).withColumn("results_items", results_items)
    first = F.from_json(F.element_at(F.col("results_items"), 1), _FIRST_RESULT, _JSON_OPTIONS)
    parsed = parsed.withColumn(
        "_first", F.when(F.size("results_items") >= 1, first)
    ).withColumn(
        "bar_items",
        F.from_json(F.col("_first.data.historicalDataPrice"), _TEXT_ARRAY, _JSON_OPTIONS),
    )
    reason = (
        F.when(F.col("status") != 200, F.lit("http_status"))
        .when(~F.col("json_valid"), F.lit("malformed"))
        .when(F.coalesce(F.size("results_items"), F.lit(0)) <= 0, F.lit("no_results"))
        .when(F.coalesce(F.size("bar_items"), F.lit(0)) <= 0, F.lit("no_bars"))
    )
    return parsed.select(
        *responses.columns,
        "json_valid",
        "results_items",
        F.col("_first.symbol").alias("response_symbol"),
        "bar_items",
        reason.alias("reason"),
    )


def whole_number(text) -> F.Column:
    """A number's text, ``12.0`` and ``1.5e3`` included, as a long; null with a fraction."""
    number = text.try_cast("decimal(38, 10)")
    return F.when(number == F.floor(number), number.try_cast("long"))


def bar_struct(item) -> F.Column:
    """Parse one bar text against the bar schema, NaN prices becoming null."""
    parsed = F.from_json(item, PROVIDER_BAR, _JSON_OPTIONS)
    fields = [
        (nan_to_null if c in _PRICE_COLUMNS else whole_number)(parsed.getField(c)).alias(c)
        for c in BAR_COLUMNS
    ]
    return F.struct(*fields)


def parsed_bars(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Explode the bar texts of parsed answers: ``keep``, position, bar columns."""
    exploded = parsed.select(*keep, F.posexplode("bar_items").alias("position", "_item"))
    return exploded.select(
        *keep,
        F.col("position").cast("bigint").alias("position"),
        bar_struct(F.col("_item")).alias("_bar"),
    ).select(*keep, "position", *[F.col(f"_bar.{c}").alias(c) for c in BAR_COLUMNS])


def flatten_quote_json(responses: DataFrame) -> DataFrame:
    """One row per bar of the first result of every valid-JSON answer.

    The HTTP status is not consulted.  Answers that are not JSON, or have no
    first result or no bar array, give nothing; later results are ignored.
    """
    parsed = parse_responses(responses).where(F.col("json_valid"))
    return parsed_bars(parsed, ["response_id", "ticker"])


def tag_ticker(responses: DataFrame) -> DataFrame:
    """Requested ticker beside the provider's echoed symbol and bar count.

    One row per answer that is valid JSON with a first result.  ``ticker`` is
    the requested text exactly, never taken from the payload.
    """
    parsed = parse_responses(responses).where(
        F.col("json_valid") & (F.coalesce(F.size("results_items"), F.lit(0)) >= 1)
    )
    bars = F.greatest(F.coalesce(F.size("bar_items"), F.lit(0)), F.lit(0)).cast("bigint")
    return parsed.select("response_id", "ticker", "response_symbol", bars.alias("bars"))


def quarantine_bad_responses(responses: DataFrame) -> DataFrame:
    """Bad answers with the first reason that applies; good answers give nothing."""
    parsed = parse_responses(responses).where(F.col("reason").isNotNull())
    return parsed.select("response_id", "ticker", "requested_at", "status", "reason")


def union_ticker_batches(responses: DataFrame) -> DataFrame:
    """The bars of each requested ticker's latest answer that yields bars.

    Latest is the greatest ``requested_at``, then ``response_id``.  The choice
    is one aggregate with partial aggregation, so a ticker requested very
    often is reduced on the map side before the shuffle.  A batch without an
    adjusted close gives null there.
    """
    parsed = parse_responses(responses).where(
        F.col("json_valid") & (F.coalesce(F.size("bar_items"), F.lit(0)) >= 1)
    )
    latest = parsed.groupBy("ticker").agg(
        F.max(F.struct("requested_at", "response_id", "bar_items")).alias("_latest")
    )
    chosen = latest.select("ticker", F.col("_latest.bar_items").alias("bar_items"))
    return parsed_bars(chosen, ["ticker"])
