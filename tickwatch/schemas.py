"""Declared schemas of the raw inputs, the stored layers and the JSON payload."""

from __future__ import annotations

from pyspark.sql import types as T

BAR_FIELDS = ["close", "high", "low", "open", "volume", "adj_close"]

PANEL_STRUCT = T.StructType(
    [
        T.StructField("close", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("adj_close", T.DoubleType()),
    ]
)

WATCHLISTS = T.StructType(
    [
        T.StructField("list_id", T.LongType()),
        T.StructField("market", T.StringType()),
        T.StructField("symbols", T.ArrayType(T.StringType())),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

US_QUOTES = T.StructType(
    [
        T.StructField("index", T.LongType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

BR_QUOTES = T.StructType(
    [
        T.StructField("index", T.LongType()),
        T.StructField("date", T.LongType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("adjustedClose", T.DoubleType()),
        T.StructField("ticker", T.StringType()),
    ]
)

BR_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("payload", T.StringType()),
    ]
)

DAILY_BARS = T.StructType(
    [
        T.StructField("index", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("market", T.StringType()),
    ]
)

# One bar of the Brazilian provider's answer.  Fields are read as text first
# where the provider may send NaN, so numbers are parsed leniently.
PROVIDER_BAR = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.StringType()),
        T.StructField("adjustedClose", T.DoubleType()),
    ]
)

STOCK_FEATURES = T.StructType(
    [
        T.StructField("market", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("today_close", T.DoubleType()),
        T.StructField("daily_variation_pct", T.DoubleType()),
        T.StructField("self_zscore", T.DoubleType()),
        T.StructField("rolling_observation", T.LongType()),
        T.StructField("daily_market_zscore", T.DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "watchlists": WATCHLISTS,
    "us_quotes": US_QUOTES,
    "br_quotes": BR_QUOTES,
    "br_responses": BR_RESPONSES,
    "daily_bars": DAILY_BARS,
}
