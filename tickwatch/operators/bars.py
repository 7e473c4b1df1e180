"""Bar-level operators: latest landings, duplicate report and the feed union."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.dates import epoch_to_date
from tickwatch.functions.numeric import nan_to_null
from tickwatch.operators.reshape import drop_adjusted_close, lowercase_columns, tag_market

PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close", "adjustedClose"]
SILVER_COLUMNS = ["date", "open", "high", "low", "close", "volume", "ticker", "market"]
LANDED_COLUMNS = [
    "ticker",
    "date",
    "close",
    "high",
    "low",
    "open",
    "volume",
    "adj_close",
    "fetched_at",
]


def prices_nan_to_null(df: DataFrame) -> DataFrame:
    """NaN prices become null; other columns pass untouched."""
    return df.select(
        *[
            nan_to_null(c).alias(c) if c in PRICE_COLUMNS else F.col(f"`{c}`")
            for c in df.columns
        ]
    )


def latest_landing_bars(quotes: DataFrame) -> DataFrame:
    """One current bar per (ticker, date): the landing with the greatest fetched_at.

    Rows equal in ticker, date and fetched_at are copies, so taking the
    greatest struct led by ``fetched_at`` is deterministic.  The aggregate
    combines on the map side first, so an intraday-polled symbol holding a
    large share of all rows is reduced before the shuffle.  NaN prices become
    null; an all-null latest row is kept.
    """
    value_columns = [c for c in LANDED_COLUMNS if c not in ("ticker", "date", "fetched_at")]
    latest = quotes.groupBy("ticker", "date").agg(
        F.max(F.struct("fetched_at", *value_columns)).alias("_latest")
    )
    flat = latest.select(
        "ticker",
        "date",
        *[F.col(f"_latest.{c}").alias(c) for c in value_columns],
        F.col("_latest.fetched_at").alias("fetched_at"),
    )
    return prices_nan_to_null(flat)


def merge_latest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert rule of the current bars: a row replaces the stored one only
    when its fetched_at is greater.  Merging batches one after another gives
    the same rows as :func:`latest_landing_bars` over all of them."""
    both = stored.select(*LANDED_COLUMNS).unionByName(incoming.select(*LANDED_COLUMNS))
    return latest_landing_bars(both)


def duplicate_bar_report(bars: DataFrame) -> DataFrame:
    """Ticker-days that occur in more than one bar row.

    ``rows`` counts the rows, ``distinct_rows`` the distinct rows (all columns,
    nulls equal), ``markets`` the distinct non-null markets.  Exact copies are
    counted by an aggregate that combines on the map side, so a row repeated
    any number of times never gathers in one task.
    """
    columns = bars.columns
    copies = bars.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    report = copies.groupBy("ticker", "date").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("market").alias("markets"),
    )
    return report.where(F.col("rows") > 1).select(
        "ticker",
        "date",
        F.col("rows").cast("bigint"),
        F.col("distinct_rows").cast("bigint"),
        F.col("markets").cast("bigint"),
    )


def us_feed_to_silver_shape(us_bars: DataFrame) -> DataFrame:
    """US bars to the shared bar shape: lower-case names, calendar date,
    no adjusted close, index or landing time, market 'eua'."""
    df = lowercase_columns(us_bars)
    df = df.withColumn("date", F.col("date").cast("date"))
    df = drop_adjusted_close(df).drop("index", "fetched_at")
    return prices_nan_to_null(tag_market(df, "eua"))


def br_feed_to_silver_shape(br_bars: DataFrame, tz: str = "UTC") -> DataFrame:
    """Brazilian bars to the shared bar shape: the epoch seconds as a
    calendar date in ``tz``, no adjusted close or index, market 'brasil'."""
    df = br_bars.withColumn("date", epoch_to_date("date", tz))
    df = drop_adjusted_close(df).drop("index")
    return prices_nan_to_null(tag_market(df, "brasil"))


def union_feeds(us_part: DataFrame, br_part: DataFrame) -> DataFrame:
    """Append two feeds already in the shared shape by column name.

    Every row is kept.  The column sets must match exactly; otherwise the
    union fails and names the difference.
    """
    us_cols, br_cols = set(us_part.columns), set(br_part.columns)
    if us_cols != br_cols:
        raise ValueError(
            "feeds differ in columns: only US "
            f"{sorted(us_cols - br_cols)}, only Brazil {sorted(br_cols - us_cols)}"
        )
    ordered = [c for c in SILVER_COLUMNS if c in us_cols] + sorted(
        us_cols - set(SILVER_COLUMNS)
    )
    return us_part.select(*ordered).unionByName(br_part.select(*ordered))


def silver_all_stocks(us_quotes: DataFrame, br_quotes: DataFrame, tz: str = "UTC") -> DataFrame:
    """One daily bar table of both markets.

    US rows are the latest landing per (ticker, date); Brazilian rows are
    every bar, repeats kept.  Dates become calendar dates (Brazil in ``tz``),
    NaN prices null, and each row carries its market label.
    """
    us_latest = latest_landing_bars(us_quotes).drop("fetched_at")
    return union_feeds(
        us_feed_to_silver_shape(us_latest), br_feed_to_silver_shape(br_quotes, tz)
    )
