"""One long price history from deliveries that each cover a recent window.

Every delivered bar carries the order of its delivery, and the stored history
keeps it.  Of two bars for one day the later delivery's counts, so the history
is the same whatever order deliveries are added in, and how often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.dates import epoch_to_date
from tickwatch.functions.numeric import nan_to_null
from tickwatch.functions.symbols import clean_symbol
from tickwatch.plans.bronze import panel_symbol_columns
from tickwatch.session import join_small, materialize
from tickwatch.sources.payloads import parse_responses, parsed_bars
from tickwatch.sources.store import TableStore

HISTORY = "price_history"
KEY = ["market", "ticker", "date"]
PRICES = ["open", "high", "low", "close", "volume"]
# When a bar was delivered, then which delivery and place in it; comparable within a market.
ORDER = ["delivered", "delivery_id", "position"]
_DELIVERED = (
    "market string, ticker string, date date, open double, high double, low double, close double, "
    "volume long, delivered long, delivery_id long, position long"
)


def _candidates(bars: DataFrame) -> DataFrame:
    """Bars with a date and a close, NaN prices as null."""
    prices = [F.col(c) if c == "volume" else nan_to_null(c).alias(c) for c in PRICES]
    return bars.select(*KEY, *prices, *ORDER).where("date IS NOT NULL AND close IS NOT NULL")


def us_deliveries(panels: DataFrame, universe: DataFrame, market: str = "eua") -> DataFrame:
    """The bars of every wide download, ordered by the download's last date, then its id."""
    pairs = panel_symbol_columns(panels, universe, market)
    if not pairs:
        return panels.sparkSession.createDataFrame([], _DELIVERED)
    ends = panels.groupBy("panel_id").agg(F.unix_date(F.max("date").cast("date")).alias("last_day"))
    bars = F.array(
        *[F.struct(F.lit(symbol).alias("ticker"), F.col(f"`{column}`").alias("bar")) for symbol, column in pairs]
    )
    long = panels.select("panel_id", "date", F.inline(bars))
    return _candidates(
        join_small(long, ends, "panel_id").select(
            F.lit(market).alias("market"),
            "ticker",
            F.col("date").cast("date").alias("date"),
            *[F.col(f"bar.{c}").alias(c) for c in PRICES],
            F.col("last_day").cast("long").alias("delivered"),
            F.col("panel_id").alias("delivery_id"),
            F.lit(0).cast("long").alias("position"),
        )
    )


def br_deliveries(responses: DataFrame, universe: DataFrame, market: str = "brasil") -> DataFrame:
    """The bars of every good answer, ordered by request time, id and place in it."""
    symbols = universe.where(F.col("market") == market).select(F.col("symbol").alias("asked"))
    good = parse_responses(responses.where("status = 200")).where(F.col("reason").isNull())
    bars = parsed_bars(good.withColumn("asked", clean_symbol("ticker")), ["asked", "requested_at", "response_id"])
    return _candidates(
        bars.join(symbols, "asked", "left_semi").select(
            F.lit(market).alias("market"),
            F.col("asked").alias("ticker"),
            epoch_to_date("date").alias("date"),
            *PRICES,
            F.unix_micros("requested_at").alias("delivered"),
            F.col("response_id").alias("delivery_id"),
            "position",
        )
    )


def latest_delivered(bars: DataFrame) -> DataFrame:
    """The bar of the latest delivery for each market, ticker and date."""
    latest = bars.groupBy(*KEY).agg(F.max(F.struct(*ORDER, *PRICES)).alias("bar"))
    return latest.select(*KEY, *[f"bar.{c}" for c in (*PRICES, *ORDER)])


def add_deliveries(store: TableStore, bars: DataFrame) -> int:
    """Merge delivered bars into the stored history; returns how many rows changed.

    The history is partitioned by month.  Only months with a changed row are
    written, so the same deliveries again change nothing, and days that newer
    deliveries no longer cover stay.
    """
    month = F.date_format("date", "yyyy-MM").alias("month")
    columns = [*KEY, *PRICES, *ORDER]
    latest = materialize(latest_delivered(bars).select(*columns, month))
    stored = store.read_partitioned(HISTORY)
    if stored is None:
        if count := latest.count():
            store.overwrite_partitions(HISTORY, latest, "month")
        return count
    # Each new bar counts only where it was delivered after the stored one.
    old = stored.select(*KEY, F.struct(*ORDER).alias("had"))
    changed = materialize(
        latest.join(old, KEY, "left").where(F.col("had").isNull() | (F.struct(*ORDER) > F.col("had"))).drop("had")
    )
    if count := changed.count():
        touched = stored.join(changed.select("month").distinct(), "month", "left_semi")
        kept = touched.join(changed.select(*KEY), KEY, "left_anti").select(*columns, "month")
        store.overwrite_partitions(HISTORY, kept.unionByName(changed.select(*columns, "month")), "month")
    return count


def price_history(store: TableStore) -> DataFrame:
    """The stored history, one row for each market, ticker and date."""
    return store.read_partitioned(HISTORY).select(*KEY, *PRICES)


def delivered_days(
    universe: DataFrame, quotes: DataFrame, panels: DataFrame, responses: DataFrame, market: str = "eua"
) -> DataFrame:
    """``market``, ``symbol`` and ``date`` of every bar with a close that any feed delivered.

    ``market`` is that of the landed ``quotes`` and the wide ``panels``.
    """
    landed = quotes.where(nan_to_null("close").isNotNull()).select(
        F.lit(market).alias("market"), clean_symbol("ticker").alias("symbol"), F.col("date").cast("date").alias("date")
    )
    others = us_deliveries(panels, universe, market).union(br_deliveries(responses, universe))
    return landed.union(others.select(*KEY[:2], "date"))
