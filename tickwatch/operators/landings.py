"""What was known about each landed bar, and when.

A ticker's day lands many times: during the session, after the close, late or
corrected.  These operators read the whole series of landings instead of the
last one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.operators.bars import LANDED_COLUMNS, prices_nan_to_null
from tickwatch.session import materialize
from tickwatch.sources.store import TableStore

KEY = ["ticker", "date"]
VALUES = [c for c in LANDED_COLUMNS if c not in (*KEY, "fetched_at")]
FINAL_VALUES = [c for c in VALUES if c != "adj_close"]
VERSION_COLUMNS = [*KEY, "version", *VALUES, "valid_from", "valid_to"]
LANDINGS = "bar_landings"
MICROS_A_DAY = 86_400_000_000


def _landings(quotes: DataFrame) -> DataFrame:
    """Each landing once, NaN prices as null."""
    return prices_nan_to_null(quotes.select(*LANDED_COLUMNS)).distinct()


def bar_versions(quotes: DataFrame) -> DataFrame:
    """Every version of each bar with the time span in which it was current.

    A landing with the values of the one before it starts no version; two nulls
    are equal.  Values that return to earlier ones are a new version.  The
    current version has no ``valid_to``.  Repeated rows count once.
    """
    days = Window.partitionBy(*KEY).orderBy("fetched_at")
    values = F.struct(*VALUES)
    return (
        _landings(quotes)
        .withColumn("starts", ~values.eqNullSafe(F.lag(values).over(days)))
        .where("starts")
        .withColumns(
            {
                "version": F.row_number().over(days).cast("long"),
                "valid_from": F.col("fetched_at"),
                "valid_to": F.lead("fetched_at").over(days),
            }
        )
        .select(*VERSION_COLUMNS)
    )


def add_landings(store: TableStore, quotes: DataFrame, table: str = LANDINGS) -> int:
    """Add landings to the stored ones; returns how many were new.

    Landings are stored, not versions: one that arrives late can split a version
    in two, which only the landings it had show.  Only days with a new landing
    are written, so the same landings again change nothing.
    """
    day = F.col("date").cast("date").alias("day")
    new = _landings(quotes).select(*LANDED_COLUMNS, day)
    stored = store.read_partitioned(table)
    if stored is not None:
        new = new.subtract(stored.select(*new.columns))
    new = materialize(new)
    count = new.count()
    if count:
        if stored is not None:
            new = new.unionByName(stored.join(F.broadcast(new.select("day").distinct()), "day", "left_semi"))
        store.overwrite_partitions(table, new, "day")
    return count


def stored_versions(store: TableStore, table: str = LANDINGS) -> DataFrame:
    """The versions of all stored bars."""
    return bar_versions(store.read_partitioned(table))


def _first_run(run_time: dt.time) -> Column:
    """Days from a bar's date to the first run that sees the landing."""
    at = (run_time.hour * 60 + run_time.minute) * 60 + run_time.second
    run = F.unix_date(F.col("date").cast("date")).cast("long") * MICROS_A_DAY + at * 1_000_000
    return F.greatest(F.ceil((F.unix_micros("fetched_at") - run) / MICROS_A_DAY), F.lit(0)).cast("int")


def run_readiness(quotes: DataFrame, run_time: dt.time = dt.time(21)) -> DataFrame:
    """How many of a day's bars had landed, and were final, when each daily run read them.

    A run starts every day at ``run_time`` (UTC).  ``tickers`` counts the bars
    whose last landing has a close, ``landed`` those that had one at the run and
    ``final`` those whose prices and volume no longer changed.  Each date has a row
    for the run of its own day (``run_lag`` 0) and for each later run that saw
    other counts than the run before.

    Landings are reduced to one for each bar and run before anything else, on
    the map side first, so a symbol polled all day is no burden.
    """
    seen = (
        prices_nan_to_null(quotes.select(*LANDED_COLUMNS))
        .groupBy(*KEY, _first_run(run_time).alias("run_lag"))
        .agg(F.max(F.struct("fetched_at", *FINAL_VALUES)).alias("bar"))
    )
    runs = Window.partitionBy(*KEY).orderBy("run_lag")
    whole = runs.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    last = F.last("bar").over(whole)
    values = lambda bar: F.struct(*[bar[c] for c in FINAL_VALUES])
    counted = F.col("last.close").isNotNull()
    states = seen.withColumn("last", last).select(
        *KEY,
        "run_lag",
        (counted & (F.row_number().over(runs) == 1)).cast("long").alias("tickers"),
        (counted & F.col("bar.close").isNotNull()).cast("long").alias("landed"),
        (counted & values(F.col("bar")).eqNullSafe(values(F.col("last")))).cast("long").alias("final"),
    )
    change = lambda c: (F.col(c) - F.lag(c, 1, 0).over(runs)).alias(c)
    changes = states.select(F.col("date").cast("date").alias("date"), "run_lag", "tickers", change("landed"), change("final"))
    # Every date has a row for its own day's run, also when nothing had landed.
    own_day = changes.select("date", F.lit(0).alias("run_lag"), *[F.lit(0).cast("long").alias(c) for c in ("tickers", "landed", "final")])
    totals = (
        changes.unionByName(own_day.distinct())
        .groupBy("date", "run_lag")
        .agg(*[F.sum(c).alias(c) for c in ("tickers", "landed", "final")])
    )
    dates = Window.partitionBy("date")
    so_far = dates.orderBy("run_lag").rowsBetween(Window.unboundedPreceding, 0)
    return (
        totals.select(
            "date",
            "run_lag",
            F.sum("tickers").over(dates).alias("tickers"),
            F.sum("landed").over(so_far).alias("landed"),
            F.sum("final").over(so_far).alias("final"),
            ((F.col("run_lag") == 0) | (F.col("landed") != 0) | (F.col("final") != 0)).alias("differs"),
        )
        .where("differs")
        .drop("differs")
    )
