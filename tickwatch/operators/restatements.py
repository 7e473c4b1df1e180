"""Published features that later landings changed, and how to bring them up to date.

A bar that lands late or is corrected changes its own row, up to fifteen later
rows of its ticker and the market score of every ticker that day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.operators.features import FEATURE_COLUMNS
from tickwatch.session import materialize
from tickwatch.sources.store import TableStore

KEY = ["market", "ticker", "date"]
VALUES = [c for c in FEATURE_COLUMNS if c not in KEY]


def closes_then_and_now(
    quotes: DataFrame, known_at: dt.datetime, market: str = "eua"
) -> tuple[DataFrame, DataFrame]:
    """The current bars as of ``known_at`` and as of the last landing.

    Both hold ``market, ticker, date, close`` and come from one aggregation of
    the landings, which combines on the map side.
    """
    landed = F.when(F.col("fetched_at") <= F.lit(known_at), F.col("fetched_at"))
    closes = materialize(
        quotes.groupBy("ticker", F.col("date").cast("date").alias("date")).agg(
            F.max_by("close", landed).alias("then"),
            F.max(landed).alias("landed"),
            F.max_by("close", "fetched_at").alias("now"),
        )
    ).withColumn("market", F.lit(market))
    return (
        closes.where(F.col("landed").isNotNull()).select(*KEY, F.col("then").alias("close")),
        closes.select(*KEY, F.col("now").alias("close")),
    )


def feature_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of ``new`` that ``old`` lacks or has with other values.

    Rows dated after the last date of ``old`` are new days, not changes, and are
    left out.  ``change`` is ``added`` or ``revised``; the ``old_`` and ``new_``
    columns hold both sets' values.  Two nulls are equal.
    """
    last = old.agg(F.max("date")).first()[0]
    before = old.select(*KEY, F.lit(True).alias("known"), *[F.col(c).alias(f"old_{c}") for c in VALUES])
    after = new.where(F.col("date") <= F.lit(last)).select(*KEY, *[F.col(c).alias(f"new_{c}") for c in VALUES])
    same = F.col("known")
    for c in VALUES:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    return (
        after.join(before, KEY, "left")
        .where(~F.coalesce(same, F.lit(False)))
        .select(
            *KEY,
            F.when(F.col("known"), "revised").otherwise("added").alias("change"),
            *[f"{side}_{c}" for c in VALUES for side in ("old", "new")],
        )
    )


def update_features(store: TableStore, table: str, new: DataFrame) -> DataFrame:
    """Bring the stored features up to date with ``new``; returns what changed.

    ``table`` is partitioned by date.  Only dates with a change are written, so a
    second run with the same features writes nothing.
    """
    stored = store.read_partitioned(table).withColumn("date", F.col("date").cast("date"))
    changes = materialize(feature_changes(stored, new))
    if changes.isEmpty():
        return changes
    on_dates = stored.join(changes.select("date").distinct(), "date", "left_semi")
    unchanged = on_dates.join(changes.select(*KEY), KEY, "left_anti").select(*FEATURE_COLUMNS)
    replaced = changes.select(*KEY, *[F.col(f"new_{c}").alias(c) for c in VALUES])
    store.overwrite_partitions(table, unchanged.unionByName(replaced), "date")
    return changes
