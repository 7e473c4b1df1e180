"""Current US bars kept up to date from a stream of landings.

Landings arrive in any order, late ones and intraday snapshots included.
Each micro-batch is reduced to its latest row per (ticker, date), merged with
the stored rows of the same days (a row replaces the stored one only when its
``fetched_at`` is greater) and written back over exactly those day
partitions.  The merge is idempotent, so a micro-batch replayed after a stop
changes nothing, and the stream's checkpoint makes it resume where it
stopped.  No row is dropped for lateness: there is no watermark, since the
state is the stored table itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwatch.operators.bars import LANDED_COLUMNS, latest_landing_bars, merge_latest
from tickwatch.session import materialize
from tickwatch.sources.store import TableStore

CURRENT_BARS = "current_bars"


def upsert_landings(store: TableStore, landings: DataFrame, table: str = CURRENT_BARS) -> None:
    """Merge one batch of landings into the stored current bars."""
    latest = materialize(
        latest_landing_bars(landings).withColumn("day", F.col("date").cast("date"))
    )
    days = [r["day"] for r in latest.select("day").distinct().collect()]
    if not days:
        return
    stored = store.read_partitioned(table)
    if stored is None:
        merged = latest
    else:
        touched = stored.where(F.col("day").cast("date").isin(days)).select(*LANDED_COLUMNS)
        merged = materialize(
            merge_latest(touched, latest.select(*LANDED_COLUMNS)).withColumn(
                "day", F.col("date").cast("date")
            )
        )
    store.overwrite_partitions(table, merged.select(*LANDED_COLUMNS, "day"), "day")


def start_latest_bars(
    landings: DataFrame,
    store: TableStore,
    checkpoint_location: str,
    table: str = CURRENT_BARS,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the upsert stream over a streaming DataFrame of landings."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_landings(store, batch, table)

    writer = landings.writeStream.foreachBatch(each_batch).option(
        "checkpointLocation", checkpoint_location
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_bars(store: TableStore, table: str = CURRENT_BARS) -> DataFrame | None:
    """The stored current bars, one row per (ticker, date)."""
    stored = store.read_partitioned(table)
    return None if stored is None else stored.select(*LANDED_COLUMNS)
