"""Column-level reshaping of the feeds: unpivot, renames, drops, labels, ordinals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.functions.symbols import column_name_to_symbol
from tickwatch.schemas import BAR_FIELDS

ADJUSTED_CLOSE_NAMES = ("adjustedclose", "adj_close", "adj close")


def unpivot_quotes(
    panels: DataFrame,
    id_columns: tuple[str, ...] = ("panel_id", "date"),
    symbol_columns: list[str] | None = None,
) -> DataFrame:
    """Wide download to long rows: one per panel row and symbol column.

    Every struct column (or the given subset) becomes rows carrying
    ``ticker`` (the column name upper-cased, '_' read as '-') and the struct's
    fields as columns.  Rows whose struct is null or all-null are kept, and
    values are copied unchanged, NaN included.  ``DataFrame.unpivot`` keeps
    null values, unlike SQL ``UNPIVOT``'s default.  This is a narrow
    transformation: no shuffle.
    """
    if symbol_columns is None:
        symbol_columns = [c for c in panels.columns if c not in id_columns]
    if not symbol_columns:
        raise ValueError("the wide download has no symbol columns")
    renamed = panels.select(
        *id_columns,
        *[F.col(f"`{c}`").alias(column_name_to_symbol(c)) for c in symbol_columns],
    )
    long = renamed.unpivot(
        list(id_columns),
        [column_name_to_symbol(c) for c in symbol_columns],
        "ticker",
        "bar",
    )
    return long.select(
        *id_columns, "ticker", *[F.col("bar").getField(f).alias(f) for f in BAR_FIELDS]
    )


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name, keeping order, types and values."""
    return df.toDF(*[c.lower() for c in df.columns])


def drop_adjusted_close(df: DataFrame) -> DataFrame:
    """Remove an adjusted-close column if the feed has one.

    ``adjustedClose``, ``adj_close`` and ``adj close`` match in any letter
    case.  A feed without one is returned unchanged.
    """
    present = [c for c in df.columns if c.lower() in ADJUSTED_CLOSE_NAMES]
    return df.drop(*present) if present else df


def tag_market(df: DataFrame, market: str) -> DataFrame:
    """Append a constant ``market`` column holding the text exactly."""
    return df.withColumn("market", F.lit(market))


def row_ordinal(
    bars: DataFrame,
    partition_by: tuple[str, ...] = ("market", "ticker"),
    order_by: tuple[str, ...] = ("date", "close", "open", "high", "low", "volume"),
    name: str = "ordinal",
    chunk_rows: int = 100_000,
) -> DataFrame:
    """Number each series' rows from 0 in date order (nulls first per key).

    The bronze tables carry this ordinal as ``index``.  Identical rows are
    counted first (combined on the map side), the window numbers the distinct
    rows of a series by running sums of their counts, and each distinct row
    is expanded back into its copies.  The expansion is cut into chunks of
    ``chunk_rows`` that are spread over tasks, so a row repeated a great many
    times is never rebuilt in one task.
    """
    columns = bars.columns
    counted = bars.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    w = Window.partitionBy(*partition_by).orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    started = counted.withColumn("_start", F.sum("_copies").over(running) - F.col("_copies"))
    chunk = F.explode(
        F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / F.lit(chunk_rows)).cast("bigint"))
    ).alias("_chunk")
    chunks = started.select(*columns, "_copies", "_start", chunk)
    first = F.col("_start") + F.col("_chunk") * F.lit(chunk_rows)
    last = F.least(first + F.lit(chunk_rows - 1), F.col("_start") + F.col("_copies") - 1)
    spread = chunks.repartition(F.xxhash64(*[F.col(f"`{c}`") for c in columns], "_chunk"))
    return spread.select(*columns, F.explode(F.sequence(first, last)).alias(name))
