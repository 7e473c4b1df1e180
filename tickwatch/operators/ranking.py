"""Gap-free global ranks without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted by the full order (which must
be a total order, so range boundaries balance even when many rows tie on the
leading column), each row takes its position inside its sorted partition,
and a per-partition offset (one small aggregate of row counts per partition)
turns positions into global ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.session import join_small, materialize

_POSITION_BITS = 33


def global_rank(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: 1 for the first row in ``order``, counting up without gaps.

    ``order`` must break every tie.  The sorted rows are materialised so the
    positions used for the offsets and for the ranks are the same.
    """
    ids = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ids = materialize(ids)
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    position = F.col("_mid") - F.shiftleft(part, _POSITION_BITS)
    with_part = ids.withColumn("_part", part).withColumn("_pos", position)
    counts = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_rows").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    # One offset row per sorted partition.
    ranked = join_small(with_part, offsets, "_part", small_rows=ids.rdd.getNumPartitions())
    return ranked.withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast("bigint")).drop(
        "_mid", "_part", "_pos", "_offset"
    )
