"""Session-level helpers: reliable materialisation and size-checked broadcasts.

Nothing here changes the session's configuration except the checkpoint
directory, and only when the session names one in ``spark.checkpoint.dir``
but the SparkContext has none set yet.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Row limit under which a small derived side (per-market or per-day
# statistics, thresholds) is broadcast.  Above it the join shuffles both sides.
BROADCAST_ROW_LIMIT = 2_000_000


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The reliable checkpoint folder of this session.

    Uses the SparkContext's directory when set, otherwise the session's
    ``spark.checkpoint.dir`` setting.  When neither is set, a
    ``tickwatch-checkpoints`` folder inside the session's warehouse directory
    (the shared storage the session writes its tables to) is used.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            return None
        configured = warehouse.rstrip("/") + "/tickwatch-checkpoints"
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several consumers.

    With a checkpoint folder the result is written there and its lineage is
    cut, so a lost executor never forces recomputation.  Without one the rows
    are persisted in memory and on disk; lost blocks are recomputed from the
    lineage, which is always correct.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark) is not None:
        return df.checkpoint(eager=True)
    persisted = df.persist(StorageLevel.MEMORY_AND_DISK)
    persisted.count()
    return persisted


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    small_rows: int | None = None,
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``big`` with a derived side whose row count is checked first.

    ``small_rows`` is the exact row count (or an upper bound) of ``small``
    when the caller already knows it; otherwise it is counted.  The side is
    broadcast only when the count is within ``limit``; beyond it Spark plans a
    shuffle join and AQE may still pick a broadcast at run time.
    """
    if small_rows is None:
        small_rows = small.count()
    if small_rows <= limit:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count (``spark.sql.shuffle.partitions``)."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def ensure_parallel(df: DataFrame) -> DataFrame:
    """Spread a materialised frame over at least the default parallelism.

    CPU-heavy steps (tree scoring, hashing every row per tree) run one task
    per partition; a small frame that came out of a coalesced shuffle can
    have a single partition.  Large inputs already have more partitions than
    cores and pass unchanged.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return materialize(df.repartition(target))
