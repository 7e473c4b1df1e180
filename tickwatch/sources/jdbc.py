"""Bar tables over JDBC: parallel scans and whole-table overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a whole table.  With a numeric ``partition_column`` and bounds the
    read is split into ``num_partitions`` parallel range queries; the bounds
    only shape the split, so rows outside them are still returned."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partition column needs both bounds and a partition count")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def sink_jdbc_overwrite(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    truncate: bool = False,
    num_partitions: int | None = None,
) -> None:
    """Overwrite a database table with ``df``.  ``truncate`` keeps the table's
    definition and only empties it; ``num_partitions`` caps the number of
    concurrent connections writing."""
    writer = df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
    writer = writer.option("truncate", "true" if truncate else "false")
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
