"""Named Parquet tables under one shared root folder.

Two write styles, both plain Spark writes:

- **Replace** (:meth:`TableStore.replace`): each write goes to a new version
  folder ``<root>/<name>/<version>``; a ``_PUBLISHED`` marker is created only
  after Spark's job commit succeeded, and readers take the greatest published
  version.  A write that fails leaves the earlier content readable, and
  readers never see a half-written table.  Several tables written by one run
  share the run's version and are published together by one run marker.
- **Partition upsert** (:meth:`TableStore.overwrite_partitions`): a table
  partitioned by a column, where a write replaces exactly the partitions
  present in the new rows.  They are written beside the old ones and count
  from their ``_PUBLISHED`` marker on, so a stop at any point loses no row.
  Rewriting a partition with the same rows is a no-op in content, which makes
  batch reruns idempotent.  A write can also empty partitions.

Older versions are kept; removing them is left to a retention job, as the
store never deletes what it did not create in the same run.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.session import shuffle_partitions

PUBLISHED = "_PUBLISHED"
# Folder of run markers: one empty file per run whose tables are published together.
RUNS = "_runs"
# Column that names the write a partition came from, in the folders of upserted tables.
WRITE = "written_in"
# Prefix of the files that name the partitions a write emptied.
EMPTIED = "_emptied."
# Prefix of the columns that name a replaced table's partition folders.  They are
# copies: a folder name can't give back every value ("01", or an empty text).
FOLDER = "folder_of_"
# Rows up to which a partition upsert isn't worth splitting by size.
SMALL_WRITE = 100_000


def new_version() -> str:
    """A version name that sorts after every earlier one."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned and partition-upserted tables in ``root`` (any Hadoop path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # Hadoop file system access through the session's configuration.
    def _path(self, *parts: str):
        jvm = self.spark.sparkContext._jvm
        return jvm.org.apache.hadoop.fs.Path("/".join([self.root, *parts]))

    def _fs(self):
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return self._path().getFileSystem(conf)

    def location(self, name: str, version: str | None = None) -> str:
        return "/".join([self.root, name] + ([version] if version else []))

    def versions(self, name: str) -> list[str]:
        """Published versions of ``name``, oldest first."""
        fs = self._fs()
        base = self._path(name)
        if not fs.exists(base):
            return []
        found = []
        for status in fs.listStatus(base):
            child = status.getPath().getName()
            if status.isDirectory() and child.startswith("v"):
                if fs.exists(self._path(name, child, PUBLISHED)) or fs.exists(
                    self._path(RUNS, child)
                ):
                    found.append(child)
        return sorted(found)

    def exists(self, name: str) -> bool:
        return bool(self.versions(name)) or bool(self._current_partitions(name))

    def _current_partitions(self, name: str) -> list[str]:
        """The folder of each partition's latest published write."""
        fs = self._fs()
        markers = fs.globStatus(self._path(name, f"{WRITE}=*", PUBLISHED)) or []
        current = {}
        for write in sorted(marker.getPath().getParent().getName() for marker in markers):
            for status in fs.listStatus(self._path(name, write)):
                folder = status.getPath().getName()
                if status.isDirectory():
                    current[folder] = f"{self.location(name, write)}/{folder}"
                elif folder.startswith(EMPTIED):
                    current.pop(folder.removeprefix(EMPTIED), None)
        return list(current.values())

    def write_version(
        self,
        name: str,
        df: DataFrame,
        version: str,
        partition_by: list[str] | None = None,
    ) -> str:
        """Write ``df`` as an unpublished version of ``name``; returns its path."""
        target = self.location(name, version)
        folders = {f"{FOLDER}{c}": F.col(c) for c in partition_by or []}
        writer = df.withColumns(folders).write.mode("errorifexists")
        if folders:
            writer = writer.partitionBy(*folders)
        writer.parquet(target)
        return target

    def publish(self, name: str, version: str) -> None:
        """Make a written version the current content of ``name``."""
        self._fs().create(self._path(name, version, PUBLISHED), True).close()

    def publish_run(self, version: str) -> None:
        """Make every table written under ``version`` current at once.

        One marker file is created for the run, so readers see either all of
        the run's tables or none of them.
        """
        self._fs().create(self._path(RUNS, version), True).close()

    def replace(
        self, name: str, df: DataFrame, partition_by: list[str] | None = None
    ) -> DataFrame:
        """Replace the whole content of ``name`` with ``df``; returns the table
        with the columns in ``df``'s order."""
        version = new_version()
        self.write_version(name, df, version, partition_by)
        self.publish(name, version)
        return self.read(name).select(*[f"`{c}`" for c in df.columns])

    def read(self, name: str) -> DataFrame:
        """The current content of ``name``."""
        published = self.versions(name)
        if published:
            table = self.spark.read.parquet(self.location(name, published[-1]))
            return table.drop(*[c for c in table.columns if c.startswith(FOLDER)])
        table = self.read_partitioned(name)
        if table is not None:
            return table
        raise FileNotFoundError(f"table {name!r} has no published content in {self.root}")

    def overwrite_partitions(
        self, name: str, df: DataFrame, partition_by: str, emptied: Iterable[dt.date] = ()
    ) -> None:
        """Replace exactly the partitions of ``name`` present in ``df``.

        Those of the dates ``emptied``, which ``df`` may not hold, lose their rows.

        Rows are gathered by partition before the write, and a partition larger
        than the advisory size is split over several tasks.  Few rows are spread
        over all tasks instead, since opening the files takes most of the time
        then.
        """
        if df.limit(SMALL_WRITE + 1).count() <= SMALL_WRITE:
            gathered = df.repartition(shuffle_partitions(self.spark), partition_by)
        else:
            gathered = df.hint("rebalance", F.col(partition_by))
        write = f"{WRITE}={new_version()}"
        gathered.write.partitionBy(partition_by).parquet(self.location(name, write))
        for day in emptied:
            self._fs().create(self._path(name, write, f"{EMPTIED}{partition_by}={day}"), True).close()
        self.publish(name, write)

    def read_partitioned(self, name: str) -> DataFrame | None:
        """A partition-upserted table, or None when no row was ever written."""
        folders = self._current_partitions(name)
        if not folders:
            return None
        return self.spark.read.option("basePath", self.location(name)).parquet(*folders).drop(WRITE)
