"""Helpers shared by the corpus operators: stored intermediates, words, hashes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickwatch.session import checkpoint_dir

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the session's shared checkpoint folder.

    The file system removes it when the session's JVM ends.
    """
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Cuts the lineage, so a lost executor never forces recomputation.
    """
    path = work_folder(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_fields(df: DataFrame, fields: str) -> StructType:
    """The schema of ``df`` followed by ``fields``, written as in SQL."""
    return StructType([*df.schema.fields, *StructType.fromDDL(fields).fields])


def texts_of(column: pa.Array) -> Iterator[str | None]:
    """The texts of a column one at a time, so that a task never holds them all twice."""
    return (text.as_py() for text in column)


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    """UTF-8 words between ASCII white space; ``lower`` folds A-Z only."""
    raw = (text or "").encode("utf-8", "replace")
    return (raw.lower() if lower else raw).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed_hashes(parts: list[np.ndarray]) -> np.ndarray:
    """One 64-bit hash for each place in ``parts``, from the values all of them have there."""
    mixed = np.full(len(parts[0]), len(parts), np.uint64)
    for part in parts:
        mixed = (mixed ^ part) * _MIX
        mixed ^= mixed >> _SHIFT
    return mixed


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash for each run of ``size`` consecutive word hashes, in order."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    return mixed_hashes([hashes[k : k + count] for k in range(size)])


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's ``size``-word shingles.

    A text with fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    hashes = word_hashes(words_of(text, lower=True))
    if not len(hashes):
        return hashes
    return np.unique(window_hashes(hashes, min(size, len(hashes))))
