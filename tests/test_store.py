"""The table store: whole replacement, failed writes, partition upserts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tickwatch.plans.jobs import job_store
from tickwatch.sources.store import TableStore


@pytest.fixture
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-"))


def test_replace_never_appends(spark, store):
    store.replace("t", spark.range(10))
    got = store.replace("t", spark.range(3))
    assert sorted(r["id"] for r in got.collect()) == [0, 1, 2]


def test_failed_write_keeps_earlier_content(spark, store):
    store.replace("t", spark.range(5))
    failing = spark.range(5).select((F.lit(1) / F.lit(0)).alias("id"))
    with pytest.raises(Exception):
        store.replace("t", failing.select(F.assert_true(F.lit(False)).alias("id")))
    assert store.read("t").count() == 5


def test_partition_upsert_is_idempotent(spark, store):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "v int, day string")
    store.overwrite_partitions("p", df, "day")
    store.overwrite_partitions("p", spark.createDataFrame([(3, "b")], "v int, day string"), "day")
    store.overwrite_partitions("p", spark.createDataFrame([(3, "b")], "v int, day string"), "day")
    got = sorted((r["v"], r["day"]) for r in store.read_partitioned("p").collect())
    assert got == [(1, "a"), (3, "b")]


def test_unpublished_version_is_invisible(spark, store):
    store.replace("t", spark.range(2))
    store.write_version("t", spark.range(7), "v99999999999999999999-unpublished")
    assert store.read("t").count() == 2
    assert os.path.isdir(store.location("t", "v99999999999999999999-unpublished"))


def test_run_marker_publishes_tables_together(spark, store):
    store.write_version("a", spark.range(1), "v00000000000000000001-run")
    store.write_version("b", spark.range(2), "v00000000000000000001-run")
    assert not store.exists("a") and not store.exists("b")
    store.publish_run("v00000000000000000001-run")
    assert store.read("a").count() == 1 and store.read("b").count() == 2


def test_large_partition_is_written_by_several_tasks(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/split")
    rows = spark.range(200_000).select(
        F.lit("2024-01-02").alias("day"), F.sha2(F.col("id").cast("string"), 256).alias("text")
    )
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        store.overwrite_partitions("split", rows, "day")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    stored = store.read_partitioned("split")
    assert stored.select(F.input_file_name()).distinct().count() > 1
    assert stored.distinct().count() == 200_000


def test_partition_values_come_back_unchanged(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/names")
    rows = spark.createDataFrame([("01", 1), ("02", 2), ("", 3), (None, 4)], "market string, n int")
    stored = store.replace("t", rows, partition_by=["market"])
    assert stored.schema["market"].dataType.simpleString() == "string"
    assert {tuple(r) for r in stored.collect()} == {("01", 1), ("02", 2), ("", 3), (None, 4)}
    assert store.read("t").columns == ["market", "n"]


def test_jobs_share_the_configured_store(spark, scratch_dir):
    spark.conf.set("spark.tickwatch.store.root", f"{scratch_dir}/shared")
    try:
        job_store(spark).replace("t", spark.range(3))
        job_store(spark).replace("t", spark.range(5))
        assert job_store(spark).read("t").count() == 5
    finally:
        spark.conf.unset("spark.tickwatch.store.root")
    assert not job_store(spark).exists("t")
