"""Streams give the batch results whatever the arrival order and batching."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from helpers import assert_same_rows, spark_rows
from tickwatch.operators.bars import latest_landing_bars
from tickwatch.operators.features import stock_features
from tickwatch.operators.filters import eligible_rows
from tickwatch.schemas import US_QUOTES
from tickwatch.sources.store import TableStore
from tickwatch.sources.tables import read_table
from tickwatch.streaming.latest_bars import current_bars, start_latest_bars

SMALL = "sf0.001"


def _batches(df, folder, batches, salt):
    bucket = F.pmod(F.xxhash64(F.lit(salt), *[F.col(f"`{c}`") for c in df.columns]), F.lit(batches))
    df.withColumn("_b", bucket).repartition(batches, "_b").drop("_b").write.parquet(folder)


def test_stream_latest_bars_resume_and_match_batch(spark):
    quotes = read_table(spark, data_dir(SMALL), "us_quotes")
    root = tempfile.mkdtemp(prefix="stream-")
    first, second = quotes.randomSplit([0.5, 0.5], seed=3)
    _batches(first, os.path.join(root, "in"), 3, 1)
    store = TableStore(spark, os.path.join(root, "store"))
    checkpoint = os.path.join(root, "checkpoint")

    def run():
        source = spark.readStream.schema(US_QUOTES).option("maxFilesPerTrigger", 1).parquet(os.path.join(root, "in"))
        start_latest_bars(source, store, checkpoint).awaitTermination()

    run()
    second.write.mode("append").parquet(os.path.join(root, "in"))
    run()  # resumes from the checkpoint with only the new files
    assert_same_rows(spark_rows(current_bars(store)), spark_rows(latest_landing_bars(quotes)))


def _made_up_bars(spark):
    """Sixty days of three series, with prices made up for the test."""
    rows = [
        ("eua", ticker, dt.date(2024, 1, 1) + dt.timedelta(days=day), 50.0 + (day * (7 + at)) % 11)
        for at, ticker in enumerate(["AAA", "BBB", "CCC"])
        for day in range(60)
    ]
    return spark.createDataFrame(rows, "market string, ticker string, date date, close double")
