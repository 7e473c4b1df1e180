"""Parquet readers of the raw input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickwatch import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    Declared schemas keep every run independent of inference.  The wide US
    download has one struct column per symbol, so its columns are taken from
    the files and checked against the declared struct instead.
    """
    path = table_path(tables_dir, name)
    if name == "us_panels":
        df = spark.read.parquet(path)
        for field in df.schema.fields:
            if field.name in ("panel_id", "date"):
                continue
            if field.dataType != schemas.PANEL_STRUCT:
                raise ValueError(
                    f"us_panels column {field.name!r} has type "
                    f"{field.dataType.simpleString()}, expected "
                    f"{schemas.PANEL_STRUCT.simpleString()}"
                )
        return df
    declared = schemas.TABLE_SCHEMAS.get(name)
    if declared is None:
        return spark.read.parquet(path)
    return spark.read.schema(declared).parquet(path)
