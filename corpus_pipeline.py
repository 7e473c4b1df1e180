"""Prepares a text corpus for language-model training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and gives the documents it
keeps, with their columns unchanged; the last gives their places in training
sequences.  ``run`` writes every stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.common import stored, work_folder
from tickwatch.llm.decontamination import contained_items
from tickwatch.llm.near_duplicates import near_duplicates
from tickwatch.llm.quality_thresholds import judge
from tickwatch.llm.secret_ledger import redact, scan_versions
from tickwatch.llm.sequence_packing import pack
from tickwatch.session import join_small


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that fail the fixed rules or lie far outside their group.

    Null and empty texts fail.  Repeated rows stay or go together.
    """
    return judge(docs, docs.columns, measure_twice=True).filter("kept").select("row.*")


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row of each near-duplicate group, one with the smallest id.

    Ids in the data can be null or repeated, so rows get keys of their own.  They
    are stored, as the keys would differ when computed again.
    """
    keyed = docs.select(
        F.struct("*").alias("row"), "text", F.monotonically_increasing_id().alias("doc_id")
    )
    rows = stored(keyed, "rows")
    order = F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id"), F.col("doc_id").alias("key"))
    groups = near_duplicates(rows).select("doc_id", "component_id").join(
        rows.select("doc_id", order.alias("order")), "doc_id"
    )
    firsts = groups.groupBy("component_id").agg(F.min("order").alias("first"))
    dropped = groups.join(firsts, "component_id").filter("doc_id <> first.key").select("doc_id")
    return join_small(rows, stored(dropped, "dropped"), "doc_id", "left_anti").select("row.*")


def benchmark_removal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item.

    Rows with equal texts stay or go together, so a text's hash serves as its id.
    Rows without a text stay.
    """
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    text_id = F.sha2(F.col("text").cast("binary"), 256)
    leaked = contained_items(docs.select(text_id.alias("doc_id"), "text"), benchmark)
    leaked = stored(leaked.select(F.col("doc_id").alias("leaked_text")).distinct(), "leaked")
    return join_small(docs, leaked, text_id == leaked["leaked_text"], "left_anti")


def secret_redaction(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces credentials in the texts; ``n_chars`` follows the new text."""
    found = scan_versions(docs, f"{work_folder(spark, 'secrets')}/ledger")
    has_secret = F.size("findings") > 0
    # Only texts with a secret travel to Python.
    redacted = redact(F.when(has_secret, F.col("version.text")), "findings")
    text = F.when(has_secret, redacted).otherwise(F.col("version.text"))
    clean = found.select("version", "findings", text.alias("text"))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed["n_chars"] = F.when(
            F.size("findings") > 0, F.length("text").cast(kind)
        ).otherwise(F.col("version.n_chars"))
    return clean.select(
        *[changed.get(c, F.col("version").getField(c)).alias(c) for c in docs.columns]
    )


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents that are left into training sequences."""
    return pack(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_duplicate_removal),
    ("benchmark decontamination", benchmark_removal),
    ("secret redaction", secret_redaction),
    ("sequence packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
