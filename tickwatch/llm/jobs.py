"""Corpus jobs over a folder of tables: ``(spark, tables_dir)`` to a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm import quality_thresholds, secret_ledger
from tickwatch.llm.collocations import collocations
from tickwatch.llm.common import work_folder
from tickwatch.llm.decontamination import contained_items
from tickwatch.llm.main_text import extract_main_text
from tickwatch.llm.near_duplicates import near_duplicates
from tickwatch.llm.passage_dedup import remove_repeated_passages
from tickwatch.llm.sequence_packing import pack
from tickwatch.llm.simhash_pivots import simhash_groups
from tickwatch.llm.toxicity import score_toxicity
from tickwatch.llm.url_filter import ALLOW, BLOCK, judge_urls
from tickwatch.llm.web_archive import archived_pages, read_archives, write_archives

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def secret_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, scanned once for each distinct text."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_ledger.scan_versions(documents, f"{work_folder(spark, 'secrets')}/ledger")
    of_kind = lambda *kinds: F.filter("findings", lambda f: f["kind"].isin(*kinds))
    count: dict[str, Column] = {k: F.size(of_kind(k)).cast("long") for k in secret_ledger.BASE_KINDS}
    base = secret_ledger.spans_text(of_kind(*secret_ledger.BASE_KINDS))
    return found.select(
        F.col("version.doc_id").alias("doc_id"),
        *[n.alias(f"n_{kind}") for kind, n in count.items()],
        F.sha2(base.cast("binary"), 256).alias("base_sha256"),
        secret_ledger.spans_text(F.col("findings")).alias("spans"),
    )


def web_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every page as WARC and reads the archives back."""
    folder = f"{work_folder(spark, 'archives')}/warc"
    write_archives(_table(spark, tables_dir, "pages"), folder)
    return archived_pages(read_archives(spark, folder))


def url_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allows or blocks the address of every page."""
    return judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def passage_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has."""
    return remove_repeated_passages(_table(spark, tables_dir, "documents"))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    return score_toxicity(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    )


def decontamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item."""
    return contained_items(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document and whether it is good enough to keep."""
    judged = quality_thresholds.judge(_table(spark, tables_dir, "documents"), ["doc_id"])
    return judged.select("row.doc_id", *[c for c in judged.columns if c != "row"])


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places all documents in training sequences of 2048 tokens."""
    return pack(_table(spark, tables_dir, "documents"))


def main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    return extract_main_text(_table(spark, tables_dir, "pages"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 85 % alike."""
    return near_duplicates(_table(spark, tables_dir, "documents"), words=3, percent=85)


def collocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(_table(spark, tables_dir, "documents"))


def simhash_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in two bits at most."""
    return simhash_groups(_table(spark, tables_dir, "documents"))
