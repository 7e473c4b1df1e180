"""Finds benchmark items inside documents, however long the documents are.

Items are partitioned by size.  Each partition has one MinHash sketch size: an
item's sketch holds that many of its smallest shingle hashes.  A document that
contains enough of an item lacks few of its shingles, so it has a known number
of the sketch's hashes at least; documents with fewer are ruled out without
losing any match.  The rest is verified by exact containment of the item's
shingles.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.common import stored
from tickwatch.session import join_small

BLANKS = r"[\x09-\x0D\x20]+"


def _words(text: Column) -> Column:
    """Lower-case words between ASCII white space."""
    return F.array_remove(F.split(F.lower(text), BLANKS), "")


def _positions(words: str, size: int) -> Column:
    """First positions of the runs of ``size`` words; fewer words are one run."""
    count = F.size(words)
    return F.when(count > 0, F.sequence(F.lit(0), F.greatest(count - size, F.lit(0))))


def _hashed_shingles(df: DataFrame, keys: list[str], size: int) -> DataFrame:
    """``keys`` and the hash of every shingle, one row each."""
    placed = df.select(*keys, _words(F.col("text")).alias("words")).select(
        *keys, "words", F.explode(_positions("words", size)).alias("at")
    )
    run = [F.get("words", F.col("at") + k) for k in range(size)]
    return placed.select(*keys, F.xxhash64(*run).alias("shingle"))


def _shingle_texts(size: int) -> Column:
    """The distinct shingles of ``words`` as texts."""
    return F.array_distinct(
        F.transform(
            _positions("words", size), lambda at: F.array_join(F.slice("words", at + 1, size), " ")
        )
    )


def _may_lack(size: Column, percent: int) -> Column:
    """How many of ``size`` shingles a document may lack and still contain the item."""
    return F.floor(size * (100 - percent) / 100).cast("int")


def size_partitioned_sketches(items: DataFrame, words: int, percent: int) -> DataFrame:
    """The MinHash sketch of every item, one row for each hash.

    ``items`` has ``item`` and ``text``.  Sizes up to the same power of two form
    a partition, whose sketches have twice as many hashes as its largest item may
    lack, and one more.  ``needed`` is how many of them a document must have.
    """
    sets = _hashed_shingles(items, ["item"], words).groupBy("item").agg(
        F.array_sort(F.collect_set("shingle")).alias("hashes")
    )
    size = F.size("hashes")
    largest = F.pow(F.lit(2), F.ceil(F.log2(size)))
    sketch = F.least(size, 2 * _may_lack(largest, percent) + 1)
    return sets.select(
        "item",
        (sketch - _may_lack(size, percent)).alias("needed"),
        F.explode(F.slice("hashes", F.lit(1), sketch)).alias("shingle"),
    )


def contained_items(
    documents: DataFrame, benchmark: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Pairs of a document and a benchmark item it contains.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Returns ``doc_id``, ``item_id``, ``n_shingles`` (the item's
    distinct shingles) and ``n_found`` (those the document has), where
    ``100 * n_found >= percent * n_shingles``.  A text of fewer than ``words``
    words is one shingle as a whole, so such an item is found only in documents
    of just these words: longer text contains them by chance.  Null and empty
    texts match nothing; documents without an id aren't searched; repeated rows
    count once.
    """
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "text"))
    )
    sketches = size_partitioned_sketches(items, words, percent)
    searched = documents.select("doc_id", "text").filter("doc_id IS NOT NULL")
    candidates = stored(
        join_small(_hashed_shingles(searched, ["doc_id"], words), sketches, "shingle")
        .groupBy("doc_id", "item", "needed")
        .agg(F.count_distinct("shingle").alias("had"))
        .filter("had >= needed")
        .select("doc_id", "item"),
        "candidates",
    )
    whole = items.select("item", "item_id", _words(F.col("text")).alias("words")).select(
        "item", "item_id", _shingle_texts(words).alias("item_shingles")
    )
    return (
        join_small(searched, candidates, "doc_id")
        .select("doc_id", "item", _words(F.col("text")).alias("words"))
        .select("doc_id", "item", _shingle_texts(words).alias("shingles"))
        .join(whole, "item")
        .select(
            "doc_id",
            "item_id",
            F.size("item_shingles").cast("long").alias("n_shingles"),
            F.size(F.array_intersect("item_shingles", "shingles")).cast("long").alias("n_found"),
        )
        .filter(100 * F.col("n_found") >= percent * F.col("n_shingles"))
        .distinct()
    )
