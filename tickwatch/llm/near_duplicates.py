"""Near-duplicate documents by one-permutation MinHash.

One hash of every shingle fills all bins of a document's signature; bins left
empty borrow from a donor bin that a fixed random order names, which keeps the
estimate unbiased (optimal densification).  Bands of the signature put similar
documents into common buckets, where each is compared with the bucket's most
typical document first, so candidate pairs grow with the rows and not with the
square of a group.  Buckets that still hold more than one component are then
settled exactly.  Links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.common import shingle_set, stored, texts_of, window_hashes, with_fields
from tickwatch.llm.components import connected_components
from tickwatch.session import join_small

BINS = 128
BAND_ROWS = 4
_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(57)
_DONORS = np.array([np.random.default_rng(row).permutation(BINS) for row in range(BINS)])
_BANDS = np.arange(BINS // BAND_ROWS, dtype=np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest shingle hash in each of ``BINS`` hash ranges, densified.

    ``shingles`` is a sorted, distinct, non-empty hash array.
    """
    starts = np.searchsorted(shingles, _EDGES)
    filled = np.diff(starts, append=len(shingles)) > 0
    bins = np.empty(BINS, np.uint64)
    bins[filled] = shingles[starts[filled]]
    if not filled.all():
        full = np.flatnonzero(filled)
        donors = full[_DONORS[~filled][:, full].argmin(axis=1)]
        bins[~filled] = bins[donors]
    return bins


def band_keys(bins: np.ndarray) -> np.ndarray:
    """One bucket key for each band, distinct between bands."""
    rows = np.column_stack([bins.reshape(-1, BAND_ROWS), _BANDS]).ravel()
    return window_hashes(rows, BAND_ROWS + 1)[:: BAND_ROWS + 1]


def _sign(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sets, bands = [], [], []
        for text in texts_of(batch.column("text")):
            shingles = shingle_set(text, words)
            sizes.append(len(shingles))
            sets.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            bands.append(band_keys(signature(shingles)).view(np.int64) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array(sets, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
            ],
            names=["doc_id", "n_shingles", "set_id", "bands"],
        )


def _common_shingles(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    hub, hub_set = None, None
    for batch in batches:
        sizes = []
        rows = zip(batch.column("b").to_pylist(), texts_of(batch.column("a_text")), batch.column("b_text"))
        for b, a_text, b_text in rows:
            if b != hub:
                hub, hub_set = b, shingle_set(b_text.as_py(), words)
            own = shingle_set(a_text, words)
            common = len(np.intersect1d(own, hub_set, assume_unique=True))
            sizes.append((common, len(own) + len(hub_set) - common))
        counts = zip(*sizes) if sizes else ([], [])
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), *[pa.array(c, pa.int64()) for c in counts]],
            names=["a", "b", "common", "either"],
        )


def _compared(pairs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """How many shingles the full sets of each pair have in common, and in either."""
    a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text"))
    b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text"))
    both = pairs.join(a, "a").join(b, "b").select("a", "b", "a_text", "b_text")
    schema = with_fields(both.select("a", "b"), "common long, either long")
    return both.mapInArrow(partial(_common_shingles, words=words), schema)


def _links(compared: DataFrame, percent: int) -> DataFrame:
    """The compared pairs that are similar enough."""
    return compared.filter(100 * F.col("common") >= percent * F.col("either")).select("a", "b")


def _shingle_rows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
            shingles = shingle_set(text.as_py(), words).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(doc_id, len(shingles)), pa.array(shingles)], names=["doc_id", "shingle"]
            )


def _lone_shingles(texts: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and how many of its shingles no other text has, if any."""
    schema = with_fields(texts.select("doc_id"), "shingle long")
    rows = texts.select("doc_id", "text").mapInArrow(partial(_shingle_rows, words=words), schema)
    once = rows.groupBy("shingle").agg(F.count("*").alias("texts"), F.min("doc_id").alias("doc_id"))
    return once.filter("texts = 1").groupBy("doc_id").agg(F.count("*").alias("lone"))


def _cross_pairs(
    shared: DataFrame, components: DataFrame, tested: DataFrame, texts: DataFrame, words: int, percent: int
) -> DataFrame:
    """Untested pairs of a bucket that lie in different components and can be alike.

    Members of a bucket's largest component aren't compared with each other:
    they are connected already, and no further link changes that.  Of the rest,
    most pairs are ruled out by what each has in common with the hub: they share
    no more of the hub's shingles than either has, and no more others than
    either has in common with any text at all.
    """
    placed = shared.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n", "bucket", "hub", F.coalesce("component", "doc_id").alias("component")
    )
    main = (
        placed.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(F.max_by("component", "count").alias("main"), F.count("*").alias("parts"))
        .filter("parts > 1")
    )
    mixed = stored(placed.join(main, "bucket"), "mixed")
    lone = _lone_shingles(join_small(texts, mixed.select("doc_id").distinct(), "doc_id"), words)
    with_hub = tested.select(F.col("a").alias("doc_id"), F.col("b").alias("hub"), "common")
    # One bucket for each band at most.
    buckets = mixed.groupBy("doc_id").agg(F.collect_set("bucket").alias("buckets"))
    # The hub itself has all of its shingles, and no others.
    measured = (
        mixed.join(with_hub, ["doc_id", "hub"], "left")
        .join(lone, "doc_id", "left")
        .join(buckets, "doc_id")
        .withColumn("common", F.coalesce("common", "n"))
        .withColumn("others", F.greatest(F.col("n") - F.col("common") - F.coalesce("lone", F.lit(0)), F.lit(0)))
        .select("bucket", "buckets", "doc_id", "component", "main", "n", "common", "others")
    )
    outside = measured.filter("component <> main").select(
        "bucket", *[F.col(c).alias(f"o_{c}") for c in ("doc_id", "buckets", "component", "n", "common", "others")]
    )
    most = F.least("common", "o_common") + F.least("others", "o_others")
    # A pair that meets in several buckets is taken from the first.
    first_bucket = F.array_min(F.array_intersect("buckets", "o_buckets"))
    pairs = (
        outside.join(measured, "bucket")
        .filter("o_component <> component")
        .filter((100 + percent) * most >= percent * (F.col("n") + F.col("o_n")))
        .filter(first_bucket == F.col("bucket"))
        .select(F.greatest("o_doc_id", "doc_id").alias("a"), F.least("o_doc_id", "doc_id").alias("b"))
        .distinct()
    )
    return pairs.join(tested, ["a", "b"], "left_anti")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a shingle similarity of ``percent`` or more.

    ``documents`` has an integer ``doc_id`` and ``text``.  Returns for each row
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable over
    links) and ``kept`` (whether the row is that document).  A text with fewer
    than ``words`` words is one shingle; one without words is linked with
    nothing.  Rows without an id are linked with nothing and kept; repeated rows
    share one answer.  Equal shingle sets are joined before any comparison.
    """
    texts = documents.select("doc_id", "text")
    schema = with_fields(
        texts.select("doc_id"), "n_shingles long, set_id binary, bands array<long>"
    )
    signed = stored(texts.mapInArrow(partial(_sign, words=words), schema), "signatures")

    sets = (
        signed.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    buckets = (
        signed.join(sets, ["doc_id", "set_id"], "left_semi")
        .select("doc_id", F.col("n_shingles").alias("n"), F.explode("bands").alias("bucket"))
    )
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    sized = stored(buckets.join(sizes, "bucket"), "sized")
    # The hub is the member that shares most buckets with most others: the text
    # the others were copied from, or the one nearest to it.
    weights = sized.groupBy("doc_id").agg(
        (F.sum("size") + F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)).alias("weight")
    )
    weighted = sized.join(weights, "doc_id")
    hubs = weighted.groupBy("bucket").agg(F.max_by("doc_id", "weight").alias("hub"))
    shared = stored(sized.select("doc_id", "n", "bucket").join(hubs, "bucket"), "buckets")
    compared = stored(
        join_small(texts, shared.select("doc_id").distinct(), "doc_id").dropDuplicates(["doc_id"]),
        "compared",
    )
    pairs = shared.filter("doc_id <> hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    tested = stored(_compared(pairs.distinct(), compared, words), "compared-pairs")
    components = connected_components(_links(tested, percent))
    crossing = _cross_pairs(shared, components, tested, compared, words, percent)
    rest = _links(_compared(crossing, compared, words), percent)
    components = connected_components(
        components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(rest)
    )

    grouped = (
        sets.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .select("set_id", F.coalesce("component", "doc_id").alias("component_id"))
    )
    return signed.join(grouped, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
