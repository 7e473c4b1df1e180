"""Near-duplicate documents by SimHash fingerprints and a table of pivot distances.

Every distinct fingerprint gets its Hamming distances to fixed reference
fingerprints.  No two distances of a pair differ by more than the pair's own
distance, so most pairs are discarded on the table alone.  Each reference looks
at one group of bits: two fingerprints that differ in at most ``MOST_BITS`` bits
have equal distances in all groups but that many, which gives the join keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.llm.common import stored, with_fields, words_of
from tickwatch.llm.components import connected_components

MOST_BITS = 2
GROUPS = 6
PIVOTS_PER_GROUP = 6
# Members of a bucket up to which its pairs are compared one by one.
PAIRED_MEMBERS = 64


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """64 majority bits over the XXH64 hashes of all word shingles, repeats included.

    A text with fewer words is one shingle; one without words gives zero.
    """
    parts = words_of(text, lower=True)
    if not parts:
        return 0
    size = min(words, len(parts))
    joined = b" ".join(parts)
    ends = np.cumsum([len(part) + 1 for part in parts]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(parts) - size + 1]
    spans = zip(starts.tolist(), ends[size - 1 :].tolist())
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[start:end], seed) for start, end in spans), "<u8", len(starts)
    )
    set_bits = np.zeros(64, np.int64)
    for block in np.array_split(hashes, len(hashes) // 100_000 + 1):
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(t.as_py()) for t in batch.column("text")], np.uint64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "bits"]
        )


def pivot_masks() -> list[list[tuple[int, int]]]:
    """For each bit group, its references as (bits of the reference, bits compared)."""
    edges = np.linspace(0, 64, GROUPS + 1).astype(int).tolist()
    draw = np.random.default_rng(7)
    groups = []
    for low, high in zip(edges, edges[1:]):
        mask = (1 << high) - (1 << low)
        bits = draw.integers(0, 1 << (high - low), PIVOTS_PER_GROUP).tolist()
        groups.append([(b << low, mask) for b in bits])
    return groups


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def pivot_distances(bits: Column) -> Column:
    """One array of distances for each bit group."""
    return F.array(
        *[
            F.array(
                *[
                    F.bit_count(bits.bitwiseXOR(F.lit(_signed(p))).bitwiseAND(F.lit(_signed(mask))))
                    for p, mask in group
                ]
            )
            for group in pivot_masks()
        ]
    )


def _keys(table: Column) -> Column:
    """One bucket key for every choice of groups that a close pair can agree in."""
    return F.array(
        *[
            F.xxhash64(F.lit(k), *[table[g] for g in chosen])
            for k, chosen in enumerate(combinations(range(GROUPS), GROUPS - MOST_BITS))
        ]
    )


def _far_apart(a: Column, b: Column) -> Column:
    """Whether some pivot distance differs by more than ``MOST_BITS``."""
    gaps = F.zip_with(F.flatten(a), F.flatten(b), lambda x, y: F.abs(x - y))
    return F.array_max(gaps) > MOST_BITS


def _neighbour_links(members: DataFrame) -> DataFrame:
    """Links among ``members`` whose number follows theirs, however alike they are.

    Fingerprints at most two bits apart are each at most one bit from a common
    one.  All that are near one such centre, 65 at most, are linked with the smallest.
    """
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << k)) for k in range(64)])
    centre = F.col("bits").bitwiseXOR(F.col("flip"))
    near = members.select("bits", F.explode(flips).alias("flip")).select("bits", centre.alias("centre"))
    hub = F.min("bits").over(Window.partitionBy("centre"))
    return near.select(hub.alias("a"), F.col("bits").alias("b")).filter("a <> b")


def fingerprint_links(prints: DataFrame, paired_members: int = PAIRED_MEMBERS) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all of ``prints`` at most two bits apart.

    ``prints`` has distinct ``bits``.  Every close pair of a bucket is found by
    comparison; buckets with more than ``paired_members`` members are linked
    through common neighbours instead, so that pairs never grow with the square
    of a group.

    The joins are merge joins: a fingerprint has fifteen buckets, so a broadcast
    side would be far larger than Spark's estimate, which knows the fingerprints only.
    """
    distances = pivot_distances(F.col("bits")).alias("distances")
    table = prints.select("bits", distances)
    placed = table.select("bits", F.explode(_keys(F.col("distances"))).alias("bucket"))
    sizes = placed.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    shared = stored(placed.join(sizes.hint("merge"), "bucket"), "pivot-buckets")

    small = shared.filter(F.col("members") <= paired_members).select("bucket", "bits", distances)
    a = small.select("bucket", F.col("bits").alias("a"), F.col("distances").alias("a_distances"))
    b = small.select("bucket", F.col("bits").alias("b"), F.col("distances").alias("b_distances"))
    pairs = (
        a.join(b.hint("merge"), "bucket")
        .filter("a < b")
        .filter(~_far_apart(F.col("a_distances"), F.col("b_distances")))
        .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_BITS)
        .select("a", "b")
    )
    large = shared.filter(F.col("members") > paired_members).select("bits").distinct()
    return pairs.union(_neighbour_links(large)).distinct()


def simhash_groups(documents: DataFrame, paired_members: int = PAIRED_MEMBERS) -> DataFrame:
    """Groups of documents whose fingerprints are linked at two or fewer bits.

    ``documents`` has an integer ``doc_id`` and ``text``; other columns are
    ignored.  Returns for each row ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id reachable over links.  Null and
    empty texts have fingerprint zero and are linked like any other.  Repeated
    rows share one answer; a row without an id belongs to its group, whose id
    comes from the others (null if none has one).
    """
    texts = documents.select("doc_id", "text")
    schema = with_fields(texts.select("doc_id"), "bits long")
    signed = stored(texts.mapInArrow(_fingerprints, schema), "fingerprints")
    prints = signed.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    links = fingerprint_links(prints.select("bits"), paired_members)
    grouped = prints.join(
        connected_components(links).withColumnRenamed("node", "bits"), "bits", "left"
    ).select("bits", "first_id", F.coalesce("component", "bits").alias("component"))
    firsts = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = grouped.join(firsts, "component").select("bits", "component_id")
    return signed.join(of_print, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )
