"""Phrases whose words occur together more often than chance, counted once.

Every word position gives one window: the word and those that follow it, padded
at the end of its piece of text.  Only these longest windows are counted.  A
``ROLLUP`` over the window's columns then adds up ever shorter prefixes, which
are the counts of all phrases, and of single words and all words too.

A phrase is never more frequent than two or three neighbouring words in it.  So
pairs, then triples of frequent pairs, are first counted by hash, and a window
ends before a run that is too rare.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.llm.common import stored

# Bits of a filter of frequent runs: 8 MB, whatever the corpus.
FILTER_BITS = 1 << 26
FILTER_BLOCK = 1 << 15
CHUNK_BYTES = 8_000_000
_BREAK = b"\n"
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else 10 if c in b".,;:!?\n\v\f\r" else c for c in range(256)
)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _tokens(text: str) -> list[bytes]:
    """The words of a text with a break after every piece."""
    tokens: list[bytes] = []
    for piece in text.encode("utf-8", "replace").translate(_FOLD).split(_BREAK):
        words = piece.split()
        if words:
            tokens += words
            tokens.append(_BREAK)
    return tokens


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """Texts of one language at a time, as (language, distinct tokens, token numbers).

    A chunk closes after some ``CHUNK_BYTES`` of text, so that memory stays
    bounded by that and the longest text.
    """

    def closed(lang: str) -> tuple[str, pa.Array, np.ndarray]:
        coded = pa.array(waiting.pop(lang), pa.binary()).dictionary_encode()
        return lang, coded.dictionary, coded.indices.to_numpy()

    waiting: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            tokens = _tokens(text.as_py() or "")
            if tokens:
                waiting.setdefault(lang, []).extend(tokens)
                sizes[lang] = sizes.get(lang, 0) + len(tokens)
            if sum(sizes.values()) * 6 > CHUNK_BYTES:
                largest = max(sizes, key=sizes.get)
                del sizes[largest]
                yield closed(largest)
    for lang in list(waiting):
        yield closed(lang)


def _frequent(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes & np.uint64(FILTER_BITS - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _mixed(runs: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of runs that the next word extends."""
    mixed = (runs * _MIX) ^ (words + (runs >> np.uint64(31)))
    return mixed * _MIX


def _runs(lang: str, words: pa.Array, numbers: np.ndarray) -> tuple[np.ndarray, ...]:
    """Which tokens are words, which start a pair, and the hashes of pairs and triples.

    Each array has one element for each token, whatever follows it.
    """
    seed = xxhash.xxh3_64_intdigest(lang.encode("utf-8", "replace"))
    own = np.fromiter(
        (xxhash.xxh3_64_intdigest(word, seed) for word in words.to_pylist()), np.uint64, len(words)
    )[numbers]
    is_word = numbers != words.index(_BREAK).as_py()
    pairs = _mixed(own, np.roll(own, -1))
    return is_word, is_word & np.roll(is_word, -1), pairs, _mixed(pairs, np.roll(own, -2))


def _count_hashes(batches: Iterator[pa.RecordBatch], shared_bits) -> Iterator[pa.RecordBatch]:
    """Hash counts of word pairs, or of triples of pairs that the filter holds."""
    for chunk in _chunks(batches):
        _, is_pair, hashes, triples = _runs(*chunk)
        if shared_bits:
            is_pair &= _frequent(shared_bits.value, hashes)
            hashes, is_pair = triples, is_pair & np.roll(is_pair, -1)
        distinct, counts = np.unique(hashes[is_pair], return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(distinct.view(np.int64)), pa.array(counts, pa.int64())], names=["hash", "n"]
        )


def _filter_bits(texts: DataFrame, least: int, shared_bits=None) -> np.ndarray:
    """Bits set for all runs that occur ``least`` times, and few others."""
    counted = texts.mapInArrow(partial(_count_hashes, shared_bits=shared_bits), "hash long, n long")
    frequent = counted.groupBy("hash").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    bit = F.pmod("hash", F.lit(FILTER_BITS)) + 1
    blocks = (
        frequent.groupBy(F.bitmap_bucket_number(bit).alias("block"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
        .collect()
    )
    bits = np.zeros((FILTER_BITS // FILTER_BLOCK, FILTER_BLOCK // 8), np.uint8)
    for row in blocks:
        bits[row.block - 1] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def _count_windows(
    batches: Iterator[pa.RecordBatch], longest: int, shared_pairs, shared_triples
) -> Iterator[pa.RecordBatch]:
    names = [f"w{k}" for k in range(1, longest + 1)]
    for lang, words, numbers in _chunks(batches):
        is_word, is_pair, pairs, triples = _runs(lang, words, numbers)
        starts = np.flatnonzero(is_word)
        goes_on = is_pair & _frequent(shared_pairs.value, pairs)
        goes_on_after_pair = goes_on & np.roll(goes_on, -1) & _frequent(shared_triples.value, triples)
        inside = np.ones(len(starts), bool)
        columns = {}
        for lead, name in enumerate(names):
            if lead == 1:
                inside = goes_on[starts]
            elif lead > 1:
                inside = inside & goes_on_after_pair[(starts + lead - 2) % len(numbers)]
            columns[name] = pa.array(numbers[(starts + lead) % len(numbers)], mask=~inside)
        counted = pa.table(columns).group_by(names, use_threads=False).aggregate([([], "count_all")])
        texts = words.cast(pa.string())
        arrays = [texts.take(counted[name].combine_chunks()) for name in names]
        counts = counted["count_all"].combine_chunks()
        for start in range(0, len(counts), 50_000):
            part = [a.slice(start, 50_000) for a in (*arrays, counts)]
            langs = pa.repeat(pa.scalar(lang, pa.string()), len(part[0]))
            yield pa.RecordBatch.from_arrays([langs, *part], names=["lang", *names, "n"])


def phrase_counts(documents: DataFrame, longest: int = 5, least: int = 100) -> DataFrame:
    """``lang``, ``words`` and count ``n`` of all phrases that occur ``least`` times.

    ``words`` is an array of up to ``longest`` words; the empty one counts all
    word occurrences of the language.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    pairs = spark.sparkContext.broadcast(_filter_bits(texts, least))
    triples = spark.sparkContext.broadcast(_filter_bits(texts, least, pairs))
    names = [f"w{k}" for k in range(1, longest + 1)]
    schema = ", ".join(["lang string", *[f"{name} string" for name in names], "n long"])
    windows = (
        texts.mapInArrow(
            partial(_count_windows, longest=longest, shared_pairs=pairs, shared_triples=triples), schema
        )
        .groupBy("lang", *names)
        .agg(F.sum("n").alias("n"))
    )
    # Each prefix has its length as level; a padded one counts for a shorter phrase.
    level = F.lit(longest) - F.bit_count(F.grouping_id())
    summed = windows.rollup("lang", *names).agg(F.sum("n").alias("n"), level.alias("level"))
    words = F.filter(F.array(*names), lambda w: w.isNotNull())
    return summed.select("lang", words.alias("words"), "n", "level").filter(
        (F.col("level") >= 0)
        & (F.size("words") == F.col("level"))
        & ((F.col("n") >= least) | (F.col("level") == 0))
    ).drop("level")


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def collocations(
    documents: DataFrame, longest: int = 5, least: int = 100, top: int = 2000, absorb_percent: int = 100
) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words that hold together best.

    ``documents`` has ``lang`` (null: ``und``) and ``text`` (null: no words);
    other columns are ignored.  A phrase with count ``a`` cut into parts with
    counts ``l`` and ``r`` scores ``floor(1000 * a * n / (l * r))``, ``n`` being all
    words of the language; its worst cut counts, of equal ones the first.
    Phrases inside a longer one that occurs at least ``absorb_percent`` as often
    are left out.  Equal scores are ordered by count, then by phrase.
    """
    counts = stored(phrase_counts(documents, longest, least), "phrase-counts").withColumn(
        "phrase", _joined(F.col("words"))
    )
    totals = counts.filter("size(words) = 0").select("lang", F.col("n").alias("total"))
    known = counts.filter("size(words) > 0").select("lang", "phrase", "n")
    phrases = counts.filter("size(words) > 1").select("lang", "phrase", "words", F.col("n").alias("a"))

    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.size("words") - 1),
            lambda size: F.transform(
                F.sequence(F.lit(1), F.size("words") - size + 1),
                lambda start: _joined(F.slice("words", start, size)),
            ),
        )
    )
    longer = (
        phrases.filter("size(words) > 2")
        .select("lang", F.explode(inner).alias("phrase"), "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("of_longer"))
    )
    kept = (
        phrases.join(longer, ["lang", "phrase"], "left")
        .filter(F.col("of_longer").isNull() | (100 * F.col("of_longer") < absorb_percent * F.col("a")))
        .drop("of_longer")
    )

    part = lambda side, n: known.select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    # The products take up to 38 digits, more than a long has.
    score = F.expr(
        "CAST(1000 AS DECIMAL(4,0)) * CAST(a AS DECIMAL(15,0)) * CAST(total AS DECIMAL(19,0))"
        " div (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0)))"
    )
    cuts = (
        kept.select(
            "lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
        )
        .select(
            "lang", "phrase", "a", "k",
            _joined(F.slice("words", F.lit(1), F.col("k"))).alias("first"),
            _joined(F.slice("words", F.col("k") + 1, F.size("words"))).alias("rest"),
        )
        .join(part("first", "l"), ["lang", "first"])
        .join(part("rest", "r"), ["lang", "rest"])
        .join(totals, "lang")
    )
    scored = cuts.groupBy("lang", "phrase").agg(
        F.min(F.struct(score.alias("score"), "k", "a", "l", "r", F.col("total").alias("n"))).alias("cut")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    return (
        scored.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")
    )
