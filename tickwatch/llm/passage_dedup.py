"""Removes passages and lines that already occurred in an earlier document.

A passage is repeated when it has a run of ``least_words`` words or more in
common with an earlier place, wherever it lies in a line; a shorter line is
repeated when an earlier line has the same words.  Comparing every run of
words would shuffle a row for each word of the corpus.  So larger units are
compared first, which misses nothing:

1. Of each run's shorter windows, the one with the smallest hash is its anchor,
   which is the same wherever the run occurs.  Anchors that occur once are out.
2. All runs around an anchor are compared as one unit, its surroundings.  Inside
   a repeated passage they are equal, so one row stands for many runs.
3. Where an anchor has different surroundings, as at the ends of a passage, the
   runs are compared one by one, once for each distinct surroundings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.llm.common import mixed_hashes, stored, texts_of, window_hashes, with_fields, word_hashes
from tickwatch.session import join_small

LEAST_WORDS = 25
# First places are wide rows, so fewer of them are broadcast than of single numbers.
MOST_FIRST_PLACES = 200_000
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def word_edges(raw: bytes) -> np.ndarray:
    """First byte and end of every word between ASCII white space."""
    words = ~_BLANK[np.frombuffer(raw, np.uint8)]
    return np.flatnonzero(np.diff(words, prepend=False, append=False)).reshape(-1, 2)


def hashed_text(text: str | None, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and the lines of fewer than ``least_words`` words.

    A line is a row of its first word, number of words and digest.  The case of
    A-Z doesn't count.
    """
    words, lines = [], []
    for line in (text or "").encode("utf-8", "replace").lower().split(b"\n"):
        own = line.split()
        if 0 < len(own) < least_words:
            lines.append((len(words), len(own), xxhash.xxh3_64_intdigest(b" ".join(own), seed=1)))
        words += own
    return word_hashes(words), np.array(lines, np.uint64).reshape(-1, 3)


def _sliding(choose: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``choose`` (minimum or maximum) over each run of ``size`` values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = choose(values[:-step], values[step:])
        done += step
    return values


def anchors(hashes: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and digests of windows, one or more in each run of ``least_words`` words."""
    size = (least_words + 1) // 2
    count = least_words - size + 1
    if len(hashes) < least_words:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    windows = window_hashes(hashes, size)
    least = np.pad(_sliding(np.minimum, windows, count), count - 1)
    chosen = np.flatnonzero(_sliding(np.maximum, least, count) == windows)
    return chosen, windows[chosen]


def surroundings(hashes: np.ndarray, at: np.ndarray, least_words: int) -> np.ndarray:
    """First word, number of words and digest of all runs around each anchor in ``at``.

    The first and the last run cover them all, so these two and the anchor's
    place among them tell surroundings apart.
    """
    runs = window_hashes(hashes, least_words)
    first = np.maximum(at - least_words // 2, 0)
    last = np.minimum(at, len(runs) - 1)
    places = [(at - first).astype(np.uint64), (last - first).astype(np.uint64)]
    digests = mixed_hashes([runs[first], runs[last], *places])
    return np.column_stack([first.astype(np.uint64), (last - first + least_words).astype(np.uint64), digests])


def _anchor_digests(batches: Iterator[pa.RecordBatch], least_words: int) -> Iterator[pa.RecordBatch]:
    """Digests of all anchors and short lines of each text."""
    for batch in batches:
        digests = []
        for text in texts_of(batch.column("text")):
            hashes, lines = hashed_text(text, least_words)
            digests.append(np.concatenate([anchors(hashes, least_words)[1], lines[:, 2]]).view(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(digests, pa.list_(pa.int64()))], names=["anchors"])


def _unit_rows(batch: pa.RecordBatch, units: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    """A row for each unit, after the keys of its text."""
    own = pa.array(np.repeat(np.arange(len(units)), [len(u) for u in units]))
    table = np.concatenate(units).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id").take(own), batch.column("version").take(own)]
        + [pa.array(np.ascontiguousarray(column)) for column in table.T],
        names=["doc_id", "version", *names],
    )


def _surroundings(batches: Iterator[pa.RecordBatch], least_words: int) -> Iterator[pa.RecordBatch]:
    """The surroundings of each anchor, and the short lines, which are their own anchors."""
    for batch in batches:
        units = []
        for text in texts_of(batch.column("text")):
            hashes, lines = hashed_text(text, least_words)
            at, digests = anchors(hashes, least_words)
            if len(at):
                around = np.column_stack([surroundings(hashes, at, least_words), digests])
                units.append(np.concatenate([around, lines[:, [0, 1, 2, 2]]]))
            else:
                units.append(lines[:, [0, 1, 2, 2]])
        if units:
            yield _unit_rows(batch, units, ["at", "words", "digest", "anchor"])


def _runs(batches: Iterator[pa.RecordBatch], least_words: int) -> Iterator[pa.RecordBatch]:
    """Each run of words inside the ranges ``around``."""
    for batch in batches:
        units = []
        for text, around in zip(texts_of(batch.column("text")), batch.column("around").to_pylist()):
            runs = window_hashes(hashed_text(text, least_words)[0], least_words)
            change = np.zeros(len(runs) + 1, np.int64)
            np.add.at(change, [r["start"] for r in around], 1)
            np.add.at(change, [r["end"] - least_words + 1 for r in around], -1)
            first = np.flatnonzero(np.cumsum(change))
            size = np.full(len(first), least_words, np.uint64)
            units.append(np.column_stack([first.astype(np.uint64), size, runs[first]]))
        if units:
            yield _unit_rows(batch, units, ["at", "words", "digest"])


def _first_places(units: DataFrame, *more: str) -> DataFrame:
    """The earliest place of each digest, and how often it occurs."""
    return units.groupBy("digest").agg(
        F.min(F.struct("doc_id", "version", "at")).alias("first"),
        F.count("*").alias("copies"),
        *[F.min(c).alias(c) for c in more],
    )


def _later_places(units: DataFrame, firsts: DataFrame, least_words: int) -> DataFrame:
    """The range of words of each unit that an earlier one equals.

    Where the two overlap, the words of the first run stay.
    """
    same_text = "doc_id = first.doc_id AND version = first.version"
    run = f"least(words, {least_words})"
    start = F.expr(f"if({same_text}, at + greatest(0, {run} - (at - first.at)), at)")
    return (
        join_small(
            units, firsts.filter("copies > 1").select("digest", "first"), "digest", limit=MOST_FIRST_PLACES
        )
        .filter(f"NOT ({same_text} AND at = first.at)")
        .select("doc_id", "version", start.alias("start"), (F.col("at") + F.col("words")).alias("end"))
    )


def _joined_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges of each text that neither touch nor overlap, over the same words."""
    in_order = Window.partitionBy("doc_id", "version").orderBy("start", "end")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > before, F.lit(True)).cast("int")
    return (
        ranges.withColumn("opens", opens)
        .withColumn("number", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "version", "number")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("number")
    )


def repeated_spans(text: str, repeated: list[dict[str, int]]) -> list[tuple[int, int]]:
    """Code point spans of the words in the ranges ``repeated``, joined where they touch."""
    raw = text.encode("utf-8", "replace")
    edges = word_edges(raw)
    change = np.zeros(len(edges) + 1, np.int64)
    np.add.at(change, [r["start"] for r in repeated], 1)
    np.add.at(change, [r["end"] for r in repeated], -1)
    runs = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False)).reshape(-1, 2)
    chars = np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)
    return [(int(chars[edges[a, 0]]) - 1, int(chars[edges[b - 1, 1] - 1])) for a, b in runs]


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        kept, removed = [], []
        for text, repeated in zip(batch.column("text").to_pylist(), batch.column("repeated").to_pylist()):
            spans = repeated_spans(text, repeated) if text and repeated else []
            done, parts = 0, []
            for start, end in spans:
                parts.append(text[done:start])
                done = end
            kept.append("".join([*parts, text[done:]]) if spans else text)
            removed.append([{"start": start, "end": end} for start, end in spans])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(kept, pa.string()), pa.array(removed, pa.list_(span))],
            names=["doc_id", "text", "removed"],
        )


def remove_repeated_passages(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Every row of ``documents`` without the passages and lines that occurred before.

    Returns ``doc_id``, ``text`` and ``removed``, the spans taken out as code
    point offsets in the original text, ends exclusive.  Earlier means a
    smaller ``doc_id``, then a smaller position; repeats inside one text count.
    Null and empty texts come back as they are, as do rows without an id; rows
    repeated with the same id and text lose the same spans.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("version"))
    keys = ["doc_id", "version"]
    searched = texts.filter("doc_id IS NOT NULL").select(*keys, "text")
    repeated_anchors = stored(
        searched.select("text")
        .mapInArrow(partial(_anchor_digests, least_words=least_words), "anchors array<long>")
        .select(F.explode("anchors").alias("anchor"))
        .groupBy("anchor")
        .count()
        .filter("count > 1")
        .select("anchor"),
        "anchors",
    )
    schema = with_fields(searched.select(*keys), "at long, words long, digest long, anchor long")
    around = searched.mapInArrow(partial(_surroundings, least_words=least_words), schema)
    around = stored(join_small(around, repeated_anchors, "anchor", "left_semi"), "surroundings")
    firsts = stored(_first_places(around, "words", "anchor"), "first-places")
    long_ones = firsts.filter(F.col("words") >= least_words)
    varied = long_ones.groupBy("anchor").count().filter("count > 1").select("anchor")
    to_compare = join_small(long_ones, varied, "anchor", "left_semi").select(
        *[F.col(f"first.{key}") for key in keys],
        F.col("first.at").alias("start"),
        (F.col("first.at") + F.col("words")).alias("end"),
    )
    to_compare = stored(_joined_ranges(to_compare), "to-compare")
    ranges = to_compare.groupBy(*keys).agg(F.collect_list(F.struct("start", "end")).alias("around"))
    schema = with_fields(searched.select(*keys), "at long, words long, digest long")
    runs = stored(
        join_small(searched, ranges, keys, small_rows=to_compare.count())
        .select(*keys, "text", "around")
        .mapInArrow(partial(_runs, least_words=least_words), schema),
        "runs",
    )
    later = _later_places(around, firsts, least_words).union(
        _later_places(runs, _first_places(runs), least_words)
    )
    spans = stored(_joined_ranges(later), "repeated")
    repeated = spans.groupBy(*keys).agg(F.collect_list(F.struct("start", "end")).alias("repeated"))
    joined = join_small(texts, repeated, keys, "left", small_rows=spans.count())
    schema = with_fields(texts.select("doc_id", "text"), "removed array<struct<start: long, end: long>>")
    return joined.select("doc_id", "text", "repeated").mapInArrow(_remove, schema)
