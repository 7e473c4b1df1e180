"""Packs tokenized documents into training sequences with next to no padding.

Only the number of pieces of each length matters for a packing, so the plan is
made from a histogram with one entry a length, whatever the number of pieces.
The plan fills the gap beside a long piece exactly with one, two or three
others while such pieces last, and places what remains by best fit.  The
pieces then find their place by their rank among those of their length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwatch.llm.common import stored, with_fields
from tickwatch.session import shuffle_partitions

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_DOCUMENT = 0
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


@lru_cache(maxsize=1)
def _encoding(ranks_file: str) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS
    )


@lru_cache(maxsize=1)
def _patient_tokenizer(ranks_file: str) -> Tokenizer:
    """The same vocabulary, from the JSON file beside the ranks: slower, for any text."""
    return Tokenizer.from_file(str(Path(ranks_file).with_suffix(".json")))


def token_ids(text: str | None, ranks_file: str) -> np.ndarray:
    """The ids of a text, special tokens' strings read as those tokens, then the end id."""
    try:
        ids = _encoding(ranks_file).encode(text or "", allowed_special="all")
    except ValueError:  # its pattern gives up on very long runs of white space
        ids = _patient_tokenizer(ranks_file).encode(text, add_special_tokens=False).ids
    return np.array([*ids, END_OF_DOCUMENT], "<u4")


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: full ones after a first that may be shorter."""
    first = length % capacity or capacity
    starts = [0, *range(min(first, length), length, capacity)]
    return [(start, end - start) for start, end in zip(starts, [*starts[1:], length])]


def _pieces(batches: Iterator[pa.RecordBatch], ranks_file: str, capacity: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, found = [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            ids = token_ids(text, ranks_file)
            for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                rows.append(row)
                found.append((piece, start, length, zlib.crc32(ids[start : start + length].tobytes())))
        piece, start, length, crc = zip(*found) if found else ([], [], [], [])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(rows, pa.int64())),
                pa.array(piece, pa.int32()),
                pa.array(start, pa.int64()),
                pa.array(length, pa.int64()),
                pa.array(crc, pa.int64()),
            ],
            names=["doc_id", "piece", "start", "length", "ids_crc32"],
        )


def _pair(left: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """Two available lengths with the sum ``gap``, the most unequal ones."""
    low = np.arange(1, gap // 2 + 1)
    fits = (left[low] > 0) & (left[gap - low] > (low == gap - low))
    return (gap - int(low[fits][0]), int(low[fits][0])) if fits.any() else None


def exact_complement(left: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths with the sum ``gap``."""
    if left[gap] > 0:
        return (gap,)
    if pair := _pair(left, gap):
        return pair
    for third in np.flatnonzero(left[: gap - 1])[::-1]:
        left[third] -= 1
        pair = _pair(left, gap - int(third))
        left[third] += 1
        if pair:
            return (int(third), *pair)
    return None


def packing_plan(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how many sequences get each of them.

    Every step uses a combination until one of its lengths runs out, so the
    plan is about as long as there are different lengths.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    plan = []

    def use(lengths: list[int]) -> None:
        needed = Counter(lengths)
        times = min(int(left[length]) // n for length, n in needed.items())
        for length, n in needed.items():
            left[length] -= n * times
        plan.append((tuple(lengths), times))

    if left[capacity]:
        use([capacity])
    for longest in range(capacity - 1, 0, -1):
        while left[longest]:
            left[longest] -= 1
            rest = exact_complement(left, capacity - longest)
            left[longest] += 1
            if not rest:
                break
            use([longest, *rest])
    for longest in range(capacity - 1, 0, -1):
        while left[longest]:
            lengths, free = [longest], left.copy()
            free[longest] -= 1
            while gap := capacity - sum(lengths):
                fitting = exact_complement(free, gap) or np.flatnonzero(free[: gap + 1])[-1:].tolist()
                if not fitting:
                    break
                for length in fitting:
                    free[length] -= 1
                lengths += fitting
            use(lengths)
    return plan


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """By length, rows of first rank, first sequence and offset, in order of rank."""
    slots: dict[int, list] = {}
    ranks: Counter = Counter()
    sequence = 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            slots.setdefault(length, []).append((ranks[length], sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in slots.items()}


def _place(batches: Iterator[pa.RecordBatch], slots: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths, ranks = (batch.column(c).to_numpy() for c in ("length", "rank"))
        sequence, offset = np.empty_like(lengths), np.empty_like(lengths)
        for length in np.unique(lengths):
            own = lengths == length
            table = slots[int(length)]
            slot = table[np.searchsorted(table[:, 0], ranks[own], side="right") - 1]
            sequence[own] = slot[:, 1] + ranks[own] - slot[:, 0]
            offset[own] = slot[:, 2]
        kept = [batch.column(c) for c in batch.schema.names if c != "rank"]
        names = [c for c in batch.schema.names if c != "rank"]
        yield pa.RecordBatch.from_arrays(
            [*kept, pa.array(sequence), pa.array(offset)], names=[*names, "sequence_id", "offset"]
        )


def pack(documents: DataFrame, ranks_file: str | None = None, capacity: int = 2048) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    ``documents`` has ``doc_id`` and ``text``; ``ranks_file`` is the byte-pair
    vocabulary as ranks (by default the one in ``TOKENIZER_DIR``), readable on
    every executor.  Returns ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.  A null or empty text is its
    end id alone; repeated rows and rows without an id are packed like others.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = documents.select("doc_id", "text")
    schema = with_fields(
        texts.select("doc_id"), "piece int, start long, length long, ids_crc32 long"
    )
    pieces = stored(
        texts.mapInArrow(partial(_pieces, ranks_file=ranks_file, capacity=capacity), schema), "pieces"
    )
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots = _slots(packing_plan(histogram, capacity))

    # A length that very many pieces share is ranked in parts, by hash.
    parts = shuffle_partitions(documents.sparkSession)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = dealt.groupBy("length", "part").count().selectExpr(
        "length", "part", "sum(count) OVER (PARTITION BY length ORDER BY part) - count AS before"
    )
    ranked = (
        dealt.withColumn(
            "own",
            F.expr(
                "row_number() OVER (PARTITION BY length, part "
                "ORDER BY doc_id, piece, start, ids_crc32) - 1"
            ),
        )
        .join(before, ["length", "part"])
        .select(*pieces.columns, (F.col("before") + F.col("own")).alias("rank"))
    )
    schema = with_fields(pieces, "sequence_id long, offset long")
    return ranked.mapInArrow(partial(_place, slots=slots), schema)
