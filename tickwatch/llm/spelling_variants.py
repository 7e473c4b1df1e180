"""Spelling variants of words, found in sorted permuterm rotations.

A word followed by an end mark is written in all its rotations.  The rotation
that starts behind an edited character and stops before it is the same for
every word that has another character there, and is a whole rotation of the
word without it.  So words one edit apart meet under one rotation, and no such
group has more members than the alphabet has letters, plus one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.common import stored

END = "$"
FLUSH_WORDS = 200_000
_ROTATED = pa.schema([("key", pa.string()), ("letter", pa.string()), ("n", pa.int64())])
_MET = pa.schema(
    [("word", pa.string()), ("n_near", pa.int64()), ("less_n", pa.int64()), ("best", pa.string())]
)
# Latin-1 text to words: letters stay, A-Z are lower-cased, all else separates.
_LETTERS = bytes(
    c if 0xC0 <= c or chr(c) in "abcdefghijklmnopqrstuvwxyz" else c + 32 if 65 <= c <= 90 else 32
    for c in range(256)
)


def _count_words(batches: Iterator[pa.RecordBatch], least_letters: int) -> Iterator[pa.RecordBatch]:
    def counts() -> pa.RecordBatch:
        words = pa.array([word.decode("latin-1") for word in total], pa.string())
        return pa.RecordBatch.from_arrays(
            [words, pa.array(total.values(), pa.int64())], names=["word", "n"]
        )

    total: Counter = Counter()
    for batch in batches:
        for text in batch.column("text"):
            raw = (text.as_py() or "").encode("latin-1", "replace").translate(_LETTERS)
            total.update([word for word in raw.split() if len(word) >= least_letters])
            if len(total) >= FLUSH_WORDS:
                yield counts()
                total.clear()
    yield counts()


def word_counts(documents: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """``word`` and its number of occurrences ``n`` over all whole texts.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, of which only
    A-Z are lower-cased; shorter or rarer ones than asked for are left out.
    Null and empty texts have none.
    """
    counted = documents.select("text").mapInArrow(
        partial(_count_words, least_letters=least_letters), "word string, n long"
    )
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def _rotations(words: DataFrame) -> DataFrame:
    """Every rotation of each word: whole, and without the letter before its start.

    ``key`` is the rotation and ``letter`` the one left out, empty for whole ones.
    """
    start, skipped = F.col("start"), F.col("skipped")
    places = F.sequence(F.lit(0), 2 * F.length("word"))
    placed = words.select("word", "n", F.explode(places).alias("place"))
    whole = F.col("place") <= F.length("word")
    return placed.select(
        "word",
        "n",
        F.when(whole, F.col("place")).otherwise(F.col("place") - F.length("word")).alias("start"),
        F.when(whole, 0).otherwise(1).alias("skipped"),
    ).select(
        F.concat(
            F.substring("word", start + 1, F.length("word")),
            F.lit(END),
            F.substring("word", F.lit(1), start - skipped),
        ).alias("key"),
        F.substring("word", start, skipped).alias("letter"),
        "n",
    )


def _meetings(key: str, members: list[tuple[str, int]]) -> Iterator[tuple[str, int, int, str]]:
    """For each word of a rotation: its near words there, and the most frequent one.

    ``members`` are (left-out letter, count).  A word that repeats the letter
    before has the same shorter word under an earlier rotation, where they meet.
    """
    behind, before = key.split(END)
    ranked = sorted((-n, before + letter + behind, letter) for letter, n in members)
    apart = {"", before[-1:]} if before else {""}
    apart_here = sum(letter in apart for _, _, letter in ranked) == 2
    for _, word, letter in ranked:
        strangers = apart if apart_here and letter in apart else {letter}
        near = len(ranked) - len(strangers)
        if near:
            less_n, best, _ = next(other for other in ranked if other[2] not in strangers)
            yield word, near, less_n, best


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of each group of equal keys, in rows sorted by key."""
    held = None
    for batch in chain(batches, [None]):
        rows = pa.Table.from_batches([b for b in (held, batch) if b is not None], _ROTATED)
        rows = rows.combine_chunks()
        keys = rows["key"].combine_chunks()
        if not len(keys):
            continue
        same = pc.equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
        # The last group may go on in the next batch.
        breaks = np.flatnonzero(~same)
        end = len(keys) if batch is None else int(breaks[-1]) + 1 if len(breaks) else 0
        held = rows.slice(end).to_batches()[0] if end < len(keys) else None
        shared = np.append(same, False) | np.append(False, same)
        shared[end:] = False
        grouped = rows.filter(pa.array(shared)).to_pydict()
        triples = zip(grouped["key"], grouped["letter"], grouped["n"])
        found = [
            meeting
            for key, group in groupby(triples, key=itemgetter(0))
            for meeting in _meetings(key, [member[1:] for member in group])
        ]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], schema=_MET)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near``, ``less_n`` and ``best`` for each meeting of near words.

    A word comes once for every rotation that it shares: ``n_near`` is the
    number of near words there, ``best`` the most frequent of them and
    ``less_n`` minus its count.
    """
    sorted_keys = _rotations(words).repartition("key").sortWithinPartitions("key")
    return sorted_keys.mapInArrow(_scan, "word string, n_near long, less_n long, best string")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last form reached from it, for words that have a form.

    Each round doubles the steps taken; a form is several times as frequent as
    its word, so a few rounds reach every end.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(further, "root", "left_semi").isEmpty():
            return reached
        reached = stored(
            reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
            "forms",
        )


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Groups the words of ``words`` (distinct ``word``, count ``n``) by spelling.

    Two words are near if one inserted, deleted or replaced character turns one
    into the other.  A word's ``form`` is its most frequent near word (of equal
    ones the first in code-point order) if that is at least ``times`` as
    frequent; ``form_n`` is its count.  ``root`` is the last word that forms lead
    to, the word itself if it has no form.  ``n_near`` counts near words.  Null
    words give nothing; an empty table gives no rows.  Words may not contain
    ``$``.
    """
    words = stored(words.filter("word IS NOT NULL").select("word", "n"), "words")
    met = near_words(words).select(
        "word", F.lit(None).cast("long").alias("n"), "n_near", F.struct("less_n", "best").alias("best")
    )
    alone = words.select(
        "word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast(met.schema["best"].dataType).alias("best")
    )
    near = (
        alone.union(met)
        .groupBy("word")
        .agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    )
    has_form = -F.col("best.less_n") >= times * F.col("n")
    judged = stored(
        near.select(
            "word",
            F.when(has_form, F.col("best.best")).alias("form"),
            "n",
            "n_near",
            F.when(has_form, -F.col("best.less_n")).alias("form_n"),
        ),
        "judged",
    )
    return judged.join(_roots(judged.filter("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
