"""Quality filtering with thresholds learnt from each language and source.

Fixed rules reject texts that are too short or mostly repeat themselves.  The
other limits follow the data: a mergeable quantile sketch of every measure is
kept for each language and source, and a text is rejected when a measure lies
far outside the spread of its own group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.common import stored, texts_of, window_hashes, with_fields, word_hashes
from tickwatch.session import join_small

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")

# Each measure with the least distance from the group's median that counts as
# far, so that a group of nearly equal texts doesn't reject its own members.
MEASURES = {"word_length": 3.0, "symbol_rate": 0.25, "capital_rate": 0.25, "dup_line_rate": 0.2}
SPREADS = 10.0
QUANTILES = (0.1, 0.5)
LANGUAGE_WEIGHT = 50


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; all 0 for a null or empty one."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    without = lambda drop: len(raw) - len(raw.translate(None, drop))
    repeated = 0
    if len(words) > WINDOW:
        windows = window_hashes(word_hashes(words), WINDOW)
        _, place, count = np.unique(windows, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(count[place] > 1)
        if len(starts):
            edges = np.zeros(len(words) + 1, np.int64)
            edges[starts] += 1
            edges[starts + WINDOW] -= 1
            repeated = int(np.count_nonzero(np.cumsum(edges)))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - without(WHITE_SPACE),
        without(SYMBOLS),
        len(lines) - len(set(lines)),
        repeated,
        without(CAPITALS),
    )


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # The text travels once: inside the row where that has it.
        carries_text = "text" not in batch.schema.names
        column = batch.column("row").field("text") if carries_text else batch.column("text")
        counts = [text_counts(text) for text in texts_of(column)]
        columns = zip(*counts) if counts else [[]] * len(COUNTS)
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in ("row", "lang", "source")]
            + [pa.array(column, pa.int64()) for column in columns],
            names=["row", "lang", "source", *COUNTS],
        )


def _quantiles(measured: DataFrame, keys: list[str]) -> DataFrame:
    """Low quantile and median of each measure by ``keys``, from sketches, and the row count."""
    return measured.groupBy(*keys).agg(
        F.count("*").alias("n"),
        *[F.percentile_approx(m, list(QUANTILES), 1000).alias(m) for m in MEASURES],
    )


def _limits(own: str, language: str) -> Column:
    """Limits of each measure around the group's median.

    A group's quantiles count by its number of texts, and those of its language
    as much as ``LANGUAGE_WEIGHT`` texts, so small groups lean on their language.
    """
    n = F.col(f"{own}.n")
    limits = []
    for m, least in MEASURES.items():
        low, median = (
            (n * F.col(f"{own}.{m}")[k] + LANGUAGE_WEIGHT * F.col(f"{language}.{m}")[k]) / (n + LANGUAGE_WEIGHT)
            for k in range(2)
        )
        spread = F.greatest(SPREADS * (median - low), F.lit(least))
        limits.append(F.struct((median - spread).alias("low"), (median + spread).alias("high")).alias(m))
    return F.struct(*limits)


def _measured(documents: DataFrame, carry: list[str]) -> DataFrame:
    """The counts and measures of every row, with the columns ``carry`` as ``row``."""
    text = [] if "text" in carry else ["text"]
    source = documents.select(F.struct(*(carry or [F.lit(0)])).alias("row"), *text, "lang", "source")
    schema = with_fields(
        source.select("row", "lang", "source"), ", ".join(f"{name} long" for name in COUNTS)
    )
    rate = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    failed: Column = (F.col("n_words") < 20) | (
        100 * F.col("n_repeat_words") > 30 * F.col("n_words")
    )
    return source.mapInArrow(_measure, schema).select(
        "*",
        failed.alias("base_failed"),
        rate(F.col("word_chars"), F.col("n_words")).alias("word_length"),
        rate(F.col("n_symbols"), F.col("n_words")).alias("symbol_rate"),
        rate(F.col("n_capitals"), F.col("word_chars")).alias("capital_rate"),
        rate(WINDOW * F.col("n_dup_lines"), F.col("n_words")).alias("dup_line_rate"),
    )


def judge(documents: DataFrame, carry: list[str], measure_twice: bool = False) -> DataFrame:
    """Every row of ``documents`` with its counts and whether it is kept.

    ``documents`` has ``text``, ``lang`` and ``source``; the columns ``carry``
    come back in the struct ``row``, followed by ``COUNTS``, ``base_failed``
    and ``kept``.  Null languages and sources form groups of their own.  Repeated rows are judged alike.  Null and empty texts fail.

    The measures are stored between learning the limits and applying them.  With
    ``measure_twice`` they are taken again instead, which spares the disk a copy
    of all that ``carry`` holds.
    """
    learned = stored(_measured(documents, [] if measure_twice else carry), "quality")
    measured = _measured(documents, carry) if measure_twice else learned
    sound = learned.filter(~F.col("base_failed"))
    by_source = _quantiles(sound, ["lang", "source"]).alias("s")
    by_language = _quantiles(sound, ["lang"]).alias("l")
    limits = by_source.join(by_language, F.expr("s.lang <=> l.lang")).select(
        F.col("s.lang").alias("of_lang"), F.col("s.source").alias("of_source"), _limits("s", "l").alias("limits")
    )
    inside = F.lit(True)
    for m in MEASURES:
        inside &= F.col(m).between(F.col("limits")[m]["low"], F.col("limits")[m]["high"])
    of_group = F.expr("lang <=> of_lang AND source <=> of_source")
    return join_small(measured, limits, of_group, "left").select(
        "row", *COUNTS, "base_failed", (~F.col("base_failed") & inside).alias("kept")
    )
