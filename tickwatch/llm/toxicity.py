"""A small convolutional text classifier for toxic language.

A word's embedding joins those of the hashed word and of its hashed first four
and six bytes, so that forms of one stem are alike.  Filters over one, two and
three words run along the text, and the strongest response of each feeds a
logistic output.  The network is trained in numpy on a bounded sample of the
labelled documents.  Buckets that no training step moved hold zeros, so words
never seen in training stay silent.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.llm.common import stored, with_fields
from tickwatch.session import join_small

BUCKETS = 1 << 18
SIZE = 8
STEMS = (None, 4, 6)
WIDE = SIZE * len(STEMS)
WIDTHS = (1, 2, 3)
FILTERS = 12
TRAINING_ROWS = 2_000
TRAINING_STEPS = 12_000
STEP = 0.1
BLOCK_WORDS = 1 << 15
BINS = 1_000
_LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256)
)


def word_buckets(text: str | None) -> np.ndarray:
    """The buckets of each lower-cased word of letters, a column for each of ``STEMS``."""
    words = (text or "").encode("utf-8", "replace").translate(_LETTERS).split()
    hashes = [
        np.fromiter(map(zlib.crc32, [word[:stem] for word in words]), np.int64, len(words))
        for stem in STEMS
    ]
    return np.column_stack(hashes) % (BUCKETS - 1) + 1


@dataclass
class Network:
    """Embedding tables, filters by width and place, and the output layer."""

    tables: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    offset: float

    @classmethod
    def fresh(cls, seed: int = 11) -> "Network":
        random = np.random.default_rng(seed)
        draw = lambda scale, *shape: random.normal(0, scale, shape).astype(np.float32)
        tables = draw(0.05, len(STEMS), BUCKETS, SIZE)
        tables[:, 0] = 0
        filters = [draw(0.3, width, WIDE, FILTERS) for width in WIDTHS]
        total = FILTERS * len(WIDTHS)
        return cls(tables, filters, np.zeros(total, np.float32), draw(0.3, total), 0.0)

    def embed(self, buckets: np.ndarray) -> np.ndarray:
        return np.concatenate([table[own] for table, own in zip(self.tables, buckets.T)], axis=1)

    def respond(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The strongest response of each filter, where it is, and the padded words."""
        padded = np.pad(buckets, ((0, max(WIDTHS) - bool(len(buckets))), (0, 0)))
        words = self.embed(padded)
        count = max(1, len(buckets))
        best, places = [], []
        for width, filters in zip(WIDTHS, self.filters):
            response = sum(words[k : k + count] @ filters[k] for k in range(width))
            place = response.argmax(axis=0)
            best.append(response[place, range(FILTERS)])
            places.append(place)
        return np.concatenate(best), np.stack(places), padded

    def logit(self, buckets: np.ndarray) -> float:
        """Works in blocks, so memory doesn't grow with the text."""
        starts = range(0, max(1, len(buckets)), BLOCK_WORDS)
        strongest = np.max(
            [self.respond(buckets[s : s + BLOCK_WORDS + max(WIDTHS) - 1])[0] for s in starts], axis=0
        )
        return float(np.maximum(strongest + self.bias, 0) @ self.output) + self.offset

    def learn(self, buckets: np.ndarray, label: int, step: float, moved: np.ndarray) -> None:
        """One step of gradient descent on the logistic loss."""
        best, places, padded = self.respond(buckets)
        active = np.maximum(best + self.bias, 0)
        error = 1 / (1 + np.exp(-np.clip(active @ self.output + self.offset, -30, 30))) - label
        slope = np.where(active > 0, error * self.output, 0).astype(np.float32)
        self.output -= step * error * active
        self.offset -= step * error
        self.bias -= step * slope
        for number, width in enumerate(WIDTHS):
            part = slope[number * FILTERS : (number + 1) * FILTERS]
            used = np.flatnonzero(part)
            for k in range(width) if len(used) else ():
                rows = padded[places[number, used] + k]
                filters = self.filters[number][k]
                back = step * part[used, None] * filters[:, used].T
                filters[:, used] -= step * (part[used, None] * self.embed(rows)).T
                for stem, into in enumerate(rows.T):
                    change = back[:, stem * SIZE : (stem + 1) * SIZE]
                    np.subtract.at(self.tables[stem], into, change)
                    moved[stem, into] = True
        self.tables[:, 0] = 0


def sigmoid(logit: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def train(samples: list[tuple[np.ndarray, int]], toxic_share: float, seed: int = 5) -> Network:
    """Fits a network; ``toxic_share`` is the share in all documents, not in the sample."""
    network = Network.fresh()
    moved = np.zeros((len(STEMS), BUCKETS), bool)
    random = np.random.default_rng(seed)
    epochs = -(-TRAINING_STEPS // len(samples))
    for epoch in range(epochs):
        for at in random.permutation(len(samples)):
            buckets, label = samples[at]
            network.learn(buckets, label, STEP * (1 - epoch / epochs), moved)
    network.tables[~moved] = 0
    sampled = np.mean([label for _, label in samples])
    odds = lambda share: np.log(share / (1 - share))
    network.offset += float(odds(toxic_share) - odds(sampled))
    return network


def thresholds_by_language(judged: DataFrame) -> DataFrame:
    """The score that separates the labels of each language with the fewest errors.

    ``judged`` has ``lang``, ``toxic``, ``score`` and ``trained``.  Rows that the
    network was trained on count towards their label's share only.  Of equally
    good thresholds, the one nearest 0.5 is taken.  Returns ``lang`` and
    ``threshold``, from at most ``BINS`` rows a language.
    """
    counted = judged.groupBy("lang", "toxic", F.floor(F.col("score") * BINS).alias("bin")).agg(
        F.count("*").alias("rows"), F.count_if(~F.col("trained")).alias("spare")
    )
    label = Window.partitionBy("lang", "toxic")
    weighed = counted.withColumn(
        "weight",
        F.when(F.col("spare") > 0, F.col("spare") * F.sum("rows").over(label) / F.sum("spare").over(label)),
    )
    # An empty bin past the last score allows a threshold that no row reaches.
    beyond = judged.select("lang", F.lit(BINS + 1).alias("bin")).distinct()
    weight_of = lambda label: F.coalesce(F.sum(F.when(F.col("toxic") == label, F.col("weight"))), F.lit(0))
    bins = (
        weighed.unionByName(beyond, allowMissingColumns=True)
        .groupBy("lang", "bin")
        .agg(weight_of(0).alias("clean"), weight_of(1).alias("harsh"))
    )
    lower = Window.partitionBy("lang").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    upper = Window.partitionBy("lang").orderBy("bin").rowsBetween(0, Window.unboundedFollowing)
    errors = F.coalesce(F.sum("harsh").over(lower), F.lit(0)) + F.sum("clean").over(upper)
    least = F.coalesce((F.max("bin").over(lower) + 1) / BINS, F.lit(0.0))
    cuts = bins.select(
        "lang",
        F.round(errors, 6).alias("errors"),
        F.greatest(least, F.least(F.col("bin") / BINS, F.lit(0.5))).alias("threshold"),
    )
    order = F.struct("errors", F.abs(F.col("threshold") - 0.5))
    return cuts.groupBy("lang").agg(F.min_by("threshold", order).alias("threshold"))


def _score(batches: Iterator[pa.RecordBatch], network) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [sigmoid(network.value.logit(word_buckets(t))) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("lang"), pa.array(scores, pa.float64())],
            names=["doc_id", "lang", "score"],
        )


def score_toxicity(
    documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """A toxicity score for the whole text of every row of ``documents``.

    ``documents`` has ``doc_id``, ``text`` and ``lang``, ``labels`` has
    ``doc_id`` and ``toxic`` (0 or 1).  Returns ``doc_id``, ``held_out``,
    ``score``, ``predicted`` (score of 0.5 or more), ``threshold`` (fitted for
    the document's language; 0.5 for one without labels) and ``flagged``
    (score of ``threshold`` or more).  Only labels of rows that aren't held
    out are used: at most ``training_rows`` toxic and as many other documents,
    those with the smallest hashes, train the network, but for a quarter of
    them.  These and all other labels fit the thresholds.
    Null and empty texts get the score of a text without words.  Without
    labels of both kinds every score is the share of toxic labels, or 0.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    usable = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out)
    order = F.xxhash64("doc_id", F.lit("train"))
    share = usable.agg(F.avg("toxic")).first()[0] or 0.0
    chosen = [
        usable.filter(F.col("toxic") == label)
        .select("doc_id", "toxic", order.alias("order"))
        .distinct()
        .orderBy("order", "doc_id")
        .limit(training_rows)
        for label in (0, 1)
    ]
    schema = with_fields(documents.select("doc_id"), "toxic int, buckets array<long>")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = [word_buckets(text).ravel() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.array(buckets, pa.list_(pa.int64()))],
                names=["doc_id", "toxic", "buckets"],
            )

    sample = F.broadcast(chosen[0].union(chosen[1]))  # at most twice ``training_rows`` rows
    rows = (
        documents.select("doc_id", "text")
        .join(sample, "doc_id")
        .orderBy("order", "doc_id")
        .select("doc_id", F.col("toxic").cast("int"), "text")
        .mapInArrow(hashed, schema)
        .collect()
    )
    samples = [(np.array(r["buckets"], np.int64).reshape(-1, len(STEMS)), r["toxic"]) for r in rows]
    fitted = [s for at, s in enumerate(samples) if at % 4]
    both_kinds = len({label for _, label in fitted}) == 2
    if both_kinds:
        network = train(fitted, share)
    else:
        network = Network.fresh()
        network.output[:] = 0
        network.offset = float(np.log((share + 1e-12) / (1 - share + 1e-12)))
    shared = documents.sparkSession.sparkContext.broadcast(network)
    texts = documents.select("doc_id", "lang", "text")
    schema = with_fields(texts.select("doc_id", "lang"), "score double")
    scored = texts.mapInArrow(lambda batches: _score(batches, shared), schema)
    if both_kinds:
        scored = stored(scored, "scores")
        trained = documents.sparkSession.createDataFrame(
            [(r["doc_id"],) for at, r in enumerate(rows) if at % 4], documents.select("doc_id").schema
        ).distinct()
        judged = (
            scored.join(usable.select("doc_id", "toxic").distinct(), "doc_id")
            .join(F.broadcast(trained.withColumn("trained", F.lit(True))), "doc_id", "left")
            .select("lang", "toxic", "score", F.col("trained").isNotNull().alias("trained"))
        )
        scored = join_small(scored, stored(thresholds_by_language(judged), "thresholds"), "lang", "left")
        threshold = F.coalesce("threshold", F.lit(0.5))
    else:
        threshold = F.lit(0.5)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("flagged"),
    )
