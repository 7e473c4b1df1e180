"""Distributed isolation forest, one forest per market.

The algorithm is that of Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008):
100 trees per market, each grown on ``psi = min(256, n)`` distinct rows over
the three move features, unscaled.  The work is split so that no step is a
single-machine job:

1. **Sample** (:func:`forest_sample`).  Every row gets, per tree, a seeded hash
   of (seed, market, tree, ticker, date); a tree's sample is the psi rows of its
   market with the smallest hashes.  A bound on the hash leaves about
   ``oversample * psi`` rows per tree before rows are multiplied by trees, so
   the ranking window sees bounded groups.  For trees left short by the bound
   (vanishingly rare) it is widened until they are full.  The draw depends only
   on the seed and the row's key, never on input order, partitioning or the
   market's size.
2. **Fit** (:func:`fit_forest`).  ``groupBy(market, tree).applyInPandas`` grows
   the trees in parallel, at most 256 rows each; split randomness comes from
   a hash of (seed, market, tree, node).
3. **Score** (:func:`raw_scores`).  The node rows (at most 511 per tree) of a few
   markets are packed into arrays and broadcast, and rows are scored where they
   are.  Beyond a limit, trees and rows are sorted by market into the same tasks,
   which hold the trees of one market at a time.
4. **Threshold** (:func:`decision_scores`).  The market's 3rd percentile of
   raw scores, exact by distributed selection (:mod:`quantile`) or
   approximate with ``percentile_approx``; the per-market thresholds join
   back as a broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwatch.operators import forest_kernels
from tickwatch.operators.filters import MODEL_FEATURES
from tickwatch.operators.quantile import exact_percentiles
from tickwatch.session import (
    ensure_parallel,
    join_small,
    materialize,
    shuffle_partitions,
)

try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(forest_kernels)
except (ImportError, AttributeError, ValueError):
    pass

KEY = ["market", "ticker", "date"]
# Node rows up to which all trees are broadcast: some twenty markets.
NODE_ROW_LIMIT = 1_000_000
# Rows of a market scored beside one copy of its trees.
ROWS_BESIDE_TREES = 200_000
_TWO_53 = float(2**53)


@dataclass(frozen=True)
class ForestParams:
    """Model settings; defaults are 100 trees, 256-row samples, seed 42 and
    a 3% contamination threshold."""

    trees: int = 100
    sample_size: int = 256
    seed: int = 42
    contamination: float = 0.03
    oversample: float = 4.0


def _uniform(h: F.Column) -> F.Column:
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def uniform_hash(seed: int, tree: F.Column | None = None) -> F.Column:
    """A uniform draw in [0, 1) keyed on (seed, market, tree, ticker, date)."""
    tree = F.col("tree") if tree is None else tree
    return _uniform(F.xxhash64(F.lit(seed), F.col("market"), tree, F.col("ticker"), F.col("date")))


def market_sizes(rows: DataFrame, params: ForestParams) -> DataFrame:
    """Per market: eligible row count ``n``, ``psi`` and the draw bound, below
    which about ``oversample * psi`` hashes of each tree lie."""
    counts = rows.groupBy("market").agg(F.count(F.lit(1)).alias("n"))
    psi = F.least(F.col("n"), F.lit(params.sample_size))
    bound = F.least(F.lit(1.0), F.lit(params.oversample) * psi / F.col("n"))
    return counts.select("market", "n", psi.cast("int").alias("psi"), bound.alias("_bound"))


def _draw(
    rows: DataFrame,
    sizes: DataFrame,
    params: ForestParams,
    widen: float = 1.0,
    trees: DataFrame | None = None,
) -> DataFrame:
    """The psi smallest hashes of each tree (of ``trees``) below the widened bound."""
    every = F.sequence(F.lit(0), F.lit(params.trees - 1))
    near = F.filter(every, lambda t: uniform_hash(params.seed, t) < F.col("_bound") * widen)
    candidates = join_small(rows, sizes, "market", small_rows=sizes.count()).select(
        *rows.columns, "psi", F.explode(near).alias("tree")
    )
    if trees is not None:
        candidates = candidates.join(trees, ["market", "tree"], "left_semi")
    rank = F.row_number().over(
        Window.partitionBy("market", "tree").orderBy("_u", "ticker", "date")
    )
    return (
        candidates.withColumn("_u", uniform_hash(params.seed))
        .withColumn("_rank", rank)
        .where(F.col("_rank") <= F.col("psi"))
        .drop("_rank", "_u")
    )


def forest_sample(
    rows: DataFrame, params: ForestParams = ForestParams(), sizes: DataFrame | None = None
) -> DataFrame:
    """Each market's training sample per tree: exactly psi distinct rows.

    Returns ``market, tree, ticker, date``, the three features and ``psi``.
    The result is materialised (it is small: markets x trees x psi rows).
    """
    rows = rows.select(*KEY, *MODEL_FEATURES)
    if sizes is None:
        sizes = materialize(market_sizes(rows, params))
    sample = materialize(_draw(rows, sizes, params))
    widen = 1.0
    while not (short := _short_trees(sample, sizes, params.trees)).isEmpty():
        widen *= 4
        short = materialize(short)
        full = sample.join(short, ["market", "tree"], "left_anti")
        sample = materialize(full.unionByName(_draw(rows, sizes, params, widen, short)))
    return sample


def _short_trees(sample: DataFrame, sizes: DataFrame, trees: int) -> DataFrame:
    """The (market, tree) pairs whose sample has fewer than psi rows."""
    every = sizes.select("market", "psi", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    got = sample.groupBy("market", "tree").agg(F.count(F.lit(1)).alias("_got"))
    return (
        every.join(got, ["market", "tree"], "left")
        .where(F.coalesce("_got", F.lit(0)) < F.col("psi"))
        .select("market", "tree")
    )


NODE_SCHEMA = T.StructType(
    [
        T.StructField("market", T.StringType()),
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("path", T.DoubleType()),
        T.StructField("size", T.IntegerType()),
    ]
)


def fit_forest(sample: DataFrame, params: ForestParams = ForestParams()) -> DataFrame:
    """Grow every (market, tree) in parallel; returns one row per tree node.

    ``feature`` is the split feature's position in daily_variation_pct,
    self_zscore, daily_market_zscore (-1 for a leaf), ``threshold`` the split
    value, ``path`` the leaf's depth + c(size), ``size`` the node's row count.
    """
    seed = params.seed
    features = list(MODEL_FEATURES)

    def fit(pdf):
        return forest_kernels.fit_group(pdf, seed, features)

    # An explicit partition count keeps the trees spread over the cluster;
    # each group is at most psi rows.
    partitions = shuffle_partitions(sample.sparkSession)
    spread = sample.repartition(partitions, "market", "tree")
    return spread.groupBy("market", "tree").applyInPandas(fit, NODE_SCHEMA)


def _with_raw_score(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("raw_score", T.DoubleType())])


def _score_in_place(rows: DataFrame, nodes: DataFrame, trees: int) -> DataFrame:
    """Score rows where they are, with every market's trees in one broadcast."""
    forest = forest_kernels.pack_forest(nodes.toPandas(), trees)
    rows = rows.where(F.col("market").isin(sorted(forest)))
    shared = rows.sparkSession.sparkContext.broadcast(forest)
    features = list(MODEL_FEATURES)

    def score(batches):
        return forest_kernels.score_batches(batches, shared.value, features)

    return rows.mapInPandas(score, _with_raw_score(rows.schema))


def _score_beside_trees(rows: DataFrame, nodes: DataFrame, trees: int) -> DataFrame:
    """Score rows in tasks that read a market's trees first, then its rows.

    A market with many rows is dealt to several such groups, each with a copy
    of the trees.  A task holds the trees of one market at a time.
    """
    groups = rows.groupBy("market").agg(F.ceil(F.count(F.lit(1)) / ROWS_BESIDE_TREES).alias("_groups"))
    groups = materialize(groups)
    columns = [F.col(f"`{c}`") for c in rows.columns]
    dealt = join_small(rows.select("market", F.struct(*columns).alias("row")), groups, "market").select(
        "market",
        F.pmod(F.xxhash64("row.ticker", "row.date"), F.col("_groups")).alias("group"),
        F.lit(None).cast(nodes.drop("market").schema).alias("node"),
        "row",
    )
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_groups") - 1))
    copied = join_small(nodes, groups, "market").select(
        "market",
        copies.alias("group"),
        F.struct(*nodes.drop("market").columns).alias("node"),
        F.lit(None).cast(rows.schema).alias("row"),
    )
    partitions = shuffle_partitions(rows.sparkSession)
    together = (
        copied.union(dealt)
        .repartition(partitions, "market", "group")
        .sortWithinPartitions("market", "group", F.col("row").isNotNull())
    )
    features = list(MODEL_FEATURES)

    def score(batches):
        return forest_kernels.score_sorted(batches, features, trees)

    return together.mapInArrow(score, _with_raw_score(rows.schema))


def raw_scores(
    rows: DataFrame,
    nodes: DataFrame,
    params: ForestParams = ForestParams(),
    node_limit: int = NODE_ROW_LIMIT,
) -> DataFrame:
    """Add ``raw_score`` (-1 <= score < 0, lower is more anomalous) to each row.

    ``nodes`` is the fitted forest.  Rows of markets it doesn't know are left
    out.  Its trees are broadcast while they have at most ``node_limit`` nodes;
    more of them meet the rows of their market in a shuffle.
    """
    if nodes.limit(node_limit + 1).count() <= node_limit:
        return _score_in_place(rows, nodes, params.trees)
    return _score_beside_trees(rows, nodes, params.trees)


def decision_scores(
    scored: DataFrame,
    params: ForestParams = ForestParams(),
    exact: bool = True,
    accuracy: int = 10_000,
) -> DataFrame:
    """Add ``anomaly_score = raw_score - t`` with t the market's percentile.

    ``exact`` selects the 3rd percentile by distributed selection; otherwise
    ``percentile_approx`` (bounded memory, rank error at most 1/accuracy).
    """
    if exact:
        thresholds = exact_percentiles(scored, "market", "raw_score", params.contamination)
    else:
        thresholds = scored.groupBy("market").agg(
            F.percentile_approx("raw_score", params.contamination, accuracy).alias("percentile")
        )
    return join_small(scored, thresholds, "market").withColumn(
        "anomaly_score", F.col("raw_score") - F.col("percentile")
    ).drop("percentile")


def with_flags(scored: DataFrame) -> DataFrame:
    """``anomaly_flag`` is -1 when ``anomaly_score < 0``, otherwise 1."""
    return scored.withColumn(
        "anomaly_flag", F.when(F.col("anomaly_score") < 0, F.lit(-1)).otherwise(F.lit(1)).cast("bigint")
    )


@dataclass
class ForestRun:
    """The intermediate results of one forest run, for inspection."""

    sample: DataFrame
    nodes: DataFrame
    sizes: DataFrame
    scored: DataFrame


def run_forest(
    rows: DataFrame, params: ForestParams = ForestParams(), exact: bool = True
) -> ForestRun:
    """Sample, fit and score ``rows`` (eligible feature rows) per market.

    ``scored`` holds the rows' key and features with ``raw_score``,
    ``anomaly_score`` and ``anomaly_flag``.  A market without rows gives no
    rows; every market present is scored, a third one included.
    """
    rows = ensure_parallel(materialize(rows.select(*KEY, *MODEL_FEATURES)))
    sizes = materialize(market_sizes(rows, params))
    sample = forest_sample(rows, params, sizes)
    nodes = materialize(fit_forest(sample, params))
    raw = materialize(raw_scores(rows, nodes, params))
    scored = with_flags(decision_scores(raw, params, exact=exact))
    return ForestRun(sample=sample, nodes=nodes, sizes=sizes, scored=scored)


@dataclass
class ForestModel:
    """A fitted forest kept for scoring new rows: tree nodes and the per-market
    thresholds of the training rows, both as tables."""

    nodes: DataFrame
    thresholds: DataFrame


def fit_model(
    rows: DataFrame, params: ForestParams = ForestParams(), node_limit: int = NODE_ROW_LIMIT
) -> ForestModel:
    """Fit the per-market forest on ``rows`` and fix its thresholds."""
    rows = ensure_parallel(materialize(rows.select(*KEY, *MODEL_FEATURES)))
    sizes = materialize(market_sizes(rows, params))
    nodes = materialize(fit_forest(forest_sample(rows, params, sizes), params))
    raw = materialize(raw_scores(rows, nodes, params, node_limit))
    cut = exact_percentiles(raw, "market", "raw_score", params.contamination)
    return ForestModel(nodes=nodes, thresholds=materialize(cut))


def score_with_model(
    rows: DataFrame, model: ForestModel, params: ForestParams = ForestParams()
) -> DataFrame:
    """Raw score, decision score and flag of new rows under a fitted model."""
    raw = raw_scores(rows.select(*KEY, *MODEL_FEATURES), model.nodes, params)
    scored = join_small(raw, model.thresholds, "market").withColumn(
        "anomaly_score", F.col("raw_score") - F.col("percentile")
    )
    return with_flags(scored.drop("percentile"))
