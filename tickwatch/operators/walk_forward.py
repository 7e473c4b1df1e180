"""Anomaly scores without hindsight: each month judged by what came before it.

The forest of a market and month is grown on the eligible rows of the months
before, as far back as the market's lookback reaches.  Lookbacks are whole
months, so each month is sampled once: a tree's sample for any lookback is the
smallest hashes among the smallest hashes of its months, and history isn't read
again for every model.  The models then run side by side, as those of many
markets do (:mod:`tickwatch.operators.forest`).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.operators.filters import DEFAULT_LOOKBACK_MONTHS, MODEL_FEATURES
from tickwatch.operators.forest import (
    KEY,
    ForestParams,
    fit_forest,
    forest_sample,
    raw_scores,
    uniform_hash,
    with_flags,
)
from tickwatch.operators.quantile import exact_percentiles
from tickwatch.session import ensure_parallel, join_small, materialize

WALK_FORWARD_COLUMNS = [*KEY, *MODEL_FEATURES, "fit_before", "training_rows", "anomaly_flag", "anomaly_score"]


def _label(month: str) -> Column:
    """One text for a market and month, under which the forest keeps it apart."""
    return F.concat_ws("/", F.col("market"), F.col(month))


def training_months(months: DataFrame, lookback_months: Mapping[str, int]) -> DataFrame:
    """Which months each model learns from, with their row counts.

    ``months`` has one row for each ``market`` and ``month`` with eligible rows
    and their number ``rows``.  Returns ``market``, ``fit_before``, ``month`` and
    ``rows``; a month with nothing to learn from is left out.
    """
    reach = F.lit(None).cast("int")
    for market, n in lookback_months.items():
        reach = F.when(F.col("market") == F.lit(market), F.lit(int(n))).otherwise(reach)
    fits = months.select("market", F.col("month").alias("fit_before"), reach.alias("reach"))
    first = F.add_months("fit_before", -F.col("reach"))
    return (
        fits.join(months, "market")
        .where((F.col("month") < F.col("fit_before")) & (first.isNull() | (F.col("month") >= first)))
        .select("market", "fit_before", "month", "rows")
    )


def training_sample(rows: DataFrame, learned: DataFrame, params: ForestParams) -> DataFrame:
    """Each model's sample per tree, merged from one sample of every month.

    ``rows`` has its ``month``.  In the result ``market`` is the model's label.
    """
    monthly = forest_sample(rows.withColumn("market", _label("month")), params)
    drawn = monthly.drop("psi").withColumn("_u", uniform_hash(params.seed))
    sizes = learned.groupBy("market", "fit_before").agg(
        F.least(F.sum("rows"), F.lit(params.sample_size)).cast("int").alias("psi")
    )
    models = learned.join(sizes, ["market", "fit_before"]).select(
        _label("month").alias("_month"), _label("fit_before").alias("_model"), "psi"
    )
    merged = drawn.join(models, drawn["market"] == models["_month"]).withColumn("market", F.col("_model"))
    # At most ``sample_size`` rows from each month.
    order = Window.partitionBy("market", "tree").orderBy("_u", "ticker", "date")
    return (
        merged.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= F.col("psi"))
        .select("market", "tree", "ticker", "date", *MODEL_FEATURES, "psi")
    )


def walk_forward_scores(
    rows: DataFrame,
    lookback_months: Mapping[str, int] | None = None,
    params: ForestParams = ForestParams(),
) -> DataFrame:
    """Scores and flags of eligible rows by forests that know only earlier months.

    For each market and month, the forest and its threshold come from the rows
    dated before ``fit_before``, the month's first day, and at most the market's
    lookback before that (no limit for other markets); ``training_rows`` is their
    number.  Months without such rows give nothing.  Later rows change nothing.
    """
    lookback = DEFAULT_LOOKBACK_MONTHS if lookback_months is None else lookback_months
    month = F.trunc("date", "month").alias("month")
    rows = ensure_parallel(materialize(rows.select(*KEY, *MODEL_FEATURES, month)))
    months = rows.groupBy("market", "month").agg(F.count(F.lit(1)).alias("rows"))
    learned = materialize(training_months(materialize(months), lookback))
    nodes = materialize(fit_forest(training_sample(rows, learned, params), params))

    # A row is scored by its own month's model and by those that learn from it.
    sizes = learned.groupBy("market", "fit_before").agg(F.sum("rows").alias("training_rows"))
    own = sizes.select("market", "fit_before", F.col("fit_before").alias("month"), "training_rows")
    others = learned.select("market", "fit_before", "month", F.lit(None).cast("long").alias("training_rows"))
    scored_by = join_small(rows, own.unionByName(others), ["market", "month"])
    scored = materialize(
        raw_scores(
            scored_by.select(
                _label("fit_before").alias("market"),
                F.col("market").alias("of_market"),
                *[c for c in scored_by.columns if c not in ("market", "month")],
            ),
            nodes,
            params,
        )
    )
    learning = F.col("training_rows").isNull()
    thresholds = exact_percentiles(scored.where(learning), "market", "raw_score", params.contamination)
    judged = join_small(scored.where(~learning), thresholds, "market").withColumn(
        "anomaly_score", F.col("raw_score") - F.col("percentile")
    )
    return with_flags(judged.withColumn("market", F.col("of_market"))).select(*WALK_FORWARD_COLUMNS)
