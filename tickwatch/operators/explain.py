"""Why a move was flagged, and what came after it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.operators.filters import MODEL_FEATURES, filter_anomalies

KEY = ["market", "ticker", "date"]
RARITIES = dict(zip(MODEL_FEATURES, ["variation_rarity", "self_rarity", "market_rarity"]))


def _feature_sizes(rows: DataFrame) -> DataFrame:
    """``rows`` once for each model feature, with the feature's ``size``, its absolute value."""
    features = [
        F.struct(F.lit(at).alias("at"), F.abs(F.col(c)).alias("size")) for at, c in enumerate(MODEL_FEATURES)
    ]
    return rows.select("*", F.inline(F.array(*features)))


def value_rarities(rows: DataFrame) -> DataFrame:
    """For each market, feature (``at``) and ``size``: the share of rows at least that large.

    Rows are first counted by value, and values gathered in blocks of whole
    numbers.  Running totals over blocks and inside them then add up, so that no
    task sees a whole market.
    """
    counts = _feature_sizes(rows).groupBy("market", "at", "size").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("block", F.floor("size"))
    of_feature = Window.partitionBy("market", "at")
    larger = of_feature.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy("market", "at", "block").agg(F.sum("n").alias("n")).select(
        "market",
        "at",
        "block",
        F.coalesce(F.sum("n").over(larger), F.lit(0)).alias("above"),
        F.sum("n").over(of_feature).alias("total"),
    )
    inside = Window.partitionBy("market", "at", "block").orderBy(F.desc("size"))
    return (
        counts.withColumn("reached", F.sum("n").over(inside))
        .join(blocks, ["market", "at", "block"])
        .select("market", "at", "size", ((F.col("above") + F.col("reached")) / F.col("total")).alias("rarity"))
    )


def anomaly_reasons(scores: DataFrame) -> DataFrame:
    """How rare each flagged row's features are in its market, and which is rarest.

    A rarity is the share of the market's scored rows whose absolute value is at
    least the row's own.  ``main_feature`` names the smallest; of equal ones the
    first in the model's order.
    """
    flagged = _feature_sizes(filter_anomalies(scores).select(*KEY, "anomaly_score", *MODEL_FEATURES))
    rare = flagged.join(value_rarities(scores), ["market", "at", "size"])
    names = F.array(*[F.lit(c) for c in MODEL_FEATURES])
    return (
        rare.groupBy(*KEY)
        .agg(
            F.first("anomaly_score").alias("anomaly_score"),
            *[F.max(F.when(F.col("at") == at, F.col("rarity"))).alias(name) for at, name in enumerate(RARITIES.values())],
            F.min(F.struct("rarity", "at")).alias("rarest"),
        )
        .select(*KEY, "anomaly_score", *RARITIES.values(), F.get(names, F.col("rarest.at")).alias("main_feature"))
    )


def anomaly_aftermath(features: DataFrame, scores: DataFrame, horizons: Sequence[int] = (1, 5, 20)) -> DataFrame:
    """What follows a move, for all scored moves and for the flagged ones.

    ``horizons`` count rows of the ticker's series.  One row per market,
    direction of the move and horizon: how many moves have a close that much
    later, the mean percent change until then and the share that went the other
    way (null for moves of zero).
    """
    series = Window.partitionBy("ticker").orderBy("date", "market")
    ahead = [
        F.struct(F.lit(h).cast("int").alias("horizon"), F.lead("today_close", h).over(series).alias("later"))
        for h in horizons
    ]
    later = features.select(*KEY, "today_close", F.array(*ahead).alias("ahead"))
    x = F.col("daily_variation_pct")
    moves = (
        scores.select(*KEY, "daily_variation_pct", "anomaly_flag")
        .join(later, KEY)
        .select(
            "market",
            "today_close",
            "anomaly_flag",
            F.signum(x).alias("sign"),
            F.when(x > 0, "up").when(x < 0, "down").otherwise("flat").alias("direction"),
            F.inline("ahead"),
        )
        .where((F.col("today_close") != 0) & F.col("later").isNotNull())
        .withColumn("pct", (F.col("later") - F.col("today_close")) / F.col("today_close") * 100)
        .withColumn(
            "reversed",
            F.when(F.col("sign") != 0, (F.signum("pct") == -F.col("sign")).cast("double")),
        )
    )
    flagged = F.col("anomaly_flag") == -1
    return moves.groupBy("market", "direction", "horizon").agg(
        F.count(F.lit(1)).alias("moves"),
        F.avg("pct").alias("mean_pct"),
        F.avg("reversed").alias("reversed_share"),
        F.count_if(flagged).alias("flagged_moves"),
        F.avg(F.when(flagged, F.col("pct"))).alias("flagged_mean_pct"),
        F.avg(F.when(flagged, F.col("reversed"))).alias("flagged_reversed_share"),
    )
