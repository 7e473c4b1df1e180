"""Allow or block web addresses: by rules, and by a model where no rule fits.

The addresses that rules decide are the labels of gradient-boosted trees over
lexical features, which then judge the others.  Everything runs as DataFrame
expressions and Spark's own model.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.common import stored

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TRAINING_ROWS = 20_000
PRIOR_ROWS = 20
FEATURES = [
    "length",
    "host_length",
    "depth",
    "digit_ratio",
    "entropy",
    "parameters",
    "suffix_rows",
    "suffix_block_rate",
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to the query; both empty without it."""
    rest = F.when(url.contains("://"), F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule whose host is this one or above it and whose path begins this one."""
    fitting = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        rule_host, slash, rule_path = rule.partition("/")
        below = (host == rule_host) | host.endswith(f".{rule_host}")
        fitting.append(F.when(below & path.startswith(slash + rule_path), F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def _lexical(parsed: DataFrame) -> DataFrame:
    size = F.length("text")
    share = lambda c: (size - F.length(F.replace(F.col("text"), c, F.lit("")))) / size
    entropy = F.aggregate(
        F.array_distinct(F.split("text", "")),
        F.lit(0.0),
        lambda total, c: total - F.when(c == "", 0.0).otherwise(share(c) * F.log2(share(c))),
    )
    digits = size - F.length(F.translate("text", "0123456789", ""))
    return parsed.select(
        "*",
        size.cast("double").alias("length"),
        F.length("host").cast("double").alias("host_length"),
        (F.size(F.split("path", "/")) - 1).cast("double").alias("depth"),
        F.coalesce(F.try_divide(digits, size), F.lit(0.0)).alias("digit_ratio"),
        F.coalesce(entropy, F.lit(0.0)).alias("entropy"),
        F.size(F.split(F.regexp_extract("text", r"\?([^#]*)", 1), "=")).cast("double").alias("parameters"),
        F.substring_index("host", ".", -2).alias("suffix"),
    )


def judge_urls(
    pages: DataFrame, rules: Mapping[str, str], training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that fits and the ``verdict``.

    ``rules`` maps texts like ``example.org/news/`` to ``allow`` or ``block``.
    The trees learn from at most ``training_rows`` of the addresses that rules
    decide, those with the smallest hashes; suffix statistics count all of them.
    Null addresses, and those without ``://``, have an empty host and path and
    fit no rule.  When the rules label fewer than two verdicts, the rest gets
    ``allow``.  Repeated rows get equal answers.
    """
    url = F.coalesce("url", F.lit(""))
    host, path = host_and_path(url)
    parsed = pages.select("page_id", url.alias("text"), host.alias("host"), path.alias("path"))
    decided = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None))
    ruled = _lexical(
        parsed.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules)).withColumn(
            "decided", decided
        )
    )
    label = (F.col("decided") == BLOCK).cast("double")
    suffixes = stored(
        ruled.filter("decided IS NOT NULL")
        .groupBy("suffix")
        .agg(F.count("*").alias("rows"), F.sum(label).alias("blocked")),
        "suffixes",
    )
    rows, blocked = suffixes.agg(F.sum("rows"), F.sum("blocked")).first()
    answer = ["page_id", "host", "path", "rule"]
    if not blocked or blocked == rows:
        return ruled.select(*answer, F.coalesce("decided", F.lit(ALLOW)).alias("verdict"))

    rate = (F.coalesce("blocked", F.lit(0.0)) + PRIOR_ROWS * blocked / rows) / (
        F.coalesce("rows", F.lit(0)) + PRIOR_ROWS
    )
    described = ruled.join(suffixes, "suffix", "left").select(
        *answer,
        "decided",
        "text",
        *FEATURES[:-2],
        F.log1p(F.coalesce("rows", F.lit(0))).alias("suffix_rows"),
        rate.alias("suffix_block_rate"),
    )
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    sample = stored(
        described.filter("decided IS NOT NULL")
        .select(*FEATURES, label.alias("label"), F.xxhash64("text").alias("order"))
        .orderBy("order")
        .limit(training_rows),
        "labelled",
    )
    trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, seed=7).fit(assembler.transform(sample))
    judged = trees.transform(assembler.transform(described))
    by_model = F.when(F.col("prediction") > 0.5, BLOCK).otherwise(ALLOW)
    return judged.select(*answer, F.coalesce("decided", by_model).alias("verdict"))
