"""Secret scanning of versioned texts with an incremental ledger.

Every version of a text is addressed by the SHA-256 of its content.  The
ledger, a Parquet table, records which rule versions have scanned which
content and what they found, so a run reads only content that is new or that
a changed rule has not seen, and copies are scanned once.  Findings are joined
back to every version that carries the content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.utils import AnalysisException


@dataclass(frozen=True)
class Rule:
    """A kind of secret; a match counts when ``group`` has ``least`` characters.

    Matches are taken leftmost first without overlap, before short ones are
    dropped.  Raise ``version`` whenever the pattern changes.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


ASSIGNMENT = (
    r"(?ai:(password|passwd|secret|token|api_?key))"
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
BASE_KINDS = ("assign", "access", "hex")
RULES = (
    Rule("assign", 1, ASSIGNMENT, group=2, least=8),
    Rule("access", 1, r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", 1, r"[0-9a-f]{32,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("repository_token", 1, r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", 1, r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", 1, r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
LEDGER = (
    "blob_id binary, rules array<string>, "
    "findings array<struct<rule: string, kind: string, start: long, end: long>>"
)
_FINDINGS = pa.list_(
    pa.struct(
        [("rule", pa.string()), ("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    )
)


def _scan(batches: Iterator[pa.RecordBatch], rules: Sequence[Rule]) -> Iterator[pa.RecordBatch]:
    compiled = {r.name: (r, re.compile(r.pattern)) for r in rules}
    for batch in batches:
        found = []
        todo = batch.column("rules").to_pylist()
        for text, names in zip(batch.column("text").to_pylist(), todo):
            found.append(
                [
                    {"rule": name, "kind": rule.kind, "start": m.start(), "end": m.end()}
                    for name in names
                    for rule, pattern in [compiled[name]]
                    for m in pattern.finditer(text or "")
                    if len(m[rule.group]) >= rule.least
                ]
            )
        yield pa.RecordBatch.from_arrays(
            [batch.column("blob_id"), batch.column("rules"), pa.array(found, _FINDINGS)],
            names=["blob_id", "rules", "findings"],
        )


def _entries(df: DataFrame, ledger: str) -> DataFrame | None:
    try:
        return df.sparkSession.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def scan_versions(
    versions: DataFrame, ledger: str, text: str = "text", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Findings of ``rules`` in every row of ``versions``.

    Returns ``version`` (a struct of the row's columns), ``blob_id`` and
    ``findings``, sorted by start and then by the order of ``rules``.  Offsets
    count code points, ends are exclusive.  A null text counts as empty and
    has no findings; repeated rows and rows with null keys each come back.
    ``ledger`` is the folder of the ledger table; a missing one is a new one.
    """
    names = [rule.name for rule in rules]
    content = F.coalesce(F.col(text), F.lit(""))
    addressed = versions.select(
        F.struct(*versions.columns).alias("version"),
        F.unhex(F.sha2(content.cast("binary"), 256)).alias("blob_id"),
        content.alias("text"),
    )
    wanted = F.array(*map(F.lit, names))
    pending = addressed.select("blob_id", "text", wanted.alias("rules"))
    entries = _entries(versions, ledger)
    if entries is not None:
        seen = entries.groupBy("blob_id").agg(
            F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen")
        )
        pending = (
            addressed.select("blob_id", "text")
            .join(seen, "blob_id", "left")
            .withColumn("rules", F.array_except(wanted, F.coalesce("seen", F.array())))
            .filter(F.size("rules") > 0)
        )
    unseen = pending.groupBy("blob_id").agg(
        F.first("text").alias("text"), F.first("rules").alias("rules")
    )
    unseen.mapInArrow(lambda batches: _scan(batches, rules), LEDGER).write.mode("append").parquet(
        ledger
    )

    order = F.transform(
        F.array_sort(
            F.array_distinct(
                F.transform(
                    F.filter(
                        F.flatten(F.collect_list("findings")), lambda f: f["rule"].isin(names)
                    ),
                    lambda f: F.struct(
                        f["start"].alias("start"),
                        F.array_position(wanted, f["rule"]).alias("rank"),
                        f["end"].alias("end"),
                        f["kind"].alias("kind"),
                    ),
                )
            )
        ),
        lambda f: F.struct(f["kind"].alias("kind"), f["start"].alias("start"), f["end"].alias("end")),
    )
    found = (
        _entries(versions, ledger)
        .filter(F.size("findings") > 0)
        .groupBy("blob_id")
        .agg(order.alias("findings"))
    )
    nothing = F.array().cast("array<struct<kind: string, start: long, end: long>>")
    return (
        addressed.select("version", "blob_id")
        .join(found, "blob_id", "left")
        .select("version", "blob_id", F.coalesce("findings", nothing).alias("findings"))
    )


def spans_text(findings: Column) -> Column:
    """``kind:start:end`` of each finding, joined by commas."""
    return F.array_join(
        F.transform(
            findings,
            lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string")),
        ),
        ",",
    )


@F.pandas_udf(StringType())
def redact(text: pd.Series, findings: pd.Series) -> pd.Series:
    """``text`` with every found span, overlapping ones together, replaced by ``[SECRET]``."""

    def clean(value, spans):
        if value is None or not len(spans):
            return value
        parts, done = [], 0
        for start, end in sorted((s["start"], s["end"]) for s in spans):
            if start >= done:
                parts += [value[done:start], "[SECRET]"]
            done = max(done, end)
        return "".join([*parts, value[done:]])

    return pd.Series([clean(v, s) for v, s in zip(text, findings)], dtype=object)
