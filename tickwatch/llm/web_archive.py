"""WARC archives written and read in parallel, without an index.

Archives are uncompressed, so a reader's tasks can start anywhere.  Each task
lists the places in its part that look like a record, with the offset where
the following record must begin.  Pointer jumping from the start of every file
keeps the records that the chain reaches; what only looks like a record, being
part of a payload, is never reached and goes back into that payload.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.common import stored
from tickwatch.session import join_small

MAGIC = "WARC/1.1\r\n"
RECORD_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_LENGTH = re.compile(rb"^content-length:[ \t]*(\d+)[ \t]*\r?$", re.IGNORECASE | re.MULTILINE)
_FRAGMENT = "file string, offset long, successor long, body binary"
_RECORD = (
    "file string, offset long, record_type string, record_id string, target_uri string, "
    "refers_to string, payload binary"
)


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 of the SHA-1 of binary ``data``: 10 hex digits make 8."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(
        F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def write_archives(
    pages: DataFrame, folder: str, least_bytes: int = 0, date: datetime | None = None
) -> None:
    """One WARC record for each row of ``pages``, in a new ``folder``.

    ``pages`` has ``page_id``, ``url`` and ``html``.  Of records with equal
    payloads of at least ``least_bytes`` bytes, the one with the largest page id
    is a response and the others are revisits of it, without payload.  Null
    pages have an empty payload; null urls and ids an empty field.
    """
    when = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    digested = pages.select(
        "page_id", "url", html.alias("html"), base32_sha1(html.cast("binary")).alias("digest")
    )
    first = (
        digested.filter(F.octet_length("html") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("first_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    first = stored(first, "repeated")
    revisit = F.col("first_id") != F.coalesce("page_id", F.lit(-1))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    page_urn = lambda page: F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    size = F.lit(len(HTTP_HEAD)) + F.when(revisit, 0).otherwise(F.octet_length("html"))
    record = F.concat(
        F.lit(MAGIC),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", page_urn(F.col("page_id"))),
        line("WARC-Date", F.lit(when)),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(
            revisit,
            F.concat(
                line("WARC-Refers-To", page_urn(F.col("first_id"))),
                line("WARC-Profile", F.lit(REVISIT_PROFILE)),
            ),
        ).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", size.cast("string")),
        F.lit("\r\n" + HTTP_HEAD),
        F.when(revisit, "").otherwise(F.col("html")),
        F.lit("\r\n"),
    )
    # The writer ends each row with the line separator, the record's last line end.
    join_small(digested, first, "digest", "left").select(record.alias("value")).write.option(
        "lineSep", "\r\n"
    ).text(folder)


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each text its start within the file part that the task reads."""
    part, at = None, 0
    for batch in batches:
        starts, nexts = [], []
        columns = (batch.column(c).to_pylist() for c in ("file", "part", "body"))
        for file, begin, body in zip(*columns):
            if (file, begin) != part:
                part, at = (file, begin), 0
            head = body.find(b"\r\n\r\n") + 4
            length = _LENGTH.search(body, 0, head) if head > 3 else None
            starts.append(at)
            nexts.append(at + head + int(length[1]) + 4 if length else None)
            at += len(body) + len(MAGIC)
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(c) for c in ("file", "part", "body")),
                pa.array(starts, pa.int64()),
                pa.array(nexts, pa.int64()),
            ],
            names=["file", "part", "body", "at", "next"],
        )


def _fragments(spark: SparkSession, folder: str) -> DataFrame:
    """The text after each record mark: file, offset of the mark, successor, body."""
    texts = (
        spark.read.option("lineSep", MAGIC)
        .text(folder)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("part"),
            F.col("value").cast("binary").alias("body"),
        )
    )
    placed = texts.mapInArrow(
        _split, "file string, part long, body binary, at long, next long"
    )
    before = (
        placed.groupBy("file", "part")
        .agg(F.max(F.col("at") + F.octet_length("body") + len(MAGIC)).alias("size"))
        .selectExpr("file", "part", "sum(size) OVER (PARTITION BY file ORDER BY part) - size AS before")
    )
    before = stored(before, "file-parts")
    shift = F.col("before") - len(MAGIC)
    return (
        join_small(placed, before, ["file", "part"])
        .select("file", (F.col("at") + shift).alias("offset"), (F.col("next") + F.col("before")).alias("successor"), "body")
        .filter("offset >= 0")
    )


def reachable(candidates: DataFrame) -> DataFrame:
    """``file`` and ``offset`` of the records that the chain from offset 0 reaches.

    ``candidates`` has ``file``, ``offset`` and ``successor``.  Each round
    doubles the reach: a reached record marks the one its pointer names, and
    every pointer moves on to where its target points.
    """
    state = stored(
        candidates.select(
            "file", "offset", F.col("successor").alias("jump"), (F.col("offset") == 0).alias("reached")
        ),
        "chain",
    )
    count = -1
    while (now := state.filter("reached").count()) != count:
        count = now
        marks = state.filter("reached AND jump IS NOT NULL").select(
            "file", F.col("jump").alias("offset"), F.lit(True).alias("mark")
        )
        onward = state.select("file", F.col("offset").alias("jump"), F.col("jump").alias("onward"))
        state = stored(
            state.join(onward, ["file", "jump"], "left")
            .join(marks, ["file", "offset"], "left")
            .select(
                "file",
                "offset",
                F.col("onward").alias("jump"),
                (F.col("reached") | F.col("mark").isNotNull()).alias("reached"),
            ),
            "chain",
        )
    return state.filter("reached").select("file", "offset")


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for body in batch.column("body").to_pylist():
            head, _, rest = body.partition(b"\r\n\r\n")
            fields = {}
            for line in head.decode("utf-8", "replace").split("\r\n"):
                name, _, value = line.partition(":")
                fields[name.lower()] = value.strip()
            block = rest[: int(fields["content-length"])]
            if fields.get("content-type", "").startswith("application/http"):
                block = block.partition(b"\r\n\r\n")[2]
            rows.append(
                (
                    fields.get("warc-type"),
                    fields.get("warc-record-id", "").strip("<>"),
                    fields.get("warc-target-uri"),
                    fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
                    block,
                )
            )
        columns = zip(*rows) if rows else [[]] * 5
        kinds = [pa.string()] * 4 + [pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("file"), batch.column("offset")]
            + [pa.array(column, kind) for column, kind in zip(columns, kinds)],
            names=["file", "offset", "record_type", "record_id", "target_uri", "refers_to", "payload"],
        )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the uncompressed WARC files in ``folder``, with its payload.

    Returns ``file``, ``offset``, ``record_type``, ``record_id``,
    ``target_uri``, ``refers_to`` and ``payload``.  Payloads may contain
    anything, whole records included.  Revisits have an empty payload.
    """
    fragments = _fragments(spark, folder)
    index = stored(fragments.select("file", "offset", "successor"), "index")
    records = reachable(index.filter("successor IS NOT NULL")).withColumn("starts", F.lit(True))
    owned = index.join(records, ["file", "offset"], "left").selectExpr(
        "file",
        "offset",
        "last(IF(starts, offset, NULL), true) OVER (PARTITION BY file ORDER BY offset) AS record",
        "starts AND coalesce(lead(coalesce(starts, false)) OVER (PARTITION BY file ORDER BY offset), true) AS whole",
    )
    # Nearly all fragments are whole records.  Only the others move to be joined.
    parts = stored(owned.filter("whole IS NULL OR NOT whole").drop("whole"), "split-records")
    bodies = fragments.select("file", "offset", "body")
    ordered = F.array_sort(F.collect_list(F.struct("offset", "body")))
    joined = F.aggregate(
        F.slice(ordered, F.lit(2), F.size(ordered)),
        F.element_at(ordered, 1)["body"],
        lambda whole, part: F.concat(whole, F.lit(MAGIC).cast("binary"), part["body"]),
    )
    split = (
        join_small(bodies, parts, ["file", "offset"])
        .groupBy("file", "record")
        .agg(joined.alias("body"))
        .select("file", F.col("record").alias("offset"), "body")
    )
    whole = join_small(bodies, parts.drop("record"), ["file", "offset"], "left_anti")
    return whole.union(split).mapInArrow(_parse, _RECORD)


def archived_pages(records: DataFrame) -> DataFrame:
    """Size and digest of each page's payload, a revisit's being that of its response."""
    page = lambda column: F.substring_index(column, ":", -1).try_cast("long")
    pages = records.select(
        page(F.col("record_id")).alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        "record_type",
        page(F.col("refers_to")).alias("refers_to"),
    )
    pages = stored(pages, "archived")
    responses = (
        pages.filter("record_type = 'response'")
        .select(
            F.col("page_id").alias("refers_to"),
            F.col("payload_bytes").alias("full_bytes"),
            F.col("payload_digest").alias("full_digest"),
        )
        .dropDuplicates(["refers_to"])
    )
    wanted = pages.filter("refers_to IS NOT NULL").select("refers_to").distinct()
    responses = stored(join_small(responses, wanted, "refers_to"), "responses")
    return join_small(pages, responses, "refers_to", "left").select(
        "page_id",
        F.coalesce("full_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("full_digest", "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
