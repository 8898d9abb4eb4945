"""WARC archives: writing captures, reading records, and assembling transactions.

A capture is written as a request, a response (or a revisit of an equal earlier payload) and a
metadata record, tied to the response by WARC-Concurrent-To. Archives are written and opened by
Spark itself, so they may lie in any store that Spark reaches.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.tables import read_table, scratch_path, stored

LEAST_REVISITED = 1000  # bytes; smaller payloads are always written in full
CAPTURES_PER_FILE = 10_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _lines(*parts: Column | str) -> Column:
    return F.concat(*[p if isinstance(p, Column) else F.lit(p) for p in parts])


def _record_id(kind: str, page_id: Column) -> Column:
    h = F.sha1(F.concat(F.lit(kind + " "), F.coalesce(page_id.cast("string"), F.lit("none"))).cast("binary"))
    cut = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    return _lines("<urn:uuid:", cut[0], "-", cut[1], "-5", cut[2], "-a", cut[3], "-", cut[4], ">")


def _record(head: list[Column | str], content: Column) -> Column:
    return _lines("WARC/1.1\r\n", *head, "Content-Length: ", F.octet_length(content).cast("string"), "\r\n\r\n", content)


def write_archive(pages: DataFrame, path: str) -> None:
    """Write one capture for each page (page_id, url, html) to gzipped archives in a new folder ``path``.

    Null html is an empty payload. Of pages with equal payloads of ``LEAST_REVISITED`` bytes or more,
    the one with the largest page_id is a response and the others revisit it. A null url is written as
    an unknown address, and line breaks in one are percent-encoded. page_id must name one page; rows
    repeated with it become one capture when read back."""
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select("page_id", F.coalesce(F.col("url").cast("string"), F.lit("about:unknown")).alias("url"), html.alias("html"))
    pages = pages.withColumns({"digest": F.sha1(F.col("html").cast("binary")), "size": F.octet_length("html")})
    repeated = stored(
        pages.where(F.col("size") >= LEAST_REVISITED).groupBy("digest").agg(F.max("page_id").alias("held_by"), F.min("page_id").alias("other"))
        .where("held_by > other").drop("other"),
        "repeated-payloads",
    )
    pages = pages.join(repeated, "digest", "left")
    revisit = F.coalesce(F.col("page_id") < F.col("held_by"), F.lit(False))
    main_id = _record_id("response", F.col("page_id"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    host = F.regexp_extract(url, r"^[a-zA-Z]+://([^/?#]*)", 1)
    target = F.regexp_replace(url, r"^[a-zA-Z]+://[^/?#]*", "")

    def head(kind: Column | str, own_id: Column, content_type: str) -> list[Column | str]:
        return [
            "WARC-Type: ", kind, "\r\nWARC-Record-ID: ", own_id, "\r\nWARC-Date: ", now, "\r\nWARC-Target-URI: ", url,
            f"\r\nContent-Type: {content_type}\r\n",
        ]

    answer = _lines("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ", F.col("size").cast("string"), "\r\n\r\n")
    seen = _lines("WARC-Profile: ", REVISIT_PROFILE, "\r\nWARC-Refers-To: ", _record_id("response", F.col("held_by")), "\r\n")
    main = _record(
        [
            *head(F.when(revisit, "revisit").otherwise("response"), main_id, "application/http;msgtype=response"),
            "WARC-Payload-Digest: sha1:", F.col("digest"), "\r\n", F.when(revisit, seen).otherwise(""),
        ],
        F.concat(answer, F.when(revisit, "").otherwise(F.col("html"))),
    )
    tied = ["WARC-Concurrent-To: ", main_id, "\r\n"]
    request = _record(
        [*head("request", _record_id("request", F.col("page_id")), "application/http;msgtype=request"), *tied],
        _lines("GET ", F.when(target == "", "/").otherwise(target), " HTTP/1.1\r\nHost: ", host, "\r\n\r\n"),
    )
    metadata = _record(
        [*head("metadata", _record_id("metadata", F.col("page_id")), "application/warc-fields"), *tied],
        _lines("page-id: ", F.coalesce(F.col("page_id").cast("string"), F.lit("")), "\r\n"),
    )
    # Two line breaks end a record, so they also part the rows of a text file.
    end = "\r\n\r\n"
    (
        pages.select(_lines(request, end, main, end, metadata).alias("value"))
        .write.option("lineSep", end).option("compression", "gzip").option("maxRecordsPerFile", CAPTURES_PER_FILE).text(path)
    )


RECORD_SCHEMA = (
    "record_id string, type string, concurrent_to string, refers_to string, url string, date string, "
    "payload_bytes bigint, payload_digest string, payload binary"
)


def parse_records(archive: bytes, with_payload: bool = True) -> Iterator[tuple]:
    """The records of one archive, gzipped or not. A record cut short by the end of the file is left out.

    The payload of an HTTP message is what follows its headers; that of other records is their block."""
    stream = io.BytesIO(archive)
    if archive[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 18)
    try:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                continue
            fields = {}
            while (line := stream.readline()).strip():
                name, _, value = line.partition(b":")
                fields[name.strip().lower()] = value.strip().decode("utf-8", "replace")
            size = int(fields.get(b"content-length", 0))
            block = stream.read(size)
            if len(block) < size:
                return
            if fields.get(b"content-type", "").startswith("application/http"):
                block = block[block.find(b"\r\n\r\n") + 4 :] if b"\r\n\r\n" in block else b""
            yield (
                *(fields.get(k) for k in (b"warc-record-id", b"warc-type", b"warc-concurrent-to", b"warc-refers-to", b"warc-target-uri", b"warc-date")),
                len(block), hashlib.sha1(block).hexdigest(),
                block if with_payload or fields.get(b"warc-type") == "metadata" else None,
            )
    except EOFError:
        return


def read_archive(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of all archives under ``path``. Sizes and digests are those of the payloads as read.

    Without ``with_payload``, only metadata records carry theirs."""
    schema = pa.schema([(n, {"bigint": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in (x.split() for x in RECORD_SCHEMA.split(","))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, held = [], 0
                for row in parse_records(archive.as_py(), with_payload):
                    rows.append(row)
                    held += len(row[-1] or b"") + 500
                    if held > 8_000_000:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit, its request and its metadata.

    Records belong together when one names the other in WARC-Concurrent-To. Parts that are missing
    are null; of several records of one kind, the one with the least id is taken."""
    parts = {"response": ("response", "revisit"), "request": ("request",), "metadata": ("metadata",)}
    record = F.struct(*[c for c in records.columns])
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        *[F.min_by(F.when(F.col("type").isin(*kinds), record), F.when(F.col("type").isin(*kinds), F.col("record_id"))).alias(name) for name, kinds in parts.items()]
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and report how each page's payload is held."""
    path = scratch_path(spark, "archive")
    write_archive(read_table(spark, tables_dir, "pages"), path)
    captures = assemble_captures(read_archive(spark, path, with_payload=False)).where("response IS NOT NULL")
    page_id = F.regexp_extract(F.col("metadata.payload").cast("string"), r"page-id: (-?\d+)", 1)
    held = stored(
        captures.select(F.when(page_id != "", page_id.cast("bigint")).alias("page_id"), "response.*"), "captures"
    )
    answers = held.where("type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.struct("page_id", "payload_bytes", "payload_digest").alias("answer")
    )
    return held.join(answers, "refers_to", "left").select(
        "page_id",
        F.coalesce("answer.payload_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("answer.payload_digest", "payload_digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.col("answer.page_id").alias("refers_to"),
    )
