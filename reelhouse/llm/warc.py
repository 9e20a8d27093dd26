"""Web archives in which a payload is stored once: writing, reading and resolving revisits.

An archive folder holds WARC/1.1 files. The first capture of a payload is a ``response``
record; later captures are ``revisit`` records that name it and carry no payload.

Spark writes the records through its text writer, whose line separator is the blank lines that
end a WARC record, so archives can lie on any file system that Spark writes to.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.storage import bound_batches, stored

SMALLEST_REVISIT = 100  # bytes; a revisit record would take more room than a smaller payload
RECORDS_PER_FILE = 4_096
SMALL = 16 << 10  # bytes of payload up to which a file takes that many; 16 times larger ones come 16 times fewer to a file
END = "\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page_id: Column, digest: Column) -> Column:
    """The same id whenever a page with the same payload is written."""
    h = F.md5(F.concat_ws(" ", F.coalesce(page_id.cast("string"), F.lit("")), digest))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(h, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def first_captures(headers: DataFrame) -> DataFrame:
    """``payload_digest, original_id`` of payloads that several of ``headers(page_id,
    payload_digest, payload_bytes)`` share: the smallest page id. Payloads under
    ``SMALLEST_REVISIT`` bytes are left out."""
    return (headers.where(F.col("payload_bytes") >= SMALLEST_REVISIT).groupBy("payload_digest")
            .agg(F.min("page_id").alias("original_id"), F.count("*").alias("n")).where("n > 1").drop("n"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for every row of ``pages(page_id, url, html)`` into WARC files under ``path``.

    The payload is the html in UTF-8; NULL counts as empty. Of equal payloads the one with the
    smallest page id is the response. Rows that repeat that page id and payload are responses
    too. A NULL page id is never an original unless no other capture has one. A NULL url
    leaves out the field, and white space in urls is percent-encoded.

    Pages of like size share files, so that a file's payloads have 64 MB at most. A payload over 4 MB has
    a file to itself.
    """
    html = F.coalesce("html", F.lit(""))
    captures = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("payload_digest"),
                            F.octet_length(html).cast("long").alias("payload_bytes"))
    originals = stored(first_captures(captures.select("page_id", "payload_digest", "payload_bytes")), "originals")
    revisit = F.col("original_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes").cast("string"), F.lit(END))
    uri = F.col("url")
    for space in "\t\n\r ":
        uri = F.replace(uri, F.lit(space), F.lit(f"%{ord(space):02X}"))

    def field(name: str, value: Column) -> Column:  # NULL if the value is, and then left out
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    head = F.concat_ws(
        "", F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", record_id(F.col("page_id"), F.col("payload_digest"))),
        field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", uri),
        field("Page-ID", F.col("page_id").cast("string")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        F.when(revisit, F.concat(field("WARC-Refers-To", record_id(F.col("original_id"), F.col("payload_digest"))), F.lit(f"WARC-Profile: {IDENTICAL}\r\n"))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        field("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    # How often the limit of a file's records must be divided by 16: never, once, twice or thrice.
    size = sum((F.when(F.col("payload_bytes") > (SMALL << 4 * i), 1).otherwise(0) for i in range(3)), F.lit(0))
    for i in sorted(r.size for r in captures.select(size.alias("size")).distinct().collect()) or [0]:
        records = captures.where(size == i).join(originals, "payload_digest", "left").select(F.concat(head, block).alias("value"))
        records.write.mode("append").option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE >> 4 * i).text(path)


FIELD = re.compile(rb"^([^:\r\n]+): ?([^\r\n]*)\r\n", re.M)


def _records(data: memoryview) -> Iterator[tuple[dict[bytes, bytes], memoryview]]:
    """The headers and payload of each record in a WARC file."""
    at = 0
    while at < len(data):
        end = head_end(data, at)
        head = {k.lower(): v for k, v in FIELD.findall(bytes(data[at:end]))}
        length = int(head[b"content-length"])
        block = data[end:end + length]
        yield head, block[head_end(block, 0):]
        at = end + length + len(END)


def head_end(data: memoryview, at: int) -> int:
    """Where the blank line that ends a header is over."""
    size = 1024
    while (found := bytes(data[at:at + size]).find(END.encode())) < 0:
        if at + size >= len(data):
            raise ValueError("a record's header has no end")
        size *= 4
    return at + found + len(END)


def _text(head: dict[bytes, bytes], name: bytes) -> str | None:
    return head[name].decode("utf-8", "replace") if name in head else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files under ``path``: ``page_id, url, record_type, record_id,
    refers_to_record, payload_digest, payload`` (empty for revisits)."""

    def made(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), *[pa.string()] * 5, pa.binary()]
        names = ["page_id", "url", "record_type", "record_id", "refers_to_record", "payload_digest", "payload"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for head, payload in _records(memoryview(content.as_buffer())):
                    page = _text(head, b"page-id")
                    rows.append((None if page is None else int(page), _text(head, b"warc-target-uri"), _text(head, b"warc-type"), _text(head, b"warc-record-id"),
                                 _text(head, b"warc-refers-to"), _text(head, b"warc-payload-digest").removeprefix("sha256:"), bytes(payload)))
                    size += len(payload)
                    if size > 8 << 20:
                        yield made(rows)
                        rows, size = [], 0
                if rows:
                    yield made(rows)

    bound_batches(spark)
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        parse, "page_id long, url string, record_type string, record_id string, refers_to_record string, payload_digest string, payload binary")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``records`` (as :func:`read_archives` returns them) as an index without payloads, each revisit
    joined to the response that it names.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to, url, record_id``. Sizes and
    digests are those of the payload itself, for revisits that of their response; they are
    NULL if no such response is in the archives.
    """
    index = stored(records.select(
        "page_id", "url", "record_type", "record_id", "refers_to_record",
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest")), "archive-index")
    responses, revisits = index.where("record_type = 'response'"), index.where("record_type = 'revisit'")
    originals = stored(revisits.select(F.col("refers_to_record").alias("record_id")).distinct().join(responses, "record_id").groupBy("record_id").agg(
        *[F.first(c).alias(c) for c in ("page_id", "payload_bytes", "payload_digest")]), "revisited")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "record_id"]
    named = originals.select(F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    resolved = revisits.drop("payload_bytes", "payload_digest").join(named, "refers_to_record", "left")
    return responses.withColumn("refers_to", F.lit(None).cast("long")).select(columns).union(resolved.select(columns))
