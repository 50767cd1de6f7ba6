"""Deduplicated web archives (WARC 1.1).

Of the pages with equal payloads one is written as a response record with its
payload; the others become short revisit records that point to it. Only headers
are shuffled to find equal payloads. Spark's text writer puts each record's bytes
into the archive files and ends it with the two line breaks that the format asks
for, so any file system that Spark writes to will do.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varejo.llm.common import stored

RECORDS_PER_FILE = 4000
END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8 << 20
RECORD_SCHEMA = ("record_id string, record_type string, page_id string, url string, refers_to_record string, "
                 "payload_bytes long, payload_digest string, payload binary")


def base32_sha1(payload: Column) -> Column:
    """The upper-case base32 SHA-1 of a column: 5 hex digits make 4 base32 digits."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(digest: Column, *marks: Column) -> Column:
    """A record's name: the payload's digest names its response, more marks a revisit."""
    mark = F.md5(F.concat_ws("|", digest, *(F.coalesce(m.cast("string"), F.lit("-")) for m in marks)))
    parts = [F.substring(mark, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def archive_records(pages: DataFrame, min_payload_bytes: int = 0, id_col: str = "page_id", url_col: str = "url",
                    payload_col: str = "html") -> DataFrame:
    """One row per row of ``pages`` with the whole WARC record in ``value``.

    Of equal payloads of at least ``min_payload_bytes`` the page with the smallest
    id is the response. A null payload is empty; a null id comes after all others.
    When the row to keep is itself repeated, its further copies are revisits too.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.regexp_replace(url_col, r"[\r\n]", "%0A").alias("url"),
                        payload.alias("payload"))
    heads = rows.select("page_id", "url", base32_sha1(F.col("payload")).alias("digest"),
                        F.octet_length("payload").alias("size"))
    # A map-side combined row per payload; only payloads seen again go on.
    first = F.struct(F.col("page_id").isNull().alias("last"), "page_id", "url")
    repeated = stored(
        heads.where(F.col("size") >= min_payload_bytes).groupBy("digest", "size")
        .agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
        .select("digest", F.col("first.page_id").alias("first_id"), F.col("first.url").alias("first_url")),
        "repeated-payloads")
    marked = rows.withColumn("digest", base32_sha1(F.col("payload")))
    once = marked.join(repeated.select("digest"), "digest", "left_anti")
    is_first = F.col("page_id").eqNullSafe(F.col("first_id")) & F.col("url").eqNullSafe(F.col("first_url"))
    kept = (marked.join(repeated, "digest").where(is_first)
            .groupBy("digest", "page_id", "url").agg(F.first("payload").alias("payload")))
    again = heads.join(repeated, "digest")
    revisits = (again.where(~is_first).withColumn("copy", F.lit(0)).unionByName(
        again.where(is_first).groupBy("digest", "size", "page_id", "url", "first_id", "first_url")
        .agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), (F.col("n") - 1).cast("int")))).drop("n")))
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def record(kind: str, name: Column, size: Column, body: Column, *more: Column) -> Column:
        http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                        size.cast("string"), F.lit(END))
        block = F.concat(http, body)
        fields = [F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"),
                  F.concat(F.lit("WARC-Record-ID: "), name),
                  F.lit(f"WARC-Date: {now}"), F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
                  F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
                  F.concat(F.lit("Page-ID: "), F.col("page_id").cast("string")), *more,
                  F.lit("Content-Type: application/http; msgtype=response"),
                  F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
        return F.concat(F.concat_ws("\r\n", *fields), F.lit(END), block).alias("value")

    # Payloads too small to be deduplicated may be equal, so their pages name them too.
    name = record_id(F.col("digest"), F.when(F.octet_length("payload") < min_payload_bytes, F.col("page_id")))
    return (once.unionByName(kept)
            .select(record("response", name, F.octet_length("payload"), F.col("payload")))
            .unionByName(revisits.select(record(
                "revisit", record_id(F.col("digest"), F.col("page_id"), F.col("url"), F.col("copy")),
                F.col("size"), F.lit(""), F.lit(f"WARC-Profile: {REVISIT_PROFILE}"),
                F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("digest"), F.lit(None)))))))


def write_archives(pages: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE, **columns: str) -> None:
    """Write ``pages`` as deduplicated archive files under ``path``."""
    (archive_records(pages, **columns).write.option("lineSep", END)
     .option("maxRecordsPerFile", records_per_file).text(path))


def parse_records(archive: bytes) -> Iterator[tuple]:
    """The records of one archive file, by their stated lengths."""
    at = 0
    while (at := archive.find(b"WARC/", at)) >= 0:
        head_end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        start, size = head_end + 4, int(fields["content-length"])
        if start + size > len(archive):
            raise ValueError("an archive ends inside a record")
        http_end = archive.find(b"\r\n\r\n", start, start + size)
        payload = archive[http_end + 4:start + size] if http_end >= 0 else archive[start:start + size]
        response = fields.get("warc-type") != "revisit"
        digest = b32encode(hashlib.sha1(payload).digest()).decode() if response else None
        yield (fields.get("warc-record-id"), fields.get("warc-type"), fields.get("page-id"),
               fields.get("warc-target-uri"), fields.get("warc-refers-to"),
               len(payload) if response else None, digest, payload if response else None)
        at = start + size


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archive files under ``path``, payloads included.

    A file is read by one task and must be smaller than 2 GB, which the writer's
    limit of records per file takes care of.
    """
    names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for row in parse_records(content.as_py()):
                    rows.append(row)
                    size += row[5] or 0
                    if size > BATCH_BYTES:
                        yield arrow(rows)
                        rows, size = [], 0
                if rows:
                    yield arrow(rows)

    def arrow(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string()] * 5 + [pa.int64(), pa.string(), pa.binary()]
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return (spark.read.format("binaryFile").load(path).select("content")
            .mapInArrow(parse, RECORD_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every record with its payload's size and digest; a revisit takes them, and
    the page in ``refers_to``, from the response it points to."""
    heads = records.drop("payload")
    originals = heads.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to"),
        F.col("payload_bytes").alias("original_bytes"), F.col("payload_digest").alias("original_digest"))
    return heads.join(originals, "refers_to_record", "left").select(
        "record_id", "record_type", "page_id", "url", "refers_to",
        F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "original_digest").alias("payload_digest"))
