"""Write pages as WARC archives with payload deduplication."""

import zlib
from collections.abc import Mapping
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    lit,
    md5,
    nvl,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha1,
    struct,
    to_json,
    when,
)

from reelstream.frames import broadcast_if_small
from reelstream.llm.corpus import ScratchStore, join_key_counts
from reelstream.llm.text import null_to_empty
from reelstream.session import map_concurrently
from reelstream.sources import files

MIN_REVISIT_BYTES = 1000
PAGE_ID_FIELD = "page-id"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    gzip_level: int = zlib.Z_DEFAULT_COMPRESSION,
) -> None:
    """Write each page's request, response and metadata to ``.warc.gz`` files in a new folder.

    The payload is the UTF-8 encoded ``html``, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` gets the response record and
    the others get revisit records. Null IDs sort first. Duplicate rows produce duplicate records.
    The metadata record holds the page ID, if any. A null ``url`` is written as ``about:blank``,
    and spaces and control characters in URLs are replaced with ``%20``.

    Each record is a separate gzip member. Writes use Spark's commit protocol, so any storage
    backend works and task retries leave no partial files.
    """
    spark = pages.sparkSession
    captures = pages.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    )
    captures = captures.withColumn("digest", sha1("payload")).select(
        "page_id",
        "payload",
        "digest",
        md5(to_json(struct("page_id", "url", "digest"))).alias("capture"),
        regexp_replace(nvl("url", lit("about:blank")), r"[\x00-\x20]", "%20").alias(
            "uri"
        ),
    )
    canonical = F.max(struct("page_id", "capture", "uri"))
    originals = (
        captures.groupBy(
            "digest", (octet_length("payload") >= min_revisit_bytes).alias("large")
        )
        .agg(count("*").alias("count"), canonical.alias("last"))
        .filter(col("count") > 1)
        .select("digest", "count", when(col("large"), col("last")).alias("original"))
    )
    originals = broadcast_if_small(
        ScratchStore(spark, "warc-originals").store("originals", originals)
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = join_key_counts(captures, originals, ["digest"], "left", by="capture")
    gzip_members = _gzip_records(_build_capture_records(date), gzip_level)
    # The text writer appends lineSep to each value, restoring the zero byte _gzip_records strips.
    records.select(gzip_members.cast("string")).write.text(folder, lineSep="\0")

    def rename_part_file(name: str) -> None:
        files.move(
            spark, f"{folder}/{name}", f"{folder}/{name.removesuffix('.txt')}.warc.gz"
        )

    part_files = [
        name for name in files.list_names(spark, folder) if name.endswith(".txt")
    ]
    map_concurrently(spark, rename_part_file, part_files)


def _build_capture_records(date: str) -> list[Column]:
    """Build a capture's request, response and metadata records, linked by WARC-Concurrent-To."""
    uri = col("uri")
    payload = col("payload")
    page_id = col("page_id")
    original = when(~page_id.eqNullSafe(col("original.page_id")), col("original"))
    is_revisit = original.isNotNull()
    response_id = _record_id(col("capture"), "response")

    def build_record(
        kind: Column, record_id: Column, extra: dict[str, Column], block: Column
    ) -> Column:
        headers = {
            "WARC-Type": kind,
            "WARC-Record-ID": record_id,
            "WARC-Date": lit(date),
            "WARC-Target-URI": uri,
            **extra,
            "Content-Length": octet_length(block),
        }
        return concat(
            _format_header_block(lit("WARC/1.1"), headers), block, lit(b"\r\n\r\n")
        )

    def build_concurrent_record(kind: str, content_type: str, block: Column) -> Column:
        extra = {"WARC-Concurrent-To": response_id, "Content-Type": lit(content_type)}
        return build_record(lit(kind), _record_id(col("capture"), kind), extra, block)

    host, target = (
        regexp_extract(uri, "://([^/?#]*)/?([^#]*)", group) for group in (1, 2)
    )
    request = _format_header_block(
        format_string("GET /%s HTTP/1.1", target), {"Host": host}
    )
    http_headers = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length(payload),
    }
    body = when(is_revisit, lit(b"")).otherwise(payload)
    response_warc_headers = {
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(original["capture"], "response"),
        "WARC-Refers-To-Target-URI": original["uri"],
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Content-Type": lit("application/http;msgtype=response"),
    }
    fields = null_to_empty(
        concat(lit(f"{PAGE_ID_FIELD}: "), page_id.cast("string"), lit("\r\n"))
    )
    return [
        build_concurrent_record("request", "application/http;msgtype=request", request),
        build_record(
            when(is_revisit, "revisit").otherwise("response"),
            response_id,
            response_warc_headers,
            concat(_format_header_block(lit("HTTP/1.1 200 OK"), http_headers), body),
        ),
        build_concurrent_record(
            "metadata", "application/warc-fields", fields.cast("binary")
        ),
    ]


def _format_header_block(start_line: Column, headers: Mapping[str, Column]) -> Column:
    """Serialize the start line and non-null headers, followed by a blank line."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    ]
    return concat_ws("\r\n", start_line, *lines, lit("\r\n")).cast("binary")


def _record_id(capture: Column, record_type: str) -> Column:
    """Build a name-based UUID so revisits can derive the original's ID and retries reuse IDs."""
    digest = md5(concat(capture, lit(record_type)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _gzip_records(records: list[Column], level: int) -> Column:
    """Compress records into concatenated gzip members and strip the final zero byte.

    A member ends with the most significant byte of its uncompressed size. In the rare case that
    this is nonzero, an empty member is appended so that the stripped byte is always zero.
    """

    def compress_row(row: tuple[bytes, ...]) -> bytes:
        gzipped = b"".join(zlib.compress(record, level, _GZIP_FORMAT) for record in row)
        return (
            gzipped + zlib.compress(b"", wbits=_GZIP_FORMAT) if gzipped[-1] else gzipped
        )[:-1]

    @arrow_udf("binary")
    def compress(*columns: pa.Array) -> pa.Array:
        rows = zip(*((value.as_py() for value in column) for column in columns))
        return pa.array(map(compress_row, rows), pa.binary(), size=len(columns[0]))

    return compress(*records)
