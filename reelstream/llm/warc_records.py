"""Read records from WARC archives (ISO 28500).

Spark streams each file as chunks delimited by blank lines, and a task reassembles the records
using their Content-Length headers. Payloads can therefore contain arbitrary bytes, including
nested archives, and memory use depends on the largest record rather than the file size.
"""

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sha1
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLANK_LINE = b"\r\n\r\n"

_RECORD_SCHEMA = (
    "archive string, ordinal bigint, record_id string, record_type string, target_uri string,"
    " date string, concurrent_to array<string>, refers_to string, warc_head string,"
    " http_head string, fields map<string, string>, payload binary, problem string"
)
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
}
_PASSTHROUGH_CODEC = "org.apache.hadoop.io.compress.PassthroughCodec"
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_HTTP_HEAD_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_BATCH_BYTES = 2**22
_RECORD_OVERHEAD_BYTES = 1000


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``*.warc.gz`` and ``*.warc`` files under a folder, one row per record.

    Each row has the main headers, the raw ``warc_head``, any ``http_head``, the ``fields`` of a
    metadata block, and the ``payload`` with its ``payload_bytes`` and ``payload_sha1``.
    Corrupt input does not fail the read: a length mismatch or unparseable data produces a row
    with ``problem`` set.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        buffer, buffered_bytes = [], 0
        for archive, group in groupby(rows, itemgetter(0)):
            for ordinal, record in enumerate(
                _parse_records(chunk for _, chunk in group)
            ):
                buffer.append(record | {"archive": archive, "ordinal": ordinal})
                buffered_bytes += len(record["payload"]) + _RECORD_OVERHEAD_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    payload_size = octet_length("payload").cast("bigint")
    digest = sha1("payload")
    records = _read_archive_parts(spark, folder).mapInArrow(
        parse_batches, _RECORD_SCHEMA
    )
    return records.withColumns({"payload_bytes": payload_size, "payload_sha1": digest})


def _read_archive_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Read archives as ``(file_path, value)`` chunks delimited by blank lines, in file order.

    Record boundaries depend on content lengths, so each file must be read from the start. Spark
    does not split gzip files, and a passthrough codec makes uncompressed files non-splittable too.
    """
    options = {
        "pathGlobFilter": "*.{warc,warc.gz}",
        "recursiveFileLookup": True,
        "lineSep": BLANK_LINE.decode(),
        "io.compression.codecs": _PASSTHROUGH_CODEC,
        # This config key differs between shaded and unshaded Hadoop builds.
        getattr(spark._jvm, _PASSTHROUGH_CODEC).OPT_EXTENSION: ".warc",
    }
    chunks = spark.read.options(**options).text(folder)
    return chunks.select("_metadata.file_path", col("value").cast("binary"))


def _parse_records(chunks: Iterator[bytes]) -> Iterator[dict]:
    """Parse one file's records from its blank-line-delimited chunks."""
    in_sync = True
    for chunk in chunks:
        if not (head := chunk.lstrip(b"\r\n").decode(errors="replace")):
            continue
        headers = _parse_header_fields(head) if head.startswith("WARC/") else []
        header_map = dict(reversed(headers))
        if not re.fullmatch("[0-9]{1,18}", header_map.get("content-length", "")):
            if in_sync:
                yield {"payload": chunk, "problem": "not a record"}
            in_sync = False
            continue
        block, error = _read_block(chunks, int(header_map["content-length"]))
        in_sync = error is None
        yield {
            **{
                column: header_map.get(header)
                for column, header in _HEADER_COLUMNS.items()
            },
            "concurrent_to": [
                value for name, value in headers if name == "warc-concurrent-to"
            ],
            "warc_head": head,
            "problem": error,
            **_parse_content(block, header_map.get("content-type", "").lower()),
        }


def _read_block(chunks: Iterator[bytes], length: int) -> tuple[bytes, str | None]:
    """Return a content block and any error. Its trailing line breaks may overlap the delimiter."""
    block = bytearray()
    while len(block) < length:
        if (chunk := next(chunks, None)) is None:
            return bytes(block.removesuffix(BLANK_LINE)), "cut short"
        block += chunk + BLANK_LINE
    return bytes(block[:length]), (
        None if len(block) - length in (0, 2, 4) else "wrong length"
    )


def _parse_content(block: bytes, content_type: str) -> dict:
    if content_type.startswith("application/http"):
        head, *body = _HTTP_HEAD_END_PATTERN.split(block, maxsplit=1)
        return {"http_head": head.decode("latin-1"), "payload": b"".join(body)}
    if content_type.startswith("application/warc-fields"):
        fields = dict(reversed(_parse_header_fields(block.decode(errors="replace"))))
        return {"fields": list(fields.items()), "payload": block}
    return {"payload": block}


def _parse_header_fields(text: str) -> list[tuple[str, str]]:
    """Parse ``name: value`` headers, unfolding continuation lines and lowercasing names."""
    lines = (
        line.partition(":")
        for line in _HEADER_FOLD_PATTERN.sub(" ", text).split("\r\n")
    )
    return [(name.lower(), value.strip(" \t")) for name, colon, value in lines if colon]
