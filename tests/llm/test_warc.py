"""Tests for WARC round trips and capture assembly. All archives, even corrupt ones, are synthetic."""

import gzip
import zlib

from pyspark.sql.functions import col

from reelstream.llm import corpus, queries
from reelstream.llm.captures import assemble_captures
from reelstream.llm.warc_records import read_records
from reelstream.llm.warc_writer import write_archives
from tests.comparing import assert_rows
from tests.llm.building import assert_matches_statement, make_pages, read_shared_table


def make_warc_record(record_type, record_id, *concurrent_to, block=b"", length=None):
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID:\r\n {record_id}",
    ]
    lines += [f"WARC-Concurrent-To: {linked_id}" for linked_id in concurrent_to]
    lines += [f"Content-Length: {length or len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def test_edge_case_and_shared_pages_round_trip_with_hot_payloads_sharded(
    spark, monkeypatch
):
    monkeypatch.setattr(corpus, "_ROWS_PER_SHARD", 3)
    nested_record = make_warc_record("response", "inner", block=b"x").decode()
    texts = [
        None,
        "",
        "\r",
        "\r\n",
        "a\r\n\r",
        "\r\n\r\n\r\n",
        "\n\n\0",
        f"\r\n\r\n{nested_record}",
    ]
    texts += ["x" * 999] * 2 + ["é" * 500] * 12 + ["y" * (2**24 + 1)]
    rows = [(-1 - n, f"http://a.example/{n}", text) for n, text in enumerate(texts)]
    rows += [
        rows[10],
        rows[11],
        (None, None, "é" * 500),
        (-99, "a b\r\nWARC-Type: x", "z"),
    ]
    pages_df = make_pages(
        spark,
        rows + [tuple(row) for row in read_shared_table(spark, "pages").collect()],
    )
    result_df = queries.archived_pages(spark, {"pages": pages_df})
    actual = assert_matches_statement(result_df, "archived_pages", pages=pages_df)
    assert actual["record_type"].to_pylist().count("revisit") >= 13


def test_each_record_is_a_gzip_member_and_capture_includes_payloads(spark, tmp_path):
    write_archives(
        make_pages(spark, [(7, "http://a.example/p?q#f", "<p>é")]), f"{tmp_path}/out"
    )
    remaining = b"".join(file.read_bytes() for file in tmp_path.glob("out/*.warc.gz"))
    members = []
    while remaining:
        members.append((decompressor := zlib.decompressobj(31)).decompress(remaining))
        remaining = decompressor.unused_data
    assert [member.split(b"\r\n")[1] for member in members] == [
        b"WARC-Type: " + record_type
        for record_type in (b"request", b"response", b"metadata")
    ]
    (capture,) = assemble_captures(read_records(spark, f"{tmp_path}/out")).collect()
    assert (
        capture.response.payload == "<p>é".encode() and capture.response.problem is None
    )
    assert [r.http_head for r in capture.requests] == [
        "GET /p?q HTTP/1.1\r\nHost: a.example"
    ]
    assert [r.fields for r in capture.metadata] == [{"page-id": "7"}]


def test_resolves_links_bidirectionally_across_files_and_splits_oversized_captures(
    spark, tmp_path
):
    first_file = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("response", "a", "a-request"),
    ]
    first_file += [
        make_warc_record("metadata", "b-note", "lost", "b-request"),
        make_warc_record("request", "stray", "gone"),
    ]
    second_file = [
        make_warc_record("request", "a-request"),
        make_warc_record("metadata", "a-note", "a-request"),
    ]
    second_file += [
        make_warc_record("request", "b-request", "b"),
        make_warc_record("revisit", "b"),
        make_warc_record("resource", "c"),
    ]
    oversized_capture = [
        make_warc_record("response", "hub"),
        *(make_warc_record("metadata", f"n{n}", "hub") for n in range(40)),
    ]
    (tmp_path / "1.warc").write_bytes(b"".join(first_file))
    (tmp_path / "2.warc.gz").write_bytes(
        gzip.compress(b"".join(second_file + oversized_capture))
    )
    captures_df = assemble_captures(
        read_records(spark, str(tmp_path)), records_per_row=5
    ).cache()
    assert_rows(
        captures_df.filter("capture_id != 'hub'").select(
            "capture_id",
            col("response").isNotNull(),
            *(
                col(f"{name}.record_id").alias(name)
                for name in ("requests", "metadata")
            ),
        ),
        [
            ("a", True, ["a-request"], ["a-note"]),
            ("b", True, ["b-request"], ["b-note"]),
            ("c", True, [], []),
            ("gone", False, ["stray"], []),
        ],
    )
    hub_rows = captures_df.filter("capture_id = 'hub'").collect()
    assert (
        sum(len(row.metadata) for row in hub_rows)
        == 40
        > 3 * max(len(row.metadata) for row in hub_rows)
    )
    assert [row.part for row in hub_rows if row.response] == [0]


def test_uncompressed_archive_is_streamed_without_splitting(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    configure("spark.sql.sources.binaryFile.maxLength", 2000)
    blocks = [
        make_warc_record("resource", "inner", block=bytes(range(256))) * (n % 9)
        for n in range(60)
    ]
    content = [
        make_warc_record("resource", f"r{n}", block=block)
        for n, block in enumerate(blocks)
    ]
    (tmp_path / "large.warc").write_bytes(b"".join(content))
    assert_rows(
        read_records(spark, str(tmp_path)).select(
            "ordinal", "record_id", "payload", "problem"
        ),
        [(n, f"r{n}", block, None) for n, block in enumerate(blocks)],
    )


def test_reports_corrupt_records_and_continues_reading(spark, tmp_path):
    content = [
        b"noise\r\n\r\nmore\r\n\r\n",
        make_warc_record("resource", "short", block=b"abcdef", length=2),
    ]
    content += [
        make_warc_record("resource", "good", block=b"x"),
        make_warc_record("resource", "cut", length=99),
    ]
    (tmp_path / "damaged.warc").write_bytes(b"".join(content))
    assert_rows(
        read_records(spark, str(tmp_path)).select("record_id", "problem"),
        [
            (None, "not a record"),
            ("short", "wrong length"),
            ("good", None),
            ("cut", "cut short"),
        ],
    )
