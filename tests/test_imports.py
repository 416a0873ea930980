"""Tests for CSV ingestion. Malformed records are synthetic."""

import json
import random

import pyarrow.parquet as pq
import pytest

from reelstream.plans.catalogue import imports
from reelstream.sources import csv_files
from reelstream.sources.tables import read_table
from tests import brute_force
from tests.building import make_csv_record, write_tables
from tests.comparing import assert_rows, collect_rows

IMPORTS = {
    "movies_csv": imports.import_movies,
    "credits_csv": imports.import_credits,
    "links_csv": imports.import_links,
    "ratings_csv": imports.import_ratings,
}


def read_raw_records(folder, table_name):
    return collect_rows(pq.read_table(f"{folder}/{table_name}.parquet"))


def describe_cell(cell):
    value = brute_force.parse_literal(cell)
    if value is brute_force.UNPARSEABLE:
        return "unreadable", None, "", None
    items = value if isinstance(value, list) else [value]
    names = [item.get("name") for item in items if isinstance(item, dict)]
    return (
        {list: "array", dict: "object"}.get(type(value), "scalar"),
        len(value) if isinstance(value, list) else None,
        "|".join(name for name in names if isinstance(name, str)),
        value,
    )


def test_cast_error_is_raised_without_affecting_existing_table_or_other_files(
    spark, tmp_path
):
    (tmp_path / "movies_metadata.csv").write_text("id,release_date\n2,31/12/1999\n")
    (tmp_path / "links.csv").write_text("movieid\n5\n")
    output = write_tables(tmp_path / "catalogue", movies_metadata=[{"id": 1}])
    with pytest.raises(Exception, match="DD/MM/YYYY"):
        imports.import_folder(spark, str(tmp_path), output, date_formats=["DD/MM/YYYY"])
    assert_rows(read_table(spark, output, "movies_metadata").select("id"), [(1,)])
    assert_rows(read_table(spark, output, "links"), [(5, None, None)])


def test_quoted_field_exceeding_max_record_size_raises(
    spark, configure, monkeypatch, tmp_path
):
    (tmp_path / "file.csv").write_text('id,text\n1,"' + "line\n" * 400 + '"\n')
    configure("spark.sql.files.maxPartitionBytes", 256)
    monkeypatch.setattr(csv_files, "MAX_RECORD_BYTES", 1000)
    with pytest.raises(Exception, match="too long"):
        csv_files.read_records(spark, f"{tmp_path}/file.csv")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_that_span_splits_are_reassembled(spark, configure, tmp_path, line_end):
    rng = random.Random(5)
    tokens = ["word", ",", '"', "\n", "\n\n", "\r\n", "é"]
    records = [
        make_csv_record(n, "".join(rng.choices(tokens, k=rng.randint(0, 9))))
        for n in range(150)
    ]
    records[70] = make_csv_record(70, "a line\n" * 100)
    records[20:23] = [
        '20,a stray " in a field',
        '21,"quoted" then not',
        '22,6\'1","two\nlines"',
    ]
    path = tmp_path / "file.csv"
    path.write_bytes(
        line_end.join(["\ufeffid,text", *records[:9], "", *records[9:]]).encode()
    )
    configure("spark.sql.files.maxPartitionBytes", 128)
    assert csv_files.read_header(spark, str(path)) == ["id", "text"]
    indexed_records = sorted(collect_rows(csv_files.read_records(spark, str(path))))
    assert [text for _, text in indexed_records] == records


def test_import_folder_loads_each_file_independently(spark, tmp_path):
    source = tmp_path / "delivery"
    output = write_tables(tmp_path / "catalogue", credits=[{"id": 9}])
    (source / "links.csv").mkdir(parents=True)
    (source / "links.csv" / "part-1").write_text("tmdbId,movieId\n20,1\nx,2\n")
    (source / "links.csv" / "part-0").write_text("tmdbId,movieId\n10,1\n")
    (source / "credits.csv").write_text('cast,crew,id\n[],[],1\n"[never closed,[],2\n')
    (source / "keywords.csv").write_text("id,keywords\n1,[{'name': 'a'}]\n2,[{\n")
    (source / "ratings.csv").write_text(
        "userId,movieId,rating,timestamp\n1,2,3.5,4\n1,2,3.5,4\n"
    )
    for _ in range(2):
        assert_rows(
            imports.import_folder(spark, str(source), output),
            [
                ("movies_metadata.csv", "missing", 0, 0, 0, 0, 0),
                ("credits.csv", "failed", 0, 0, 0, 0, 0),
                ("links.csv", "loaded", 3, 1, 1, 1, 0),
                ("keywords.csv", "loaded", 2, 0, 0, 2, 1),
                ("ratings.csv", "loaded", 2, 0, 0, 2, 0),
            ],
        )
    assert_rows(read_table(spark, output, "credits"), [(9, None, None)])
    assert_rows(read_table(spark, output, "links"), [(1, None, 10)])
    assert_rows(
        read_table(spark, output, "keywords"), [(1, '[{"name": "a"}]'), (2, None)]
    )
    assert_rows(read_table(spark, output, "ratings"), [(1, 2, 3.5, 4)] * 2)
