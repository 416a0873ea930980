"""Tests for the analytics report, the SQL script runner and chart calculations."""

import os

import pytest
from pyspark.errors import AnalysisException, ParseException

from reelstream.operators import charts
from reelstream.plain_sql import load_statements
from reelstream.plans.catalogue import report, script
from reelstream.plans.catalogue.charts import time_slider_frames
from tests.building import make_df, write_tables
from tests.comparing import assert_rows, data_folder, collect_rows, run_sql

STATEMENTS = load_statements()


def test_report_rerun_overwrites_previous_output(spark, tmp_path):
    data_dir = data_folder("sf0.01")
    output_dir = str(tmp_path)
    report.analytics_report(spark, data_folder("sf0.001"), output_dir)
    manifest_df = report.analytics_report(spark, data_dir, output_dir, csv=True)
    counts = {}
    for title, sheet in report.SHEETS.items():
        expected = run_sql(STATEMENTS[sheet.query.__name__], data_dir)
        parquet_df = spark.read.parquet(f"{output_dir}/sheets/{title}.parquet")
        csv_df = spark.read.csv(
            f"{output_dir}/csv/{title}", parquet_df.schema, header=True, escape='"'
        )
        assert_rows(parquet_df, expected)
        assert_rows(csv_df, expected)
        counts[title] = expected.num_rows
    for name in ("runtime_histogram", "report_cell_highlights"):
        output_df = spark.read.parquet(f"{output_dir}/{name}.parquet")
        assert_rows(output_df, run_sql(STATEMENTS[name], data_dir))
    total = sum(counts.values())
    assert_rows(
        manifest_df,
        [(n, *entry, total) for n, entry in enumerate(counts.items(), start=1)],
    )


def test_report_fails_before_writing_when_tables_are_missing(spark, tmp_path):
    with pytest.raises(AnalysisException):
        report.analytics_report(
            spark, write_tables(tmp_path, credits=[]), f"{tmp_path}/report"
        )
    assert os.listdir(tmp_path) == ["credits.parquet"]


def test_sheet_names_are_truncated_and_unique():
    long_name = "x" * 31
    names = report.make_unique_sheet_names(
        ["short", long_name + "a", long_name + "b", long_name]
    )
    assert list(names.values()) == [
        "short",
        long_name,
        "x" * 29 + "_1",
        "x" * 29 + "_2",
    ]


def test_default_script_matches_reference_sql(spark, tmp_path):
    data_dir = data_folder("sf0.01")
    manifest = sorted(
        collect_rows(script.catalogue_sql_script(spark, data_dir, str(tmp_path)))
    )
    assert [number for number, _, _ in manifest] == list(range(1, 17))
    for _, name, row_count in manifest:
        expected = run_sql(STATEMENTS[name], data_dir)
        output_df = spark.read.parquet(f"{tmp_path}/{name}.parquet")
        assert (output_df.columns, row_count) == (
            expected.column_names,
            expected.num_rows,
        )
        assert_rows(output_df, expected)
    assert not spark.catalog.tableExists("movies_metadata")


def test_parse_statements_ignores_semicolons_in_quotes_and_comments():
    sql = "-- name: a\nSELECT ';\\'' -- it's; fine\n; /* ; */ SELECT `;`;\n-- the end"
    statements = script.parse_statements(sql)
    assert list(statements) == ["a", "statement_2"]
    assert statements["statement_2"] == "/* ; */ SELECT `;`"


def test_script_treats_missing_tables_as_empty_and_rejects_writes(spark, tmp_path):
    tables_dir = write_tables(tmp_path, keywords=[(1, "[]")])
    sql = "TABLE ratings; SELECT * FROM keywords WHERE id = :movie"
    manifest_df = script.catalogue_sql_script(
        spark, tables_dir, script=sql, parameters={"movie": 1}
    )
    assert_rows(manifest_df, [(1, "statement_1", 0), (2, "statement_2", 1)])
    with pytest.raises(ParseException):
        script.catalogue_sql_script(
            spark, tables_dir, script="INSERT INTO ratings VALUES (1, 1, 1, 1)"
        )


def test_histogram_bin_edges_are_exact(spark):
    values = [
        ("a", 0.0),
        ("a", 0.3),
        ("a", 0.3),
        ("a", 0.4),
        ("a", None),
        ("b", 5.0),
        ("b", 5.0),
    ]
    bins_df = charts.histogram(
        make_df(spark, "g string, x double", values), "g", "x", 4
    )
    assert_rows(
        bins_df.select("g", "bin", "lo", "count"),
        [("a", 1, 0.0, 1), ("a", 2, 0.1, 0), ("a", 3, 0.2, 0), ("a", 4, 0.3, 3)]
        + [("b", 1, 4.5, 0), ("b", 2, 4.75, 0), ("b", 3, 5.0, 2), ("b", 4, 5.25, 0)],
    )


def test_colour_scale_midpoint_is_median(spark):
    cells = [("even", v) for v in (-8.0, 0.0, 4.0, 100.0, None)] + [
        ("low", v) for v in (1, 1, 9)
    ]
    assert_rows(
        charts.colour_scale(make_df(spark, "g string, value double", cells), ["g"]),
        [
            ("even", -8.0, 1, 0.0, True, False),
            ("even", 0.0, 1, 0.4, False, False),
            ("even", 4.0, 1, 0.5 + 1 / 98, False, False),
            ("even", 100.0, 1, 1.0, False, True),
            ("low", 1.0, 2, 0.5, True, False),
            ("low", 9.0, 1, 1.0, False, True),
        ],
    )


def test_frames_are_partitioned_by_year_and_overwritten_on_rerun(spark, tmp_path):
    data_dir = data_folder("sf0.01")
    years = set(
        run_sql(STATEMENTS["time_slider_frames"], data_dir)["release_year"].to_pylist()
    )
    for first_year in (1995, max(years)):
        time_slider_frames(spark, data_dir, str(tmp_path), first_year=first_year)
        partitions = {path.name for path in tmp_path.glob("frames.parquet/*=*")}
        assert partitions == {
            f"release_year={year}" for year in years if year >= first_year
        }
