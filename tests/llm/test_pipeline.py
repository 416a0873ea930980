"""Test the pipeline on synthetic rows and every query on empty tables. The email address is fake."""

import pytest

import corpus_pipeline
from reelstream import cli
from reelstream.llm import pieces
from reelstream.llm.__main__ import COMMANDS
from reelstream.session import map_concurrently
from tests.building import make_df
from tests.comparing import assert_rows, collect_rows
from tests.llm.building import (
    BENCHMARK_SCHEMA,
    CLASHING_COLUMNS,
    make_documents,
    make_pages,
    make_prose,
)

ITEM = make_prose(36, 1)
ADDRESS = "someone@mail.example.com"
ROWS = [
    (1, make_prose(200, 2)),
    (1, make_prose(200, 2)),
    (2, make_prose(200, 2).replace(" ", "\n", 3)),
    (3, make_prose(200, 3).upper()),
    (4, make_prose(200, 3)),
    (5, f"{make_prose(100, 4)} {ITEM}"),
    (6, f"{make_prose(100, 5)} {ADDRESS}"),
    (7, None),
    (8, ""),
    (None, make_prose(20_000, 6)),
]


@pytest.fixture
def tables(spark, tmp_path):
    make_documents(spark, ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, BENCHMARK_SCHEMA, [(1, ITEM)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_consumes_previous_stage_output(spark, tables):
    encoded_df = corpus_pipeline.run_pipeline(spark, tables, f"{tables}/out")
    expected_ids_by_stage = [
        [1, 1, 2, 4, 5, 6, None],
        [1, 4, 5, 6, None],
        [1, 4, 6, None],
        [1, 4, 6, None],
    ]
    for (name, _), ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        stage_df = spark.read.parquet(f"{tables}/out/{name}.parquet")
        assert stage_df.dtypes == make_documents(spark, []).dtypes
        assert_rows(
            [(row[0], *row[5:]) for row in collect_rows(stage_df)],
            [(n, *CLASHING_COLUMNS) for n in ids],
        )
    texts = dict(
        collect_rows(pieces.decode_documents(encoded_df, pieces.load_vocabulary()))
    )
    anonymized = texts.pop(6)
    assert (
        anonymized.startswith(make_prose(100, 5))
        and "@" in anonymized
        and ADDRESS not in anonymized
    )
    assert texts == {doc_id: dict(ROWS)[doc_id] for doc_id in (1, 4, None)}


@pytest.mark.parametrize(
    ("rows", "counts"),
    [([], [0] * 5), ([(None, None), (1, ""), (1, "")], [0, 1, 3, 3, 3])],
)
def test_each_stage_handles_empty_tables_and_texts_in_isolation(
    spark, tables, rows, counts
):
    def count_output_rows(stage):
        return stage[1](spark, make_documents(spark, rows), tables).count()

    assert map_concurrently(spark, count_output_rows, corpus_pipeline.STAGES) == counts


def test_every_query_handles_empty_tables(spark):
    empty_tables = {
        "documents": make_documents(spark, []),
        "pages": make_pages(spark, []),
        "benchmark": make_df(spark, BENCHMARK_SCHEMA, []),
        "labels": make_df(spark, "doc_id bigint, quality int", []),
    }
    assert not any(
        map_concurrently(
            spark, lambda query: query(spark, empty_tables).collect(), COMMANDS.values()
        )
    )


def test_query_runs_from_cli(spark, tables, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        ["encoded_texts", "--tables", tables, "--dropout", "0.2"], commands=COMMANDS
    )
    assert "token_ids" in capsys.readouterr().out
