"""Data skew tests where one duplicated row dominates the corpus. The email address is synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id, when

from reelstream.llm import queries
from reelstream.llm.corpus import read_input
from reelstream.llm.simhash import drop_near_duplicates
from tests.building import make_df
from tests.llm.building import BENCHMARK_SCHEMA, make_documents, make_prose

ITEM = make_prose(36, 1)
PASSAGE = make_prose(60, 2)
REPEATS = 3000


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hot"))
    documents = make_documents(
        spark, [(1, PASSAGE), (None, f"{PASSAGE} {ITEM} someone@mail.example.com")]
    )
    copy_ids = sequence(lit(1), when(col("doc_id").isNull(), REPEATS).otherwise(1))
    skewed_df = (
        documents.withColumn("copy", explode(copy_ids)).repartition(6).drop("copy")
    )
    skewed_df.write.parquet(f"{folder}/documents.parquet")
    make_df(spark, BENCHMARK_SCHEMA, [(1, ITEM)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return folder


@pytest.mark.parametrize(
    ("query", "column", "expected"),
    [
        (queries.repeated_passages, "n_removed", 60),
        (queries.benchmark_leaks, "n_items", 1),
        (queries.pseudonymized_texts, "n_replaced", 1),
    ],
)
def test_duplicate_rows_get_correct_results_without_partition_skew(
    spark, configure, tables, query, column, expected
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 100)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 100)
    actual = (
        query(spark, tables).select("doc_id", column, spark_partition_id()).collect()
    )
    assert Counter(row[:2] for row in actual) == {(1, 0): 1, (None, expected): REPEATS}
    assert max(Counter(row[2] for row in actual).values()) < REPEATS / 2


def test_drops_duplicate_rows_before_shuffling_text(spark, configure, tables, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    deduplicated_df = drop_near_duplicates(read_input(spark, tables, "documents"))
    deduplicated_df.explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("FileScan")[0].split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {1: 1, None: 1}
