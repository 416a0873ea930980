"""Tests for the corpus helpers shared by the operators."""

from pyspark.sql.functions import least, lit, shiftrightunsigned, xxhash64

from reelstream.llm.corpus import hash_sample
from tests.comparing import assert_rows


def test_hash_sample_returns_distinct_rows_with_smallest_hashes(spark):
    df = spark.range(30_000).select(least("id", lit(20_000)).alias("id"))
    unsigned_hash = shiftrightunsigned(xxhash64(lit(3), "id"), 1)
    assert_rows(
        hash_sample(df, 50, seed=3), df.distinct().orderBy(unsigned_hash).limit(50)
    )
    assert hash_sample(df, 10**6, seed=3).count() == 20_001
