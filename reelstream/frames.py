"""Helpers for creating, caching and joining DataFrames."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

MAX_BROADCAST_BYTES = 64 * 2**20

# Per-row overhead in a hash table, on top of the row's data.
_ROW_OVERHEAD_BYTES = 64

_FEW_PARTITIONS_PER_CORE = 4


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Lineage is kept, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        [lit(None).cast(f.dataType).alias(f.name) for f in schema]
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of a few summary rows from literals, so no Python worker is needed."""
    row_type = StructType.fromDDL(schema)
    structs = [struct([lit(value) for value in row]).cast(row_type) for row in rows]
    struct_array = array(structs).cast(f"array<{row_type.simpleString()}>")
    return spark.range(1, numPartitions=1).select(inline(struct_array))


def global_aggregate(rows: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of ``rows`` as a scalar subquery."""
    return rows.agg(aggregate).scalar()


def repartition_for_compute(rows: DataFrame, *key: str | Column) -> DataFrame:
    """Hash-partition by key before work that is compute-heavy relative to its shuffle size.

    Adaptive query execution coalesces partitions by size, which can put such work on one core.
    The partition count is therefore pinned unless there are many more partitions than cores.
    """
    spark = rows.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if (
        num_partitions
        > _FEW_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    ):
        return rows.repartition(*key)
    return rows.repartition(num_partitions, *key)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if a join input is small enough; otherwise let Spark shuffle it.

    Estimating the size triggers an action, so the input should be stored, cached or cheap.
    """
    return broadcast(rows) if _is_broadcastable(rows) else rows


def semi_join_keys(table_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join a large table to a set of keys, without shuffling most non-matching rows."""
    if _is_broadcastable(keys_df):
        return table_df.join(broadcast(keys_df), keys_df.columns, "left_semi")
    candidates_df, _ = _split_by_bloom_filter(table_df, keys_df)
    return candidates_df.join(keys_df, keys_df.columns, "left_semi")


def anti_join_keys(table_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join a large table to a set of keys, without shuffling most non-matching rows."""
    if _is_broadcastable(keys_df):
        return table_df.join(broadcast(keys_df), keys_df.columns, "left_anti")
    candidates_df, unmatched_df = _split_by_bloom_filter(table_df, keys_df)
    return candidates_df.join(keys_df, keys_df.columns, "left_anti").unionByName(
        unmatched_df
    )


def filter_new_rows(
    rows: DataFrame, table_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in the table. The table is not shuffled for a small batch."""
    matched_df = semi_join_keys(table_df, rows.select(*key))
    return rows.join(matched_df, list(key), "left_anti").select(rows.columns)


def _is_broadcastable(rows: DataFrame) -> bool:
    row_text = concat_ws("", *[col(name).cast("string") for name in rows.columns])
    size_bytes = (
        rows.agg(F.sum(octet_length(row_text) + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    return size_bytes <= MAX_BROADCAST_BYTES


def _split_by_bloom_filter(
    table_df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a table into rows that may match a key and rows that definitely do not.

    Each key sets three bits in one word of a Bloom filter, which is small enough to broadcast for
    any number of keys. More keys only raise the false positive rate. If the key types differ from
    the table's, their hashes differ too, so every row is treated as a candidate.
    """
    num_words = MAX_BROADCAST_BYTES // _ROW_OVERHEAD_BYTES
    if not num_words or table_df.select(keys_df.columns).dtypes != keys_df.dtypes:
        return table_df, table_df.limit(0)
    key_hash = xxhash64(*keys_df.columns)
    bit1, bit2, bit3 = (
        call_function(
            "shiftleft", lit(1).cast("bigint"), pmod(shiftright(key_hash, n), 64)
        )
        for n in (46, 52, 58)
    )
    word_index = pmod(key_hash, num_words)
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined_df = table_df.join(broadcast(bloom_df), word_index == col("_word"), "left")
    may_match = coalesce("_bits", lit(0)).bitwiseAND(mask) == mask
    candidates_df = joined_df.filter(may_match)
    unmatched_df = joined_df.filter(~may_match)
    return candidates_df.drop(*bloom_df.columns), unmatched_df.drop(*bloom_df.columns)
