"""Salted lookup joins for skewed keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
which a freshly aggregated lookup does not. These joins shard any key with more than
``rows_per_shard`` rows by a hash of ``salt_by``, and replicate only the lookup rows for those
keys. ``how`` must be ``inner`` or ``left``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reelstream.frames import broadcast_if_small

ROWS_PER_SHARD = 1_000_000


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    salt_by: str | Column,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, detecting and salting hot keys."""
    num_shards = ceil(count("*") / rows_per_shard).alias("shards")
    # The extra shuffle gives AQE the filtered table's actual size, so it broadcasts the hot keys.
    hot_keys = (
        df.groupBy(key).agg(num_shards).filter(col("shards") > 1).hint("rebalance")
    )
    join_inputs = df.join(hot_keys, key, "left"), lookup.join(hot_keys, key, "left")
    return _join_shards(*join_inputs, [key], how, salt_by)


def salted_join_with_counts(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    salt_by: str | Column,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Like :func:`salted_join`, for a materialized lookup with per-key row counts of ``df``.

    Hot keys are detected from the lookup's ``count`` column, so ``df`` is scanned only once.
    """
    lookup = lookup.withColumn("shards", ceil(col("count") / rows_per_shard))
    hot_keys = broadcast_if_small(
        lookup.filter(col("shards") > 1).select(*keys, "shards").distinct()
    )
    return _join_shards(
        df.join(hot_keys, list(keys), "left"), lookup, keys, how, salt_by
    )


def _join_shards(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_by: str | Column,
) -> DataFrame:
    num_shards = coalesce("shards", lit(1))
    salted = df.withColumn("shard", pmod(xxhash64(salt_by), num_shards)).drop("shards")
    replicated = lookup.withColumn(
        "shard", explode(sequence(lit(0), num_shards - 1))
    ).drop("shards")
    return salted.join(replicated, [*keys, "shard"], how).drop("shard")
