"""Pack samples into one array per series and time block.

A *samples* DataFrame has ``metric``, ``job``, ``instance``, ``labels`` (JSON), ``ts`` and
``value``. Packing is an aggregation, so duplicates are dropped before the shuffle, the series key
is shuffled once per block, and labels are parsed once per block. Each group holds at most one
block of one series, however long or hot that series is.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    flatten,
    get,
    inline,
    sort_array,
    struct,
    unix_millis,
    xxhash64,
)

from reelstream.frames import repartition_for_compute
from reelstream.functions.labels import label_key
from reelstream.functions.times import floor_to
from reelstream.session import setting

SERIES_KEY = ("metric", "job", "instance", "label_key")

# About 500 samples at the usual scrape interval.
BLOCK_DURATION = timedelta(hours=2)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the input split size so that tasks can pack samples without spilling.

    A sample takes a few bytes in Parquet but about 200 during the packing sort, so Spark's
    default split size would need gigabytes of memory.
    """
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", "8m"),
        setting(spark, "spark.sql.files.openCostInBytes", "256k"),
    ):
        yield


def distinct_samples(samples: DataFrame) -> DataFrame:
    """Return one row per series and timestamp, with the series key, ``ms`` and ``value``."""
    return pack_samples(samples).select(*SERIES_KEY, explode_points())


def pack_samples(
    samples: DataFrame, blocks: Column | None = None, element: Column | None = None
) -> DataFrame:
    """Return one row per series and ``block``, with its ``points`` sorted by time.

    ``blocks`` generates the blocks a sample is assigned to, by default the one containing its
    timestamp. ``element`` is a struct whose first field is the sample's timestamp, by default
    :func:`point_struct`. Duplicates remain only if their labels were serialized differently.
    """
    element = point_struct() if element is None else element
    raw_packs = pack_by_raw_labels(samples, element, blocks).withColumn(
        "label_key", label_key()
    )
    return group_by_series_and_block(raw_packs).agg(merge_points())


def pack_by_raw_labels(
    samples: DataFrame, element: Column, blocks: Column | None = None
) -> DataFrame:
    """Collect unsorted ``points`` per series and block, keyed on the raw ``labels`` string.

    This is the first stage of :func:`pack_samples`.
    """
    if blocks is None:
        blocks = floor_to(unix_millis("ts"), BLOCK_DURATION)
    group_cols = ["metric", "job", "instance", "labels", "block"]
    # Spark sorts by the grouping keys to collect; a leading hash short-circuits most comparisons.
    return (
        samples.withColumn("block", blocks)
        .groupBy(xxhash64(*group_cols), *group_cols)
        .agg(collect_set(element).alias("points"))
        .select(*group_cols, "points")
    )


def group_by_series_and_block(raw_packs: DataFrame) -> GroupedData:
    """Group packs whose keys differ only in how their labels were serialized."""
    return repartition_for_compute(raw_packs, *SERIES_KEY, "block").groupBy(
        *SERIES_KEY, "block"
    )


def point_struct() -> Column:
    """Build the ``(ms, value)`` struct that represents a sample in ``points``."""
    return struct(unix_millis("ts").alias("ms"), "value")


def merge_points() -> Column:
    """Aggregate the ``points`` of several packs into one sorted array."""
    return sort_array(flatten(collect_list("points"))).alias("points")


def explode_points() -> Column:
    """Explode sorted ``points`` into rows of their fields, keeping the first per timestamp."""
    return inline(F.filter("points", is_first_copy))


def is_first_copy(this: Column, place: Column) -> Column:
    """Check whether the element at index ``place`` of sorted ``points`` has a new timestamp.

    Used as an array filter to deduplicate, since ``array_distinct`` would compare every pair.
    """
    return ~this["ms"].eqNullSafe(get("points", place - 1)["ms"])
