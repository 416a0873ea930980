"""Load the sample store and enforce its retention period."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
)

from reelstream.frames import cached, filter_new_rows
from reelstream.functions.labels import (
    canonicalize_json,
    labels_text,
    parse_labels,
    sort_labels,
    to_label_key,
    with_target_labels,
)
from reelstream.functions.times import utc_day
from reelstream.operators import packing
from reelstream.plans.monitoring import market
from reelstream.plans.monitoring.timeseries import get_latest_timestamp, read_samples
from reelstream.sources import files
from reelstream.sources.sample_store import (
    STORE_TABLE,
    TARGET_LABELS,
    to_reported_samples,
    read_store,
    store_schema,
)
from reelstream.sources.staging import StagingArea
from reelstream.sources.tables import Tables, table_path

RETENTION = timedelta(days=15)

SAMPLE_KEY = ["metric", "label_key", "ts"]


def read_stored_samples(
    spark: SparkSession, folder: str, *, after: datetime | None = None
) -> DataFrame:
    """Read the store in the ``metric_samples`` format, with labels as reported by the targets."""
    return to_reported_samples(read_store(spark, folder, after=after))


def insert_samples(folder: str, *sources: DataFrame, recovered: bool = False) -> None:
    """Insert the samples that are not already in the store.

    For duplicate keys, existing rows take precedence, followed by earlier sources. The insert is
    idempotent and reads only the day partitions of the incoming samples.
    """
    with packing.small_splits(sources[0].sparkSession), unstored_rows(
        folder, sources
    ) as new_rows:
        append_rows(folder, new_rows.withColumn("recovered", lit(recovered)))


@contextmanager
def unstored_rows(folder: str, sources: Sequence[DataFrame]) -> Iterator[DataFrame]:
    """Yield the rows not yet in the store, sorted by day and metric within each partition."""
    spark = sources[0].sparkSession
    if not files.exists(spark, table_path(folder, STORE_TABLE)):
        yield to_store_rows(sources)
        return
    with cached(to_store_rows(sources)) as incoming:
        days = incoming.agg(collect_set("day")).first()[0]
        existing = read_store(spark, folder).filter(col("day").isin(days))
        yield filter_new_rows(incoming, existing, SAMPLE_KEY).sortWithinPartitions(
            "day", "metric"
        )


def append_rows(folder: str, rows: DataFrame) -> None:
    """Append rows from :func:`unstored_rows`. If interrupted, a rerun picks up unwritten rows."""
    staging = StagingArea(rows.sparkSession, table_path(folder, STORE_TABLE), "insert")
    staging.commit(rows, ["day"])


def sample_store_load(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Load scraped samples and market exporter gauges into the store, and return its contents."""
    output = files.resolve_output_folder(spark, output, "store")
    polls = market.read_polls(spark, tables)
    with market.shuffles_sized_for(polls):
        insert_samples(
            output, read_samples(spark, tables), market.polls_to_samples(polls)
        )
    return read_store(spark, output).select(
        "metric", labels_text(), "ts", "value", "day"
    )


def retained_history(
    spark: SparkSession, tables: Tables, *, retention: timedelta = RETENTION
) -> DataFrame:
    """Build a store, expire samples older than ``retention``, and summarize the rest by day.

    Age is measured from the latest sample, not wall-clock time. The store is built in this run's
    work folder, because the library only deletes files from such folders.
    """
    work_folder = files.WorkFolder(spark, "store")
    insert_samples(work_folder.path, read_samples(spark, tables))
    expire_samples(
        spark,
        work_folder,
        get_latest_timestamp(read_store(spark, work_folder.path)) - retention,
    )
    return (
        read_store(spark, work_folder.path)
        .groupBy("day", "job", "metric")
        .agg(
            count("*").alias("sample_count"),
            count_distinct("label_key").alias("series_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def expire_samples(
    spark: SparkSession, work_folder: files.WorkFolder, cutoff: datetime
) -> None:
    """Delete samples up to a UTC cutoff, dropping older partitions and rewriting the cutoff day."""
    is_cutoff_day = col("day") == cutoff.date()
    retained = read_store(spark, work_folder.path, after=cutoff).filter(is_cutoff_day)
    cutoff_partition = f"day={cutoff.date()}"
    table = f"{STORE_TABLE}.parquet"
    for name in files.list_names(spark, f"{work_folder.path}/{table}"):
        if name == cutoff_partition and not retained.isEmpty():
            StagingArea(spark, f"{work_folder.path}/{table}", "expiry").commit(
                retained, ["day"], replacing=[name]
            )
        elif name.startswith("day=") and name <= cutoff_partition:
            work_folder.remove(f"{table}/{name}")


def to_store_rows(sources: Sequence[DataFrame]) -> DataFrame:
    """Convert samples to the store schema, sorted by day and metric within each partition.

    Samples are packed into blocks first, so that adding target labels and sorting labels happen
    per block rather than per sample. No block crosses a UTC day boundary.
    """

    def pack_source(source_index: int, samples: DataFrame) -> DataFrame:
        point = struct(
            unix_millis("ts").alias("ms"), lit(source_index).alias("source"), "value"
        )
        return packing.pack_by_raw_labels(samples, point)

    target_labels = {name: col(name) for name in TARGET_LABELS}
    merged_labels = sort_labels(
        with_target_labels(parse_labels("labels"), target_labels)
    )
    raw_blocks = reduce(DataFrame.union, starmap(pack_source, enumerate(sources)))
    blocks = (
        packing.group_by_series_and_block(
            raw_blocks.withColumn("label_key", to_label_key(merged_labels))
        )
        .agg(F.min("labels").alias("labels"), packing.merge_points())
        .withColumn("day", utc_day(timestamp_millis("block")))
        .sortWithinPartitions("day", "metric")
        .withColumns(
            {"own_labels": canonicalize_json("labels"), "labels": merged_labels}
        )
    )
    return (
        blocks.select("*", packing.explode_points())
        .withColumns({"ts": timestamp_millis("ms"), "recovered": lit(False)})
        .select(store_schema().names)
    )
