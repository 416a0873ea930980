"""Time-series functions applied to every series in the sample table.

In all results, ``labels`` holds the series' own labels as sorted ``name=value`` pairs. Duplicate
rows, label order and row order do not affect the results.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    element_at,
    isnan,
    max_by,
    timestamp_millis,
    unix_millis,
    when,
)

from reelstream.functions import reducers
from reelstream.functions.labels import key_label, label_key, labels_text
from reelstream.functions.times import from_millis
from reelstream.operators.packing import SERIES_KEY
from reelstream.operators.series import (
    LOOKBACK,
    UNBOUNDED_GRID,
    Grid,
    Reading,
    evaluate_readings,
    build_trailing_windows,
)
from reelstream.sources.sample_store import STORE_TABLE, to_stored_samples, read_store
from reelstream.sources.tables import Tables, has_table, read_table

_SAMPLES_TABLE = "metric_samples"


def read_samples(spark: SparkSession, tables: Tables) -> DataFrame:
    """Read ``metric_samples``, falling back to the sample store if the folder has one instead."""
    is_folder = not isinstance(tables, Mapping)
    if (
        is_folder
        and not has_table(spark, tables, _SAMPLES_TABLE)
        and has_table(spark, tables, STORE_TABLE)
    ):
        return to_stored_samples(read_store(spark, tables))
    return read_table(spark, tables, _SAMPLES_TABLE)


def get_latest_timestamp(samples: DataFrame) -> datetime:
    """Return the latest sample timestamp, used as "now", or the epoch if there are no samples."""
    return from_millis(samples.agg(unix_millis(F.max("ts"))).first()[0] or 0)


def series_output_columns() -> list[Column | str]:
    """Return the output columns that identify a series."""
    return ["metric", "job", "instance", labels_text()]


def range_seconds() -> Column:
    """Return the window duration in seconds as the ``range_s`` column."""
    return (col("range_ms") / 1000).cast("int").alias("range_s")


def instant_values(
    spark: SparkSession,
    tables: Tables,
    *,
    lookback: timedelta = LOOKBACK,
    grid: Grid = UNBOUNDED_GRID,
) -> DataFrame:
    """Align each series to the grid using its latest sample within the lookback window."""
    samples = read_samples(spark, tables)
    return build_trailing_windows(samples, [Reading(range=lookback)], grid).select(
        *series_output_columns(),
        "t",
        reducers.newest().alias("value"),
        timestamp_millis(element_at("times", -1)).alias("sample_ts"),
    )


def window_stats(
    spark: SparkSession,
    tables: Tables,
    *,
    over: timedelta = timedelta(minutes=5),
    grid: Grid = UNBOUNDED_GRID,
) -> DataFrame:
    """Compute the trailing count, mean, minimum and maximum of each series at every step."""
    samples = read_samples(spark, tables)
    windows = build_trailing_windows(
        samples, [Reading(reducer=reducers.mean, range=over)], grid
    )
    return windows.select(*series_output_columns(), "t", *reducers.summary_statistics())


def counter_rate(
    spark: SparkSession,
    tables: Tables,
    *,
    ranges: Sequence[timedelta] = (timedelta(minutes=1), timedelta(minutes=5)),
    grid: Grid = UNBOUNDED_GRID,
) -> DataFrame:
    """Compute each counter's per-second rate over each range, adjusted for counter resets."""
    metric = col("metric")
    is_counter = metric.endswith("_total") | (
        metric.startswith("pg_stat_database_")
        & (metric != "pg_stat_database_numbackends")
    )
    counters = read_samples(spark, tables).filter(is_counter)
    readings = [Reading(reducer=reducers.rate, range=duration) for duration in ranges]
    return build_trailing_windows(counters, readings, grid).select(
        *series_output_columns(), range_seconds(), "t", reducers.rate().alias("rate")
    )


def aggregate_across_series(
    spark: SparkSession,
    tables: Tables,
    *,
    by_labels: Sequence[str] = ("mode",),
    grid: Grid = UNBOUNDED_GRID,
) -> DataFrame:
    """Aggregate instant values across series at every step by metric, job and the given labels."""
    return (
        evaluate_readings(read_samples(spark, tables), [Reading()], grid)
        .groupBy(
            "metric", "job", *[key_label(name).alias(name) for name in by_labels], "t"
        )
        .agg(
            count("*").alias("series_count"),
            F.sum("value").alias("sum_value"),
            avg("value").alias("avg_value"),
            F.min("value").alias("min_value"),
        )
    )


def series_last_value(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each series' latest non-null, non-NaN value and whether the series has ended."""
    value, ts = col("value"), col("ts")
    flagged_samples = read_samples(spark, tables).withColumns(
        {
            "usable_ts": when(value.isNotNull() & ~isnan(value), ts),
            "ended": value.isNull(),
        }
    )
    latest_values = aggregate_by_series(
        flagged_samples,
        F.max("usable_ts").alias("usable_ts"),
        max_by("value", "usable_ts").alias("value"),
        F.max("ts").alias("ts"),
        max_by("ended", "ts").alias("ended"),
    )
    return latest_values.filter(col("usable_ts").isNotNull()).select(
        *series_output_columns(), col("usable_ts").alias("ts"), "value", "ended"
    )


def aggregate_by_series(
    samples: DataFrame, *aggregates: Column, also_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate samples in two stages: first by raw label string, then by series.

    This parses labels once per raw label string instead of once per sample. Each aggregate must
    be safe to reapply to its own partial results.
    """
    partial_aggs = samples.groupBy("metric", "job", "instance", "labels", *also_by).agg(
        *aggregates
    )
    with_label_key = partial_aggs.withColumn("label_key", label_key())
    return with_label_key.groupBy(*SERIES_KEY, *also_by).agg(*aggregates)
