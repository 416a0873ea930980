"""Fleet-wide summaries of labels, scrape targets, cardinality, value ranges and trends."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_pop,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    max_by,
    percentile_approx,
    regr_slope,
    stddev_pop,
    timestamp_millis,
    try_divide,
    unix_millis,
    when,
    xxhash64,
)

from reelstream.frames import global_aggregate
from reelstream.functions.evaluation import evaluate_once
from reelstream.functions.labels import (
    canonicalize_json,
    label_key,
    labels_text,
    parse_labels,
    with_target_labels,
)
from reelstream.functions.numbers import is_finite
from reelstream.functions.times import to_millis
from reelstream.operators.packing import SERIES_KEY, distinct_samples
from reelstream.operators.runs import find_runs
from reelstream.plans.monitoring.timeseries import read_samples
from reelstream.sources.tables import Tables

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14

# The rank error of a percentile is at most the sample count divided by this value.
_PERCENTILE_ACCURACY = 2000

# 16 ULPs (units in the last place) of a double.
_ROUNDING_TOLERANCE = 2.0**-48


def label_index(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count series per label name and value, exposing the metric name as label ``__name__``."""
    target_labels = {
        "__name__": col("metric"),
        "job": col("job"),
        "instance": col("instance"),
    }
    label_pairs = explode(with_target_labels(parse_labels("labels"), target_labels))
    return (
        read_samples(spark, tables)
        .select("metric", "job", "instance", "labels")
        .distinct()
        .select(
            "metric",
            "job",
            "instance",
            evaluate_once(labels=canonicalize_json("labels")),
        )
        .distinct()
        .select(label_pairs.alias("label_name", "label_value"))
        .groupBy("label_name", "label_value")
        .agg(count("*").alias("series_count"))
    )


def target_availability(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each scrape target's availability, outages and current state from its ``up`` metric.

    An outage is a run of failed scrapes; only a successful scrape ends it, not a gap in time.
    """
    runs = _find_scrape_runs(spark, tables, max_gap=None)
    outage_length = when(~col("state"), col("length")).otherwise(0)
    return runs.groupBy("job", "instance").agg(
        F.sum("length").alias("scrapes"),
        F.sum(outage_length).alias("failed"),
        (100 * (F.sum("length") - F.sum(outage_length)) / F.sum("length")).alias(
            "availability_pct"
        ),
        count_if(outage_length > 0).alias("outages"),
        F.max(outage_length).alias("longest_outage"),
        F.max("last").alias("last_scrape"),
        when(max_by("state", "last"), "UP").otherwise("DOWN").alias("state"),
    )


def collection_periods(
    spark: SparkSession,
    tables: Tables,
    *,
    max_gap: timedelta = timedelta(minutes=1),
    required: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Find each target's runs of successful scrapes and flag those lasting at least ``required``.

    This shows the time ranges in which dashboard data is reliable. Unlike an outage, a period
    also ends when no scrape is attempted for more than ``max_gap``.
    """
    duration_ms = unix_millis("last") - unix_millis("first")
    return (
        _find_scrape_runs(spark, tables, max_gap)
        .filter("state")
        .select(
            "job",
            "instance",
            col("first").alias("first_scrape"),
            col("last").alias("last_scrape"),
            col("length").alias("scrapes"),
            try_divide(duration_ms / 1000, col("length") - 1).alias("mean_interval_s"),
            (duration_ms >= to_millis(required)).alias("is_long_enough"),
        )
    )


def approx_series_cardinality(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate series cardinality and count rows per job and metric, and per job (null metric)."""
    series_hash = xxhash64("metric", "instance", label_key())
    sketch = hll_sketch_agg("series", _SKETCH_BITS)
    return (
        read_samples(spark, tables)
        .groupBy("metric", "job", "instance", "labels")
        .count()
        .select("job", "metric", "count", series_hash.alias("series"))
        .groupingSets([["job", "metric"], ["job"]], "job", "metric")
        .agg(
            F.sum("count").alias("row_count"),
            hll_sketch_estimate(sketch).alias("series_estimate"),
        )
    )


def approx_metric_percentiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each metric's fleet-wide exact min and max, and approximate p50, p95 and p99."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    estimates = percentile_approx(
        "value", list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    finite_samples = read_samples(spark, tables).filter(is_finite(col("value")))
    return (
        distinct_samples(finite_samples)
        .groupBy("metric")
        .agg(
            count("*").alias("sample_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def disk_fill_forecast(spark: SparkSession, tables: Tables) -> DataFrame:
    """Fit a least-squares trend to each filesystem's free space and estimate the hours until full.

    Timestamps are taken relative to the latest sample for numerical stability. A slope within
    the fit's rounding error is treated as zero.
    """
    is_free_space = col("metric") == "node_filesystem_free_bytes"
    samples = read_samples(spark, tables).filter(
        is_free_space & is_finite(col("value"))
    )
    hourly_slope = regr_slope("value", "age_ms") * to_millis(timedelta(hours=1))
    slope = col("slope_bytes_per_hour")
    regression_cols = ("value", "age_ms")
    error_bound = _ROUNDING_TOLERANCE * sum(
        F.max(F.abs(x)) * stddev_pop(y)
        for x, y in (regression_cols, regression_cols[::-1])
    )
    return (
        distinct_samples(samples)
        .withColumn(
            "age_ms", col("ms") - global_aggregate(samples, unix_millis(F.max("ts")))
        )
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("sample_count"),
            timestamp_millis(F.max("ms")).alias("last_ts"),
            max_by("value", "ms").alias("free_bytes"),
            when(F.abs(covar_pop(*regression_cols)) <= error_bound, 0.0)
            .otherwise(hourly_slope)
            .alias("slope_bytes_per_hour"),
        )
        .filter(col("sample_count") >= 2)
        .select(
            "job",
            "instance",
            labels_text(),
            "sample_count",
            "last_ts",
            "free_bytes",
            slope,
        )
        .withColumn("hours_to_full", when(slope < 0, col("free_bytes") / -slope))
    )


def _find_scrape_runs(
    spark: SparkSession, tables: Tables, max_gap: timedelta | None
) -> DataFrame:
    """Group each target's consecutive scrapes into runs; ``state`` is true if they succeeded."""
    scrapes = distinct_samples(
        read_samples(spark, tables).filter(col("metric") == "up")
    )
    return find_runs(
        scrapes.filter((col("label_key") == "") & col("value").isNotNull()),
        ["job", "instance"],
        time=timestamp_millis("ms"),
        value=col("value"),
        state=col("value") == 1,
        max_gap=max_gap,
    )
