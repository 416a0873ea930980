"""Backfill late-arriving samples and recompute the affected trailing means."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    floor,
    sequence,
    unix_millis,
    when,
)

from reelstream import schemas
from reelstream.frames import cached, semi_join_keys
from reelstream.functions import reducers
from reelstream.functions.labels import canonicalize_json
from reelstream.functions.times import (
    ALLOWED_LATENESS,
    is_late_arrival,
    to_millis,
    utc_day,
)
from reelstream.operators.packing import SERIES_KEY, small_splits
from reelstream.operators.series import UNBOUNDED_GRID, Reading, build_trailing_windows
from reelstream.plans.monitoring import store
from reelstream.plans.monitoring.timeseries import read_samples, series_output_columns
from reelstream.session import run_concurrently
from reelstream.sources import files
from reelstream.sources.sample_store import to_reported_samples
from reelstream.sources.tables import (
    Tables,
    read_parquet,
    replace_table,
    table_path,
    upsert,
)

MEANS_TABLE = "trailing_means"
LATE_SAMPLES_TABLE = "late_samples"

_FIVE_MINUTES = timedelta(minutes=5)
_MEAN_KEY = [*SERIES_KEY, "t"]
_RAW_SERIES_KEY = ["metric", "job", "instance", "labels"]


def merge_late_samples(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    lateness: timedelta = ALLOWED_LATENESS,
    over: timedelta = _FIVE_MINUTES,
) -> DataFrame:
    """Merge late samples into the store, then recompute and return the affected trailing means.

    The store and the ``trailing_means`` table are first updated with any missing on-time samples.
    """
    output = files.resolve_output_folder(spark, output, "store")
    samples = read_samples(spark, tables)
    is_late = is_late_arrival("ts", lateness)
    with small_splits(spark):
        late, _ = run_concurrently(
            spark,
            lambda: replace_table(
                samples.filter(is_late), f"{output}/_staging", LATE_SAMPLES_TABLE
            ),
            lambda: _insert_and_update_means(output, samples.filter(~is_late), over),
        )
    return merge_samples(output, late, over)


def merge_into_store(
    spark: SparkSession,
    output: str,
    late: str | None = None,
    *,
    over: timedelta = _FIVE_MINUTES,
) -> DataFrame:
    """Idempotently merge a stream's late samples table into the store in ``output``.

    ``late`` is the table's path, by default ``<output>/late_samples.parquet``. Any stream writing
    to the store must be stopped during the merge. Returns the trailing means that changed.
    """
    path = late or table_path(output, LATE_SAMPLES_TABLE)
    return merge_samples(output, read_parquet(spark, path, schemas.SAMPLES), over)


def merge_samples(store_dir: str, late: DataFrame, over: timedelta) -> DataFrame:
    """Merge samples into the store and update its trailing means table, if it exists.

    Affected means are recomputed from the store rather than adjusted incrementally, so reruns
    are idempotent. Returns one row per corrected mean; samples already stored on time produce
    no corrections.
    """
    spark = late.sparkSession
    store.insert_samples(store_dir, late, recovered=True)
    late_keys = late.select(*_RAW_SERIES_KEY, "ts").withColumn(
        "labels", canonicalize_json("labels")
    )
    with cached(
        _filter_nearby_samples(store.read_stored_samples(spark, store_dir), late, over)
    ) as nearby_samples:
        recovered_samples = nearby_samples.filter("recovered").join(
            late_keys, late_keys.columns, "left_semi"
        )
        late_counts = _compute_trailing_means(recovered_samples, over).select(
            *_MEAN_KEY, col("sample_count").alias("late_count")
        )
        corrections = replace_table(
            _compute_trailing_means(nearby_samples, over).join(late_counts, _MEAN_KEY),
            store_dir,
            "corrections",
        )
    if files.exists(spark, table_path(store_dir, MEANS_TABLE)):
        upsert(corrections.drop("late_count"), store_dir, MEANS_TABLE, _MEAN_KEY, "day")

    old_count = col("sample_count") - col("late_count")
    return corrections.select(
        *series_output_columns(),
        "t",
        when(old_count == 0, "insert").otherwise("update").alias("action"),
        old_count.alias("old_count"),
        "sample_count",
        "avg_value",
    )


def _insert_and_update_means(
    store_dir: str, on_time_samples: DataFrame, over: timedelta
) -> None:
    """Insert on-time samples and update the trailing means.

    Existing means are updated before the insert, so a retry can still identify the new samples.
    """
    spark = on_time_samples.sparkSession
    if not files.is_complete(spark, table_path(store_dir, MEANS_TABLE)):
        store.insert_samples(store_dir, on_time_samples)
        means = _compute_trailing_means(
            store.read_stored_samples(spark, store_dir), over
        )
        replace_table(means, store_dir, MEANS_TABLE, partition_by=["day"])
        return
    with store.unstored_rows(store_dir, [on_time_samples]) as rows, cached(
        rows
    ) as new_rows:
        new_samples = to_reported_samples(new_rows)
        nearby_samples = _filter_nearby_samples(
            store.read_stored_samples(spark, store_dir), new_samples, over
        )
        means = _compute_trailing_means(
            nearby_samples.unionByName(new_samples.select(nearby_samples.columns)), over
        )
        with cached(
            means.join(
                _compute_trailing_means(new_samples, over), _MEAN_KEY, "left_semi"
            )
        ) as updated_means:
            upsert(updated_means, store_dir, MEANS_TABLE, _MEAN_KEY, "day")
        store.append_rows(store_dir, new_rows)


def _compute_trailing_means(samples: DataFrame, over: timedelta) -> DataFrame:
    windows = build_trailing_windows(
        samples, [Reading(reducer=reducers.mean, range=over)], UNBOUNDED_GRID
    )
    return windows.select(
        *SERIES_KEY,
        "t",
        reducers.sample_count().alias("sample_count"),
        reducers.mean().alias("avg_value"),
        utc_day("t").alias("day"),
    )


def _filter_nearby_samples(
    stored_samples: DataFrame, incoming_samples: DataFrame, window_size: timedelta
) -> DataFrame:
    """Return a superset of the stored samples sharing a series and window with an incoming one."""
    time_bucket = floor(unix_millis("ts") / to_millis(window_size))
    ts = col("ts")
    days = explode(
        sequence(utc_day(ts - window_size), utc_day(ts + window_size))
    ).alias("day")
    affected_days = incoming_samples.select(days).agg(collect_set("day")).first()[0]
    join_keys = (
        incoming_samples.withColumn(
            "slot", explode(sequence(time_bucket - 1, time_bucket + 1))
        )
        .select(*_RAW_SERIES_KEY, "slot")
        .distinct()
        .withColumn("labels", canonicalize_json("labels"))
    )
    nearby_samples = semi_join_keys(
        stored_samples.filter(col("day").isin(affected_days)).withColumn(
            "slot", time_bucket
        ),
        join_keys,
    )
    return nearby_samples.select(*_RAW_SERIES_KEY, "ts", "value", "recovered")
