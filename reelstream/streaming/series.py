"""Streaming time-series jobs: latest values, resampling, sliding windows, rankings and alerts.

Sliding windows do not keep one state entry per step: for a one-hour window with 15-second steps,
every sample would update 240 entries. Instead, the batch operators run over the steps that the
watermark has just passed, so streaming and batch results always match. ``every`` trades latency
for compute cost: results are emitted once per ``every`` interval of event time.
"""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    inline,
    max_by,
    struct,
    timestamp_millis,
    unix_millis,
)

from reelstream import schemas
from reelstream.frames import cached, create_empty_df
from reelstream.functions import reducers
from reelstream.functions.labels import labels_text
from reelstream.functions.times import ceil_to, floor_to
from reelstream.operators import panels
from reelstream.operators.packing import (
    BLOCK_DURATION,
    SERIES_KEY,
    pack_samples,
    small_splits,
)
from reelstream.operators.series import (
    UNBOUNDED_GRID,
    Grid,
    Reading,
    is_needed,
    evaluate_readings,
    build_trailing_windows,
)
from reelstream.plans.monitoring import alerts as alerting
from reelstream.plans.monitoring.charts import MARKET_CAP, rank_market_caps
from reelstream.plans.monitoring.gauges import PRICE
from reelstream.plans.monitoring.panels import HOST, MEBIBYTE
from reelstream.plans.monitoring.timeseries import (
    aggregate_by_series,
    range_seconds,
    series_output_columns,
)
from reelstream.streaming.sinks import keep_latest_by_key
from reelstream.streaming.stream import UNTIL_STOPPED, Stream, StreamOptions
from reelstream.streaming.timeline import (
    WatermarkAdvance,
    StreamInput,
    WatermarkTracker,
)

MINUTE = timedelta(minutes=1)
EVERY_TEN_SECONDS = Grid(step=timedelta(seconds=10))

_IO_PANELS = (
    "net_transmit_mb_s",
    "net_receive_mb_s",
    "disk_read_mb_s",
    "disk_write_mb_s",
)


def latest_values(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = UNTIL_STOPPED,
) -> DataFrame:
    """Maintain the latest sample of each series by event time, no matter how late it arrives.

    Each batch appends one row per series it contains; the row with the greatest ``ts`` is current.
    """
    stream = Stream(spark, output, options)

    def select_latest(batch_df: DataFrame) -> DataFrame:
        return _get_latest_samples(batch_df).select(
            *series_output_columns(), "ts", "value", "label_key"
        )

    output_schema = select_latest(create_empty_df(spark, schemas.SAMPLES)).schema
    sink = stream.sink(
        "latest_values", output_schema, current=keep_latest_by_key(SERIES_KEY, "ts")
    )
    samples_df = stream.arrivals(source, schemas.SAMPLES)
    stream.for_each_batch(
        samples_df,
        lambda batch_df, batch_id: sink.append(batch_id, select_latest(batch_df)),
    )
    return sink.read().drop("label_key")


def resample(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = UNTIL_STOPPED,
    *,
    step: timedelta = UNBOUNDED_GRID.step,
) -> DataFrame:
    """Append the latest sample of each series in every non-empty interval ``(t - step, t]``."""
    stream = Stream(spark, output, options)

    def ceil_to_step(ts: Column) -> Column:
        return ceil_to(unix_millis(ts), step)

    def is_last_in_interval(point: Column, index: Column) -> Column:
        return ~ceil_to_step(point["ts"]).eqNullSafe(
            ceil_to_step(get("points", index + 1)["ts"])
        )

    interval_end = timestamp_millis(ceil_to_step(col("ts"))).alias("t")

    def get_latest_per_interval(samples_df: DataFrame) -> DataFrame:
        """Return the latest sample per series and interval.

        Most intervals hold a single sample, so samples are shuffled in packed arrays that span
        whole intervals.
        """
        block = floor_to(ceil_to_step(col("ts")), BLOCK_DURATION)
        packed_df = pack_samples(samples_df, block, struct("ts", "value"))
        latest_df = packed_df.select(
            *SERIES_KEY, inline(F.filter("points", is_last_in_interval))
        )
        return latest_df.select(
            *series_output_columns(),
            interval_end,
            col("ts").alias("sample_ts"),
            "value",
        )

    @small_splits(spark)
    def process_advance(advance: WatermarkAdvance) -> None:
        (samples_df,) = advance.buffered
        sink.append(
            advance.number,
            get_latest_per_interval(
                samples_df.select("*", interval_end).filter(advance.passed("t"))
            ),
        )

    output_schema = get_latest_per_interval(
        create_empty_df(spark, schemas.SAMPLES)
    ).schema
    sink = stream.sink("resampled", output_schema, by_day="t")
    WatermarkTracker(
        stream, StreamInput(source, schemas.SAMPLES, "ts", reach=step)
    ).for_each_advance(process_advance, step)
    return sink.read()


def price_window_stats(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = UNTIL_STOPPED,
    *,
    ranges: Sequence[timedelta] = (timedelta(minutes=5), timedelta(hours=1)),
    grid: Grid = UNBOUNDED_GRID,
    every: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Append each coin's sliding-window count and mean, minimum and maximum price per range."""
    readings = [Reading(PRICE, reducers.mean, duration) for duration in ranges]

    def compute_stats(samples_df: DataFrame, steps: Grid) -> DataFrame:
        return build_trailing_windows(samples_df, readings, steps).select(
            "job",
            "instance",
            labels_text(),
            range_seconds(),
            "t",
            *reducers.summary_statistics(),
        )

    stream = Stream(spark, output, options)
    sample_input = build_sample_input(source, readings)
    return _append_final_steps(
        stream, sample_input, "price_windows", compute_stats, grid, every
    )


def io_rates(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = UNTIL_STOPPED,
    *,
    grid: Grid = EVERY_TEN_SECONDS,
    every: timedelta = EVERY_TEN_SECONDS.step,
) -> DataFrame:
    """Append every host's network and disk throughput over the last minute, in MiB per second."""
    readings = panels.collect_readings([HOST[name] for name in _IO_PANELS])

    def compute_rates(samples_df: DataFrame, steps: Grid) -> DataFrame:
        return build_trailing_windows(samples_df, readings, steps).select(
            *series_output_columns(),
            "t",
            (reducers.rate() / MEBIBYTE).alias("mb_per_s"),
        )

    stream = Stream(spark, output, options)
    sample_input = build_sample_input(source, readings)
    return _append_final_steps(
        stream, sample_input, "io_rates", compute_rates, grid, every
    )


def market_cap_ranking(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = UNTIL_STOPPED,
    *,
    grid: Grid = UNBOUNDED_GRID,
    every: timedelta = MINUTE,
) -> DataFrame:
    """Append the ranking of all coins by market cap for each finalized step."""

    def compute_market_caps(samples_df: DataFrame, steps: Grid) -> DataFrame:
        return evaluate_readings(samples_df, [MARKET_CAP], steps)

    stream = Stream(spark, output, options)
    sample_input = build_sample_input(source, [MARKET_CAP])
    table_name = "market_cap_ranking"
    return _append_final_steps(
        stream,
        sample_input,
        table_name,
        compute_market_caps,
        grid,
        every,
        rank_market_caps,
    )


def alerts(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = UNTIL_STOPPED,
    *,
    limits: alerting.AlertThresholds = alerting.DEFAULT_THRESHOLDS,
    grid: Grid = UNBOUNDED_GRID,
    every: timedelta = MINUTE,
) -> DataFrame:
    """Append the steps at which alert rules fire. Each step is evaluated once, when finalized."""

    def evaluate_alerts(samples_df: DataFrame, steps: Grid) -> DataFrame:
        return alerting.evaluate_all_rules(samples_df, limits, steps)

    stream = Stream(spark, output, options)
    sample_input = build_sample_input(source, alerting.ALERT_READINGS)
    return _append_final_steps(
        stream, sample_input, "alerts", evaluate_alerts, grid, every
    )


def build_sample_input(source: str, readings: Sequence[Reading]) -> StreamInput:
    """Build an input that retains only the samples ``readings`` need, for their max lookback."""
    lookback = max(reading.reach for reading in readings)
    return StreamInput(source, schemas.SAMPLES, "ts", is_needed(readings), lookback)


def _get_latest_samples(samples_df: DataFrame) -> DataFrame:
    latest_aggs = F.max("ts").alias("ts"), max_by("value", "ts").alias("value")
    return aggregate_by_series(samples_df, *latest_aggs)


def _append_final_steps(
    stream: Stream,
    sample_input: StreamInput,
    table_name: str,
    compute: Callable[[DataFrame, Grid], DataFrame],
    grid: Grid,
    every: timedelta,
    postprocess: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Run ``compute`` over each range of finalized steps and append the result to the table.

    If ``postprocess`` is given, its input is cached because it may be read twice.
    """

    def apply_postprocess(df: DataFrame) -> DataFrame:
        return postprocess(df) if postprocess else df

    def process_advance(advance: WatermarkAdvance) -> None:
        cache_context = cached if postprocess else nullcontext
        with cache_context(
            compute(*advance.buffered, advance.steps(grid))
        ) as result_df:
            sink.append(advance.number, apply_postprocess(result_df))

    output_schema = apply_postprocess(
        compute(create_empty_df(stream.spark, sample_input.schema), grid)
    ).schema
    sink = stream.sink(table_name, output_schema, by_day="t")
    WatermarkTracker(stream, sample_input).for_each_advance(process_advance, every)
    return sink.read()
