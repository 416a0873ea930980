"""End-to-end streaming monitoring: ingest samples and polls into one store and evaluate alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from reelstream import schemas
from reelstream.frames import broadcast_if_small, create_empty_df
from reelstream.operators.packing import small_splits
from reelstream.operators.series import UNBOUNDED_GRID, Grid
from reelstream.plans.monitoring import alerts, market, store
from reelstream.plans.monitoring.late_samples import LATE_SAMPLES_TABLE
from reelstream.plans.monitoring.store import SAMPLE_KEY
from reelstream.sources.sample_store import STORE_TABLE, to_stored_samples, store_schema
from reelstream.streaming.market import exported
from reelstream.streaming.stream import UNTIL_STOPPED, Stream, StreamOptions
from reelstream.streaming.timeline import (
    WatermarkAdvance,
    StreamInput,
    WatermarkTracker,
)


def collection_to_alerts(
    spark: SparkSession,
    samples: str,
    polls: str,
    output: str,
    options: StreamOptions = UNTIL_STOPPED,
    *,
    limits: alerts.AlertThresholds = alerts.DEFAULT_THRESHOLDS,
    grid: Grid = UNBOUNDED_GRID,
    every: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Merge two landing folders into a sample store and append the steps at which alerts fire.

    The watermark follows the slower source, and a sample is stored only once the watermark passes
    it. All its duplicates are therefore resolved together, and a scraped sample takes precedence
    over a polled one regardless of arrival order.

    ``output`` is a sample store that any dashboard can read. It also holds ``late_polls`` and
    ``late_samples``; the latter can be backfilled with ``merge_into_store``.
    """
    stream = Stream(spark, output, options)
    store_sink = stream.sink(STORE_TABLE, store_schema(), by_day="ts")
    alert_schema = alerts.evaluate_all_rules(
        create_empty_df(spark, schemas.SAMPLES), limits, grid
    ).schema
    alert_sink = stream.sink("alerts", alert_schema, by_day="t")
    lookback = max(reading.reach for reading in alerts.ALERT_READINGS)

    @small_splits(spark)
    def process_advance(advance: WatermarkAdvance) -> None:
        def read_recent_samples() -> DataFrame:
            first_day = (advance.start - lookback).date()
            return store_sink.read(day for day in store_sink.days() if day >= first_day)

        scraped_df, polls_df = advance.buffered
        with exported(advance, polls_df) as gauges_df:
            samples_df = store.to_store_rows(
                [
                    scraped_df.filter(advance.passed("ts")),
                    market.gauges_to_samples(gauges_df),
                ]
            )
            # Few samples in this time range are stored yet, but Spark would base its broadcast
            # decision on the size of the store.
            existing_keys_df = broadcast_if_small(
                read_recent_samples().filter(advance.passed("ts")).select(SAMPLE_KEY)
            )
            store_sink.append(
                advance.number,
                samples_df.join(existing_keys_df, SAMPLE_KEY, "left_anti"),
            )
        alerts_df = alerts.evaluate_all_rules(
            to_stored_samples(read_recent_samples()), limits, advance.steps(grid)
        )
        alert_sink.append(advance.number, alerts_df)

    WatermarkTracker(
        stream,
        StreamInput(samples, schemas.SAMPLES, "ts", late_table=LATE_SAMPLES_TABLE),
        StreamInput(polls, schemas.POLLS, "polled_at", late_table="late_polls"),
    ).for_each_advance(process_advance, every)
    return alert_sink.read()
