"""Streaming jobs that convert incoming market polls into gauge samples."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from reelstream import schemas
from reelstream.frames import cached, filter_new_rows
from reelstream.functions.times import timestamp_literal, utc_day
from reelstream.operators.carry import last_non_null
from reelstream.plans.monitoring import gauges, market
from reelstream.plans.monitoring.gauges import ALL_GAUGES, COIN_KEY, POLL_KEY
from reelstream.streaming.sinks import Sink
from reelstream.streaming.stream import UNTIL_STOPPED, Stream, StreamOptions
from reelstream.streaming.timeline import (
    WatermarkAdvance,
    StreamInput,
    WatermarkTracker,
)

_GAUGE_SCHEMA = "feed string, polled_at timestamp, metric string, coin string, symbol string, value double"


def coin_gauges(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = UNTIL_STOPPED,
) -> DataFrame:
    """Append the gauge updates from each poll, including health gauges.

    Polls are deduplicated no matter how late a duplicate arrives. To avoid unbounded streaming
    state, each batch checks its polls against the matching day partitions of the output table.
    """
    stream = Stream(spark, output, options)
    sink = _create_gauge_sink(stream)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as polls_df:
            days = polls_df.agg(collect_set(utc_day("polled_at"))).first()[0]
            new_polls_df = filter_new_rows(
                polls_df, sink.read(days).filter(col("metric") == gauges.UP), POLL_KEY
            )
            sink.append(batch_id, gauges.extract_gauge_updates(new_polls_df))

    stream.for_each_batch(stream.arrivals(source, schemas.POLLS), append_batch)
    return sink.read()


def market_exporter(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = UNTIL_STOPPED,
    *,
    every: timedelta = timedelta(seconds=20),
    also_as_samples: bool = False,
) -> DataFrame:
    """For each on-time poll, append a snapshot of all gauges its feed has set so far.

    With ``also_as_samples``, the gauges are also written to ``<output>/metric_samples.parquet``,
    which can be the source for any sample stream or monitoring query.
    """
    stream = Stream(spark, output, options)
    gauge_sink = _create_gauge_sink(stream)
    sample_sink = Sink(spark, output, "metric_samples", schemas.SAMPLES)

    def process_advance(advance: WatermarkAdvance) -> None:
        with exported(advance, *advance.buffered) as gauges_df:
            gauge_sink.append(advance.number, gauges.unpivot_gauges(gauges_df))
            if also_as_samples:
                samples_df = market.gauges_to_samples(gauges_df).withColumn(
                    "received_at", col("ts")
                )
                sample_sink.append(advance.number, samples_df)

    WatermarkTracker(
        stream, StreamInput(source, schemas.POLLS, "polled_at")
    ).for_each_advance(process_advance, every)
    return gauge_sink.read()


@contextmanager
def exported(advance: WatermarkAdvance, polls: DataFrame) -> Iterator[DataFrame]:
    """Yield the exported gauge values as of each newly finalized poll, one column per gauge.

    Each coin's last values are saved as state and included as an extra update in the next
    watermark advance. The batch operator then partitions each feed by coin and time block.
    """
    polls = polls.filter(advance.passed("polled_at"))
    new_updates_df = gauges.settings(polls)
    state_ts = timestamp_literal(advance.start - timedelta(milliseconds=1))
    state_df = advance.carried("last_values", new_updates_df.drop("polled_at").schema)
    with cached(
        new_updates_df.unionByName(state_df.withColumn("polled_at", state_ts))
    ) as updates_df:
        last_value_aggs = [last_non_null(gauge, "polled_at") for gauge in ALL_GAUGES]
        advance.carry(
            "last_values", updates_df.groupBy("feed", *COIN_KEY).agg(*last_value_aggs)
        )
        yield market.get_gauges_as_of(polls, updates_df)


def _create_gauge_sink(stream: Stream) -> Sink:
    return stream.sink("gauges", StructType.fromDDL(_GAUGE_SCHEMA), by_day="polled_at")
