"""Transform raw market polls into quotes, gauges and price panels."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    explode,
    greatest,
    lit,
    max_by,
    nullif,
    octet_length,
    sequence,
    struct,
    timestamp_millis,
    to_json,
    unix_millis,
    when,
)

from reelstream import schemas
from reelstream.frames import repartition_for_compute
from reelstream.functions import reducers
from reelstream.functions.labels import key_label
from reelstream.functions.times import ceil_to, to_millis
from reelstream.operators.carry import forward_fill
from reelstream.operators.packing import small_splits
from reelstream.operators.panels import collect_readings
from reelstream.operators.series import (
    LOOKBACK,
    UNBOUNDED_GRID,
    Grid,
    build_trailing_windows,
)
from reelstream.plans.monitoring import gauges
from reelstream.plans.monitoring.dashboards import market_dashboard
from reelstream.plans.monitoring.gauges import COIN_KEY, POLL_KEY
from reelstream.plans.monitoring.panels import MARKET
from reelstream.session import setting
from reelstream.sources.files import resolve_output_folder
from reelstream.sources.tables import Tables, read_table, replace_table_by_day

# The market exporters' scrape job name and the labels of their request duration gauge.
EXPORTER_JOB = "custom_exporter"
REQUEST_DURATION_LABELS = '{"endpoint":"markets"}'

# Sorting the gauges parsed from this much response text takes about 70 MB per task.
BODY_BYTES_PER_TASK = 32 * 2**20

# About five coins. A failed poll has little or no body, but still emits its feed's gauges.
_MIN_BODY_BYTES = 2048


def read_polls(spark: SparkSession, tables: Tables) -> DataFrame:
    """Read the ``market_polls`` table."""
    return read_table(spark, tables, "market_polls")


def watched_coin_snapshots(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return typed quotes for watchlist coins, one row per poll and position in the response."""
    watchlist = read_table(spark, tables, "coin_watchlist").select(
        col("coin_id").alias("coin")
    )
    return (
        gauges.explode_items(
            repartition_for_compute(read_polls(spark, tables), *POLL_KEY)
        )
        .filter(col("raw.id").isNotNull())
        .join(watchlist, "coin", "left_semi")
        .select(
            *POLL_KEY,
            "position",
            *COIN_KEY,
            *gauges.QUOTE_NUMERIC_FIELDS,
            "last_updated",
        )
        .distinct()
    )


def coin_gauges(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each poll's updates to the fifteen coin gauges, without forward filling."""
    return gauges.extract_gauge_updates(read_polls(spark, tables), gauges.COIN_GAUGES)


def feed_health(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the feed's up status, coin count and request duration after each poll.

    A timeout records no duration, so the previous value is forward-filled.
    """
    polls = read_polls(spark, tables)
    health = (
        gauges.parse_polls(polls).select(*POLL_KEY, *gauges.HEALTH_GAUGES).distinct()
    )
    filled = forward_fill(
        health,
        polls,
        source="feed",
        series=[],
        time="polled_at",
        values=gauges.HEALTH_GAUGES,
    )
    return filled.select(
        *POLL_KEY,
        col(gauges.UP).cast("int").alias("up"),
        col(gauges.COINS_SCRAPED).cast("int").alias("coins_scraped"),
        col(gauges.REQUEST_DURATION).alias("request_duration_s"),
    )


def stale_gauges(
    spark: SparkSession, tables: Tables, *, older_than: timedelta = LOOKBACK
) -> DataFrame:
    """Return gauges that are still exported but have not been updated within ``older_than``.

    Gauges never expire, so a delisted or renamed coin looks live on every dashboard. Age is
    measured relative to each feed's latest poll.
    """
    latest_updates = (
        gauges.unpivot(gauges.settings(read_polls(spark, tables)))
        .groupBy("feed", "metric", *COIN_KEY)
        .agg(
            max_by("value", "polled_at").alias("value"),
            F.max("polled_at").alias("set_at"),
        )
    )
    polls_by_feed = read_polls(spark, tables).groupBy("feed")
    age_ms = unix_millis("last_poll") - unix_millis("set_at")
    return (
        latest_updates.join(
            polls_by_feed.agg(F.max("polled_at").alias("last_poll")), "feed"
        )
        .filter(age_ms > to_millis(older_than))
        .select(*latest_updates.columns, (age_ms / 1000).alias("age_s"))
    )


def exporter_gauges(polls: DataFrame) -> DataFrame:
    """Return each exporter's gauge values after every poll, including failed polls.

    A gauge never expires: it keeps its last value while a field is null, its coin is absent or
    the feed is down.
    """
    return gauges.unpivot_gauges(get_gauges_as_of(polls, gauges.settings(polls)))


def replay_polls(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Replay a folder of JSON Lines polls into the ``gauges`` table, partitioned by UTC day.

    The table is fully rebuilt, because one late poll can change every later value. Lines without
    a feed or timestamp are skipped.
    """
    polls = spark.read.schema(schemas.POLLS).json(source).dropna(subset=list(POLL_KEY))
    output = resolve_output_folder(spark, output, "market")
    with shuffles_sized_for(polls):
        return replace_table_by_day(
            exporter_gauges(polls), output, "gauges", "polled_at"
        )


def polls_to_samples(polls: DataFrame) -> DataFrame:
    """Return the rows of :func:`exporter_gauges` as samples, using the feed as the instance."""
    return gauges_to_samples(get_gauges_as_of(polls, gauges.settings(polls)))


def scraped_samples(
    polls: DataFrame, metrics: Sequence[str], interval: timedelta
) -> DataFrame:
    """Simulate scraping each exporter at every multiple of ``interval`` and return the samples.

    A feed is scraped only while its latest poll is within the lookback window.
    """
    polled_ms = unix_millis("polled_at")
    start_ms = ceil_to(polled_ms, interval)
    end_ms = polled_ms + to_millis(LOOKBACK) - 1
    scrape_times = when(
        start_ms <= end_ms, sequence(start_ms, end_ms, lit(to_millis(interval)))
    )
    scrapes = polls.select("feed", explode(scrape_times).alias("ms"))
    scrapes = scrapes.select("feed", timestamp_millis("ms").alias("polled_at"))
    return gauges_to_samples(get_gauges_as_of(scrapes, gauges.settings(polls, metrics)))


def polls_to_price_panel(
    spark: SparkSession,
    tables: Tables,
    *,
    scrape_interval: timedelta = UNBOUNDED_GRID.step,
) -> DataFrame:
    """Compute each coin's price and five-minute moving average from simulated scrapes.

    Scrapes are more frequent than polls, so some prices are sampled and counted twice.
    """
    samples = scraped_samples(
        read_polls(spark, tables), [gauges.PRICE], scrape_interval
    )
    return (
        build_trailing_windows(
            samples, MARKET["avg_price_5m"].readings, Grid(scrape_interval)
        )
        .filter(element_at("times", -1) == col("end_ms"))
        .select(
            col("instance").alias("feed"),
            *[key_label(name).alias(name) for name in COIN_KEY],
            "t",
            reducers.newest().alias("price"),
            reducers.mean().alias("avg_price_5m"),
            reducers.sample_count().alias("scrape_count"),
        )
    )


def polls_to_market_dashboard(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    scrape_interval: timedelta = UNBOUNDED_GRID.step,
    grid: Grid = UNBOUNDED_GRID,
) -> DataFrame:
    """Build the market dashboard from raw polls, also writing the intermediate scraped samples."""
    output = resolve_output_folder(spark, output, "market")
    metrics = sorted(
        {reading.metric for reading in collect_readings(list(MARKET.values()))}
    )
    polls = read_polls(spark, tables)
    with small_splits(spark), shuffles_sized_for(polls):
        samples = scraped_samples(polls, metrics, scrape_interval)
        stored_samples = replace_table_by_day(samples, output, "scraped_samples", "ts")
    return market_dashboard(
        spark, {"metric_samples": stored_samples}, output, grid=grid
    )


def get_gauges_as_of(times: DataFrame, updates: DataFrame) -> DataFrame:
    """Forward-fill each coin's gauge columns to every ``feed`` and ``polled_at`` in ``times``."""
    metrics = [name for name in updates.columns if name in gauges.ALL_GAUGES]
    return forward_fill(
        updates, times, source="feed", series=COIN_KEY, time="polled_at", values=metrics
    )


def gauges_to_samples(wide_gauges: DataFrame) -> DataFrame:
    """Unpivot :func:`get_gauges_as_of` output into samples, using the feed as the instance."""
    coin_labels = struct([nullif(name, lit("")).alias(name) for name in COIN_KEY])
    labelled = wide_gauges.withColumn(
        "labels", to_json(coin_labels, {"ignoreNullFields": "true"})
    )
    is_duration = col("metric") == gauges.REQUEST_DURATION
    return gauges.unpivot(labelled).select(
        "metric",
        lit(EXPORTER_JOB).alias("job"),
        col("feed").alias("instance"),
        when(is_duration, REQUEST_DURATION_LABELS)
        .otherwise(col("labels"))
        .alias("labels"),
        col("polled_at").alias("ts"),
        "value",
    )


@contextmanager
def shuffles_sized_for(polls: DataFrame) -> Iterator[None]:
    """Scale the shuffle partition count with the size of the polls to keep task size bounded.

    Gauges take far less space in a shuffle than in a sort, so AQE is limited to coalescing small
    partitions. The gauges must be both planned and written inside the ``with`` block.
    """
    spark = polls.sparkSession
    partitions_key = "spark.sql.shuffle.partitions"
    body_bytes = greatest(octet_length("body"), lit(_MIN_BODY_BYTES))
    min_partitions = ceil(
        (polls.agg(F.sum(body_bytes)).first()[0] or 0) / BODY_BYTES_PER_TASK
    )
    with (
        setting(
            spark,
            partitions_key,
            str(max(min_partitions, int(spark.conf.get(partitions_key)))),
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m"),
    ):
        yield
