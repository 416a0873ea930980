"""Streaming host and database dashboards, refreshed after every micro-batch.

The dashboards show the latest steps, which on-time samples can still change, so they cannot wait
for the watermark. Each batch evaluates only the steps that were not already finalized, and saves
the latest finalized value of each series as state for the next batch.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, pmod, unix_millis
from pyspark.sql.types import StructType

from reelstream.functions.times import timestamp_literal, to_millis
from reelstream.operators.panels import (
    Panel,
    combine,
    get_latest_valid_points,
    collect_readings,
)
from reelstream.operators.series import Grid, evaluate_readings
from reelstream.plans.monitoring import dashboards
from reelstream.plans.monitoring.dashboards import (
    DATABASE_SPAN,
    DATABASE_TILES,
    HOST_SPAN,
    HOST_TILE_PANELS,
)
from reelstream.plans.monitoring.panels import MAIN_DATABASE, build_database_panels
from reelstream.session import run_concurrently
from reelstream.sources import files
from reelstream.sources.staging import StagingArea
from reelstream.sources.tables import read_parquet, replace_table_staged, table_path
from reelstream.streaming.series import build_sample_input
from reelstream.streaming.stream import UNTIL_STOPPED, Stream, StreamOptions
from reelstream.streaming.timeline import WatermarkAdvance, WatermarkTracker

_POINTS_SCHEMA = "panel string, job string, instance string, labels string, t timestamp, value double"
_TILES_SCHEMA = f"{_POINTS_SCHEMA}, color string"

# Charts are stored as a ring buffer of partitions (slots), each covering this duration.
_SLOT_DURATION = timedelta(minutes=30)


def host_tiles(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = UNTIL_STOPPED,
) -> DataFrame:
    """Maintain the host tiles table, using the latest on-time sample's timestamp as "now"."""

    def refresh(advance: WatermarkAdvance) -> None:
        batch_hosts = dashboards.get_distinct_hosts(*advance.arrived)
        known_hosts = (
            advance.carried("hosts", batch_hosts.schema).union(batch_hosts).distinct()
        )
        latest_values, hosts = run_concurrently(
            spark,
            lambda: _update_latest_values(advance, HOST_TILE_PANELS, HOST_SPAN),
            lambda: advance.carry("hosts", known_hosts),
        )
        replace_table_staged(
            dashboards.build_host_tiles(latest_values, hosts), output, "host_tiles"
        )

    samples = build_sample_input(source, collect_readings(HOST_TILE_PANELS))
    WatermarkTracker(Stream(spark, output, options), samples).for_each_batch(refresh)
    return _stored(spark, table_path(output, "host_tiles"), _TILES_SCHEMA)


def database_tiles(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = UNTIL_STOPPED,
    *,
    database: str = MAIN_DATABASE,
) -> DataFrame:
    """Maintain the database tiles table, and the other four panels in ``database_charts``."""
    panels = build_database_panels(database)
    tiles = [panels[name] for name in DATABASE_TILES]
    charts = [panel for name, panel in panels.items() if name not in DATABASE_TILES]

    def refresh(advance: WatermarkAdvance) -> None:
        latest_values, _ = run_concurrently(
            spark,
            lambda: _update_latest_values(advance, tiles, DATABASE_SPAN),
            lambda: _rewrite_changed_slots(
                advance, charts, DATABASE_SPAN, table_path(output, "database_charts")
            ),
        )
        replace_table_staged(
            dashboards.build_tiles(latest_values, tiles), output, "database_tiles"
        )

    samples = build_sample_input(source, collect_readings([*tiles, *charts]))
    WatermarkTracker(Stream(spark, output, options), samples).for_each_batch(refresh)
    return _stored(spark, table_path(output, "database_tiles"), _TILES_SCHEMA)


def _evaluate_open_steps(
    advance: WatermarkAdvance, panels: Sequence[Panel], span: timedelta
) -> DataFrame:
    grid = Grid(start=max(advance.start, advance.newest - span), end=advance.newest)
    return combine(
        evaluate_readings(*advance.buffered, collect_readings(panels), grid), panels
    )


def _filter_retained_points(
    advance: WatermarkAdvance, points: DataFrame, span: timedelta
) -> DataFrame:
    """Return previously finalized points that are still within the dashboard's time range."""
    t = col("t")
    return points.filter(
        (t >= timestamp_literal(advance.newest - span))
        & (t < timestamp_literal(advance.start))
    )


def _update_latest_values(
    advance: WatermarkAdvance, panels: Sequence[Panel], span: timedelta
) -> DataFrame:
    new_points = _evaluate_open_steps(advance, panels, span).drop("operands")
    points = _filter_retained_points(
        advance, advance.carried("newest", new_points.schema), span
    ).union(new_points)
    latest_final_and_open = get_latest_valid_points(
        points, col("t") < timestamp_literal(advance.end)
    )
    return get_latest_valid_points(
        advance.carry("newest", latest_final_and_open.select(new_points.columns))
    )


def _rewrite_changed_slots(
    advance: WatermarkAdvance, panels: Sequence[Panel], span: timedelta, path: str
) -> None:
    """Overwrite only the slot partitions that contain open or expired steps."""
    spark = advance.stream.spark
    slot_ms = to_millis(_SLOT_DURATION)
    num_slots = span // _SLOT_DURATION + 1
    last_slot = to_millis(advance.newest) // slot_ms
    open_slots = range(
        max(to_millis(advance.start) // slot_ms, last_slot - num_slots), last_slot + 1
    )
    changed_slots = sorted(
        {
            (slot - offset) % num_slots
            for slot in open_slots
            for offset in (0, num_slots - 1)
        }
    )
    staging = StagingArea(spark, path, "redraw")
    if staging.finish() == str(advance.number):
        return
    stored_points = _stored(spark, path, f"{_POINTS_SCHEMA}, slot bigint").filter(
        col("slot").isin(changed_slots)
    )
    new_points = _evaluate_open_steps(advance, panels, span).select(
        *dashboards.display_columns(),
        pmod(floor(unix_millis("t") / slot_ms), num_slots),
    )
    staging.commit(
        _filter_retained_points(advance, stored_points, span)
        .union(new_points)
        .hint("rebalance", "slot"),
        ["slot"],
        replacing=[f"slot={slot}" for slot in changed_slots],
        tag=str(advance.number),
    )


def _stored(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read a table, returning an empty DataFrame if no batch has written to it yet."""
    files.make_folder(spark, path)
    return read_parquet(spark, path, StructType.fromDDL(schema_ddl))
