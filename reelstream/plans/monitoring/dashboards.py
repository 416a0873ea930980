"""Market, host and database dashboards: panel time series and latest-value tiles."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    map_from_arrays,
    nullif,
    struct,
    when,
)

from reelstream.frames import cached, semi_join_keys
from reelstream.functions.labels import json_label, key_label, label_key, labels_text
from reelstream.operators.packing import small_splits
from reelstream.operators.panels import (
    PANEL_SERIES_KEY,
    Panel,
    threshold_color,
    evaluate_panels,
    map_series_to_lines,
    get_latest_valid_points,
    collect_readings,
)
from reelstream.operators.series import UNBOUNDED_GRID, Grid, filter_samples
from reelstream.plans.monitoring.panels import (
    HOST,
    MAIN_DATABASE,
    MARKET,
    build_database_panels,
)
from reelstream.plans.monitoring.timeseries import get_latest_timestamp, read_samples
from reelstream.sources.files import resolve_output_folder
from reelstream.sources.tables import Tables, replace_table, materialize

# Metrics that identify an instance as a host or a database server, respectively.
HOST_METRIC = "node_cpu_seconds_total"
DATABASE_METRIC = "pg_up"

# Panels shown as single-value tiles, and the lookback period for each dashboard.
MARKET_TILES = (
    "change_24h",
    "volume_to_cap",
    "ath_change",
    "ath_price",
    "cap_rank",
    "circulating_supply",
    "min_price_1h",
    "max_price_1h",
)
HOST_TILES = (
    "swap_used_pct",
    "running_processes",
    "load_1m",
    "uptime_hours",
    "memory_used_pct",
    "cpu_used_pct",
    "disk_used_pct",
)
DATABASE_TILES = (
    "shared_buffers_gb",
    "lock_series",
    "table_count",
    "autovacuum_enabled",
    "max_connections",
    "database_size_gb",
    "connections",
)
MARKET_SPAN, HOST_SPAN, DATABASE_SPAN = (
    timedelta(hours=hours) for hours in (24, 12, 6)
)

HOST_TILE_PANELS = [HOST[name] for name in HOST_TILES]

# A panel series is active if it has a valid value within this window before "now".
_RECENT_WINDOW = timedelta(minutes=2)


def market_dashboard(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    symbol: str | None = None,
    panels: Sequence[str] | None = None,
    grid: Grid = UNBOUNDED_GRID,
) -> DataFrame:
    """Write the market panels: by default all thirteen, for every symbol over the full history."""
    samples = _filter_by_variable(
        read_samples(spark, tables), json_label("symbol"), symbol
    )
    points = evaluate_panels(samples, _select_panels(MARKET, panels), grid)
    return _write_points(
        points.select(display_columns_with_symbol()), output, "market_dashboard"
    )


def host_dashboard(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    instance: str | None = None,
    panels: Sequence[str] | None = None,
    grid: Grid = UNBOUNDED_GRID,
) -> DataFrame:
    """Write the host panels: by default all twelve, for every host over the full history."""
    samples = _filter_by_variable(
        read_samples(spark, tables), col("instance"), instance
    )
    points = evaluate_panels(samples, _select_panels(HOST, panels), grid)
    return _write_points(points.select(display_columns()), output, "host_dashboard")


def database_dashboard(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    database: str = MAIN_DATABASE,
    instance: str | None = None,
    panels: Sequence[str] | None = None,
    grid: Grid = UNBOUNDED_GRID,
) -> DataFrame:
    """Write the database panels: by default all eleven, for every server over the full history."""
    samples = _filter_by_variable(
        read_samples(spark, tables), col("instance"), instance
    )
    points = evaluate_panels(
        samples, _select_panels(build_database_panels(database), panels), grid
    )
    return _write_points(points.select(display_columns()), output, "database_dashboard")


def market_tiles(
    spark: SparkSession, tables: Tables, *, now: datetime | None = None
) -> DataFrame:
    """Return tile values and colours per symbol as of ``now`` (default: latest sample time)."""
    panels = _select_panels(MARKET, MARKET_TILES)
    latest_values = _get_latest_values(spark, tables, panels, MARKET_SPAN, now)
    return latest_values.select(*display_columns_with_symbol(), threshold_color(panels))


def host_tiles(
    spark: SparkSession, tables: Tables, *, now: datetime | None = None
) -> DataFrame:
    """Return tile values and colours per host as of ``now`` (default: latest sample time)."""
    latest_values = _get_latest_values(spark, tables, HOST_TILE_PANELS, HOST_SPAN, now)
    return build_host_tiles(
        latest_values, get_distinct_hosts(read_samples(spark, tables))
    )


def database_tiles(
    spark: SparkSession,
    tables: Tables,
    *,
    database: str = MAIN_DATABASE,
    now: datetime | None = None,
) -> DataFrame:
    """Return tile values and colours per server as of ``now`` (default: latest sample time)."""
    panels = _select_panels(build_database_panels(database), DATABASE_TILES)
    return build_tiles(
        _get_latest_values(spark, tables, panels, DATABASE_SPAN, now), panels
    )


def dashboard_variables(spark: SparkSession, tables: Tables) -> DataFrame:
    """List the distinct values for the ``symbol``, ``host`` and ``database`` dashboard filters."""
    metric = col("metric")
    instance = col("instance")
    variable_exprs = {
        "symbol": nullif(json_label("symbol"), lit("")),
        "host": when(metric == HOST_METRIC, instance),
        "database": when(metric == DATABASE_METRIC, instance),
    }
    variable_map = map_from_arrays(
        lit(list(variable_exprs)), array(*variable_exprs.values())
    )
    return (
        read_samples(spark, tables)
        .select("metric", "instance", "labels")
        .distinct()
        .select(explode(variable_map).alias("variable", "choice"))
        .dropna()
        .distinct()
    )


def get_distinct_hosts(samples: DataFrame) -> DataFrame:
    """Return the distinct ``instance`` values that report ``HOST_METRIC``."""
    return samples.filter(col("metric") == HOST_METRIC).select("instance").distinct()


def build_host_tiles(latest_values: DataFrame, hosts: DataFrame) -> DataFrame:
    """Build host tiles from the latest values, defaulting swap usage to 0 if none is valid."""
    swap_panel_name = HOST["swap_used_pct"].name
    default_values = {
        "panel": swap_panel_name,
        "job": "",
        "label_key": "",
        "value": 0.0,
    }
    default_rows = hosts.withColumns(
        {name: lit(value) for name, value in default_values.items()}
    )
    missing_rows = default_rows.join(latest_values, ["panel", "instance"], "left_anti")
    return build_tiles(
        latest_values.unionByName(missing_rows, allowMissingColumns=True),
        HOST_TILE_PANELS,
    )


def build_tiles(latest_values: DataFrame, panels: Sequence[Panel]) -> DataFrame:
    """Format the latest value of each panel series as a tile with a threshold colour."""
    return latest_values.select(*display_columns(), threshold_color(panels))


def display_columns() -> list[Column | str]:
    """Return the columns used to display panel points on a dashboard."""
    return ["panel", "job", "instance", labels_text(), "t", "value"]


def display_columns_with_symbol() -> list[Column | str]:
    """Return the display columns plus ``symbol``; panels grouped by symbol get empty labels."""
    grouped_panels = [panel.name for panel in MARKET.values() if panel.by]
    labels = (
        when(col("panel").isin(grouped_panels), "")
        .otherwise(labels_text())
        .alias("labels")
    )
    symbol = key_label("symbol").alias("symbol")
    return ["panel", symbol, "job", "instance", labels, "t", "value"]


def _select_panels(
    dashboard: Mapping[str, Panel], names: Sequence[str] | None
) -> list[Panel]:
    if unknown := set(names or ()) - dashboard.keys():
        raise ValueError(
            f"unknown panels {sorted(unknown)}; choose from {list(dashboard)}"
        )
    return [panel for name, panel in dashboard.items() if not names or name in names]


def _filter_by_variable(
    samples: DataFrame, variable: Column, value: str | None
) -> DataFrame:
    return samples if value is None else samples.filter(variable == value)


def _write_points(points: DataFrame, output: str | None, table_name: str) -> DataFrame:
    output = resolve_output_folder(points.sparkSession, output, "dashboards")
    with small_splits(points.sparkSession):
        return replace_table(points, output, table_name, partition_by=["panel"])


def _get_latest_values(
    spark: SparkSession,
    tables: Tables,
    panels: Sequence[Panel],
    lookback: timedelta,
    now: datetime | None,
) -> DataFrame:
    """Return the latest valid value of each panel series.

    Resolving ``now`` first turns the time ranges into literals that prune the scans. Active panel
    series are resolved from the recent window, so only the source series of the stale ones are
    evaluated over the full lookback period.
    """
    samples = read_samples(spark, tables)
    now = now or get_latest_timestamp(samples)

    def get_latest_since(start: datetime, df: DataFrame) -> DataFrame:
        return get_latest_valid_points(
            evaluate_panels(df, panels, Grid(start=start, end=now))
        )

    recent_values = materialize(
        get_latest_since(now - min(_RECENT_WINDOW, lookback), samples), "live-tiles"
    )
    raw_series_key = ["metric", "job", "instance", "labels"]
    candidates = filter_samples(
        samples, collect_readings(panels), Grid(start=now - lookback, end=now)
    )
    series = candidates.select(raw_series_key).distinct()
    panel_series = map_series_to_lines(
        series.select("*", struct("*").alias("series"), label_key()), panels
    )
    with cached(
        panel_series.join(recent_values, list(PANEL_SERIES_KEY), "left_anti").select(
            "series.*"
        )
    ) as stale_series:
        older_values = get_latest_since(
            now - lookback, semi_join_keys(samples, stale_series)
        )
        return recent_values.union(
            materialize(
                older_values.join(recent_values, list(PANEL_SERIES_KEY), "left_anti"),
                "older-tiles",
            )
        )
