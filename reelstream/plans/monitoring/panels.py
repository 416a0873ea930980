"""Panel definitions for the market, host and database dashboards."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column

from reelstream.functions.numbers import ieee_divide
from reelstream.functions.reducers import largest, mean, newest, rate, smallest
from reelstream.operators.panels import Panel, Thresholds
from reelstream.operators.series import Reading
from reelstream.plans.monitoring.gauges import COIN_PREFIX

MEBIBYTE, GIBIBYTE = 2**20, 2**30

# The default database for the per-database panels.
MAIN_DATABASE = "Data"

_ALWAYS_GREEN = Thresholds()
_BY_SYMBOL = ["symbol"]
_BY_INSTANCE = ["instance"]


def _reading_factory(prefix: str) -> Callable[..., Reading]:
    """Return a function that builds readings for metrics with the given prefix."""

    def make_reading(
        name: str,
        reducer: Callable[[], Column] = newest,
        minutes: int = 5,
        **labels: str,
    ) -> Reading:
        return Reading(prefix + name, reducer, timedelta(minutes=minutes), labels)

    return make_reading


coin = _reading_factory(COIN_PREFIX)
node = _reading_factory("node_")
pg = _reading_factory("pg_")


def _divide_by(divisor: int) -> Callable[[Column], Column]:
    return lambda value: value / divisor


def _used_pct(free: Column, total: Column) -> Column:
    return (1 - ieee_divide(free, total)) * 100


def _busy_pct(idle_share: Column) -> Column:
    return 100 - 100 * idle_share


def _index_by_name(*panels: Panel) -> dict[str, Panel]:
    return {panel.name: panel for panel in panels}


MARKET = _index_by_name(
    Panel("price", [coin("price_usd")]),
    Panel("avg_price_5m", [coin("price_usd", mean, 5)]),
    Panel("min_price_1h", [coin("price_usd", smallest, 60)], thresholds=_ALWAYS_GREEN),
    Panel("max_price_1h", [coin("price_usd", largest, 60)], thresholds=_ALWAYS_GREEN),
    Panel(
        "change_24h",
        [coin("price_change_24h_percent", mean, 5)],
        thresholds=_ALWAYS_GREEN,
    ),
    Panel("volume_to_cap", [coin("volume_to_market_cap_ratio", mean, 10)]),
    Panel(
        "ath_change", [coin("ath_change_percent", mean, 15)], thresholds=_ALWAYS_GREEN
    ),
    # Volume is a gauge treated as a counter, so every decrease is interpreted as a counter reset.
    Panel("volume_rate", [coin("total_volume_usd", rate, 5)]),
    Panel(
        "ath_price",
        [coin("ath_usd")],
        by=_BY_SYMBOL,
        across="avg",
        thresholds=_ALWAYS_GREEN,
    ),
    Panel(
        "circulating_supply",
        [coin("circulating_supply")],
        by=_BY_SYMBOL,
        across="avg",
        thresholds=_ALWAYS_GREEN,
    ),
    Panel(
        "change_7d",
        [coin("price_change_7d_percent")],
        by=_BY_SYMBOL,
        across="avg",
        thresholds=Thresholds("dark-red", ((0, "green"),)),
    ),
    Panel("total_market_cap", [coin("market_cap_usd")], by=_BY_SYMBOL),
    Panel("cap_rank", [coin("market_cap_rank")], by=_BY_SYMBOL, across="min"),
)

HOST = _index_by_name(
    Panel(
        "running_processes",
        [node("procs_running")],
        thresholds=Thresholds("dark-red", ((1, "green"),)),
    ),
    Panel("load_1m", [node("load1")]),
    Panel(
        "uptime_hours",
        [node("time_seconds"), node("boot_time_seconds")],
        lambda current_time, boot_time: (current_time - boot_time) / 3600,
    ),
    Panel(
        "swap_used_pct",
        [node("memory_SwapFree_bytes"), node("memory_SwapTotal_bytes")],
        _used_pct,
        thresholds=Thresholds(steps=((10, "yellow"), (50, "dark-red"))),
    ),
    Panel(
        "memory_used_pct",
        [node("memory_MemAvailable_bytes"), node("memory_MemTotal_bytes")],
        _used_pct,
    ),
    Panel(
        "net_transmit_mb_s",
        [node("network_transmit_bytes_total", rate, 1)],
        _divide_by(MEBIBYTE),
    ),
    Panel(
        "net_receive_mb_s",
        [node("network_receive_bytes_total", rate, 1)],
        _divide_by(MEBIBYTE),
    ),
    Panel(
        "disk_read_mb_s", [node("disk_read_bytes_total", rate, 1)], _divide_by(MEBIBYTE)
    ),
    Panel(
        "disk_write_mb_s",
        [node("disk_written_bytes_total", rate, 1)],
        _divide_by(MEBIBYTE),
    ),
    Panel(
        "disk_used_pct",
        [node("filesystem_size_bytes"), node("filesystem_free_bytes")],
        lambda size, free: ieee_divide(size - free, size) * 100,
        by=_BY_INSTANCE,
        thresholds=Thresholds(steps=((50, "yellow"), (85, "dark-red"))),
    ),
    Panel(
        "cpu_used_pct",
        [node("cpu_seconds_total", rate, 1, mode="idle")],
        _busy_pct,
        by=_BY_INSTANCE,
        across="avg",
    ),
    Panel(
        "cpu_core_used_pct",
        [node("cpu_seconds_total", rate, 5, mode="idle")],
        _busy_pct,
        by=["instance", "cpu"],
        across="avg",
    ),
)


def build_database_panels(database: str = MAIN_DATABASE) -> dict[str, Panel]:
    """Build the database dashboard's panels; some are filtered to ``database`` on each server."""

    def database_rate(name: str) -> Reading:
        return pg(f"stat_database_{name}", rate, 5, datname=database)

    return _index_by_name(
        Panel(
            "shared_buffers_gb",
            [pg("settings_shared_buffers_bytes")],
            _divide_by(GIBIBYTE),
        ),
        Panel("autovacuum_enabled", [pg("settings_autovacuum")]),
        Panel("connections", [pg("stat_database_numbackends", datname=database)]),
        Panel(
            "transactions_per_s",
            [
                pg("stat_database_xact_commit", rate, 5),
                pg("stat_database_xact_rollback", rate, 5),
            ],
            lambda commits, rollbacks: commits + rollbacks,
        ),
        Panel("rows_inserted_per_s", [database_rate("tup_inserted")]),
        Panel("blocks_read_per_s", [database_rate("blks_read")]),
        Panel(
            "cache_hit_pct",
            [database_rate("blks_hit"), database_rate("blks_read")],
            lambda hits, reads: ieee_divide(100 * hits, hits + reads),
        ),
        # Counts the lock series, not the number of locks they report.
        Panel("lock_series", [pg("locks_count")], by=_BY_INSTANCE, across="count"),
        Panel(
            "table_count",
            [pg("stat_user_tables_n_live_tup", datname=database)],
            by=_BY_INSTANCE,
            across="count",
        ),
        Panel("max_connections", [pg("settings_max_connections")], by=_BY_INSTANCE),
        Panel(
            "database_size_gb",
            [pg("database_size_bytes")],
            _divide_by(GIBIBYTE),
            by=_BY_INSTANCE,
        ),
    )
