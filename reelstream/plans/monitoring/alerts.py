"""Alert rules. NaN and missing data never trigger an alert, and there is no pending period."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelstream.functions.evaluation import case_when
from reelstream.functions.labels import labels_text
from reelstream.functions.numbers import (
    round_for_comparison,
    ieee_greater_than,
    ieee_divide,
)
from reelstream.operators.panels import Panel, evaluate_panels, collect_readings
from reelstream.operators.runs import find_runs
from reelstream.operators.series import UNBOUNDED_GRID, Grid
from reelstream.plans.monitoring.panels import HOST, MEBIBYTE, coin, node, pg
from reelstream.plans.monitoring.timeseries import read_samples
from reelstream.sources.files import resolve_output_folder
from reelstream.sources.tables import Tables, replace_table


@dataclass(frozen=True)
class AlertThresholds:
    """Thresholds for the four alert rules.

    Attributes:
        cpu_pct: Maximum host CPU usage over one minute.
        memory_mb: Minimum available host memory.
        connections_pct: Maximum percentage of a server's connection limit in use.
        price_move_pct: Maximum price change, in either direction, from one hour earlier.
    """

    cpu_pct: float = 80.0
    memory_mb: float = 100.0
    connections_pct: float = 90.0
    price_move_pct: float = 10.0


DEFAULT_THRESHOLDS = AlertThresholds()


@dataclass(frozen=True)
class AlertRule:
    """A panel named after the rule, and the predicate on its value that triggers the alert."""

    panel: Panel
    fires: Callable[[Column], Column]


def build_alert_rules(
    limits: AlertThresholds = DEFAULT_THRESHOLDS,
) -> dict[str, AlertRule]:
    """Build the four alert rules, keyed by name."""
    price = coin("price_usd")
    connection_pressure = Panel(
        "connection_pressure",
        [pg("stat_database_numbackends"), pg("settings_max_connections")],
        lambda connections, max_connections: ieee_divide(
            100 * connections, max_connections
        ),
        by=["instance"],
    )
    price_move = Panel(
        "price_move",
        [price, replace(price, offset=timedelta(hours=1))],
        lambda current, previous: ieee_divide(100 * (current - previous), previous),
    )
    rules = [
        AlertRule(
            replace(HOST["cpu_used_pct"], name="high_cpu"),
            lambda used_pct: ieee_greater_than(
                round_for_comparison(used_pct), limits.cpu_pct
            ),
        ),
        AlertRule(
            Panel("low_memory", [node("memory_MemAvailable_bytes")]),
            lambda available_bytes: available_bytes < limits.memory_mb * MEBIBYTE,
        ),
        AlertRule(
            connection_pressure,
            lambda used_pct: ieee_greater_than(
                round_for_comparison(used_pct), limits.connections_pct
            ),
        ),
        AlertRule(
            price_move,
            lambda change_pct: ieee_greater_than(
                round_for_comparison(F.abs(change_pct)), limits.price_move_pct
            ),
        ),
    ]
    return {rule.panel.name: rule for rule in rules}


# Readings required by the alert rules; these do not depend on the thresholds.
ALERT_READINGS = collect_readings([rule.panel for rule in build_alert_rules().values()])


def evaluate_all_rules(
    samples: DataFrame, limits: AlertThresholds, grid: Grid
) -> DataFrame:
    """Return the steps at which any of the four rules fires."""
    return _evaluate_rules(samples, list(build_alert_rules(limits).values()), grid)


def firing_steps(points: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Return the firing panel points as ``(rule, job, instance, labels, t, value)``."""
    conditions = [([rule.panel.name], rule.fires(col("value"))) for rule in rules]
    return points.filter(case_when(col("panel"), conditions)).select(
        col("panel").alias("rule"), "job", "instance", labels_text(), "t", "value"
    )


def alert_high_cpu(
    spark: SparkSession,
    tables: Tables,
    *,
    limits: AlertThresholds = DEFAULT_THRESHOLDS,
    grid: Grid = UNBOUNDED_GRID,
) -> DataFrame:
    """Return steps where host CPU usage exceeds the threshold; ``value`` is a percentage."""
    return _evaluate_rules(
        read_samples(spark, tables), [build_alert_rules(limits)["high_cpu"]], grid
    )


def alert_low_memory(
    spark: SparkSession,
    tables: Tables,
    *,
    limits: AlertThresholds = DEFAULT_THRESHOLDS,
    grid: Grid = UNBOUNDED_GRID,
) -> DataFrame:
    """Return steps where available host memory is below the threshold; ``value`` is in bytes."""
    return _evaluate_rules(
        read_samples(spark, tables), [build_alert_rules(limits)["low_memory"]], grid
    )


def alert_connection_pressure(
    spark: SparkSession,
    tables: Tables,
    *,
    limits: AlertThresholds = DEFAULT_THRESHOLDS,
    grid: Grid = UNBOUNDED_GRID,
) -> DataFrame:
    """Return steps where connection usage exceeds the threshold; ``value`` is a percentage."""
    return _evaluate_rules(
        read_samples(spark, tables),
        [build_alert_rules(limits)["connection_pressure"]],
        grid,
    )


def alert_price_move(
    spark: SparkSession,
    tables: Tables,
    *,
    limits: AlertThresholds = DEFAULT_THRESHOLDS,
    grid: Grid = UNBOUNDED_GRID,
) -> DataFrame:
    """Return steps where the hourly price move exceeds the threshold; ``value`` is signed, in %."""
    return _evaluate_rules(
        read_samples(spark, tables), [build_alert_rules(limits)["price_move"]], grid
    )


def alert_episodes(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    limits: AlertThresholds = DEFAULT_THRESHOLDS,
    grid: Grid = UNBOUNDED_GRID,
) -> DataFrame:
    """Evaluate all rules, write ``firing_steps`` and ``episodes``, and return the episodes.

    An episode is a maximal run of consecutive firing steps. Any non-firing step ends it,
    including a step with no data.
    """
    output = resolve_output_folder(spark, output, "alerts")
    firing_steps = evaluate_all_rules(read_samples(spark, tables), limits, grid)
    firing_steps = replace_table(firing_steps, output, "firing_steps")
    alert_key = ["rule", "job", "instance", "labels"]
    runs = find_runs(
        firing_steps, alert_key, time=col("t"), value=col("value"), max_gap=grid.step
    )
    episodes = runs.select(
        *alert_key,
        col("first").alias("first_t"),
        col("last").alias("last_t"),
        col("length").alias("step_count"),
        col("low").alias("min_value"),
        col("high").alias("max_value"),
    )
    return replace_table(episodes, output, "episodes")


def _evaluate_rules(
    samples: DataFrame, rules: Sequence[AlertRule], grid: Grid
) -> DataFrame:
    return firing_steps(
        evaluate_panels(samples, [rule.panel for rule in rules], grid), rules
    )
