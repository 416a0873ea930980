"""Build all three dashboards from the sample store and check them for missing data."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    isnan,
    lit,
    some,
    when,
    zeroifnull,
)

from reelstream.functions.evaluation import case_when
from reelstream.operators.packing import small_splits
from reelstream.operators.panels import Panel, evaluate_panels
from reelstream.operators.series import UNBOUNDED_GRID, Grid
from reelstream.plans.monitoring import alerts, dashboards, store
from reelstream.plans.monitoring.panels import HOST, MARKET, build_database_panels
from reelstream.plans.monitoring.timeseries import get_latest_timestamp, read_samples
from reelstream.session import run_concurrently
from reelstream.sources.files import resolve_output_folder
from reelstream.sources.sample_store import to_stored_samples, read_store
from reelstream.sources.tables import Tables, replace_table


class Dashboard(NamedTuple):
    """A dashboard's panels, default time range and filter variable."""

    panels: Mapping[str, Panel]
    span: timedelta
    variable: str


DASHBOARDS = {
    "market": Dashboard(MARKET, dashboards.MARKET_SPAN, "symbol"),
    "host": Dashboard(HOST, dashboards.HOST_SPAN, "host"),
    "database": Dashboard(
        build_database_panels(), dashboards.DATABASE_SPAN, "database"
    ),
}


def store_to_dashboards(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    limits: alerts.AlertThresholds = alerts.DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Load samples and polls into the store, and write ``dashboards`` and ``firing_steps`` from it.

    Return the union of both tables. Alerts cover the full history and appear under the ``alerts``
    dashboard, with the rule name as the panel.
    """
    output = resolve_output_folder(spark, output, "monitoring")
    store.sample_store_load(spark, tables, output)
    samples = to_stored_samples(read_store(spark, output))
    firing_steps = alerts.evaluate_all_rules(samples, limits, UNBOUNDED_GRID)
    with small_splits(spark):
        dashboard_points, stored_alerts = run_concurrently(
            spark,
            lambda: draw_dashboards(spark, {"metric_samples": samples}, output),
            lambda: replace_table(firing_steps, output, "firing_steps"),
        )
    alert_points = stored_alerts.withColumns(
        {"dashboard": lit("alerts"), "symbol": lit("")}
    )
    return dashboard_points.unionByName(alert_points.withColumnRenamed("rule", "panel"))


def draw_dashboards(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    names: Sequence[str] = tuple(DASHBOARDS),
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Write dashboards from a store or a sample table, reading only the days in their time range.

    By default the market, host and database dashboards end at the latest sample and cover 24, 12
    and 6 hours respectively.
    """
    if unknown := set(names) - DASHBOARDS.keys():
        raise ValueError(
            f"unknown dashboards {sorted(unknown)}; choose from {list(DASHBOARDS)}"
        )
    points = _evaluate_dashboards(read_samples(spark, tables), names, start, end)
    output = resolve_output_folder(spark, output, "dashboards")
    with small_splits(spark):
        return replace_table(points, output, "dashboards", partition_by=["dashboard"])


def dashboard_validation(
    spark: SparkSession, tables: Tables, *, now: datetime | None = None
) -> DataFrame:
    """Check whether each panel has data in its dashboard's time range, for each filter value.

    ``status`` is ``ok``, ``only_nan`` or ``no_data``. ``shown_steps`` counts the steps at which
    at least one series is not NaN, and ``last_t`` is the latest such step.
    """
    variable_cases = [
        ([name], lit(dashboard.variable)) for name, dashboard in DASHBOARDS.items()
    ]
    panel_cases = [
        ([dashboard.variable], lit(list(dashboard.panels)))
        for dashboard in DASHBOARDS.values()
    ]
    choice = when(col("dashboard") == "market", col("symbol")).otherwise(
        col("instance")
    )
    join_keys = ["variable", "choice", "panel"]
    coverage = (
        _evaluate_dashboards(read_samples(spark, tables), list(DASHBOARDS), None, now)
        .withColumns(
            {"variable": case_when(col("dashboard"), variable_cases), "choice": choice}
        )
        .groupBy(*join_keys, "t")
        .agg(some(~isnan("value")).alias("shown"))
        .groupBy(join_keys)
        .agg(
            count_if("shown").alias("steps"),
            F.max(when(col("shown"), col("t"))).alias("last_t"),
        )
    )
    steps = col("steps")
    status = (
        when(steps.isNull(), "no_data").when(steps == 0, "only_nan").otherwise("ok")
    )
    return (
        dashboards.dashboard_variables(spark, tables)
        .withColumn("panel", explode(case_when(col("variable"), panel_cases)))
        .join(coverage, join_keys, "left")
        .select(
            *join_keys,
            status.alias("status"),
            zeroifnull(steps).alias("shown_steps"),
            "last_t",
        )
    )


def _evaluate_dashboards(
    samples: DataFrame,
    names: Sequence[str],
    start: datetime | None,
    end: datetime | None,
) -> DataFrame:
    end = end or get_latest_timestamp(samples)

    def evaluate_dashboard(name: str) -> DataFrame:
        panels, span, _ = DASHBOARDS[name]
        points = evaluate_panels(
            samples, list(panels.values()), Grid(start=start or end - span, end=end)
        )
        panel_column, *other_columns = dashboards.display_columns()
        default_columns = [panel_column, lit("").alias("symbol"), *other_columns]
        columns = (
            dashboards.display_columns_with_symbol()
            if name == "market"
            else default_columns
        )
        return points.select(lit(name).alias("dashboard"), *columns)

    return reduce(DataFrame.union, map(evaluate_dashboard, dict.fromkeys(names)))
