"""Standalone chart queries for coins, hosts and databases, with one row per series and step."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnan, substring_index

from reelstream.functions import reducers
from reelstream.functions.labels import (
    json_label,
    key_label,
    label_matches,
    labels_text,
)
from reelstream.functions.numbers import ieee_greater_than
from reelstream.operators.ordering import rank_descending
from reelstream.operators.panels import evaluate_panels
from reelstream.operators.series import (
    UNBOUNDED_GRID,
    Grid,
    Reading,
    evaluate_readings,
    build_trailing_windows,
)
from reelstream.plans.monitoring.gauges import PRICE
from reelstream.plans.monitoring.panels import (
    HOST,
    MAIN_DATABASE,
    coin,
    build_database_panels,
)
from reelstream.plans.monitoring.timeseries import read_samples
from reelstream.sources.tables import Tables, materialize

# Default symbol regex for the "selected" charts.
DEFAULT_SYMBOL_PATTERN = "bvq|k.q|z.*"

MARKET_CAP = coin("market_cap_usd")


def selected_coin_prices(
    spark: SparkSession,
    tables: Tables,
    *,
    symbols: str = DEFAULT_SYMBOL_PATTERN,
    grid: Grid = UNBOUNDED_GRID,
) -> DataFrame:
    """Return the price at each step for coins whose symbol fully matches the ``symbols`` regex."""
    return _read_coin_values(spark, tables, coin("price_usd"), symbols, grid).select(
        "job",
        "instance",
        labels_text(),
        "t",
        key_label("symbol").alias("symbol"),
        "value",
    )


def avg_price_by_symbol(
    spark: SparkSession,
    tables: Tables,
    *,
    symbols: str | None = None,
    grid: Grid = UNBOUNDED_GRID,
) -> DataFrame:
    """Compute each symbol's five-minute average price as the mean of its per-series means."""
    return (
        _read_coin_values(
            spark, tables, coin("price_usd", reducers.mean, 5), symbols, grid
        )
        .groupBy(key_label("symbol").alias("symbol"), "t")
        .agg(avg("value").alias("value"), count("*").alias("series_count"))
    )


def market_cap_ranking(
    spark: SparkSession,
    tables: Tables,
    *,
    symbols: str | None = None,
    grid: Grid = UNBOUNDED_GRID,
) -> DataFrame:
    """Rank all coins by market cap at each step; ties share a rank.

    The ``symbols`` filter is applied after ranking, so it does not affect the ranks.
    """
    caps = _read_coin_values(spark, tables, MARKET_CAP, None, grid).drop(
        "reading", "metric"
    )
    return rank_market_caps(materialize(caps, "market-caps"), symbols)


def rank_market_caps(caps: DataFrame, symbols: str | None = None) -> DataFrame:
    """Rank market cap values within each step, excluding NaN.

    ``caps`` is scanned twice, so pass a materialized or cached DataFrame.
    """
    ranked = rank_descending(caps.filter(~isnan("value")), ["t"], "value", "cap_rank")
    if symbols is not None:
        ranked = ranked.filter(label_matches(key_label("symbol"), symbols))
    return ranked.select(
        "job",
        "instance",
        labels_text(),
        "t",
        col("value").alias("market_cap"),
        "cap_rank",
    )


def selected_market_cap(
    spark: SparkSession,
    tables: Tables,
    *,
    symbols: str = DEFAULT_SYMBOL_PATTERN,
    grid: Grid = UNBOUNDED_GRID,
) -> DataFrame:
    """Sum the market cap of coins whose symbol fully matches the ``symbols`` regex."""
    return (
        _read_coin_values(spark, tables, MARKET_CAP, symbols, grid)
        .groupBy("t")
        .agg(F.sum("value").alias("value"), count("*").alias("series_count"))
    )


def gainer_count(
    spark: SparkSession,
    tables: Tables,
    *,
    above_pct: float = 5.0,
    symbols: str | None = None,
    grid: Grid = UNBOUNDED_GRID,
) -> DataFrame:
    """Count coins that gained more than ``above_pct`` in 24 hours, omitting steps with none."""
    return (
        _read_coin_values(
            spark, tables, coin("price_change_24h_percent"), symbols, grid
        )
        .filter(ieee_greater_than(col("value"), above_pct))
        .groupBy("t")
        .agg(count("*").alias("gainers"))
    )


def hourly_price_range(
    spark: SparkSession, tables: Tables, *, grid: Grid = UNBOUNDED_GRID
) -> DataFrame:
    """Compute each coin's minimum and maximum price over a trailing one-hour window."""
    hourly_reading = Reading(PRICE, reducers.smallest, timedelta(hours=1))
    return build_trailing_windows(
        read_samples(spark, tables), [hourly_reading], grid
    ).select(
        "job",
        "instance",
        labels_text(),
        "t",
        reducers.smallest().alias("min_price"),
        reducers.largest().alias("max_price"),
    )


def host_cpu_core_usage(
    spark: SparkSession, tables: Tables, *, grid: Grid = UNBOUNDED_GRID
) -> DataFrame:
    """Compute CPU usage per host and core from the five-minute rate of the idle counter."""
    return evaluate_panels(
        read_samples(spark, tables), [HOST["cpu_core_used_pct"]], grid
    ).select(
        "instance", key_label("cpu").alias("cpu"), "t", col("value").alias("used_pct")
    )


def host_memory_usage(
    spark: SparkSession, tables: Tables, *, grid: Grid = UNBOUNDED_GRID
) -> DataFrame:
    """Compute ``memory`` and ``swap`` utilization per host; swap is NaN if the host has none."""
    panels = [HOST["memory_used_pct"], HOST["swap_used_pct"]]
    return evaluate_panels(read_samples(spark, tables), panels, grid).select(
        substring_index("panel", "_", 1).alias("resource"),
        "job",
        "instance",
        labels_text(),
        "t",
        col("value").alias("used_pct"),
    )


def host_disk_usage(
    spark: SparkSession, tables: Tables, *, grid: Grid = UNBOUNDED_GRID
) -> DataFrame:
    """Compute the percentage of disk space used per host, across all its filesystems."""
    return evaluate_panels(
        read_samples(spark, tables), [HOST["disk_used_pct"]], grid
    ).select(
        "instance",
        "t",
        col("operands")[0].alias("size_bytes"),
        col("operands")[1].alias("free_bytes"),
        col("value").alias("used_pct"),
    )


def database_transaction_rate(
    spark: SparkSession, tables: Tables, *, grid: Grid = UNBOUNDED_GRID
) -> DataFrame:
    """Compute commits, rollbacks and their sum per second for each database that reports both."""
    panel = build_database_panels()["transactions_per_s"]
    return evaluate_panels(read_samples(spark, tables), [panel], grid).select(
        "job",
        "instance",
        labels_text(),
        "t",
        col("operands")[0].alias("commits_per_s"),
        col("operands")[1].alias("rollbacks_per_s"),
        col("value").alias("transactions_per_s"),
    )


def database_cache_hit_ratio(
    spark: SparkSession,
    tables: Tables,
    *,
    database: str = MAIN_DATABASE,
    grid: Grid = UNBOUNDED_GRID,
) -> DataFrame:
    """Compute a database's block cache hit percentage; NaN while the database is idle."""
    panel = build_database_panels(database)["cache_hit_pct"]
    return evaluate_panels(read_samples(spark, tables), [panel], grid).select(
        "job", "instance", labels_text(), "t", col("value").alias("hit_pct")
    )


def _read_coin_values(
    spark: SparkSession,
    tables: Tables,
    reading: Reading,
    symbols: str | None,
    grid: Grid,
) -> DataFrame:
    samples = read_samples(spark, tables).filter(reading.selects())
    if symbols is not None:
        samples = samples.filter(label_matches(json_label("symbol"), symbols))
    return evaluate_readings(samples, [reading], grid)
