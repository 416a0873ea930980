"""Forward fill for time series, partitioned by time block."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    every,
    explode,
    expr,
    floor,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_millis,
    when,
)

from reelstream.frames import repartition_for_compute
from reelstream.functions.times import to_millis


def last_non_null(value: str, order: str) -> Column:
    """Return an aggregate expression for the last non-null value, ordered by ``order``."""
    return expr(
        f"max_by(`{value}`, `{order}`) FILTER (WHERE `{value}` IS NOT NULL) AS `{value}`"
    )


def forward_fill(
    updates: DataFrame,
    ticks: DataFrame,
    *,
    source: str,
    series: Sequence[str],
    time: str,
    values: Sequence[str],
    block: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Forward-fill each series to get its values as of each of its source's ticks.

    ``updates`` has at most one row per source, series and time; a null leaves a value unchanged.
    ``ticks`` has source and time columns and may contain duplicates. The result has one row per
    tick and series updated at or before it, with the latest non-null values and no lookback limit.

    A window over a whole series would put a high-volume source in one task. Instead, each time
    block is filled independently, with start values derived from one summary row per series and
    block. Spark may coalesce these few rows into one partition, so each block's ticks stay in an
    array and are exploded only after repartitioning.
    """
    keys = [source, *series]
    block_id = floor(unix_millis(time) / to_millis(block))
    # Spark infers this filter from the joins below for only one branch of the plan. Applying it
    # to both lets Spark compute the updates once.
    updates = updates.filter(col(source).isNotNull()).withColumn("block", block_id)
    ticks = ticks.groupBy(source, block_id.alias("block")).agg(
        collect_set(time).alias("ticks")
    )
    end_values = updates.groupBy(*keys, "block").agg(
        *[last_non_null(c, time) for c in values]
    )
    final_blocks = ticks.groupBy(source).agg(F.max("block").alias("final_block"))

    start_values_with_ticks = (
        _get_block_start_values(end_values, final_blocks, keys, values)
        .join(ticks, [source, "block"])
        .select(
            *keys, "block", "ticks", "opening.*", isnotnull("opening").alias("is_set")
        )
    )
    combined = updates.withColumns({"ticks": array(), "is_set": lit(True)}).unionByName(
        start_values_with_ticks.withColumn(time, lit(None))
    )
    is_tick = col("tick").isNotNull()
    timeline = (
        repartition_for_compute(combined, *keys, "block")
        .withColumn(
            "tick", explode(array_prepend("ticks", lit(None).cast("timestamp")))
        )
        .filter(is_tick | col("is_set"))
        .withColumns({c: when(~is_tick, col(c)) for c in values})
        .withColumns({time: coalesce("tick", time), "is_tick": is_tick})
    )
    fill_window = (
        Window.partitionBy(*keys, "block")
        .orderBy(asc_nulls_first(time), "is_tick")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled_cols = {c: last(c, ignorenulls=True).over(fill_window) for c in values}
    return (
        timeline.withColumns(
            {**filled_cols, "is_known": ~every("is_tick").over(fill_window)}
        )
        .filter(col("is_tick") & col("is_known"))
        .select(*keys, time, *values)
    )


def _get_block_start_values(
    end_values: DataFrame,
    final_blocks: DataFrame,
    keys: list[str],
    values: Sequence[str],
) -> DataFrame:
    """Return each block's start values as ``opening``, which is null in a series' first block."""
    window = Window.partitionBy(keys).orderBy("block")
    last_known = struct(
        [last(c, ignorenulls=True).over(window).alias(c) for c in values]
    )
    block_range = sequence("updated_in", least(col("next_update") - 1, "final_block"))
    start_values = when(col("block") > col("updated_in"), col("known"))
    return (
        end_values.withColumn("known", last_known)
        .select(
            *keys,
            "known",
            lag("known").over(window).alias("known_before"),
            col("block").alias("updated_in"),
            lead("block").over(window).alias("next_update"),
        )
        .join(final_blocks, keys[0])
        .filter(col("updated_in") <= col("final_block"))
        .withColumn("block", explode(block_range))
        .select(
            *keys, "block", start_values.otherwise(col("known_before")).alias("opening")
        )
    )
