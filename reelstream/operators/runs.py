"""Find runs of consecutive rows (gaps and islands), partitioning the work by time block."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lag, lead, lit, unix_millis, when

from reelstream.functions.times import to_millis


def find_runs(
    df: DataFrame,
    key_cols: Sequence[str],
    *,
    time: Column,
    value: Column,
    state: Column | None = None,
    max_gap: timedelta | None = None,
    block: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Return the maximal runs of consecutive rows per key. ``time`` must be unique within a key.

    A run ends when ``state`` changes or the gap to the next row exceeds ``max_gap``. Each run has
    its ``state``, ``first`` and ``last`` timestamp, ``length``, and ``low`` and ``high`` value.

    Runs are first computed within time blocks. Only a block's first and last run can cross a
    block boundary, so only those two per block are then shuffled together by key and merged.
    """
    single_row_runs = df.select(
        *key_cols,
        floor(unix_millis(time) / to_millis(block)).alias("scope"),
        (lit(True) if state is None else state).alias("state"),
        time.alias("first"),
        time.alias("last"),
        lit(1).alias("length"),
        value.alias("low"),
        value.alias("high"),
    )
    window = Window.partitionBy(*key_cols, "scope").orderBy("first")
    continues_run = _continues_run(window, max_gap)
    boundaries = {
        "opens": lag("first").over(window),
        "closes": lead("first").over(window),
    }
    single_row_runs = single_row_runs.withColumns(
        {name: adjacent.isNull() for name, adjacent in boundaries.items()}
    )
    block_runs = _merge(single_row_runs, key_cols, window, continues_run)
    is_interior = ~col("opens") & ~col("closes")
    block_runs = block_runs.withColumn("scope", when(is_interior, col("scope")))
    return _merge(block_runs, key_cols, window, col("opens") & continues_run).drop(
        "scope", *boundaries
    )


def _continues_run(window: WindowSpec, max_gap: timedelta | None) -> Column:
    same_state = col("state") == lag("state").over(window)
    if max_gap is None:
        return same_state
    gap_ms = unix_millis("first") - unix_millis(lag("last").over(window))
    return same_state & (gap_ms <= to_millis(max_gap))


def _merge(
    runs: DataFrame, key_cols: Sequence[str], window: WindowSpec, continues_run: Column
) -> DataFrame:
    return (
        runs.withColumn("starts", when(continues_run, 0).otherwise(1))
        .withColumn("run", F.sum("starts").over(window))
        .groupBy(*key_cols, "scope", "run", "state")
        .agg(
            *[F.min(name).alias(name) for name in ("first", "low")],
            *[F.max(name).alias(name) for name in ("last", "high", "opens", "closes")],
            F.sum("length").alias("length"),
        )
        .drop("run")
    )
