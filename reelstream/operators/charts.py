"""Generic DataFrame calculations for charts and conditional table formatting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from reelstream.frames import global_aggregate
from reelstream.functions.formats import percent_label
from reelstream.functions.numbers import rounded_ratio, integer_divide
from reelstream.operators.ordering import compute_min_median_max

# Enough precision for any metric, with headroom to multiply by the number of bins.
_EXACT_DECIMAL_TYPE = "decimal(30,14)"


def with_shares(df: DataFrame, count_col: str) -> DataFrame:
    """Add each row's percentage of the total count, as ``share_pct`` and ``share_label``."""
    shares = df.withColumn("total", global_aggregate(df, F.sum(count_col))).select(
        *df.columns,
        rounded_ratio(100 * col(count_col), col("total"), 1).alias("share_pct"),
    )
    return shares.withColumn("share_label", percent_label(col("share_pct")))


def break_even_extent(x: str, y: str) -> Column:
    """Return the upper limit of the line y = x. Uses a global window, so keep the input small."""
    return F.max(greatest(x, y)).over(Window.partitionBy())


def break_even_side(x: str, y: str) -> Column:
    """Return 1, 0 or -1 for a point above, on or below the line y = x."""
    return (col(y) > col(x)).cast("int") - (col(y) < col(x)).cast("int")


def bubble_size(points: DataFrame, weight: str, max_size: float = 50.0) -> Column:
    """Return a diameter that makes each bubble's area proportional to its weight."""
    return max_size * sqrt(
        try_divide(col(weight), global_aggregate(points, F.max(weight)))
    )


def histogram(df: DataFrame, by: str, value: str, bins: int) -> DataFrame:
    """Compute an equal-width histogram over each group's range as ``(by, bin, lo, hi, count)``.

    Bins are numbered from 1, empty bins are kept, and the last bin includes the maximum. A group
    with a single distinct value is padded by 0.5 on each side. Binning uses decimal arithmetic,
    so a value on a bin edge always falls into the bin that starts there.
    """
    counts = df.dropna(subset=[by, value]).groupBy(by, value).count()
    padding = when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    ranges = counts.groupBy(by).agg(
        (F.min(value) - padding).alias("start"), (F.max(value) + padding).alias("end")
    )
    point, start, end = (
        col(name).cast(_EXACT_DECIMAL_TYPE) for name in (value, "start", "end")
    )
    bin_number = least(
        integer_divide((point - start) * bins, end - start) + 1, lit(bins)
    )
    bin_counts = (
        counts.join(ranges, by)
        .groupBy(by, bin_number.cast("int").alias("bin"))
        .agg(F.sum("count").alias("count"))
    )

    def bin_edge(index: Column) -> Column:
        return col("start") + index * (col("end") - col("start")) / bins

    all_bins = ranges.withColumn("bin", explode(sequence(lit(1), lit(bins))))
    return all_bins.join(bin_counts, [by, "bin"], "left").select(
        by,
        "bin",
        bin_edge(col("bin") - 1).alias("lo"),
        bin_edge(col("bin")).alias("hi"),
        coalesce("count", lit(0)).alias("count"),
    )


def colour_scale(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Map each distinct ``value`` onto its group's min-median-max colour scale.

    ``scale_position`` ranges from 0 to 1 with the median at 0.5, ``cells`` counts the rows with
    that value, and ``is_min`` and ``is_max`` flag the extremes.
    """
    counts = cells.dropna(subset=[*by, "value"]).groupBy(*by, "value")
    counts = counts.agg(count("*").alias("cells"))
    value, low, median, high = map(col, ("value", "low", "median", "high"))
    position = (
        when(value < median, 0.5 * (value - low) / (median - low))
        .when(value > median, 0.5 + 0.5 * (value - median) / (high - median))
        .otherwise(0.5)
    )
    return counts.join(
        compute_min_median_max(counts, by, "value", "cells"), list(by)
    ).select(
        *counts.columns,
        position.alias("scale_position"),
        (value == low).alias("is_min"),
        (value == high).alias("is_max"),
    )
