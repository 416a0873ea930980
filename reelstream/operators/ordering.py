"""Order statistics that avoid sorting a whole group in one task.

A window over a group requires the group to be in a single partition. These functions instead
bucket each group into value ranges (bands), sort each band independently, and combine only the
per-band totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    least,
    lit,
    log1p,
    rank,
    signum,
    when,
)

# Bands are log-scaled and about 3% wide, so a group has at most about 45,000 of them.
_BANDS_PER_LOG_UNIT = 32
_LOG_UPPER_BOUND = 710.0


def first_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keep the first row per key by ``order_col``, adding the key's row count as ``copies``.

    ``order_col`` must be unique. Only it and the key are aggregated, and full rows are joined back
    on ``order_col`` alone. Hot keys therefore cause no skew, and input that is already
    hash-partitioned by ``order_col`` is not reshuffled.
    """
    key_stats = df.groupBy(key).agg(
        F.min(order_col).alias(order_col), F.count("*").alias("copies")
    )
    return df.join(key_stats.drop(key), order_col).select(*df.columns, "copies")


def rank_descending(
    df: DataFrame, by: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Add each row's rank in its group: 1 plus the number of rows with a larger value.

    Ties share a rank. The value must not be null or NaN.
    """
    banded = _with_bands(df, by, -col(value), lit(1))
    rank_in_band = rank().over(Window.partitionBy(*by, "band").orderBy(desc(value)))
    return banded.select(
        *df.columns, (col("earlier_bands") + rank_in_band).alias(output_col)
    )


def compute_min_median_max(
    counts: DataFrame, by: Sequence[str], value: str, count: str
) -> DataFrame:
    """Compute the exact ``low``, ``median`` and ``high`` of each group in a frequency table.

    ``counts`` must have one row per group and value. The median of an even number of items is the
    mean of the middle two.
    """
    banded = _with_bands(counts, by, col(value), col(count))
    band_cumsum = F.sum(count).over(Window.partitionBy(*by, "band").orderBy(value))
    cumulative = banded.withColumn(
        "twice_so_far", 2 * (col("earlier_bands") + band_cumsum)
    )
    lower_median = F.min(when(col("twice_so_far") >= col("all_bands"), col(value)))
    upper_median = F.min(when(col("twice_so_far") > col("all_bands"), col(value)))
    return cumulative.groupBy(*by).agg(
        F.min(value).alias("low"),
        ((lower_median + upper_median) / 2).alias("median"),
        F.max(value).alias("high"),
    )


def _with_bands(
    df: DataFrame, by: Sequence[str], value: Column, weight: Column
) -> DataFrame:
    """Add each row's ``band`` and its group's weight totals ``earlier_bands`` and ``all_bands``."""
    magnitude = least(log1p(F.abs(value)), lit(_LOG_UPPER_BOUND))
    banded = df.withColumn(
        "band", floor(signum(value) * magnitude * _BANDS_PER_LOG_UNIT)
    )
    window = Window.partitionBy(*by)
    band_weights = banded.groupBy(*by, "band").agg(F.sum(weight).alias("weight"))
    offsets = band_weights.select(
        *by,
        "band",
        (F.sum("weight").over(window.orderBy("band")) - col("weight")).alias(
            "earlier_bands"
        ),
        F.sum("weight").over(window).alias("all_bands"),
    )
    return banded.join(offsets, [*by, "band"])
