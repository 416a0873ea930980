"""Reduce a trailing window of samples to a single value, using IEEE 754 semantics.

Each window is a row with a duration ``range_ms``, an end time ``end_ms``, and time-ordered samples
in the non-empty arrays ``times`` (epoch milliseconds) and ``values``.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    element_at,
    least,
    lit,
    nanvl,
    sequence,
    size,
    sort_array,
    when,
)

from reelstream.functions.numbers import NAN, ieee_greater_than, ieee_divide

# A boundary this many mean sample intervals from the nearest sample is outside the series' range.
_EDGE_TOLERANCE = 1.1


def newest() -> Column:
    """Return the latest value, or null if that sample is an end-of-series marker."""
    return element_at("values", -1)


def sample_count() -> Column:
    """Return the number of samples."""
    return size("values").cast("bigint")


@cache
def mean() -> Column:
    """Return the unweighted mean, propagating NaN."""
    return aggregate("values", lit(0.0), lambda acc, value: acc + value) / size(
        "values"
    )


def smallest() -> Column:
    """Return the minimum, ignoring NaN unless all values are NaN."""
    return array_min("values")


@cache
def largest() -> Column:
    """Return the maximum, ignoring NaN unless all values are NaN."""
    non_nan_max = coalesce(array_max(array_remove("values", NAN)), lit(NAN))
    return nanvl(array_max("values"), non_nan_max)


def summary_statistics() -> list[Column]:
    """Return the window's ``sample_count``, ``avg_value``, ``min_value`` and ``max_value``."""
    return [
        sample_count().alias("sample_count"),
        mean().alias("avg_value"),
        smallest().alias("min_value"),
        largest().alias("max_value"),
    ]


@cache
def rate() -> Column:
    """Compute a counter's per-second rate; the window must contain at least two samples.

    Every decrease is treated as a counter reset. The increase is extrapolated to both window
    boundaries, but only by half the mean sample interval where the series appears to start or end
    inside the window, and never back past the point where the counter would have been zero.
    """
    first_value = col("values")[0]
    first_ms = col("times")[0]
    last_ms = element_at("times", -1)
    end_ms = col("end_ms")
    range_ms = col("range_ms")
    increase = newest() - first_value + _counter_reset_correction()
    span = (last_ms - first_ms) / 1000
    avg_interval = span / (size("values") - 1)

    def extrapolate(gap_ms: Column) -> Column:
        gap = gap_ms / 1000
        return when(gap >= _EDGE_TOLERANCE * avg_interval, avg_interval / 2).otherwise(
            gap
        )

    time_since_zero = when(
        ieee_greater_than(increase, 0) & (first_value >= 0),
        ieee_divide(span * first_value, increase),
    )
    start_offset = least(extrapolate(first_ms - (end_ms - range_ms)), time_since_zero)
    return (
        increase
        * (span + start_offset + extrapolate(end_ms - last_ms))
        / span
        / (range_ms / 1000)
    )


def _counter_reset_correction() -> Column:
    """Sum the values preceding each counter reset. Most windows have none and skip the loop."""
    values = col("values")

    def accumulate_resets(acc: Column, index: Column) -> Column:
        previous = values[index - 1]
        return when(
            ieee_greater_than(previous, values[index]), acc + previous
        ).otherwise(acc)

    correction = aggregate(
        sequence(lit(1), size(values) - 1), lit(0.0), accumulate_resets
    )
    return when(sort_array(values) == values, 0.0).otherwise(correction)
