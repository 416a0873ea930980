"""Exact decimal rounding for reports, and IEEE 754 arithmetic for metrics.

A rounded floating-point mean depends on summation order and can misround ties such as 6.125.
These means use fixed-point integer arithmetic, so they are independent of partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    isnan,
    lit,
    rint,
    signum,
    struct,
    try_divide,
    when,
)

NAN = float("nan")
INFINITY = float("inf")

# Fixed-point scale factor: doubles are represented with nine decimal places.
BILLION = 10**9

_WIDE_INTEGER = "decimal(38,0)"


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, truncating towards zero; return null for a zero divisor."""
    return call_function("div", dividend, when(divisor != 0, divisor))


def to_fixed_point(value: Column) -> Column:
    """Convert a double to an integer scaled by 10**9; null on overflow beyond about 9 billion."""
    return rint(value * BILLION).try_cast("bigint").cast("decimal(20,0)")


def rounded_ratio(dividend: Column, divisor: Column, places: int = 0) -> Column:
    """Divide an integer by a positive integer, rounding half away from zero.

    Returns a bigint if ``places`` is 0, otherwise a double. A zero divisor yields null.
    """
    dividend = dividend.cast(_WIDE_INTEGER)
    divisor = divisor.cast(_WIDE_INTEGER)
    rounding_offset = divisor * signum(dividend).cast("int")
    rounded = integer_divide(dividend * (2 * 10**places) + rounding_offset, divisor * 2)
    return rounded / 10**places if places else rounded


def integer_mean(col_name: str) -> Column:
    """Aggregate an integer column to its mean, rounded to an integer, without overflow."""
    return rounded_ratio(F.sum(col(col_name).cast("decimal(20,0)")), F.count(col_name))


def mean_state(value: Column, weight: Column | None = None) -> Column:
    """Aggregate values into the partial state of an exact mean, for :func:`finalize_mean`.

    The state is a struct of the non-null ``count``, the ``exact`` fixed-point sum, and the
    floating-point sum of any ``huge`` values outside the fixed-point range.
    """
    fixed_point = to_fixed_point(value)
    terms = {
        "count": value.isNotNull().cast("bigint"),
        "exact": coalesce(fixed_point, lit(0)),
        "huge": when(fixed_point.isNull(), value),
    }
    if weight is not None:
        terms = {name: term * weight for name, term in terms.items()}
    return struct([F.sum(term).alias(name) for name, term in terms.items()])


def merge_mean_states(state: Column) -> Column:
    """Aggregate partial states from :func:`mean_state` into a single state."""
    return struct(
        [F.sum(state[name]).alias(name) for name in ("count", "exact", "huge")]
    )


def finalize_mean(state: Column, places: int, *, minus: Column | None = None) -> Column:
    """Compute the mean from :func:`mean_state`, subtract ``minus``, and round as an exact decimal."""
    count = state["count"].cast("decimal(20,0)")
    total = state["exact"]
    approx_mean = (state["huge"] + state["exact"] / BILLION) / state["count"]
    if minus is not None:
        total = total - to_fixed_point(minus) * count
        approx_mean = approx_mean - minus
    exact_mean = rounded_ratio(total, count * BILLION, places)
    return when(state["huge"].isNull(), exact_mean).otherwise(
        F.round(approx_mean, places)
    )


def rounded_mean(col_name: str, places: int) -> Column:
    """Aggregate a double column to its mean, ignoring nulls and rounding as an exact decimal."""
    return finalize_mean(mean_state(col(col_name)), places)


def ieee_divide(dividend: Column, divisor: Column) -> Column:
    """Divide per IEEE 754: x/0 is infinite and 0/0 is NaN, where Spark would raise an error."""
    return coalesce(try_divide(dividend, divisor), dividend * F.pow(divisor, -1))


def ieee_greater_than(value: Column, threshold: Column | float) -> Column:
    """Evaluate ``value > threshold`` per IEEE 754; Spark itself orders NaN above every number."""
    return ~isnan(value) & (value > threshold)


def is_finite(value: Column) -> Column:
    """Check whether a double is neither NaN nor infinite; return null for null input."""
    return F.abs(value) < INFINITY


def round_for_comparison(value: Column) -> Column:
    """Round to six decimal places so floating-point error does not affect threshold checks."""
    return F.round(value, 6)


def max_skipping_nan(value: Column) -> Column:
    """Aggregate to the maximum, ignoring NaN unless all values are NaN, as ``min`` already does."""
    return -F.min(-value)
