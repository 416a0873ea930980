"""Formatting helpers for chart labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    floor,
    format_number,
    lit,
    make_date,
    rpad,
    year,
)

from reelstream.functions.numbers import rounded_ratio

_MAX_MONTH_NAME_LENGTH = len("September")


def month_name(month: Column) -> Column:
    """Format a month number as its English name, right-padded with spaces for alignment."""
    first_day = make_date(lit(2000), month, lit(1))
    return rpad(date_format(first_day, "MMMM"), _MAX_MONTH_NAME_LENGTH, " ")


def decade_label(date: Column) -> Column:
    """Format a date as its decade, e.g. ``1990s``."""
    return concat((floor(year(date) / 10) * 10).cast("string"), lit("s"))


def millions_label(dollars: Column) -> Column:
    """Format an integer dollar amount rounded to the nearest million, e.g. ``$12M``."""
    return concat(lit("$"), rounded_ratio(dollars, lit(10**6)).cast("string"), lit("M"))


def percent_label(percentage: Column, places: int = 1) -> Column:
    """Format a percentage with a fixed number of decimal places, e.g. ``12.0%``."""
    return concat(percentage.cast(f"decimal(30,{places})").cast("string"), lit("%"))


def thousands_label(amount: Column) -> Column:
    """Format an integer with thousands separators, e.g. ``1,250,000``."""
    return format_number(amount, 0)
