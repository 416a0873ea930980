"""Parse dirty text cells into typed values. Unparseable cells become null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    transform,
    try_to_date,
    when,
)
from pyspark.sql.types import IntegralType

from reelstream.functions.numbers import is_finite

# Missing-value markers used in CSV exports from spreadsheets and DataFrames.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear and prevent stack overflows on long cells.
_CSV_CELL_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_DECIMAL_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+0*\d{1,4})?+ *+\z"


def is_quoted(text: Column) -> Column:
    """Check whether a string is enclosed in double quotes."""
    return text.startswith('"') & text.endswith('"') & (text != '"')


def strip_quotes(text: Column) -> Column:
    """Remove the first and last characters of a string."""
    return substr(text, lit(2), length(text) - 2)


def split_record(record: Column) -> Column:
    """Split a CSV record into unquoted cells, converting missing values to null.

    Unlike ``from_csv``, this preserves the field count, so records with too few fields can be
    distinguished from those with extra fields, even empty ones.
    """

    def unquote(cell: Column) -> Column:
        unescaped = replace(strip_quotes(cell), lit('""'), lit('"'))
        return when(is_quoted(cell), unescaped).otherwise(cell)

    raw_cells = regexp_extract_all(concat(record, lit(",")), lit(_CSV_CELL_PATTERN), 1)
    return transform(transform(raw_cells, unquote), null_if_missing)


def null_if_missing(cell: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(~cell.isin(*MISSING_TOKENS), cell)


def to_flag(cell: Column) -> Column:
    """Parse only ``true`` (case-insensitive) as true; a cast also accepts ``yes`` and ``1``."""
    return lower(cell).eqNullSafe("true")


def to_date(cell: Column, other_formats: Sequence[str] = ()) -> Column:
    """Parse a valid date as strict ``yyyy-MM-dd`` or one of the given Spark date formats.

    A plain cast would also accept ``1995``.
    """
    iso_date = when(cell.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), cell).try_cast("date")
    return coalesce(
        iso_date, *[try_to_date(cell, pattern) for pattern in other_formats]
    )


def to_number(cell: Column) -> Column:
    """Parse a finite decimal number as a double, allowing an exponent and surrounding spaces."""
    number = cell.try_cast("double")
    return when(cell.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def parse_integer(cell: Column, data_type: IntegralType) -> Column:
    """Parse an integral value such as ``12``, ``12.0`` or ``1.2e1`` if it fits ``data_type``."""

    def significant_digits(number: Column) -> Column:
        return btrim(regexp_replace(number, r"[eE].*|\D", ""), lit("0"))

    rounded = cell.try_cast("decimal(38,0)")
    is_lossless = significant_digits(cell) == significant_digits(rounded.cast("string"))
    return when(cell.rlike(r"\A\d{1,18}\z"), cell.try_cast(data_type)).when(
        cell.rlike(_DECIMAL_PATTERN) & is_lossless, rounded.try_cast(data_type)
    )
