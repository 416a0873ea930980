"""Column expressions for text processing, all evaluated in the JVM."""

import json
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    from_json,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    when,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: str | Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split text into tokens on ASCII whitespace."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only, using the much faster ``lower`` when the text is pure ASCII."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, avoiding per-element re-evaluation inside lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def running_maximum(values: Column) -> Column:
    """Return the cumulative maximum of an array, using a prefix scan with O(log n) passes."""

    def scan_step(maxima: Column, exponent: Column) -> Column:
        offset = call_function("shiftleft", lit(1), exponent)
        return transform(maxima, lambda x, i: greatest(x, get(maxima, i - offset)))

    return aggregate(
        index_range(ceil(log2(size(values))).cast("int")), values, scan_step
    )


def nested_literal(value: list | dict, schema: str) -> Column:
    """Encode a nested Python value as a single literal instead of one expression per element."""
    return from_json(lit(json.dumps(value)), schema)
