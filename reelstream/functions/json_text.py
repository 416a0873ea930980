"""Parse JSON strings whose schema is not known in advance."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zip_with,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def is_json_array(text: Column) -> Column:
    """Check whether JSON text starts with ``[``, ignoring leading whitespace."""
    return text.rlike(r"\A\s*+\[")


def extract_array_field(text: Column, field: str) -> Column:
    """Extract a field from each JSON array element as a variant; return null for non-arrays.

    Elements that are not objects or lack the field yield null.
    """
    schema = f"array<struct<`{field}`:variant>>"
    as_variant = try_variant_get(try_parse_json(text), "$", schema)
    duplicate_key_fallback = when(is_json_array(text), from_json(text, schema))
    return coalesce(as_variant, duplicate_key_fallback)[field]


def top_level_items(text: Column) -> Column:
    """Return a JSON array's elements as strings, or any other JSON value as a single item.

    Returns null unless the input is exactly one strict JSON value. Spark's parser stops after
    the first value and returns partial results for malformed input, so the text is wrapped in an
    array with a trailing sentinel. The sentinel is the input's hash, which the input cannot forge.
    It is parsed as the second and last element only if the input is one well-formed value.
    """
    array_json = when(is_json_array(text), text).otherwise(
        concat(lit("["), text, lit("]"))
    )
    sentinel = xxhash64(text).cast("string")
    envelope = concat(lit("["), array_json, lit(',["'), sentinel, lit('"]]'))

    def extract_if_valid(parsed: Column) -> Column:
        items = get(parsed, 0)
        has_sentinel = (size(parsed) == 2) & (get(parsed, 1) == array(sentinel))
        return when(has_sentinel & (is_json_array(text) | (size(items) == 1)), items)

    return transform(
        array(from_json(envelope, "array<array<string>>", STRICT_JSON_OPTIONS)),
        extract_if_valid,
    )[0]


def nullify_stringified_objects(items: Column, array_json: Column) -> Column:
    """Replace stringified JSON objects in an array's :func:`top_level_items` with null.

    Stringified fields require escaping, so only inputs containing a backslash are reparsed.
    """
    masked_items = from_json(
        regexp_replace(array_json, _JSON_STRING_PATTERN, '""'), "array<string>"
    )
    non_strings = zip_with(
        items, masked_items, lambda item, masked: when(masked != "", item)
    )
    return when(array_json.contains("\\"), non_strings).otherwise(items)
