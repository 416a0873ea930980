"""Column expressions for metric label sets.

Samples store their labels as a JSON object, so equal sets can serialize differently. Operators
identify a series by its *label key* instead: the ``name=value`` pairs, sorted by name and joined
by commas, with those two separators percent-encoded inside names and values. A key is unambiguous
and, unlike a map, can be used as a sort or join key.
"""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get_json_object,
    instr,
    lit,
    map_concat,
    map_entries,
    map_from_arrays,
    map_from_entries,
    map_keys,
    nullif,
    repeat,
    replace,
    sequence,
    size,
    sort_array,
    substr,
    substring_index,
    to_json,
    transform,
    transform_keys,
    when,
)

# Prefix added to a series label whose name collides with a target label.
COLLISION_PREFIX = "exported_"

_ESCAPES = {"%": "%25", ",": "%2C", "=": "%3D"}


def parse_labels(labels_json: Column | str) -> Column:
    """Parse a JSON object of labels into a map."""
    return from_json(labels_json, "map<string,string>")


@cache
def json_label(name: str) -> Column:
    """Extract a label value from a sample's ``labels`` JSON, or '' if absent."""
    return coalesce(get_json_object("labels", f"$['{name}']"), lit(""))


def label_matches(label: Column, pattern: str) -> Column:
    """Check whether a label value fully matches a regular expression."""
    return label.rlike(rf"\A(?:{pattern})\z")


def sort_labels(labels: Column) -> Column:
    """Sort a label map's entries by name."""
    return map_from_entries(sort_array(map_entries(labels)))


def canonicalize_json(labels_json: Column | str) -> Column:
    """Canonicalize label JSON so that equal label sets serialize identically."""
    return to_json(sort_labels(parse_labels(labels_json)))


def to_label_key(labels: Column) -> Column:
    """Serialize a label map as a label key."""

    def format_pair(entry: Column) -> Column:
        return concat(
            _percent_encode(entry["key"]), lit("="), _percent_encode(entry["value"])
        )

    return concat_ws(",", transform(sort_array(map_entries(labels)), format_pair))


@cache
def label_key() -> Column:
    """Build a sample's ``label_key`` from its ``labels`` JSON."""
    key = when(col("labels") == "{}", "").otherwise(
        to_label_key(parse_labels("labels"))
    )
    return key.alias("label_key")


@cache
def key_label(name: str) -> Column:
    """Extract a label value from a series' ``label_key``, or '' if absent."""
    return _percent_decode(substring_index(_extract_label_pair(name), "=", -1))


def keep_labels(names: Sequence[str]) -> Column:
    """Restrict a series' ``label_key`` to the given labels."""
    return concat_ws(
        ",", *[nullif(_extract_label_pair(name), lit("")) for name in sorted(names)]
    )


@cache
def labels_text() -> Column:
    """Decode ``label_key`` into a human-readable ``labels`` column, e.g. ``cpu=0,mode=idle``."""
    key = col("label_key")
    return when(key.contains("%"), _percent_decode(key)).otherwise(key).alias("labels")


def with_target_labels(labels: Column, target_labels: Mapping[str, Column]) -> Column:
    """Merge target labels into a label map.

    On a name collision, ``COLLISION_PREFIX`` is prepended to the existing label until it is unique.
    """

    def resolve_collision(name: Column, _: Column) -> Column:
        candidates = transform(
            sequence(lit(1), size(labels)),
            lambda n: concat(repeat(lit(COLLISION_PREFIX), n), name),
        )
        unique_name = array_except(candidates, map_keys(labels))[0]
        return when(name.isin(*target_labels), unique_name).otherwise(name)

    target_map = map_from_arrays(
        lit(list(target_labels)), array(*target_labels.values())
    )
    return map_concat(transform_keys(labels, resolve_collision), target_map)


def _extract_label_pair(name: str) -> Column:
    """Extract ``name=value`` from ``label_key``; '' if absent. Avoids regex as it runs per step."""
    key = col("label_key")
    start = instr(concat(lit(","), key), f",{name.translate(str.maketrans(_ESCAPES))}=")
    return when(start == 0, "").otherwise(substring_index(substr(key, start), ",", 1))


def _percent_encode(text: Column) -> Column:
    for character, code in _ESCAPES.items():
        text = replace(text, lit(character), lit(code))
    return text


def _percent_decode(text: Column) -> Column:
    for character, code in reversed(_ESCAPES.items()):
        text = replace(text, lit(code), lit(character))
    return text
