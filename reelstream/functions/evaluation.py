"""Helpers for controlling which expressions are evaluated and how often."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct, when


def evaluate_once(**columns: Column) -> Column:
    """Wrap columns for a ``select`` so they are evaluated exactly once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference, which multiplies parsing cost. It never inlines generator output, so the columns
    are passed through a single-row generator. Use at most once per ``select``.
    """
    return inline(
        array(struct([column.alias(name) for name, column in columns.items()]))
    )


def case_when(selector: Column, cases: Sequence[tuple[Sequence, Column]]) -> Column:
    """Build a CASE expression on ``selector``; the cases must cover every possible value."""
    *branches, (_, result) = cases
    for values, expression in branches:
        result = when(selector.isin(*values), expression).otherwise(result)
    return result


def group_by_setting(
    values: Iterable, key_func: Callable[..., Hashable]
) -> list[tuple[Hashable, list]]:
    """Group values by the setting ``key_func`` returns, so each group can share a CASE branch."""
    groups = defaultdict(list)
    for value in values:
        groups[key_func(value)].append(value)
    return list(groups.items())
