"""Evaluate panel formulas over readings, per series or aggregated across groups of series."""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    explode,
    isnan,
    lit,
    max_by,
    when,
)

from reelstream.functions.evaluation import case_when, evaluate_once, group_by_setting
from reelstream.functions.labels import keep_labels, key_label
from reelstream.functions.numbers import round_for_comparison, max_skipping_nan
from reelstream.operators.series import Grid, Reading, evaluate_readings

# Columns that identify one line (output series) of a panel.
PANEL_SERIES_KEY = ("panel", "job", "instance", "label_key")

_TARGET_LABELS = ("job", "instance")

_CROSS_SERIES_AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "sum": F.sum,
    "avg": avg,
    "min": F.min,
    "max": max_skipping_nan,
    "count": lambda value: F.sum(when(value.isNotNull(), 1.0)),
}


@dataclass(frozen=True)
class Thresholds:
    """A base colour and ``(lower bound, colour)`` steps in ascending order."""

    base: str = "green"
    steps: tuple[tuple[float, str], ...] = ()

    def colour(self, value: Column) -> Column:
        """Return the colour for a value. Lower bounds are inclusive."""
        colour = lit(self.base)
        for bound, name in self.steps:
            colour = when(round_for_comparison(value) >= bound, name).otherwise(colour)
        return colour


def _identity(value: Column) -> Column:
    return value


@dataclass(frozen=True)
class Panel:
    """A named formula over one or more readings.

    Attributes:
        name: The name written to the ``panel`` column.
        readings: The formula's operands. A line has a value only at steps where all are non-null.
        formula: A function that takes one column per reading.
        by: The labels to group series by, which may include ``job`` and ``instance``; all others
            are dropped. With ``None``, series are not aggregated and readings match on all labels.
        across: The cross-series aggregate: ``sum``, ``avg``, ``min``, ``max`` or ``count``.
        thresholds: The colour thresholds for the panel's values.
    """

    name: str
    readings: Sequence[Reading]
    formula: Callable[..., Column] = _identity
    by: Sequence[str] | None = None
    across: str = "sum"
    thresholds: Thresholds = Thresholds(steps=((80, "red"),))

    @property
    def mixes_series(self) -> bool:
        """Whether a value depends on more than one series, and so needs another shuffle."""
        return self.by is not None or len(self.readings) > 1


def collect_readings(panels: Sequence[Panel]) -> list[Reading]:
    """Return all readings of the panels, in the order :func:`combine` expects."""
    return [reading for panel in panels for reading in panel.readings]


def evaluate_panels(
    samples: DataFrame, panels: Sequence[Panel], grid: Grid
) -> DataFrame:
    """Compute the ``value`` and formula ``operands`` of every panel line at every step ``t``.

    Regardless of the number of panels, the samples are scanned at most twice: once for panels
    that combine series, and once for those that don't and can skip that shuffle.
    """
    results = []
    for mixes_series, finalize in ((False, _apply_formulas), (True, combine)):
        if selected := [
            panel for panel in panels if panel.mixes_series == mixes_series
        ]:
            results.append(
                finalize(
                    evaluate_readings(samples, collect_readings(selected), grid),
                    selected,
                )
            )
    return reduce(DataFrame.unionByName, results)


def combine(values: DataFrame, panels: Sequence[Panel]) -> DataFrame:
    """Aggregate the values of ``collect_readings(panels)`` into panel lines.

    A single aggregation groups series and matches operands, with partial aggregation before the
    shuffle. For ungrouped series, each operand has one value, which ``min`` returns unchanged.
    """
    operand_indices = [
        index for panel in panels for index in range(len(panel.readings))
    ]
    operand_index = lit(operand_indices)[col("reading")]
    agg_groups = _group_panel_names(
        panels, lambda p: "min" if p.by is None else p.across
    )

    def aggregate_operand(index: int) -> Column:
        value = when(operand_index == index, col("value"))
        return case_when(
            col("panel"),
            [
                (names, _CROSS_SERIES_AGGREGATES[agg](value))
                for agg, names in agg_groups
            ],
        )

    non_null_count = sum(
        col("operands")[index].isNotNull().cast("int") for index in set(operand_indices)
    )
    lines = (
        _with_line(values, panels)
        .groupBy(*PANEL_SERIES_KEY, "t")
        .agg(
            array(
                [aggregate_operand(index) for index in range(max(operand_indices) + 1)]
            ).alias("combined")
        )
        .select(*PANEL_SERIES_KEY, "t", evaluate_once(operands=col("combined")))
        .filter(
            non_null_count == _by_panel(panels, lambda panel: lit(len(panel.readings)))
        )
    )
    return _with_value(lines, panels)


def map_series_to_lines(series: DataFrame, panels: Sequence[Panel]) -> DataFrame:
    """Return one row per series and panel line that uses it, rekeyed to ``PANEL_SERIES_KEY``."""
    readings = enumerate(collect_readings(panels))
    matches = array(
        [when(reading.selects(key_label), index) for index, reading in readings]
    )
    return _with_line(
        series.withColumn("reading", explode(array_compact(matches))), panels
    )


def get_latest_valid_points(
    points: DataFrame, *extra_group_cols: str | Column
) -> DataFrame:
    """Return the ``t`` and ``value`` of the latest non-NaN point for each panel line."""
    return (
        points.filter(~isnan("value"))
        .groupBy(*PANEL_SERIES_KEY, *extra_group_cols)
        .agg(F.max("t").alias("t"), max_by("value", "t").alias("value"))
    )


def threshold_color(panels: Sequence[Panel]) -> Column:
    """Map each row's ``value`` to a ``color`` using the thresholds of its ``panel``."""
    return _by_panel(panels, lambda panel: panel.thresholds.colour(col("value"))).alias(
        "color"
    )


def _apply_formulas(values: DataFrame, panels: Sequence[Panel]) -> DataFrame:
    return _with_value(
        _with_panel(values, panels).withColumn("operands", array("value")), panels
    )


def _with_panel(values: DataFrame, panels: Sequence[Panel]) -> DataFrame:
    panel_names = [panel.name for panel in panels for _ in panel.readings]
    return values.withColumn("panel", lit(panel_names)[col("reading")])


def _with_line(values: DataFrame, panels: Sequence[Panel]) -> DataFrame:
    groupings = _group_panel_names(
        panels, lambda p: None if p.by is None else tuple(p.by)
    )
    key_exprs = {
        column: case_when(
            col("panel"),
            [(names, _grouping_column(by, column)) for by, names in groupings],
        )
        for column in (*_TARGET_LABELS, "label_key")
    }
    return _with_panel(values, panels).withColumns(key_exprs)


def _with_value(lines: DataFrame, panels: Sequence[Panel]) -> DataFrame:
    def apply_formula(panel: Panel) -> Column:
        return panel.formula(
            *[col("operands")[index] for index in range(len(panel.readings))]
        )

    return lines.select(
        *PANEL_SERIES_KEY,
        "t",
        "operands",
        _by_panel(panels, apply_formula).alias("value"),
    )


def _by_panel(panels: Sequence[Panel], expr_fn: Callable[[Panel], Column]) -> Column:
    return case_when(col("panel"), [([panel.name], expr_fn(panel)) for panel in panels])


def _group_panel_names(
    panels: Sequence[Panel], key_fn: Callable[[Panel], Hashable]
) -> list[tuple[Hashable, list[str]]]:
    return [
        (key, [panel.name for panel in group])
        for key, group in group_by_setting(panels, key_fn)
    ]


def _grouping_column(by: Sequence[str] | None, column: str) -> Column:
    """Return ``job``, ``instance`` or ``label_key`` restricted to the grouping labels."""
    if by is None or column in by:
        return col(column)
    if column in _TARGET_LABELS:
        return lit("")
    return keep_labels([name for name in by if name not in _TARGET_LABELS])
