"""Trailing windows over time series, without a range join or a window over a whole series.

Each series is packed into time blocks, along with the lookback samples needed by each block's
first steps. The window for each step is then a slice of that array, with no further shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import reduce
from itertools import starmap
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    try_element_at,
    unix_millis,
    when,
)

from reelstream.functions import reducers
from reelstream.functions.evaluation import case_when, evaluate_once, group_by_setting
from reelstream.functions.labels import json_label, key_label
from reelstream.functions.times import (
    ceil_to,
    floor_to,
    timestamp_literal,
    to_millis,
    utc_day,
)
from reelstream.operators.packing import (
    BLOCK_DURATION,
    SERIES_KEY,
    is_first_copy,
    pack_samples,
)

# Maximum age at which a series' latest sample still counts as its current value.
LOOKBACK = timedelta(minutes=5)


@dataclass(frozen=True)
class Grid:
    """The times at which series are evaluated: all multiples of ``step`` since the epoch.

    Attributes:
        step: The interval between steps.
        start: The earliest step, if any. The first windows still include older samples.
        end: The latest step, if any.
        block: The duration of each packed block. Affects performance only, never results.
    """

    step: timedelta = timedelta(seconds=15)
    start: datetime | None = None
    end: datetime | None = None
    block: timedelta = BLOCK_DURATION

    def __post_init__(self) -> None:
        if to_millis(self.step) <= 0 or to_millis(self.block) <= 0:
            raise ValueError("step and block must be at least one millisecond")


UNBOUNDED_GRID = Grid()


@dataclass(frozen=True)
class Reading:
    """A series selector and window reducer, evaluated at every step ``t``.

    Attributes:
        metric: The metric to read, or ``None`` for all.
        reducer: The function from :mod:`reelstream.functions.reducers` that computes the value.
        range: The window length. The window contains the samples in ``(t - range, t]``.
        labels: The label values a series must match, keyed by label name.
        offset: How far to shift the window back: the series is read as of ``t - offset``.
    """

    metric: str | None = None
    reducer: Callable[[], Column] = reducers.newest
    range: timedelta = LOOKBACK
    labels: Mapping[str, str] = field(default_factory=dict)
    offset: timedelta = timedelta(0)

    def __post_init__(self) -> None:
        if to_millis(self.range) <= 0 or to_millis(self.offset) < 0:
            raise ValueError("a reading needs a positive range and cannot look ahead")

    @property
    def reach(self) -> timedelta:
        """The total lookback: the window length plus the offset."""
        return self.range + self.offset

    def selects(self, get_label: Callable[[str], Column] | None = None) -> Column:
        """Build a predicate that matches the metric and, if ``get_label`` is given, the labels."""
        conditions = (
            [get_label(name) == value for name, value in self.labels.items()]
            if get_label
            else []
        )
        return reduce(
            and_, conditions, col("metric") == self.metric if self.metric else lit(True)
        )


def evaluate_readings(
    samples: DataFrame, readings: Sequence[Reading], grid: Grid
) -> DataFrame:
    """Compute each reading's ``value`` for every series and step ``t`` where it is defined.

    The ``reading`` column is an index into ``readings``. The samples are scanned and packed once
    for all readings.
    """
    return reduce_windows(build_trailing_windows(samples, readings, grid), readings)


def build_trailing_windows(
    samples: DataFrame, readings: Sequence[Reading], grid: Grid
) -> DataFrame:
    """Build one window per ``reading``, series and step, for callers with their own reducer."""
    packs = pack_samples(
        filter_samples(samples, readings, grid),
        explode_block_starts(readings, grid.block),
    )
    return build_sliding_windows(packs, readings, grid)


def filter_samples(
    samples: DataFrame, readings: Sequence[Reading], grid: Grid
) -> DataFrame:
    """Filter to the samples the readings need on the grid, pruning any UTC ``day`` partitions."""
    metrics = {reading.metric for reading in readings}
    has_day = "day" in samples.columns
    if all(metrics):
        samples = samples.filter(
            reduce(or_, [col("metric") == name for name in sorted(metrics)])
        )
    if grid.start:
        lower_bound = timestamp_literal(
            grid.start - max(reading.reach for reading in readings)
        )
        samples = samples.filter(col("ts") > lower_bound)
        samples = (
            samples.filter(col("day") >= utc_day(lower_bound)) if has_day else samples
        )
    if grid.end:
        samples = samples.filter(col("ts") <= timestamp_literal(grid.end))
        samples = (
            samples.filter(col("day") <= utc_day(timestamp_literal(grid.end)))
            if has_day
            else samples
        )
    if not any(reading.labels for reading in readings):
        return samples
    # In a single filter, Spark would extract a label shared by readings before checking the metric.
    other_cols = [name for name in samples.columns if name != "labels"]
    candidates = samples.select(*other_cols, evaluate_once(labels=col("labels")))
    return candidates.filter(is_needed(readings)).select(samples.columns)


def is_needed(readings: Sequence[Reading]) -> Column:
    """Check whether a sample matches any of the readings."""
    return reduce(or_, [reading.selects(json_label) for reading in readings])


def explode_block_starts(readings: Sequence[Reading], block: timedelta) -> Column:
    """Explode a sample into the start time of each block where a reading of its metric needs it."""
    ms = unix_millis("ts")
    metrics = dict.fromkeys(reading.metric for reading in readings)

    def get_block_starts(offset: timedelta, lookback: timedelta) -> Column:
        first_block = floor_to(ms + to_millis(offset), block)
        return sequence(
            first_block, ms + (to_millis(lookback) - 1), lit(to_millis(block))
        )

    def max_lookback_per_offset(
        metric: str | None,
    ) -> tuple[tuple[timedelta, timedelta], ...]:
        spans = [
            (r.offset, r.reach)
            for r in readings
            if None in metrics or r.metric == metric
        ]
        return tuple(dict(sorted(spans)).items())

    cases = [
        (metric_names, reduce(array_union, starmap(get_block_starts, spans)))
        for spans, metric_names in group_by_setting(metrics, max_lookback_per_offset)
    ]
    return explode(case_when(col("metric"), cases))


def build_sliding_windows(
    packs: DataFrame, readings: Sequence[Reading], grid: Grid
) -> DataFrame:
    """Slice packs into one window per ``reading``, series and step ``t``, ready for a reducer.

    Each sample *enters* the window at one step and *leaves* it at a later one. The cumulative
    counts of entries and exits at each step give the slice bounds. For a current-value reading,
    the window is truncated to the latest sample, the only one its reducer uses.
    """
    step_ms = to_millis(grid.step)
    length_sql = "if(is_current, 1, come - gone)"
    entry_steps = _first_step_indices("offset_ms", step_ms)
    exit_steps = _first_step_indices("offset_ms + range_ms", step_ms)
    return (
        _with_steps(_explode_readings(packs, readings), grid)
        .select("*", evaluate_once(enters=entry_steps, leaves=exit_steps))
        .select(
            "*",
            evaluate_once(
                all_come=_cumulative_counts("enters"),
                all_gone=_cumulative_counts("leaves"),
            ),
        )
        .selectExpr("*", "posexplode(all_come) AS (index, come)")
        .selectExpr(
            "*", "all_gone[index] AS gone", f"first_t + index * {step_ms}L AS t_ms"
        )
        .filter("come - gone >= min_samples AND get(values, come - 1) IS NOT NULL")
        .selectExpr(
            "reading",
            *SERIES_KEY,
            "range_ms",
            "timestamp_millis(t_ms) AS t",
            "t_ms - offset_ms AS end_ms",
            f"slice(times, come - {length_sql} + 1, {length_sql}) AS times",
            f"slice(values, come - {length_sql} + 1, {length_sql}) AS values",
        )
    )


def reduce_windows(windows: DataFrame, readings: Sequence[Reading]) -> DataFrame:
    """Reduce each window to a ``value`` using its reading's reducer."""
    reducer_groups = group_by_setting(
        range(len(readings)), lambda index: readings[index].reducer
    )
    value = case_when(
        col("reading"), [(indices, reducer()) for reducer, indices in reducer_groups]
    )
    return windows.select("reading", *SERIES_KEY, "t", value.alias("value"))


def _explode_readings(packs: DataFrame, readings: Sequence[Reading]) -> DataFrame:
    """Return one row per pack and matching reading, with deduplicated ``times`` and ``values``.

    An end marker (null value) makes a current value stale immediately; other readings skip it.
    """

    def build_settings(index: int, reading: Reading) -> Column:
        return expr(f"""struct(
                {index} AS reading,
                {to_millis(reading.range)}L AS range_ms,
                {to_millis(reading.offset)}L AS offset_ms,
                {reading.reducer is reducers.newest} AS is_current,
                {2 if reading.reducer is reducers.rate else 1} AS min_samples
            )""")

    def should_keep(point: Column, index: Column) -> Column:
        return (col("is_current") | point["value"].isNotNull()) & is_first_copy(
            point, index
        )

    matches = [
        when(r.selects(key_label), build_settings(index, r))
        for index, r in enumerate(readings)
    ]
    return (
        packs.select("*", inline(array_compact(array(matches))))
        .select("*", evaluate_once(seen=F.filter("points", should_keep)))
        .select("*", evaluate_once(times=col("seen.ms"), values=col("seen.value")))
    )


def _with_steps(packs: DataFrame, grid: Grid) -> DataFrame:
    """Add ``first_t`` and the number of ``steps`` in the block whose window may hold a sample."""
    block, offset = col("block"), col("offset_ms")
    coverage_start = get("times", 0) + offset
    coverage_end = try_element_at("times", lit(-1)) + offset + col("range_ms") - 1
    first_t = ceil_to(
        greatest(block, coverage_start, _time_bound_ms(grid.start)), grid.step
    )
    max_t = least(
        block + (to_millis(grid.block) - 1), coverage_end, _time_bound_ms(grid.end)
    )
    num_steps = greatest(floor((max_t - first_t) / to_millis(grid.step)) + 1, lit(0))
    return packs.select("*", evaluate_once(first_t=first_t, steps=num_steps))


def _first_step_indices(delay_ms: str, step_ms: int) -> Column:
    """Return the index of the pack's first step at or after each sample's time plus a delay."""
    index_sql = f"ceil((ms + {delay_ms} - first_t) / {step_ms})"
    return expr(f"transform(times, ms -> greatest(0, least({index_sql}, steps)))")


def _cumulative_counts(indices: str) -> Column:
    """For each step, count the entries of a sorted array of step indices at or before it."""
    repeats_sql = (
        f"coalesce(get({indices}, n), steps) - coalesce(get({indices}, n - 1), 0)"
    )
    counts_sql = f"sequence(0, size({indices}))"
    return expr(
        f"flatten(transform({counts_sql}, n -> array_repeat(n, int({repeats_sql}))))"
    )


def _time_bound_ms(time: datetime | None) -> Column:
    return lit(to_millis(time) if time else None).cast("bigint")
