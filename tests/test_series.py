"""Tests for trailing windows, reducers and panels using synthetic time series."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from reelstream import schemas
from reelstream.functions import reducers
from reelstream.functions.times import EPOCH, to_millis
from reelstream.operators.panels import Panel, Thresholds, evaluate_panels
from reelstream.operators.series import (
    Grid,
    Reading,
    evaluate_readings,
    build_trailing_windows,
)
from reelstream.plans.monitoring.panels import HOST, build_database_panels
from tests.building import INF, NAN, ORIGIN, at, evaluate_expression, make_df, sample
from tests.comparing import assert_rows

MINUTE = timedelta(minutes=1)
AT_ONE_MINUTE = Grid(start=at(60), end=at(60))


def seconds(count):
    return timedelta(seconds=count)


@pytest.mark.parametrize(
    "grid",
    [
        Grid(),
        Grid(step=seconds(7), block=seconds(50)),
        Grid(step=seconds(400), block=seconds(90)),
        Grid(start=EPOCH - seconds(100), end=EPOCH + seconds(450), block=seconds(300)),
    ],
    ids=["default", "uneven", "sparse", "bounded"],
)
def test_trailing_windows_contain_exactly_the_samples_in_range(spark, grid):
    rng = random.Random(2)
    epoch_offset = (EPOCH - ORIGIN).total_seconds()
    times = [15_000 * step + rng.choice([-1, 0, 1]) for step in range(-60, 60)]
    times = [ms for ms in times if not 100_000 < ms < 500_000]
    rows = [sample("m", epoch_offset + ms / 1000, 1.0) for ms in times * 2]
    rows.append(sample("m", epoch_offset + 7, None))
    readings = [
        Reading(reducer=reducers.mean, range=seconds(45)),
        Reading(reducer=reducers.mean, range=seconds(310), offset=seconds(100)),
    ]
    start, end = (
        (to_millis(grid.start), to_millis(grid.end))
        if grid.start
        else (-(10**6), 2 * 10**6)
    )
    steps = [t for t in range(start, end + 1, 1000) if t % to_millis(grid.step) == 0]
    expected = [
        (index, t, window)
        for index, r in enumerate(readings)
        for t in steps
        if (
            window := [
                ms
                for ms in times
                if 0 <= t - to_millis(r.offset) - ms < to_millis(r.range)
            ]
        )
    ]
    windows_df = build_trailing_windows(
        make_df(spark, schemas.SAMPLES, rows), readings, grid
    )
    assert_rows(windows_df.selectExpr("reading", "unix_millis(t)", "times"), expected)


def test_instant_value_expires_after_lookback_or_staleness_marker(spark):
    rows = [sample("lone", 0, 1.0), sample("ended", 0, 2.0), sample("ended", 30, None)]
    values_df = evaluate_readings(
        make_df(spark, schemas.SAMPLES, rows), [Reading()], Grid()
    )
    expected = [("lone", at(s)) for s in range(0, 300, 15)] + [
        ("ended", at(0)),
        ("ended", at(15)),
    ]
    assert_rows(values_df.select("metric", "t"), expected)


def test_rate_handles_edge_cases(spark):
    cases = {
        "left edge is out": ({0: 0, 15: 115, 30: 130, 45: 145, 60: 160}, 1.0),
        "restart": ({15: 100, 30: 130, 45: 15, 60: 60}, 2.0),
        "fall before the window": ({0: INF, 15: 115, 30: 130, 45: 145, 60: 160}, 1.0),
        "never below zero": ({15: 0, 30: 15, 45: 30, 60: 45}, 0.75),
        "far edge gets half a gap": ({45: 100, 50: None, 60: 130}, 0.75),
        "NaN inside is no fall": ({15: 115, 30: NAN, 45: 145, 60: 160}, 1.0),
        "NaN at the end": ({45: 1, 60: NAN}, NAN),
        "one sample": ({60: 5}, None),
    }
    rows = [
        sample(name, *point)
        for name, (points, _) in cases.items()
        for point in points.items()
    ]
    reading = Reading(reducer=reducers.rate, range=MINUTE)
    rates_df = evaluate_readings(
        make_df(spark, schemas.SAMPLES, rows), [reading], AT_ONE_MINUTE
    )
    expected = [(name, rate) for name, (_, rate) in cases.items() if rate is not None]
    assert_rows(rates_df.select("metric", "value"), expected)


def test_panel_label_matching_aggregation_and_division(spark):
    rows = [
        sample("node_memory_SwapFree_bytes", 50, 0.0),
        sample("node_memory_SwapTotal_bytes", 55, 0.0),
        sample("node_memory_MemAvailable_bytes", 60, 1.0, bank="0"),
        sample("node_memory_MemTotal_bytes", 60, 4.0, bank="1"),
        *(
            sample("pg_locks_count", 60, v, mode=str(n))
            for n, v in enumerate([0.0, NAN, 7.0])
        ),
    ]
    locks = Reading("pg_locks_count")
    panels = [
        HOST["swap_used_pct"],
        HOST["memory_used_pct"],
        build_database_panels()["lock_series"],
        *(Panel(agg, [locks], by=[], across=agg) for agg in ("min", "max", "sum")),
    ]
    points_df = evaluate_panels(
        make_df(spark, schemas.SAMPLES, rows), panels, AT_ONE_MINUTE
    )
    expected = {
        "swap_used_pct": NAN,
        "lock_series": 3.0,
        "min": 0.0,
        "max": 7.0,
        "sum": NAN,
    }
    assert_rows(points_df.select("panel", "value"), expected.items())


def test_colour_thresholds_are_inclusive_lower_bounds(spark):
    colour = Thresholds(steps=((10, "yellow"), (50, "red"))).colour(col("x"))
    values = [-INF, 9.999, 9.9999999, 10.0, 50.0, INF]
    assert evaluate_expression(spark, "double", values, colour) == [
        name for name in ("green", "yellow", "red") for _ in range(2)
    ]


def test_grid_requires_positive_step():
    with pytest.raises(ValueError, match="step"):
        Grid(step=timedelta(0))
