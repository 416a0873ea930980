"""Tests that operators that partition large groups match a single pass over each group."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from reelstream.operators.carry import forward_fill
from reelstream.operators.joins import salted_join
from reelstream.operators.ordering import rank_descending
from reelstream.operators.runs import find_runs
from tests.building import INF, at, make_df
from tests.comparing import assert_rows

TINY_BLOCK = timedelta(seconds=10)


def test_forward_fill_across_time_blocks(spark):
    rng = random.Random(4)
    updates = [
        (
            source,
            series,
            second,
            rng.choice([None, second]),
            rng.choice([None, None, -second]),
        )
        for source in "abc"
        for series in "xy"
        for second in sorted(rng.sample(range(40, 400), 15))
    ]
    ticks = [
        (source, second) for source in "abd" for second in rng.choices(range(350), k=40)
    ]
    ticks += [(source, second) for source, _, second, _, _ in updates[:5]]

    def get_latest_values(source, series, as_of):
        history = [
            row[3:]
            for row in updates
            if row[:2] == (source, series) and row[2] <= as_of
        ]
        return [
            next((v for v in reversed(column) if v is not None), None)
            for column in zip(*history)
        ]

    result_df = forward_fill(
        make_df(
            spark,
            "source string, series string, time timestamp, u int, v int",
            [
                (source, series, at(second), u, v)
                for source, series, second, u, v in updates
            ],
        ),
        make_df(
            spark,
            "source string, time timestamp",
            [(source, at(s)) for source, s in ticks],
        ),
        source="source",
        series=["series"],
        time="time",
        values=["u", "v"],
        block=TINY_BLOCK,
    )
    expected = [
        (source, series, at(as_of), *values)
        for source, as_of in set(ticks)
        for series in "xy"
        if (values := get_latest_values(source, series, as_of))
    ]
    assert_rows(result_df, expected)


@pytest.mark.parametrize("gaps_matter", [False, True])
def test_find_runs_across_time_blocks(spark, gaps_matter):
    rng, rows, expected = random.Random(6), [], []
    for key in "ab":
        states = [n % 2 == 0 for n in range(30) for _ in range(rng.choice([1, 2, 35]))]
        points = [
            (s, state) for s, state in enumerate(states) if s % 97 > 20 and s % 31
        ]
        rows += [(key, at(second), state, second % 7) for second, state in points]

        def get_run_key(indexed_point):
            index, (second, state) = indexed_point
            return state, second - index if gaps_matter else 0

        for (state, _), run in groupby(enumerate(points), get_run_key):
            offsets = [second for _, (second, _) in run]
            values = [second % 7 for second in offsets]
            span = (at(offsets[0]), at(offsets[-1]), len(offsets))
            expected.append((key, state, *span, min(values), max(values)))
    runs_df = find_runs(
        make_df(spark, "key string, time timestamp, ok boolean, value int", rows),
        ["key"],
        time=col("time"),
        value=col("value"),
        state=col("ok"),
        max_gap=timedelta(seconds=1) if gaps_matter else None,
        block=TINY_BLOCK,
    )
    assert_rows(
        runs_df.select("key", "state", "first", "last", "length", "low", "high"),
        expected,
    )


def test_rank_descending_across_value_buckets(spark):
    values = [
        INF,
        INF,
        1e308,
        9.0,
        9.0,
        9.001,
        4.0,
        1e-300,
        0.0,
        -0.0,
        -1e-9,
        -5.0,
        -INF,
    ]
    rows = [(group, value) for group in (1, 2) for value in values[group:]]
    ranked_df = rank_descending(
        make_df(spark, "g int, x double", rows), ["g"], "x", "rank"
    )
    assert_rows(
        ranked_df, [(g, x, 1 + sum(other > x for other in values[g:])) for g, x in rows]
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = [1] * 50 + [None] * 20 + [9] * 20 + [2, 3]
    skewed_df = make_df(spark, "n int, key int", enumerate(keys))
    lookup_df = make_df(
        spark, "key int, name string", [(1, "hot"), (2, "cold"), (4, "unused")]
    )
    result_df = salted_join(
        skewed_df, lookup_df, "key", how, salt_by="n", rows_per_shard=8
    )
    assert_rows(result_df, skewed_df.join(lookup_df, "key", how))
