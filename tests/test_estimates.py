"""Tests that sketch-based estimates are within tolerance of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from reelstream.plain_sql import load_statements
from reelstream.plans.catalogue.ratings import approx_genre_audience
from reelstream.plans.monitoring import fleet
from tests.building import make_named_entities, make_messy_samples, sample, write_tables
from tests.comparing import data_folder, collect_rows, run_sql

STATEMENTS = load_statements()
NEW_YEAR_2024 = 1704067200


@pytest.fixture(scope="module", params=["odd", "shared"])
def folder(request, tmp_path_factory):
    if request.param == "shared":
        return data_folder("sf0.01")
    high_cardinality_samples = [
        sample("requests", 0, float(n), path=str(n)) for n in range(30_000)
    ]
    ratings = [(n % 20_000, n % 3, 4.0, NEW_YEAR_2024 - n % 2) for n in range(50_000)]
    return write_tables(
        tmp_path_factory.mktemp("estimates"),
        metric_samples=make_messy_samples() + high_cardinality_samples,
        ratings=[*ratings, (None, 0, 4.0, 0), (1, 0, None, 0), (1, 0, 4.0, None)],
        movies_metadata=[
            {"id": 0, "genres": make_named_entities("a", "a", None)},
            {"id": 1, "genres": make_named_entities("a", "A")},
        ],
    )


def assert_close_counts(estimates, exact):
    actual, expected = (
        {row[:3]: row[3] for row in collect_rows(result)}
        for result in (estimates, exact)
    )
    assert actual == pytest.approx(expected, rel=0.05, abs=2)
    assert min(actual.values()) >= 1


def test_genre_audience(spark, folder):
    exact = run_sql(STATEMENTS["exact_genre_audience"], folder)
    assert_close_counts(approx_genre_audience(spark, folder), exact)


def test_series_cardinality(spark, folder):
    exact = run_sql(STATEMENTS["exact_series_cardinality"], folder)
    assert_close_counts(fleet.approx_series_cardinality(spark, folder), exact)


def test_metric_percentiles(spark, folder):
    exact = dict(collect_rows(run_sql(STATEMENTS["sorted_finite_values"], folder)))
    estimates = collect_rows(fleet.approx_metric_percentiles(spark, folder))
    actual = {metric: stats for metric, *stats in estimates}
    assert actual.keys() == exact.keys()
    for metric, values in exact.items():
        assert actual[metric][:3] == [len(values), values[0], values[-1]]
        for quantile, estimate in zip((0.5, 0.95, 0.99), actual[metric][3:]):
            low_rank = bisect_left(values, estimate)
            high_rank = bisect_right(values, estimate)
            assert low_rank < high_rank
            assert low_rank <= (quantile + 0.005) * len(values) and high_rank >= (
                quantile - 0.005
            ) * len(values)
