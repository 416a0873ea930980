"""Test that every query expressible in SQL returns the same result as its reference SQL."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from reelstream import schemas
from reelstream.commands import COMMANDS
from reelstream.plain_sql import load_statements
from reelstream.session import isolated_session
from tests.building import (
    make_named_entities,
    make_messy_polls,
    make_messy_samples,
    write_tables,
)
from tests.comparing import assert_matches_sql, data_folder

STATEMENTS = load_statements()
COMMANDS_WITH_SQL = sorted(STATEMENTS.keys() & COMMANDS.keys())


def make_messy_catalogue(rng: random.Random) -> dict[str, list]:
    """Generate synthetic tables with nulls, ties, duplicates and boundary values."""

    def sample_entities(*names: str | None) -> list | None:
        entities = make_named_entities(
            *rng.choices(names, k=rng.randint(0, len(names)))
        )
        return rng.choices([entities, entities + [None], None], [8, 1, 1])[0]

    movies = [
        {
            "id": movie_id,
            "title": rng.choice(["Twin", "twin", None]),
            "release_date": rng.choice(
                [
                    date(1980, 1, 1),
                    date(2010, 1, 1),
                    date(2010, 1, 2),
                    date(2020, 12, 31),
                    None,
                ]
            ),
            "budget": rng.choice(
                [0, 10**6, 2 * 10**6, 5 * 10**7, 64 * 10**6 + 1, None]
            ),
            "revenue": rng.choice(
                [0, 2 * 10**6, 3_000_100, 3 * 10**9, 3 * 10**9, None]
            ),
            "runtime": rng.choice([0.0, 60.0, 69.0, 100.1, 240.0, 240.5, None]),
            "popularity": rng.choice([1.5, 2.5, None]),
            "vote_average": rng.choice([0.0, 6.1, 6.15, 7.5, 8.3, None]),
            "vote_count": rng.choice([49, 50, 100, 100, 5000, None]),
            "original_language": rng.choice(["en", "EN", None]),
            "belongs_to_collection": rng.choice(
                [*make_named_entities("Saga", "saga ", None), None]
            ),
            "genres": sample_entities("Drama", "Action", "drama", "Horror", None),
            "production_companies": sample_entities(
                "Caf\u00e9", "Cafe\u0301", "Zed", None
            ),
        }
        for movie_id in range(-5, 900)
    ]
    mixed_type_json = (
        '[{"name": "a"}, {"name": "\\u0061"}, 5, null, {"x": {"name": "b"}}]'
    )
    keyword_values = [mixed_type_json, "{}", None]
    return {
        "movies_metadata": movies,
        "credits": [
            (movie_id, sample_entities(*"ABCDEFGHIJKLMé", None), None)
            for movie_id in range(40, 950)
        ],
        "keywords": [
            (movie_id, rng.choice(keyword_values)) for movie_id in range(850, 950)
        ],
        "links": [
            (movie_id, "01", rng.choice([1, 2, 5000, None])) for movie_id in range(8)
        ],
        "ratings": [
            (
                rng.choice([*range(25), None]),
                rng.choice([*range(12), 5000, None]),
                rng.choice([0.5, 3.75, 4.0, 10.0, None]),
                rng.choice([1_700_000_000, None]),
            )
            for _ in range(1800)
        ],
    }


@pytest.fixture(scope="module")
def rough_folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("rough"),
        **make_messy_catalogue(random.Random(3)),
        metric_samples=make_messy_samples(),
        market_polls=make_messy_polls(),
        coin_watchlist=[("bravo",), ("bravo",), ("KILO",), (" zulu",), ("",)],
    )


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(schemas.TABLES, [])
    )


def compare_selected(request, session, data_dir):
    """Run the requesting fixture's comparisons concurrently; return completed futures by query name."""

    def compare(name):
        return assert_matches_sql(
            COMMANDS[name](session, data_dir), STATEMENTS[name], data_dir
        )

    dependent_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in dependent_tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, name) for name in query_names}


@pytest.fixture(scope="module")
def on_shared_tables(request, spark):
    return compare_selected(request, spark, data_folder("sf0.01"))


@pytest.fixture(scope="module")
def on_rough_rows(request, spark, rough_folder):
    session = isolated_session(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return compare_selected(request, session, rough_folder)


@pytest.mark.parametrize("name", COMMANDS_WITH_SQL)
def test_matches_sql_on_shared_tables(on_shared_tables, name):
    assert on_shared_tables[name].result() > 0


@pytest.mark.parametrize("name", COMMANDS_WITH_SQL)
def test_matches_sql_on_messy_data_with_auto_broadcast_disabled(on_rough_rows, name):
    assert on_rough_rows[name].result() > 0


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("actor_influence", 0),
        ("alert_episodes", 0),
        ("analytics_report", 6),
        ("catalogue_integrity_audit", 8),
        ("catalogue_sql_script", 16),
        ("costar_groups", 0),
        ("dashboard_validation", 0),
        ("delivery_to_report", 0),
        ("host_dashboard", 0),
        ("host_tiles", 0),
        ("import_keywords", 0),
        ("import_ratings", 0),
        ("merge_late_samples", 0),
        ("merge_new_movies", 0),
        ("rating_prediction", 0),
        ("retained_history", 0),
        ("revenue_prediction", 0),
        ("sample_store_load", 0),
        ("store_to_dashboards", 0),
        ("time_slider_frames", 0),
    ],
)
def test_jobs_accept_empty_tables(spark, empty_folder, name, rows):
    assert COMMANDS[name](spark, empty_folder).count() == rows
