"""Tests that physical plans include the optimizations needed for large inputs."""

import inspect
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from reelstream import schemas
from reelstream.commands import COMMANDS
from reelstream.operators.panels import evaluate_panels
from reelstream.operators.series import Grid
from reelstream.plans.monitoring import market, store
from reelstream.plans.monitoring.panels import HOST
from reelstream.sources.tables import read_table
from tests.building import ORIGIN, make_df, make_poll, sample
from tests.comparing import data_folder


@pytest.fixture
def plan_of(spark, configure, capsys):
    """Return a function that captures a query's physical plan with auto-broadcast disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def explain(query):
        df = (
            COMMANDS[query](spark, data_folder("sf0.001"))
            if isinstance(query, str)
            else query
        )
        df.explain()
        return capsys.readouterr().out

    return explain


def test_pushes_down_filters_and_prunes_nested_columns(plan_of):
    plan = plan_of("genre_ratings")
    assert "GreaterThanOrEqual(vote_count,50)" in plan
    assert (
        "struct<genres:array<struct<name:string>>,vote_average:double,vote_count:int>"
        in plan
    )
    assert "GreaterThanOrEqual(release_date,1980-01-01)" in plan_of(
        "budget_revenue_trend"
    )


def test_dashboard_uses_two_scans_with_metric_and_time_pushdown(spark, plan_of):
    samples_df = read_table(spark, data_folder("sf0.001"), "metric_samples")
    grid = Grid(start=ORIGIN, end=ORIGIN + timedelta(hours=1))
    plan = plan_of(evaluate_panels(samples_df, list(HOST.values()), grid))
    assert plan.count("FileScan") == plan.count("GreaterThan(ts,") == 2
    assert "node_load1" in plan.split("PushedFilters")[1]
    assert "Join" not in plan and "Window" not in plan


def test_response_body_is_parsed_once(plan_of):
    plan = plan_of("coin_gauges")
    assert plan.count("from_json(ArrayType(ArrayType(") == plan.count("Exchange") == 1


def test_forward_fill_reuses_parsed_responses(spark, configure, plan_of):
    configure("spark.sql.adaptive.enabled", False)
    gauges_df = market.exporter_gauges(
        read_table(spark, data_folder("sf0.001"), "market_polls")
    )
    assert plan_of(gauges_df).count("from_json(ArrayType(ArrayType(") == 1


def test_ticks_are_exploded_only_after_final_shuffle(spark, plan_of):
    polls_df = make_df(
        spark, schemas.POLLS, [make_poll(0, [{"id": "a", "current_price": 2}])]
    )
    last_stage, earlier_stages = plan_of(market.exporter_gauges(polls_df)).split(
        "Exchange", 1
    )
    assert "explode(array_insert(ticks" in last_stage
    assert "explode(array_insert(ticks" not in earlier_stages


def test_time_range_prunes_store_partitions_on_both_bounds(spark, plan_of, tmp_path):
    rows = [sample("node_load1", 86_400 * day, 1.0) for day in range(-2, 3)]
    store.insert_samples(str(tmp_path), make_df(spark, schemas.SAMPLES, rows))
    grid = Grid(start=ORIGIN, end=ORIGIN + timedelta(hours=1))
    plan = plan_of(COMMANDS["instant_values"](spark, str(tmp_path), grid=grid))
    partition_filters = plan.split("PartitionFilters")[1].split("PushedFilters")[0]
    assert ">= 2024-02-29" in partition_filters and "<= 2024-03-01" in partition_filters
    columns = pq.ParquetFile(next(tmp_path.glob("samples.parquet/*/*.parquet"))).schema
    assert [column.physical_type for column in columns if column.name == "ts"] == [
        "INT64"
    ]


def test_expensive_operations_are_not_recomputed(plan_of):
    assert plan_of("budget_vs_revenue").count("Join") == 1
    assert "metric_samples" not in plan_of("market_cap_ranking")
    assert "shard" in plan_of("ratings_via_links")
