"""Tests that write jobs limit shuffles, sorts and broadcasts so they scale to large inputs."""

import re
from pathlib import Path
from threading import Lock
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from reelstream import frames, schemas
from reelstream.operators.centrality import membership_centrality
from reelstream.operators.series import UNBOUNDED_GRID, Reading, filter_samples
from reelstream.plans.monitoring import dashboards, market, overview, store
from reelstream.sources import tables
from reelstream.streaming import collection, series
from reelstream.streaming.stream import StreamOptions, Until
from tests import brute_force
from tests.building import (
    at,
    make_df,
    write_landing_file,
    make_poll,
    sample,
    write_tables,
)
from tests.comparing import assert_rows

UNTIL_END_OF_INPUT = StreamOptions(until=Until.END_OF_INPUT)

# Two synthetic polls, one on each side of midnight.
POLLS = [
    make_poll(second, [{"id": "a", "symbol": "a", "current_price": 2}])
    for second in (580, 610)
]


class RecordedWrite(NamedTuple):
    """The output path, physical plan and session config of a Parquet write."""

    path: Path
    plan: str
    settings: dict[str, str]


@pytest.fixture
def writes(configure, monkeypatch, capsys):
    """Record every Parquet write in a test, with automatic broadcast joins disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    recorded = []
    stdout_lock = Lock()
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, *args, **kwargs):
        with stdout_lock:
            writer._df.explain()
            recorded.append(
                RecordedWrite(
                    Path(path), capsys.readouterr().out, writer._spark.conf.getAll
                )
            )
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return recorded


def assert_unsorted(write: RecordedWrite) -> None:
    """Assert that a partitioned write has enough concurrent writers for Spark to skip the sort."""
    max_writers = int(write.settings.get("spark.sql.maxConcurrentOutputFileWriters", 0))
    assert 1 < len(list(write.path.glob("*=*"))) < max_writers


def split_sizes(writes: list[RecordedWrite]) -> list[str | None]:
    """Return the maximum input split size for each write, or None if the job did not set one."""
    return [write.settings.get("spark.sql.files.maxPartitionBytes") for write in writes]


def test_centrality_broadcast_limit_applies_across_iterations(spark, writes):
    casts = [{1, 2}, {2, 3}, {2, 4, 5}]
    rows = [(group, member) for group, cast in enumerate(casts) for member in cast]
    memberships_df = make_df(spark, "group bigint, member bigint", rows)
    scores_df = membership_centrality(memberships_df, max_broadcast_members=10)
    assert_rows(scores_df, brute_force.actor_influence(casts), tolerance=5e-7)
    assert writes and not any("BroadcastExchange" in write.plan for write in writes)


def test_large_upsert_shuffles_only_candidate_rows(
    spark, tmp_path, monkeypatch, writes
):
    def make_batch(version, step):
        return spark.range(0, 5000, step).withColumns(
            {"version": lit(version), "part": lit(0)}
        )

    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 2048)
    for updates_df in make_batch(0, 1), make_batch(1, 50):
        tables.upsert(updates_df, str(tmp_path), "t", ["id"], "part")
    expected = [(n, int(n % 50 == 0), 0) for n in range(5000)]
    assert_rows(spark.read.parquet(f"{tmp_path}/t.parquet"), expected)
    assert (
        "BroadcastHashJoin" in writes[-2].plan.split("LeftAnti")[1].split("FileScan")[0]
    )
    candidates_df, _ = frames._split_by_bloom_filter(
        spark.range(5000), spark.range(0, 5000, 50)
    )
    assert 100 <= candidates_df.count() < 200


@pytest.mark.parametrize("kind", ["bigint", "int"])
def test_saturated_bloom_filter_does_not_drop_or_duplicate_rows(
    spark, monkeypatch, kind
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 128)
    rows = [(n,) for n in [*range(300), 3, 4, None]]
    key_rows = [(n,) for n in [*range(0, 300, 3), 3]]
    stored_df = make_df(spark, "id bigint", rows)
    keys_df = make_df(spark, f"id {kind}", [*key_rows, (None,)])
    assert_rows(
        frames.semi_join_keys(stored_df, keys_df),
        [row for row in rows if row in key_rows],
    )
    assert_rows(
        frames.anti_join_keys(stored_df, keys_df),
        [row for row in rows if row not in key_rows],
    )


def test_polls_to_market_dashboard_writes_without_a_sort(spark, tmp_path, writes):
    inputs = {"market_polls": make_df(spark, schemas.POLLS, POLLS)}
    market.polls_to_market_dashboard(spark, inputs, str(tmp_path))
    samples_write, dashboard_write = writes
    assert_unsorted(samples_write)
    assert_unsorted(dashboard_write)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_polls_and_scraped_samples_are_scanned_in_small_splits(spark, tmp_path, writes):
    original_split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    inputs = {"market_polls": make_df(spark, schemas.POLLS, POLLS)}
    market.polls_to_market_dashboard(spark, inputs, str(tmp_path))
    assert split_sizes(writes) == ["8m", "8m"]
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_split_size


def test_writes_all_partitions_when_concurrent_writer_limit_is_exceeded(
    spark, tmp_path
):
    df = spark.range(150, numPartitions=1).withColumn("part", col("id") % 50)
    stored_df = tables.replace_table(df, str(tmp_path), "t", partition_by=["part"])
    assert_rows(stored_df, [(n, n % 50) for n in range(150)])


def test_metric_filter_runs_before_label_filter(spark, tmp_path, capsys):
    rows = [
        sample(metric, 0, 1.0, mode=mode)
        for metric in "ab"
        for mode in ("idle", "user")
    ]
    input_dir = write_tables(tmp_path, metric_samples=rows)
    samples_df = tables.read_table(spark, input_dir, "metric_samples")
    filtered_df = filter_samples(
        samples_df, [Reading("a", labels={"mode": "idle"})], UNBOUNDED_GRID
    )
    filtered_df.explain()
    *later_filters, first_filter = [
        line for line in capsys.readouterr().out.splitlines() if "Filter " in line
    ]
    assert (
        "metric" in first_filter
        and "idle" not in first_filter
        and "idle" in "".join(later_filters)
    )
    assert_rows(filtered_df.select("metric", "labels"), [("a", '{"mode": "idle"}')])


def test_replayed_gauges_are_written_without_a_sort(spark, tmp_path, writes):
    make_df(spark, schemas.POLLS, POLLS).write.json(f"{tmp_path}/landed")
    market.replay_polls(spark, f"{tmp_path}/landed", f"{tmp_path}/output")
    assert_unsorted(*writes)


@pytest.mark.parametrize(("count", "tasks"), [(0, 1), (16, 1), (64, 4)])
def test_replay_parallelism_scales_with_poll_count(
    spark, tmp_path, configure, monkeypatch, writes, count, tasks
):
    configure("spark.sql.shuffle.partitions", 1)
    monkeypatch.setattr(market, "BODY_BYTES_PER_TASK", 2**15, raising=False)
    feeds = [f"feed-{i}" for i in range(count)]
    timeouts = [
        make_poll(0, None, status=None, duration=None, feed=feed) for feed in feeds
    ]
    make_df(spark, schemas.POLLS, timeouts).write.json(f"{tmp_path}/landed")
    gauges_df = market.replay_polls(spark, f"{tmp_path}/landed", f"{tmp_path}/output")
    assert_rows(gauges_df.select("feed", "value"), [(feed, 0.0) for feed in feeds] * 2)
    (write,) = writes
    assert len(list(write.path.glob("*/*.parquet"))) == min(count, tasks)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "1"


def test_scrape_parallelism_scales_with_body_size(
    spark, tmp_path, configure, monkeypatch, writes
):
    configure("spark.sql.shuffle.partitions", 1)
    monkeypatch.setattr(market, "BODY_BYTES_PER_TASK", 2**12, raising=False)
    large_poll = make_poll(
        0, [{"id": "a", "symbol": "a", "current_price": 2, "name": "a" * 10_000}]
    )
    inputs = {"market_polls": make_df(spark, schemas.POLLS, [large_poll])}
    market.polls_to_market_dashboard(spark, inputs, str(tmp_path))
    assert [write.settings["spark.sql.shuffle.partitions"] for write in writes] == [
        "3",
        "1",
    ]


def test_store_load_parallelism_scales_with_poll_count(
    spark, tmp_path, configure, monkeypatch, writes
):
    configure("spark.sql.shuffle.partitions", 1)
    monkeypatch.setattr(market, "BODY_BYTES_PER_TASK", 2**12, raising=False)
    feeds = [f"feed-{i}" for i in range(6)]
    timeouts = [
        make_poll(0, None, status=None, duration=None, feed=feed) for feed in feeds
    ]
    input_dir = write_tables(
        tmp_path, market_polls=timeouts, metric_samples=[sample("m", 0, 1.0)]
    )
    stored_df = store.sample_store_load(spark, input_dir, f"{tmp_path}/store")
    assert_rows(stored_df.select("value"), [(1.0,), *[(0.0,)] * 12])
    (write,) = writes
    assert re.search(r"symbol#\d+, block#\d+L, 3\), REPARTITION", write.plan)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "1"


def test_collection_deduplicates_against_store_with_broadcast_anti_join(
    spark, tmp_path, writes
):
    write_landing_file(
        tmp_path / "in",
        schemas.SAMPLES,
        [sample("up", second, 1.0) for second in (-900, 0)],
    )
    write_landing_file(tmp_path / "polls", schemas.POLLS, POLLS)
    folders = [f"{tmp_path}/{name}" for name in ("in", "polls", "output")]
    collection.collection_to_alerts(spark, *folders, UNTIL_END_OF_INPUT)
    plans = "".join(
        write.plan for write in writes if write.path.name == "samples.parquet"
    )
    anti_joins = [line for line in plans.splitlines() if "LeftAnti" in line]
    assert anti_joins and all("BroadcastHashJoin" in line for line in anti_joins)


def test_store_sorts_before_exploding_samples(spark, tmp_path, configure, writes):
    configure("spark.sql.shuffle.partitions", 1)
    rows = [
        sample(metric, second, 1.0)
        for second in (600, 599.999, -9000)
        for metric in "cab"
    ]
    store.insert_samples(str(tmp_path), make_df(spark, schemas.SAMPLES, rows))
    (write,) = writes
    assert "Sort" not in write.plan.split("Generate")[0]
    assert_unsorted(write)
    part_files = sorted(tmp_path.glob("samples.parquet/*/*.parquet"))
    actual = [
        (path.parent.name, pq.read_table(path)["metric"].to_pylist())
        for path in part_files
    ]
    assert actual == [
        ("day=2024-02-29", list("aabbcc")),
        ("day=2024-03-01", list("abc")),
    ]


def test_store_omits_parquet_statistics_for_labels(spark, tmp_path):
    rows = [sample("m", 0, 1.0, mode="idle"), sample("m", 0, 2.0, mode="user")]
    store.insert_samples(str(tmp_path), make_df(spark, schemas.SAMPLES, rows))
    part_file = next(tmp_path.glob("samples.parquet/*/*.parquet"))
    columns = pq.read_metadata(part_file).row_group(0).to_dict()["columns"]
    columns_with_stats = {
        column["path_in_schema"] for column in columns if column["is_stats_set"]
    }
    assert columns_with_stats == {
        "metric",
        "job",
        "instance",
        "ts",
        "value",
        "recovered",
    }
    stored_df = store.read_store(spark, str(tmp_path)).select("label_key", "value")
    first_row, _ = stored_df.collect()
    assert stored_df.filter(col("label_key") == first_row.label_key).collect() == [
        first_row
    ]


def test_market_panels_are_written_without_a_sort(spark, tmp_path, writes):
    prices_df = make_df(
        spark, schemas.SAMPLES, [sample("external_coin_price_usd", 0, 2.0, symbol="a")]
    )
    dashboards.market_dashboard(spark, {"metric_samples": prices_df}, str(tmp_path))
    assert_unsorted(*writes)


def test_dashboards_scan_samples_in_small_splits(spark, tmp_path, writes):
    prices = [sample("external_coin_price_usd", 0, 2.0, symbol="a")]
    input_dir = write_tables(tmp_path, metric_samples=prices)
    dashboards.market_dashboard(spark, input_dir, f"{tmp_path}/whole", panels=["price"])
    overview.draw_dashboards(spark, input_dir, f"{tmp_path}/recent", names=["market"])
    assert split_sizes(writes) == ["8m", "8m"]


def test_resample_shuffles_by_interval_aligned_time_block(spark, tmp_path, writes):
    rows = [
        sample("m", 590, 9.0, a="1", b="2"),
        *[sample("m", 600, 2.0, b="2", a="1")] * 2,
        sample("m", 601, 3.0, b="2", a="1"),
        sample("m", 610, None, a="1", b="2"),
    ]
    write_landing_file(tmp_path / "in", schemas.SAMPLES, rows)
    result_df = series.resample(
        spark, f"{tmp_path}/in", f"{tmp_path}/output", UNTIL_END_OF_INPUT
    )
    expected = [("a=1,b=2", at(600), at(600), 2.0), ("a=1,b=2", at(615), at(610), None)]
    assert_rows(result_df.select("labels", "t", "sample_ts", "value"), expected)
    shuffles = [line for line in writes[-1].plan.splitlines() if "Exchange" in line]
    assert shuffles and all("block#" in line for line in shuffles)
