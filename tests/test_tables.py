"""Tests that table writes recover from interruption and the library deletes only its own files."""

from contextlib import suppress

import pytest

from reelstream import frames
from reelstream.sources import files, tables
from reelstream.streaming.sinks import Sink, keep_latest_by_key
from tests.building import at, make_df
from tests.comparing import assert_rows

SCHEMA = "id int, value string, part int"


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    def upsert(*rows):
        tables.upsert(make_df(spark, SCHEMA, rows), str(tmp_path), "t", ["id"], "part")

    upsert((1, "old", 0), (2, "old", 0), (3, "old", 1))
    unaffected_files = set((tmp_path / "t.parquet/part=1").iterdir())
    upsert((2, "new", 0), (4, "new", 2))
    upsert()
    assert set((tmp_path / "t.parquet/part=1").iterdir()) == unaffected_files
    expected = [(1, "old", 0), (2, "new", 0), (3, "old", 1), (4, "new", 2)]
    assert_rows(spark.read.parquet(f"{tmp_path}/t.parquet"), expected)


def test_upsert_recovers_from_interrupted_partition_swap(spark, tmp_path, monkeypatch):
    def upsert(*rows):
        tables.upsert(make_df(spark, SCHEMA, rows), str(tmp_path), "t", ["id"], "part")

    def fail_after_partition_delete(*_):
        assert spark.read.parquet(f"{tmp_path}/t.parquet").isEmpty()
        raise InterruptedError

    upsert((1, "old", 0), (2, "old", 0))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", fail_after_partition_delete)
        upsert((2, "new", 0))
    upsert((2, "new", 0))
    assert_rows(
        spark.read.parquet(f"{tmp_path}/t.parquet"), [(1, "old", 0), (2, "new", 0)]
    )


@pytest.mark.parametrize("limit", [0, frames.MAX_BROADCAST_BYTES])
def test_new_keys_are_broadcast_only_below_size_limit(
    spark, configure, monkeypatch, capsys, limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", limit)
    new_rows_df = frames.filter_new_rows(spark.range(8, 12), spark.range(10), ["id"])
    new_rows_df.explain()
    assert ("BroadcastExchange" in capsys.readouterr().out) == bool(limit)
    assert_rows(new_rows_df, [(10,), (11,)])
    assert_rows(
        frames.semi_join_keys(spark.range(10), spark.range(8, 12)), [(8,), (9,)]
    )


def test_small_upsert_batch_does_not_rewrite_existing_files(spark, tmp_path):
    def make_batch(row_count, version):
        return spark.range(row_count).selectExpr("id", f"{version} AS version")

    sink_options = {
        "current": keep_latest_by_key(["id"], "version"),
        "compact_after": 64,
    }
    sink = Sink(spark, str(tmp_path), "t", make_batch(0, 0).schema, **sink_options)
    sink.append(0, make_batch(5000, 0))
    files_before = set(tmp_path.glob("t.parquet/*.parquet"))
    sink.append(1, make_batch(50, 1))
    assert files_before < set(tmp_path.glob("t.parquet/*.parquet"))
    assert spark.read.parquet(f"{tmp_path}/t.parquet").count() == 5050
    assert_rows(sink.read().groupBy("version").count(), [(0, 4950), (1, 50)])


@pytest.mark.parametrize("failing_move", [None, 2, 4])
def test_sink_writes_exactly_once_and_compacts_despite_crash(
    spark, tmp_path, monkeypatch, failing_move
):
    original_move = files.move
    move_counter = iter(range(1, 100))

    def move_or_fail(*args):
        if next(move_counter) == failing_move:
            raise InterruptedError
        original_move(*args)

    def append_batch(batch_id):
        batch_df = make_df(spark, "n int, t timestamp", [(batch_id, at(0))]).coalesce(1)
        sink = Sink(
            spark, str(tmp_path), "t", batch_df.schema, by_day="t", compact_after=2
        )
        sink.append(batch_id, batch_df)

    monkeypatch.setattr(files, "move", move_or_fail)
    for batch_id in range(8):
        with suppress(InterruptedError):
            append_batch(batch_id)
        append_batch(batch_id)
    assert len(list(tmp_path.glob("t.parquet/**/*.parquet"))) <= 4
    assert_rows(
        spark.read.parquet(f"{tmp_path}/t.parquet").select("n"),
        [(n,) for n in range(8)],
    )


@pytest.mark.parametrize("name", ["", "..", "../other", "/absolute", "a/../.."])
def test_work_folder_remove_rejects_unsafe_paths(spark, name):
    with pytest.raises(ValueError, match="work folder"):
        files.WorkFolder(spark, "test").remove(name)


def test_work_folder_path_is_under_shared_folder(spark):
    assert files.WorkFolder(spark, "test").path.startswith(
        files.shared_folder(spark) + "/test-"
    )
