"""Tests that streaming matches batch output across micro-batch boundaries, restarts and replays."""

from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import replace
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from reelstream import schemas
from reelstream.functions.labels import labels_text
from reelstream.plain_sql import load_statements
from reelstream.plans.monitoring import gauges, late_samples, store
from reelstream.streaming import catalogue, collection, market, series, tiles
from reelstream.streaming.stream import StreamOptions, Until
from tests.building import (
    at,
    make_csv_record,
    write_landing_file,
    make_poll,
    make_messy_polls,
    make_messy_samples,
    sample,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_rows

STATEMENTS = load_statements()
CAUGHT_UP = StreamOptions(until=Until.CAUGHT_UP, files_per_batch=1, compact_after=1)
UNTIL_END_OF_INPUT = replace(CAUGHT_UP, until=Until.END_OF_INPUT)


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure("spark.sql.shuffle.partitions", 2)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a runner that splits rows into three landing files and restarts the job for the last.

    With ``crash``, the job fails just after writing its second micro-batch, forcing a replay.
    """
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError

        return original_foreach_batch(writer, write_then_fail)

    def run_job(job, schema, rows, *, crash=False):
        source_dir = tmp_path / "source"
        chunk_size = len(rows) // 3
        start_job = partial(
            job, spark, str(source_dir), output=str(tmp_path / "output")
        )
        write_landing_file(source_dir, schema, rows[:chunk_size])
        write_landing_file(source_dir, schema, rows[chunk_size : 2 * chunk_size])
        if crash:
            with monkeypatch.context() as patch:
                patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
                with pytest.raises(StreamingQueryException, match="InterruptedError"):
                    start_job(options=CAUGHT_UP)
        else:
            start_job(options=CAUGHT_UP)
        write_landing_file(source_dir, schema, rows[2 * chunk_size :])
        return start_job(options=UNTIL_END_OF_INPUT)

    return run_job


def filter_on_time(rows, time_col="ts"):
    return [
        row
        for row in rows
        if row["received_at"] - row[time_col] <= timedelta(minutes=10)
    ]


def with_all_io_metrics(rows):
    other_metrics = ["disk_written", "network_receive", "network_transmit"]
    return [
        {**row, "metric": row["metric"].replace("disk_read", name)}
        for row in rows
        for name in [
            "disk_read",
            *(other_metrics if "disk_read" in row["metric"] else []),
        ]
    ]


def make_polls_with_price_move():
    price_move_poll = make_poll(
        3700, [{"id": "bravo", "symbol": "bvq", "current_price": 500}]
    )
    return sorted(
        [*make_messy_polls(), price_move_poll], key=lambda row: row["received_at"]
    )


def count_late_rows(spark, tmp_path):
    return spark.read.parquet(f"{tmp_path}/output/late.parquet").count()


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (series.resample, "resampled"),
        (series.price_window_stats, "price_windows"),
        (series.io_rates, "io_rates"),
        (series.market_cap_ranking, "market_cap_ranking"),
        (series.alerts, "firing_steps"),
        (tiles.host_tiles, "host_tiles"),
        (tiles.database_tiles, "database_tiles"),
    ],
)
def test_stream_matches_batch_and_records_late_samples(
    spark, tmp_path, run, job, expected
):
    rows = with_all_io_metrics(make_messy_samples())
    # These rows were received on time, but their file arrives after the watermark has passed them.
    delayed = filter_on_time(rows)[: len(rows) // 4 : 7]
    in_order = [row for row in rows if row["ts"] > at(1200) or row not in delayed]
    tables_dir = write_tables(tmp_path, metric_samples=filter_on_time(in_order))
    result_df = run(job, schemas.SAMPLES, in_order + delayed, crash=True)
    assert assert_matches_sql(result_df, STATEMENTS[expected], tables_dir) > 0
    assert count_late_rows(spark, tmp_path) == len(in_order + delayed) - len(
        filter_on_time(in_order)
    )


def test_latest_values_orders_late_rows_by_event_time(tmp_path, run):
    rows = make_messy_samples()[::-1]
    tables_dir = write_tables(tmp_path, metric_samples=rows)
    result_df = run(
        series.latest_values, schemas.SAMPLES, rows[1::2] + rows[::2], crash=True
    )
    assert_matches_sql(result_df, STATEMENTS["latest_values"], tables_dir)


def test_coin_gauges_deduplicates_across_batches(tmp_path, run):
    rows = make_messy_polls() + make_messy_polls()[:20]
    tables_dir = write_tables(tmp_path, market_polls=rows)
    result_df = run(market.coin_gauges, schemas.POLLS, rows, crash=True)
    assert_matches_sql(result_df, STATEMENTS["gauge_settings"], tables_dir)


def test_exporter_forward_fills_across_crash_and_feeds_downstream_jobs(
    spark, tmp_path, run
):
    rows = make_polls_with_price_move()
    late_poll = make_poll(5, [{"id": "passed", "current_price": 1}])
    on_time_polls = filter_on_time(rows, "polled_at")
    job = partial(market.market_exporter, also_as_samples=True)
    result_df = run(job, schemas.POLLS, [*rows, late_poll], crash=True)
    tables_dir = write_tables(tmp_path, market_polls=on_time_polls, metric_samples=[])
    assert_matches_sql(result_df, STATEMENTS["exporter_gauges"], tables_dir)
    assert count_late_rows(spark, tmp_path) == len(rows) + 1 - len(on_time_polls)

    samples_dir = f"{tmp_path}/output/metric_samples.parquet"
    options = StreamOptions(Until.END_OF_INPUT)
    alerts_df = series.alerts(spark, samples_dir, f"{tmp_path}/alerts", options)
    assert (
        assert_matches_sql(alerts_df, STATEMENTS["pooled_firing_steps"], tables_dir) > 0
    )


def test_two_streams_share_store_and_fire_alerts_regardless_of_arrival_order(
    spark, tmp_path, run
):
    conflicting_sample = {
        **sample(gauges.UP, 0, 0.5, target="feed-a"),
        "job": "custom_exporter",
    }
    samples = [conflicting_sample, *make_messy_samples()]
    polls = make_polls_with_price_move()
    output_dir = f"{tmp_path}/output"
    write_landing_file(tmp_path / "polls", schemas.POLLS, polls[:5])
    write_landing_file(tmp_path / "polls", schemas.POLLS, polls[5:])
    job = partial(collection.collection_to_alerts, polls=f"{tmp_path}/polls")
    alerts_df = run(job, schemas.SAMPLES, samples, crash=True)

    def assert_stored(expected_samples):
        inputs = {
            "metric_samples": expected_samples,
            "market_polls": filter_on_time(polls, "polled_at"),
        }
        stored_df = store.read_store(spark, output_dir)
        tables_dir = write_tables(tmp_path, **inputs)
        actual_df = stored_df.select("metric", labels_text(), "ts", "value", "day")
        assert_matches_sql(actual_df, STATEMENTS["sample_store_load"], tables_dir)

    assert_stored(filter_on_time(samples))
    assert_matches_sql(alerts_df, STATEMENTS["pooled_firing_steps"], str(tmp_path))
    assert {"scraper", "custom_exporter"} <= {row.job for row in alerts_df.collect()}
    late_polls_df = spark.read.parquet(f"{output_dir}/late_polls.parquet")
    assert late_polls_df.count() == len(polls) - len(filter_on_time(polls, "polled_at"))
    for _ in range(2):
        late_samples.merge_into_store(spark, output_dir)
    assert_stored(samples)


def test_database_charts_track_sliding_time_range(spark, tmp_path):
    source_dir = tmp_path / "source"
    output_dir = f"{tmp_path}/output"
    rows = []
    for minutes in ([0, 1, 29, 31, 100], [95, 380, 390], [391], [1500, 1501]):
        new_rows = [
            sample("pg_stat_database_blks_read", second, second / 2, datname="Data")
            for minute in minutes
            for second in (60 * minute, 60 * minute + 20)
        ]
        write_landing_file(source_dir, schemas.SAMPLES, new_rows)
        tables_dir = write_tables(tmp_path, metric_samples=(rows := rows + new_rows))
        assert tiles.database_tiles(
            spark, str(source_dir), output_dir, CAUGHT_UP
        ).isEmpty()
        charts_df = spark.read.parquet(f"{output_dir}/database_charts.parquet").drop(
            "slot"
        )
        expected_sql = f"SELECT * EXCLUDE (dashboard, symbol) FROM ({STATEMENTS['dashboard_points']})"
        assert assert_matches_sql(charts_df, expected_sql, tables_dir) > 0


def test_tile_retraction_and_expiry(run):
    half_day_seconds = 12 * 3600
    rows = [
        sample("node_cpu_seconds_total", 0, 1.0, target="gone", mode="user"),
        sample("node_load1", 0, 1.0, target="gone"),
        sample("node_load1", half_day_seconds + 600, 90.0),
        sample("up", half_day_seconds + 720, 1.0),
        sample("node_load1", half_day_seconds + 630, None, delay=100),
        sample("node_load1", half_day_seconds + 9000, 5.0, delay=601),
    ]
    assert_rows(
        run(tiles.host_tiles, schemas.SAMPLES, rows),
        [
            (
                "load_1m",
                "scraper",
                "host-a",
                "",
                at(half_day_seconds + 615),
                90.0,
                "red",
            ),
            ("swap_used_pct", "", "gone", "", None, 0.0, "green"),
        ],
    )


def test_results_are_emitted_as_watermark_advances_until_end_of_input(spark, tmp_path):
    source_dir = tmp_path / "source"
    resample = partial(series.resample, spark, str(source_dir), f"{tmp_path}/output")
    write_landing_file(
        source_dir, schemas.SAMPLES, [sample("m", 0, 1.0), sample("m", 700, 2.0)]
    )
    assert_rows(resample(CAUGHT_UP).select("t"), [(at(0),)])
    assert_rows(resample(UNTIL_END_OF_INPUT).select("t"), [(at(0),), (at(705),)])
    write_landing_file(source_dir, schemas.SAMPLES, [sample("m", 900, 3.0)])
    assert resample(UNTIL_END_OF_INPUT).count() == 2
    assert count_late_rows(spark, tmp_path) == 1


def test_job_processes_new_files_until_stopped(spark, tmp_path):
    source_dir = tmp_path / "source"
    options = StreamOptions(trigger=timedelta(milliseconds=200))
    write_landing_file(source_dir, schemas.SAMPLES, [sample("m", 0, 1.0)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            series.resample, spark, str(source_dir), f"{tmp_path}/output", options
        )
        while not spark.streams.active and not future.done():
            wait([future], timeout=0.1)
        try:
            write_landing_file(source_dir, schemas.SAMPLES, [sample("m", 700, 2.0)])
            for query in spark.streams.active:
                query.processAllAvailable()
        finally:
            spark.streams.active[0].stop()
    assert_rows(future.result().select("t"), [(at(0),)])
    assert not spark.streams.active


def test_load_credits_inserts_each_new_id_once(spark, tmp_path, run):
    ids = [1, 2, "x", 3, 2, "y", 3, 4, 4]
    records = [
        (index, make_csv_record("[]", "", movie_id))
        for index, movie_id in enumerate(ids)
    ]
    job = partial(
        catalogue.load_credits, tables=write_tables(tmp_path, credits=[(1, None, [])])
    )
    assert_rows(
        run(job, schemas.RECORDS, records, crash=True),
        [(1, None, [], None), (2, [], None, 1), (3, [], None, 3), (4, [], None, 7)],
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/output/quarantine/credits.parquet")
    assert_rows(quarantine_df.select("record_no"), [(2,), (5,)])


def test_rating_totals_are_idempotent_on_batch_replay(tmp_path, run, configure):
    # With more partitions than movies, a shuffle join may skip reading some state partitions.
    configure("spark.sql.shuffle.partitions", 8)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    ratings = [(1, 1, 4.0, 50), (1, 2, 3.0, None), (1, 1, 4.0, 50), (1, 9, 1.0, 1)]
    ratings += [(None, 1, 10.0, 7), (1, 3, None, 99)]
    movies = [{"id": movie_id, "title": str(movie_id)} for movie_id in (1, 2, 3)]
    tables_dir = write_tables(tmp_path, movies_metadata=movies, ratings=ratings)
    job = partial(catalogue.movie_rating_totals, tables=tables_dir)
    totals_df = run(job, schemas.RATINGS, ratings, crash=True)
    assert_rows(totals_df, [(1, "1", 3, 6.0, 50), (2, "2", 1, 3.0, None)])
    assert_matches_sql(totals_df, STATEMENTS["rating_totals"], tables_dir)
