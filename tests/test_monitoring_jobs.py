"""Tests for the output and rerun behaviour of monitoring jobs that write tables."""

import json
import os
from datetime import timedelta

from reelstream import schemas
from reelstream.operators.series import Grid
from reelstream.plain_sql import load_statements
from reelstream.plans.monitoring import (
    alerts,
    charts,
    dashboards,
    fleet,
    gauges,
    market,
    overview,
    store,
)
from reelstream.plans.monitoring.late_samples import MEANS_TABLE, merge_late_samples
from reelstream.plans.monitoring.timeseries import (
    series_last_value,
    series_output_columns,
)
from reelstream.sources.files import WorkFolder
from tests.building import (
    NAN,
    at,
    make_df,
    make_poll,
    make_messy_polls,
    make_messy_samples,
    sample,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_rows, collect_rows, run_sql

STATEMENTS = load_statements()
DAY = 86_400


def partitions(table_path):
    return sorted(name for name in os.listdir(table_path) if "=" in name)


def test_gauges_are_forward_filled_across_failed_polls(spark):
    polls = [
        make_poll(
            0, [{"id": "a", "current_price": 10, "market_cap": 100}], duration=0.2
        ),
        make_poll(
            20, [{"id": "a", "current_price": "20", "market_cap": 0}, 7], duration=0.3
        ),
        make_poll(40, [{"id": "a", "current_price": 99}], status=429, duration=0.1),
        make_poll(60, None, status=None, duration=None),
        make_poll(3 * DAY, [], duration=0.4),
    ]
    values_by_metric = {}
    for row in sorted(
        collect_rows(market.exporter_gauges(make_df(spark, schemas.POLLS, polls)))
    ):
        values_by_metric.setdefault(row[2], []).append(row[-1])
    assert values_by_metric == {
        gauges.PRICE: [10, 20, 20, 20, 20],
        "external_coin_market_cap_usd": [100, 0, 0, 0, 0],
        "external_coin_price_to_market_cap_ratio": [0.1] * 5,
        gauges.UP: [1, 1, 0, 0, 1],
        gauges.COINS_SCRAPED: [1, 2, 0, 0, 0],
        gauges.REQUEST_DURATION: [0.2, 0.3, 0.1, 0.1, 0.4],
    }


def test_replay_polls_partitions_output_by_day(spark, tmp_path):
    lines = [
        json.dumps(row, default=lambda ts: ts.isoformat()) for row in make_messy_polls()
    ]
    # The last line is deliberately truncated.
    (tmp_path / "polls.json").write_text("\n".join([*lines, '{"feed": "fee']))
    for _ in range(2):
        result_df = market.replay_polls(
            spark, f"{tmp_path}/polls.json", f"{tmp_path}/out"
        )
    input_dir = write_tables(tmp_path / "in", market_polls=make_messy_polls())
    assert_matches_sql(result_df, STATEMENTS["exporter_gauges"], input_dir)
    assert partitions(tmp_path / "out/gauges.parquet") == [
        "day=2024-02-29",
        "day=2024-03-01",
    ]


def test_store_deduplicates_samples(spark, tmp_path):
    scraped_sample = {
        **sample(gauges.UP, 0, 0.5, target="feed-a"),
        "job": market.EXPORTER_JOB,
    }
    first_batch = [scraped_sample, sample("m", 0, None, job="own", z="1")]
    second_batch = [
        sample("m", 0, 9.0, z="1", job="own"),
        sample("m", 15, 2.0, z="1", job="own"),
    ]
    for batch_id, samples in enumerate([first_batch, second_batch, second_batch]):
        polls = [make_poll(0, [], duration=None)]
        input_dir = write_tables(
            tmp_path / str(batch_id), metric_samples=samples, market_polls=polls
        )
        stored_df = store.sample_store_load(spark, input_dir, f"{tmp_path}/store")
    sample_labels = "exported_job=own,instance=host-a,job=scraper,z=1"
    exporter_labels = "instance=feed-a,job=custom_exporter"
    assert_rows(
        stored_df.drop("day"),
        [
            (gauges.UP, exporter_labels, at(0), 0.5),
            (gauges.COINS_SCRAPED, exporter_labels, at(0), 0.0),
            ("m", sample_labels, at(0), None),
            ("m", sample_labels, at(15), 2.0),
        ],
    )
    recent_inputs = {
        "metric_samples": store.read_stored_samples(
            spark, f"{tmp_path}/store", after=at(0)
        )
    }
    assert_rows(
        series_last_value(spark, recent_inputs).select("labels", "value"),
        [("job=own,z=1", 2.0)],
    )


def test_retention_drops_expired_partitions_and_trims_cutoff_partition(spark):
    offsets = [-5 * DAY, -DAY - 1, -DAY, -DAY + 0.001, 0]
    work_dir = WorkFolder(spark, "store")
    samples_df = make_df(
        spark, schemas.SAMPLES, [sample("m", second, 1.0) for second in offsets]
    )
    store.insert_samples(work_dir.path, samples_df)
    for _ in range(2):
        store.expire_samples(spark, work_dir, at(-DAY))
        assert_rows(
            store.read_store(spark, work_dir.path).select("ts"),
            [(at(s),) for s in offsets[3:]],
        )


def test_incremental_merge_matches_fully_recomputed_means(spark, tmp_path):
    input_dir = write_tables(tmp_path, metric_samples=make_messy_samples())
    output = f"{tmp_path}/store"
    partial_dir = write_tables(
        tmp_path / "earlier", metric_samples=make_messy_samples()[:9000:2]
    )
    merge_late_samples(spark, partial_dir, output)
    for _ in range(2):
        corrections_df = merge_late_samples(spark, input_dir, output)
    assert_matches_sql(corrections_df, STATEMENTS["merge_late_samples"], input_dir)
    means_df = spark.read.parquet(f"{output}/{MEANS_TABLE}.parquet")
    expected_sql = (
        f"SELECT * EXCLUDE (min_value, max_value) FROM ({STATEMENTS['window_stats']})"
    )
    result_df = means_df.select(
        *series_output_columns(), "t", "sample_count", "avg_value"
    )
    assert_matches_sql(result_df, expected_sql, input_dir)
    distinct_samples = run_sql(STATEMENTS["distinct_samples"], input_dir)
    assert store.read_store(spark, output).count() == distinct_samples.num_rows


def test_filtered_dashboard_overwrites_full_dashboard(spark, tmp_path):
    input_dir = write_tables(tmp_path, metric_samples=make_messy_samples())
    output = f"{tmp_path}/out"
    all_rows = collect_rows(dashboards.market_dashboard(spark, input_dir, output))
    grid = Grid(start=at(3000), end=at(3600))
    panels = ["min_price_1h", "total_market_cap"]
    assert_rows(
        dashboards.market_dashboard(
            spark, input_dir, output, symbol="z,1", panels=panels, grid=grid
        ),
        [
            r
            for r in all_rows
            if r[0] in panels and r[1] == "z,1" and at(2999) < r[5] < at(3601)
        ],
    )
    assert partitions(f"{output}/market_dashboard.parquet") == [
        f"panel={name}" for name in panels
    ]


def test_market_cap_rank_is_computed_before_symbol_filter(spark, tmp_path):
    market_caps = {"a": 9.0, "b": 9.0, "c": 4.0}
    rows = [
        sample(charts.MARKET_CAP.metric, 0, cap, symbol=symbol)
        for symbol, cap in market_caps.items()
    ]
    input_dir = write_tables(tmp_path, metric_samples=rows)
    ranking_df = charts.market_cap_ranking(
        spark, input_dir, symbols="b|c", grid=Grid(end=at(0))
    )
    assert_rows(
        ranking_df.select("labels", "cap_rank"), [("symbol=b", 1), ("symbol=c", 3)]
    )


def test_alert_episodes_respect_thresholds_and_span_midnight(spark, tmp_path):
    points = {570: 150, 615: 160, 630: 500, 645: 170, 660: None}
    metric = "node_memory_MemAvailable_bytes"
    rows = [
        sample(metric, second, mb and mb * 2.0**20) for second, mb in points.items()
    ]
    input_dir = write_tables(tmp_path, metric_samples=rows)
    episodes_df = alerts.alert_episodes(
        spark, input_dir, limits=alerts.AlertThresholds(memory_mb=200)
    )
    assert_rows(
        episodes_df.select("first_t", "last_t", "step_count"),
        [(at(570), at(615), 4), (at(645), at(645), 1)],
    )


def test_late_duplicate_sample_produces_no_correction(spark, tmp_path):
    rows = [sample("m", 0, 10.0, delay=delay) for delay in (0, 700)]
    rows.append(sample("m", 285, 20.0, delay=700))
    corrections_df = merge_late_samples(
        spark, write_tables(tmp_path, metric_samples=rows)
    )
    inserts = [(at(second), "insert", 0, 1, 20.0) for second in range(300, 585, 15)]
    assert_rows(
        corrections_df.select("t", "action", "old_count", "sample_count", "avg_value"),
        [(at(285), "update", 1, 2, 15.0), *inserts],
    )


def test_parses_coins_only_from_objects_in_valid_json(spark, tmp_path):
    coin = {"id": 'a"', "current_price": 5}
    bodies = [[json.dumps(coin), str(coin), coin], '[1]],"x":[[2]', "[1],[2]", "1]]"]
    polls = [make_poll(second, body) for second, body in enumerate(bodies)]
    input_dir = write_tables(tmp_path, market_polls=polls, coin_watchlist=[('a"',)])
    assert_rows(
        market.watched_coin_snapshots(spark, input_dir).select("position"), [(3,)]
    )
    health_df = market.feed_health(spark, input_dir).select("up", "coins_scraped")
    assert_rows(health_df, [(1, 3), (0, 0), (0, 0), (0, 0)])


def test_parses_iso_8601_basic_format_timestamps(spark, tmp_path):
    valid = [
        "20240301T120000Z",
        "20240301T1400+02",
        "20240301T123000,5+0030",
        "20240301T1200",
    ]
    invalid = ["20240301T120", "20241301T1200"]
    coins = [{"id": ts, "last_updated": ts} for ts in valid + invalid]
    gauges_df = market.coin_gauges(
        spark, write_tables(tmp_path, market_polls=[make_poll(0, coins)])
    )
    assert_rows(gauges_df.select("coin", "value"), [(ts, 1709294400.0) for ts in valid])


def test_disk_fill_forecast_requires_negative_slope(spark, tmp_path):
    trends = {"level": [1e9, 3e9, 3e9, 1e9], "falling": [70.0, 60.0, 50.0, 40.0]}
    rows = [
        sample("node_filesystem_free_bytes", 15 * n, value, device=device)
        for device, values in trends.items()
        for n, value in enumerate(values)
    ]
    forecast_df = fleet.disk_fill_forecast(
        spark, write_tables(tmp_path, metric_samples=rows)
    )
    assert_rows(
        forecast_df.select("labels", "slope_bytes_per_hour", "hours_to_full"),
        [("device=level", 0.0, None), ("device=falling", -2400.0, 1 / 60)],
    )


def test_tiles_fall_back_to_last_valid_value_for_stale_series(spark, tmp_path):
    rows = [
        sample("pg_settings_max_connections", 0, 100.0, target="stopped"),
        sample("pg_settings_max_connections", -7 * 3600, 100.0, target="expired"),
        sample("pg_database_size_bytes", 0, 2.0**31, datname="dropped"),
        sample("pg_database_size_bytes", 3600, 2.0**30, datname="Data"),
        sample("external_coin_market_cap_rank", 0, 3.0, symbol="a"),
        sample("external_coin_market_cap_rank", 3600, NAN, symbol="a"),
    ]
    input_dir = write_tables(tmp_path, metric_samples=rows)
    columns = ["t", "value", "color"]
    assert_rows(
        dashboards.database_tiles(spark, input_dir).select(
            "panel", "instance", *columns
        ),
        [
            ("max_connections", "stopped", at(285), 100.0, "red"),
            ("database_size_gb", "host-a", at(3600), 1.0, "green"),
        ],
    )
    market_tiles_df = dashboards.market_tiles(spark, input_dir).select(
        "panel", "symbol", *columns
    )
    assert_rows(market_tiles_df, [("cap_rank", "a", at(285), 3.0, "green")])


def test_validation_distinguishes_missing_data_from_nan(spark, tmp_path):
    rows = [
        sample(dashboards.HOST_METRIC, 30, 1.0),
        sample("node_procs_running", 0, NAN),
    ]
    rows += [sample("node_load1", 0, 1.0, core=core) for core in "ab"]
    input_dir = write_tables(tmp_path, metric_samples=rows)
    actual = collect_rows(overview.dashboard_validation(spark, input_dir))
    assert len(actual) == 12
    assert_rows(
        [row[2:] for row in actual if row[3:] != ("no_data", 0, None)],
        [("load_1m", "ok", 3, at(30)), ("running_processes", "only_nan", 0, None)],
    )


def test_builds_dashboard_from_existing_store(spark, tmp_path):
    rows = [sample("node_load1", 0, 2.0, job="own"), sample("node_load1", 5 * DAY, 3.0)]
    store.insert_samples(str(tmp_path), make_df(spark, schemas.SAMPLES, rows))
    assert_rows(
        overview.draw_dashboards(
            spark, str(tmp_path), names=["host"], start=at(1), end=at(15)
        ),
        [("host", "load_1m", "", "scraper", "host-a", "exported_job=own", at(15), 2.0)],
    )


def test_delisted_coin_goes_stale_but_stays_on_dashboard(spark, tmp_path):
    polls = [
        make_poll(0, [{"id": "a", "symbol": "b", "current_price": 2}]),
        make_poll(301, []),
    ]
    input_dir = write_tables(tmp_path, market_polls=polls)
    stale_df = market.stale_gauges(spark, input_dir)
    assert_rows(stale_df, [("feed-a", gauges.PRICE, "a", "b", 2.0, at(0), 301.0)])
    dashboard_df = market.polls_to_market_dashboard(
        spark, input_dir, grid=Grid(start=at(600), end=at(600))
    )
    panels = ["price", "avg_price_5m", "min_price_1h", "max_price_1h"]
    assert_rows(
        dashboard_df.select("panel", "symbol", "value"),
        [(name, "b", 2.0) for name in panels],
    )


def test_collection_periods_split_on_outages_and_scrape_gaps(spark, tmp_path):
    scrapes = {0: 1.0, 15: 1.0, 30: 0.0, 45: 0.0, 60: 1.0, 200: 1.0, 220: 1.0, 235: 0.0}
    rows = [sample("up", second, value) for second, value in scrapes.items()]
    input_dir = write_tables(tmp_path, metric_samples=rows)
    target_columns = ["job", "instance"]
    availability_df = fleet.target_availability(spark, input_dir).drop(*target_columns)
    assert_rows(availability_df, [(8, 3, 62.5, 2, 2, at(235), "DOWN")])
    assert_rows(
        fleet.collection_periods(spark, input_dir, required=timedelta(seconds=20)).drop(
            *target_columns
        ),
        [
            (at(0), at(15), 2, 15.0, False),
            (at(60), at(60), 1, None, False),
            (at(200), at(220), 2, 20.0, True),
        ],
    )
