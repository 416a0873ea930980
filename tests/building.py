"""Builders for small test inputs. All data is synthetic."""

import csv
import io
import json
import os
import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelstream import schemas
from tests.comparing import collect_rows

NAN, INF = float("nan"), float("inf")

# Ten minutes before midnight UTC, so that short series cross both a day and a block boundary.
ORIGIN = datetime(2024, 2, 29, 23, 50, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``ORIGIN``, rounded to the millisecond."""
    return ORIGIN + timedelta(milliseconds=round(seconds * 1000))


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from rows; columns missing from a dict row are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from dict or tuple rows."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def evaluate_expression(
    spark: SparkSession, data_type: str, inputs: Iterable, expression: Column
) -> list:
    """Evaluate an expression over column ``x`` for each input, preserving order."""
    df = make_df(spark, f"x {data_type}", [(value,) for value in inputs]).select(
        expression
    )
    return [value for (value,) in collect_rows(df)]


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write input tables to a folder as Parquet, and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(schemas.TABLES[name], rows), folder / f"{name}.parquet"
        )
    return str(folder)


def write_landing_file(
    folder: Path, schema: StructType, rows: Iterable[dict | tuple]
) -> None:
    """Add a file to a streaming source, with a later modification time than the existing files."""
    folder.mkdir(parents=True, exist_ok=True)
    file_index = len(list(folder.iterdir()))
    temp_path = folder / f".{file_index}.parquet"
    pq.write_table(make_arrow_table(schema, rows), temp_path)
    os.utime(temp_path, (ORIGIN.timestamp() + file_index,) * 2)
    temp_path.rename(folder / f"{file_index}.parquet")


def make_named_entities(*names: str | None) -> list[dict]:
    """Build id/name records for genres, companies or people."""
    return [{"id": index, "name": name} for index, name in enumerate(names)]


def make_csv_record(*cells: object) -> str:
    """Format cells as one CSV record without the line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")


def sample(
    metric: str,
    seconds: float,
    value: float | None,
    *,
    target: str = "host-a",
    delay: float = 0,
    **labels: str,
) -> dict:
    """Build a metric sample received ``delay`` seconds after its event time."""
    return {
        "metric": metric,
        "job": "scraper",
        "instance": target,
        "labels": json.dumps(labels),
        "ts": at(seconds),
        "value": value,
        "received_at": at(seconds + delay),
    }


def make_poll(
    seconds: float,
    body: list | str | None,
    *,
    status: int | None = 200,
    duration: float | None = 0.25,
    feed: str = "feed-a",
    delay: float = 0,
) -> dict:
    """Build a market poll whose body is a list of coins or raw text."""
    return {
        "feed": feed,
        "polled_at": at(seconds),
        "status": status,
        "duration_s": duration,
        "body": json.dumps(body) if isinstance(body, list) else body,
        "received_at": at(seconds + delay),
    }


def make_messy_samples(seed: int = 7) -> list[dict]:
    """Generate over an hour of samples for every panel type, in arrival order.

    The data includes jitter, gaps, counter resets, staleness markers, NaN, infinities, zeros,
    duplicates, shuffled labels, and arrival delays above and below ten minutes.
    """
    rng = random.Random(seed)
    coins = [
        {"coin": "bravo", "symbol": "bvq"},
        {"coin": "a=b,c", "symbol": "z,1"},
        {"coin": "x"},
    ]
    cores = [
        {"cpu": "0", "mode": "idle"},
        {"cpu": "1", "mode": "idle"},
        {"mode": "user"},
    ]
    databases = [{"datname": "Data"}, {"datname": "data"}]
    gauges = {
        "up": (1, [{}]),
        "external_coin_price_usd": (100, coins),
        "external_coin_market_cap_usd": (3, coins),
        "external_coin_price_change_24h_percent": (9, coins),
        "node_load1": (100, [{}]),
        "node_memory_MemAvailable_bytes": (2**28, [{}]),
        "node_memory_MemTotal_bytes": (2**30, [{}]),
        "node_memory_SwapFree_bytes": (2, [{}]),
        "node_memory_SwapTotal_bytes": (2, [{}]),
        "node_filesystem_free_bytes": (900, [{"device": "a", "mountpoint": "/é, old"}]),
        "node_filesystem_size_bytes": (1000, [{"device": "a"}, {"device": "b"}]),
        "pg_stat_database_numbackends": (60, databases),
        "pg_settings_max_connections": (100, [{}]),
    }
    counters = {
        "node_cpu_seconds_total": (7, cores),
        "node_disk_read_bytes_total": (2**22, [{"device": "a"}]),
        **{
            f"pg_stat_database_{name}": (2, databases)
            for name in ("xact_commit", "xact_rollback", "blks_hit", "blks_read")
        },
    }

    def generate_series(
        metric: str, scale: int, labels: dict, target: str
    ) -> Iterable[dict]:
        seconds, level = rng.choice([0, 3.217]), 0.0
        while seconds < 4500:
            should_accumulate = metric in counters and rng.random() > 0.02
            level = rng.randint(0, scale) + (level if should_accumulate else 0.0)
            value = rng.choices([level, None, NAN, INF, -INF], [190, 4, 2, 1, 1])[0]
            delay = rng.choices([0.5, 300, 600, 600.001, 4000], [90, 4, 2, 2, 2])[0]
            for _ in range(rng.choices([1, 3], [19, 1])[0]):
                shuffled = dict(rng.sample(sorted(labels.items()), len(labels)))
                yield sample(
                    metric, seconds, value, target=target, delay=delay, **shuffled
                )
            seconds += rng.choices([15, 15.013, 30, 400], [80, 14, 5, 1])[0]

    rows = [
        row
        for metric, (scale, label_sets) in (gauges | counters).items()
        for labels in label_sets
        for target in ("host-a", "host-b")
        for row in generate_series(metric, scale, labels, target)
    ]
    return sorted(rows, key=lambda row: row["received_at"])


def make_messy_polls(seed: int = 11) -> list[dict]:
    """Generate polls for two feeds, in arrival order.

    The data includes failed requests, malformed payloads, duplicates and a long gap.
    """
    rng = random.Random(seed)

    def make_coin() -> dict:
        numeric_fields = (
            "current_price",
            "market_cap",
            "price_change_percentage_7d_in_currency",
        )
        return {
            "id": rng.choice(["bravo", "kilo", "zulu", None]),
            "symbol": rng.choice(["bvq", "bvq", None]),
            **{
                name: rng.choice([rng.randint(1, 99), "2.5", 0, None, "n/a"])
                for name in numeric_fields
            },
            "last_updated": rng.choice(
                ["2024-03-01T10:00:00.750+02:00", "just now", None]
            ),
        }

    rows = []
    for feed in ("feed-a", "feed-b"):
        seconds = 0.0
        for poll_index in range(90):
            coins = [make_coin() for _ in range(rng.randint(0, 3))]
            body = rng.choices(
                [coins, json.dumps(coins)[:-1], "{}", None], [17, 1, 1, 1]
            )[0]
            responses = [(200, poll_index / 8), (503, 9.0), (None, None)]
            status, duration = rng.choices(responses, [8, 1, 1])[0]
            delay = rng.choices([0.5, 300, 600, 600.001], [16, 2, 1, 1])[0]
            row = make_poll(
                seconds, body, status=status, duration=duration, feed=feed, delay=delay
            )
            rows += [row] * rng.choices([1, 2], [9, 1])[0]
            seconds += 20_000 if poll_index == 60 else 20.125
    return sorted(rows, key=lambda row: row["received_at"])
