"""Helpers for configuring Spark sessions and running independent actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These only affect performance: every job returns the same rows without them.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_MAX_CONCURRENT_ACTIONS = 8

# A stack of values to restore for each session and overridden config key.
_active_overrides: dict[tuple[int, str], list[str]] = {}
_overrides_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a UTC session with the recommended settings, extended or overridden by ``settings``."""
    builder = SparkSession.builder.appName("reelstream")
    if master:
        builder = builder.master(master)
    config = {
        "spark.sql.session.timeZone": "UTC",
        **RECOMMENDED_SETTINGS,
        **(settings or {}),
    }
    return builder.config(map=config).getOrCreate()


def isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with its own temporary views and a copy of the caller's settings."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. Concurrent overrides must use the same value."""
    key = (spark._jsparkSession.hashCode(), name)
    with _overrides_lock:
        _active_overrides.setdefault(key, []).append(spark.conf.get(name))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _overrides_lock:
            spark.conf.set(name, _active_overrides[key].pop())
            if not _active_overrides[key]:
                del _active_overrides[key]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action for each item concurrently, so that small jobs share the cluster."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run Spark actions concurrently and return their results in argument order."""
    return map_concurrently(spark, lambda action: action(), actions)
