"""Spark session setup and concurrent execution of independent actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_MAX_CONCURRENT_ACTIONS = 8

# These settings are optional: every job returns the same rows in an externally created session.
_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A scan task reads only a few input files, so it can keep a writer open for each instead of sorting by file first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Recording the Python call site of every column operation dominates the time spent on building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("triplint").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a Spark SQL setting for the duration of a ``with`` block."""
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently in the caller's job group, and return their results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(_inherit_thread_properties(spark, action)) for action in actions
        ]
        return [future.result() for future in futures]


def _inherit_thread_properties(
    spark: SparkSession, action: Callable[[], T]
) -> Callable[[], T]:
    # When pinned thread mode is disabled, there is nothing to inherit and Spark does not return a decorator.
    decorator = inheritable_thread_target(spark)
    return decorator(action) if callable(decorator) else action
