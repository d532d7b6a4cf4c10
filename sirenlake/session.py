"""Helpers for creating a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Performance settings that do not affect job results. A build compiles more classes than Spark's
# default codegen cache holds (100), and capturing the Python call site of each column expression
# costs several JVM calls.
TUNING_CONF = {
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_ACTIONS = 12


def start_session(web_ui: bool = False) -> SparkSession:
    """Get or create the session. Master, memory and partition counts come from ``spark-submit``."""
    builder = SparkSession.builder.appName("sirenlake").config(map=TUNING_CONF)
    return builder.config("spark.ui.enabled", web_ui).getOrCreate()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small ones do not leave the cluster idle.

    Waits for all actions, then returns their results in order or raises the first error.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Override session configuration for the duration of a ``with`` block."""
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
