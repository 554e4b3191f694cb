"""Submit independent Spark jobs concurrently so that the cluster is not idle between their stages."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Any], Any],
    items: Iterable,
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list:
    """Apply ``func`` to each item in threads that inherit the caller's job group, and return the results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list:
    """Call the functions concurrently and return their results in order."""
    return map_concurrently(spark, lambda func: func(), funcs)
