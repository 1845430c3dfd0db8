"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run ``actions`` concurrently and return their results in order.

    Overlapping jobs keeps the cluster busy while one job's last tasks finish. The jobs inherit
    the caller's job group, so cancelling the group cancels all of them.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
