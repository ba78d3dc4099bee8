"""Submit independent Spark jobs concurrently to keep cores busy during query planning and straggler tasks."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

_Item = TypeVar("_Item")
_Result = TypeVar("_Result")


def run_concurrently(
    spark: SparkSession, action: Callable[[_Item], _Result], items: Iterable[_Item]
) -> list[_Result]:
    """Run one Spark action per item concurrently, in the caller's job group."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
