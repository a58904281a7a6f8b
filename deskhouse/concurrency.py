"""Run independent Spark actions concurrently so that small jobs don't leave the cluster idle."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool and return the results in input order.

    The threads inherit the caller's job group and tags, so cancelling those still stops the work.
    All actions finish before the first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def map_chunks_concurrently(
    spark: SparkSession,
    action: Callable[[Sequence[Item]], Result],
    items: Sequence[Item],
) -> list[Result]:
    """Run `map_concurrently` with one chunk per thread to reduce overhead for cheap items."""
    chunk_size = max(1, ceil(len(items) / MAX_CONCURRENT_ACTIONS))
    chunks = [
        items[start : start + chunk_size] for start in range(0, len(items), chunk_size)
    ]
    return map_concurrently(spark, action, chunks)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument callables using `map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)
