"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    limit: int = 8,
) -> dict[Item, Result]:
    """Run `func` on up to `limit` items at a time, inheriting the caller's job group and tags.

    The driver threads only block on Spark jobs. Concurrency improves cluster utilisation: boosting,
    for example, runs a long sequence of short jobs that would otherwise leave most executors idle.
    """
    pool = ThreadPoolExecutor(limit)
    try:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(func), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
    finally:
        pool.shutdown(cancel_futures=True)
