"""Utilities for running independent Spark actions concurrently."""

import threading
from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key", bound=Hashable)
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8
MAX_CONCURRENT_FITS = 8

_fit_finished = threading.Condition()
_active_fit_task_counts: list[int] = []


def run_concurrently(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run the actions in a thread pool and return their results under the same keys.

    Model fits and small reports consist of short stages that leave most cores idle when run
    sequentially. The threads inherit the caller's job group, so cancelling it stops them all.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)
    try:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action))
            for key, action in actions.items()
        }
        return {key: future.result() for key, future in futures.items()}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def fitting_turn(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Block until active model fits leave idle cores, then reserve capacity for a fit with `tasks` parallel tasks.

    The limit is process-wide, even across nested `run_concurrently` calls. Each MLlib fit caches its own
    binned copy of the data, so fits that are large enough to saturate the cluster run one at a time.
    """

    def has_capacity() -> bool:
        has_idle_cores = (
            sum(_active_fit_task_counts) < spark.sparkContext.defaultParallelism
        )
        return has_idle_cores and len(_active_fit_task_counts) < MAX_CONCURRENT_FITS

    with _fit_finished:
        _fit_finished.wait_for(has_capacity)
        _active_fit_task_counts.append(tasks)
    try:
        yield
    finally:
        with _fit_finished:
            _active_fit_task_counts.remove(tasks)
            _fit_finished.notify_all()
