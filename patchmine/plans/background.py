"""Run a job's independent Spark actions concurrently."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


class Background:
    """Runs actions concurrently in threads that inherit the caller's job group.

    Exiting the ``with`` block waits for all actions and raises the first failure.
    """

    def __init__(self, spark: SparkSession, max_workers: int = 6):
        self._spark = spark
        self._pool = ThreadPoolExecutor(max_workers)
        self._started: list[Future] = []

    def run(self, action: Callable, *args, **kwargs) -> Future:
        """Submit ``action(*args, **kwargs)`` and return its future without blocking."""
        future = self._pool.submit(
            inheritable_thread_target(self._spark)(action), *args, **kwargs
        )
        self._started.append(future)
        return future

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, *error) -> None:
        self._pool.shutdown(cancel_futures=exc_type is not None)
        if exc_type is None:
            for future in self._started:
                future.result()
