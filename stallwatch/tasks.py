"""Concurrent execution of independent Spark jobs."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 32


class Tasks:
    """Context manager that runs calls in a thread pool. On exit, it waits for all and re-raises the first failure."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
        self._futures: list[Future] = []

    def submit(self, func: Callable, *args) -> Future:
        """Submit `func(*args)` in the caller's job group, so that cancelling the caller cancels it too."""
        future = self._pool.submit(
            copy_context().run, inheritable_thread_target(self._spark)(func), *args
        )
        self._futures.append(future)
        return future

    def __enter__(self) -> "Tasks":
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        # Running calls may submit more calls; iterate over the list itself, not a copy, to wait for those too.
        exceptions = [future.exception() for future in self._futures]
        self._pool.shutdown()
        first_exception = next((exc for exc in exceptions if exc is not None), None)
        if error is None and first_exception is not None:
            raise first_exception
