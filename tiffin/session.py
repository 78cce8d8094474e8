"""Tuned Spark session setup and helpers for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_MAX_CONCURRENT_JOBS = 12

# These settings affect performance only, not results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A warehouse run compiles several hundred small stages and repeats them with every load.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tiffin").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def side_by_side(
    spark: SparkSession,
) -> Iterator[Callable[[Callable[[], T]], Future[T]]]:
    """Yield a function that submits jobs to a thread pool, so small jobs can fill idle task slots.

    On exit, waits for all jobs to finish before raising the first failure, so no write is still
    in progress when the caller retries.
    """
    futures = []
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:

        def submit(job: Callable[[], T]) -> Future[T]:
            futures.append(
                pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            )
            return futures[-1]

        yield submit
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently and return their results in submission order."""
    with side_by_side(spark) as submit:
        futures = [submit(job) for job in jobs]
    return [future.result() for future in futures]
