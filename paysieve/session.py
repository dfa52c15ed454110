"""Spark session defaults and concurrent execution of independent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Performance tuning only; these settings do not affect results.
SESSION_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when one side's partitions are small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming and graph jobs run the same plans repeatedly, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site per expression dominates the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the library defaults; master and resources come from `spark-submit`."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("paysieve").config(map=options).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle.

    Returns results in input order. Any exception is raised only after all actions have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
