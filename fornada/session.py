"""Spark session configuration and concurrent execution of independent actions."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import cache
from threading import Lock, RLock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# None of these settings affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to sort-merge when runtime statistics show the smaller side fits.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would mask skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # The jobs share most of their generated code; the default cache of 100 classes evicts it.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

ROWS_PER_TASK = 500_000
_MIN_ROWS_PER_TASK = 20_000
_SMALL_TASK_BYTES = 16 * 2**20
_TASK_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_task_size_lock = RLock()


def start_session(
    name: str = "fornada",
    master: str | None = None,
    overrides: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings and any `overrides`."""
    builder = SparkSession.builder.appName(name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(overrides or {})}
    ).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_size_setting_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting such as '10m' in bytes."""
    setting = spark.conf.get(key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that caps rows per task and uses all cores if there are enough rows."""
    parallelism = min(rows // _MIN_ROWS_PER_TASK, spark.sparkContext.defaultParallelism)
    return max(parallelism, rows // ROWS_PER_TASK + 1)


@contextmanager
def small_tasks(spark: SparkSession, partitions: int = 0) -> Iterator[None]:
    """Temporarily cap the input size per task and use at least `partitions` shuffle partitions.

    Spark sizes tasks by compressed bytes, so use this for steps whose data is much larger in memory.
    A lock serializes concurrent blocks so that each restores the original session settings.
    """
    with _task_size_lock:
        overrides = {
            key: min(get_size_setting_bytes(spark, key), _SMALL_TASK_BYTES)
            for key in _TASK_SIZE_KEYS
        }
        overrides["spark.sql.shuffle.partitions"] = max(
            shuffle_partitions(spark), partitions
        )
        with settings(spark, {key: str(value) for key, value in overrides.items()}):
            yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that small ones do not leave the cluster idle.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def once(action: Callable[[], Any]) -> Callable[[], Any]:
    """Return a thread-safe wrapper that runs `action` on the first call and caches its result."""
    lock, cached_action = Lock(), cache(action)

    def get_result() -> Any:
        with lock:
            return cached_action()

    return get_result
