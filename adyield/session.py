"""SparkSession setup for the CLI, and general session utilities."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from adyield.functions.columns import estimate_row_bytes

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile larger methods, so wide rows are faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One run generates several hundred classes, many of which later stages and batches reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression costs more than planning small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Config key for the target rows per task, so that sorts and aggregations fit in task memory.
TASK_ROWS_SETTING = "spark.adyield.taskRows"
_TASK_ROWS = 500_000
_MIN_TASKS = 8
# Row size assumed by the rows-per-task setting.
_ROW_BYTES = 200

_CONCURRENT_JOBS = 9


def build_session(
    app_name: str = "adyield",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Resource sizing is left to the cluster configuration."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_TASK_ROWS)))


def count_raw_and_weighted_rows(df: DataFrame) -> tuple[int, int]:
    """Return the row count and a size-weighted count that reflects the memory use of wide rows."""
    row_count, total_bytes = df.agg(
        count("*"), F.sum(estimate_row_bytes(df.schema))
    ).first()
    return row_count, max(row_count, (total_bytes or 0) // _ROW_BYTES)


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks needed to fit ``row_count`` rows in memory and use every core.

    Adaptive query execution sizes tasks by compressed shuffle bytes. That is a poor proxy for
    memory use, especially when rows fan out after the shuffle.
    """
    required_tasks = math.ceil(row_count / task_rows(spark))
    return max(required_tasks, spark.sparkContext.defaultParallelism, _MIN_TASKS)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Like :func:`session_settings`, but values already set on the session take precedence."""
    effective_settings = {
        key: spark.conf.get(key, value) for key, value in settings.items()
    }
    return session_settings(spark, effective_settings)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one small Spark job per item in a thread pool, propagating any failure."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
