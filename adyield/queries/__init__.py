"""Built-in queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` holds the input tables as ``<table>.parquet``. Queries that persist data write to a
new directory under ``spark.checkpoint.dir``. The ``sql`` directory has DuckDB equivalents of the
exact (non-approximate) queries, so that results can be validated by an independent engine.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adyield.queries import (
    analysis,
    inputs,
    jobs,
    performance,
    predictions,
    profiles,
    serving,
    steps,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    jobs,
    performance,
    serving,
    profiles,
    steps,
    upkeep,
    analysis,
    streams,
    predictions,
)


def get_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    queries = {"priced_rows": inputs.priced_rows, "clean_rows": inputs.clean_rows}
    for module in _QUERY_MODULES:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries
