"""Intermediate results in the cluster's shared checkpoint directory.

Data written here survives executor loss, which avoids recomputing a long lineage. This module only
deletes directories that it created itself.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from adyield.sources.files import Files

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory in local mode."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _parent_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or shared_folder(spark)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory, deleted when its :func:`scratch_scope` or the application ends."""
    parent = _parent_folder(spark)
    return Files(spark).make_temporary_folder(parent, f"adyield-{label}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, invalidating any DataFrames that read it."""
    parent = _parent_folder(spark)
    with Files(spark).temporary_folder(parent, "adyield-scope") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def _store(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and return a DataFrame that reads them.

    This truncates the lineage like ``checkpoint()``, but also allows downstream column pruning
    and gives the optimizer accurate size statistics for joins.
    """
    return _store(rows, scratch_folder(rows.sparkSession, "step"))


@contextmanager
def successive_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of :func:`materialize` for iterative algorithms.

    Each call deletes the previous result. The last result is deleted when the block exits.
    """
    with ExitStack() as stack:

        def materialize_step(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                folder = Files(spark).temporary_folder(
                    _parent_folder(spark), "adyield-pass"
                )
                return _store(rows, stack.enter_context(folder))

        yield materialize_step


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch data."""
    folder = scratch_folder(spark, "step")
    with scratch_scope(spark):
        return _store(compute(), folder)
