"""Hash-bucketed Parquet directories that can be joined on the bucket columns without a shuffle.

Spark keeps bucketing metadata only in its catalog, so each directory is temporarily registered as
an external table while it is written or opened. Dropping the table does not delete the files.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adyield.functions.columns import backticked, sql_literal
from adyield.session import session_settings
from adyield.sources.files import Files, unique_suffix

# Without concurrent writers, Spark sorts a task's rows by bucket even if they all share one bucket.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"adyield_buckets_{unique_suffix()}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_buckets(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    num_buckets: int,
    is_dealt: bool = False,
) -> None:
    """Write one file per bucket to a new directory.

    Set ``is_dealt`` if each bucket's rows are already in a single partition. They are then written
    in their existing order without buffering in memory. Otherwise, rows are shuffled and sorted.
    """
    spark = df.sparkSession
    df = df if is_dealt else df.repartition(num_buckets, *columns)
    writer = df.write.bucketBy(num_buckets, *columns)
    writer = writer if is_dealt else writer.sortBy(*columns)
    settings = _UNSORTED_WRITE_SETTINGS if is_dealt else {}
    with session_settings(spark, settings), _temporary_table(spark) as table_name:
        writer.saveAsTable(table_name, "parquet", path=Files(spark).qualified(path))


def read_buckets(
    spark: SparkSession,
    path: str,
    schema: StructType,
    columns: Sequence[str],
    num_buckets: int,
    bucket_ids: Iterable[int] | None = None,
) -> DataFrame:
    """Read the output of :func:`write_buckets`, optionally only the files for ``bucket_ids``."""
    bucket_glob = (
        "*"
        if bucket_ids is None
        else "{" + ",".join(f"{bucket:05d}" for bucket in bucket_ids) + "}"
    )
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"OPTIONS (pathGlobFilter '*_{bucket_glob}.*') "
            f"CLUSTERED BY ({', '.join(map(backticked, columns))}) INTO {num_buckets} BUCKETS "
            f"LOCATION {sql_literal(Files(spark).qualified(path))}"
        )
        return spark.table(table_name)
