"""Readers for input tables stored at ``<data_dir>/<table>.parquet`` (a file or a directory)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from adyield.sources.files import Files

# Micro-batch size per core when processing a backlog. Smaller batches would lose less work on an
# interruption, but every batch pays for a key lookup against the stored data.
BATCH_BYTES_PER_CORE = 2**30


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def stream_options(
    spark: SparkSession, files_per_batch: int | None
) -> dict[str, object]:
    """Return file source options that limit batch size by file count if given, else by bytes."""
    # By default Spark skips a file that lands with a modification time over a week old.
    base_options = {"maxFileAge": "36500d"}
    if files_per_batch:
        return {**base_options, "maxFilesPerTrigger": files_per_batch}
    cores = spark.sparkContext.defaultParallelism
    return {**base_options, "maxBytesPerTrigger": BATCH_BYTES_PER_CORE * cores}


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    if Files(spark).is_file(path):
        # The file source accepts only directories and globs, so use a glob matching just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    options = stream_options(spark, files_per_batch)
    return spark.readStream.schema(schema).options(**options).parquet(path)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the column names and types of ``schema``."""
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )
