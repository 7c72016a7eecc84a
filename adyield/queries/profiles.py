"""Data profiling queries for exploring a table before loading it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adyield.operators import profiling
from adyield.plans.reports import log_reports
from adyield.queries.inputs import raw_rows
from adyield.sources.tables import read_table


def profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw feed's shape, types, missing values and statistics, and log a preview."""
    raw_df = raw_rows(spark, data_dir)
    log_reports({"First rows": profiling.preview(raw_df)})
    return profiling.profile(raw_df)


def profile_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records in file order."""
    return profiling.preview(raw_rows(spark, data_dir))


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw feed's row count, column count, column names and types."""
    counts_df = profiling.column_counts(raw_rows(spark, data_dir))
    return counts_df.select(
        "position", "column_name", "data_type", "row_count", "column_count"
    )


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the raw feed."""
    return profiling.column_counts(raw_rows(spark, data_dir)).select(
        "column_name", "missing_count"
    )


def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics, with exact quartiles, for the raw feed's numeric columns."""
    return profiling.describe(raw_rows(spark, data_dir))


def profile_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for ``lineitem``, a table unrelated to the ad data."""
    return profiling.describe(read_table(spark, data_dir, "lineitem"))


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw feed in one pass, with approximate distinct counts and quartiles."""
    return profiling.approximate_profile(raw_rows(spark, data_dir))
