"""Dashboard SQL queries, run against newly published and registered gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adyield.plans import catalog, gold
from adyield.queries.inputs import new_lake, silver_rows


def _serve(
    spark: SparkSession, data_dir: str, database_suffix: str, *tables: str
) -> str:
    """Publish and register only the given gold tables, and return the database name."""
    lake = new_lake(spark)
    database = f"adyield_{database_suffix}"
    gold.publish(lake, silver_rows(spark, data_dir), tables=tables)
    catalog.register_tables(lake, database)
    return database


def _run_serving_query(
    spark: SparkSession, data_dir: str, query_name: str, table: str
) -> DataFrame:
    return catalog.run_statement(
        spark, query_name, _serve(spark, data_dir, query_name, table)
    )


def sql_platform_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full platform table with its fixed-precision decimal types."""
    return _run_serving_query(spark, data_dir, "platforms", "platform_performance")


def sql_platform_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each platform's published ROI and budget recommendation."""
    return _run_serving_query(
        spark, data_dir, "platform_advice", "platform_performance"
    )


def sql_device_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank devices by published ROI."""
    return _run_serving_query(spark, data_dir, "device_ranking", "device_performance")


def sql_day_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank days of the week by published ROI, including their conversion counts."""
    return _run_serving_query(spark, data_dir, "day_ranking", "day_of_week_performance")


def sql_age_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank age groups by published ROI."""
    return _run_serving_query(spark, data_dir, "age_ranking", "age_group_performance")


def sql_executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published executive summary, preserving thousands separators in its totals."""
    return _run_serving_query(spark, data_dir, "executive_summary", gold.SUMMARY_TABLE)


def sql_roi_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return separate ROI rankings for devices, days of the week and age groups."""
    tables = ("device_performance", "day_of_week_performance", "age_group_performance")
    return catalog.roi_rankings(spark, _serve(spark, data_dir, "roi_rankings", *tables))
