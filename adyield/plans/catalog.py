"""SQL catalog for the gold layer: typed external tables over the latest gold run."""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from adyield.functions.columns import backticked, sql_literal
from adyield.operators.joins import union_all
from adyield.plans import gold
from adyield.sources.formats import FORMATS
from adyield.sources.lake import Lake, StoredTable

log = logging.getLogger(__name__)

DATABASE = "ad_analytics"

# Gold tables whose catalog name is shorter than their directory name.
SERVED_NAMES = {
    "day_of_week_performance": "day_performance",
    "age_group_performance": "age_performance",
}

# Predefined dashboard queries, by name.
STATEMENTS = {
    "platforms": "SELECT * FROM {database}.platform_performance",
    "platform_advice": """
        SELECT ad_platform, avg_roi, budget_recommendation FROM {database}.platform_performance
    """,
    "device_ranking": """
        SELECT row_number() OVER (ORDER BY avg_roi DESC NULLS LAST, device_type) AS position,
               device_type, avg_roi
        FROM {database}.device_performance
        ORDER BY position
    """,
    "day_ranking": """
        SELECT row_number() OVER (ORDER BY avg_roi DESC NULLS LAST, day_of_week) AS position,
               day_of_week, total_conversions, avg_roi
        FROM {database}.day_performance
        ORDER BY position
    """,
    "age_ranking": """
        SELECT row_number() OVER (ORDER BY avg_roi DESC NULLS LAST, age_group) AS position,
               age_group, avg_roi
        FROM {database}.age_performance
        ORDER BY position
    """,
    "executive_summary": "SELECT metric, value FROM {database}.executive_summary",
}


class MixedRunsError(RuntimeError):
    """An interrupted update left tables pointing at different runs. Re-register them to recover."""


def _served_type(field: StructField) -> DataType:
    """Return a field's catalog type: wide for counts and money totals, narrower for means."""
    if not isinstance(field.dataType, DecimalType):
        return field.dataType
    if field.name == "avg_engagement":
        return DecimalType(10, 4)
    if field.name == "suggested_budget_allocation_pct":
        return DecimalType(5, 1)
    return DecimalType(10, 2) if field.name.startswith("avg_") else DecimalType(18, 2)


def _served_schema(stored_table: StoredTable) -> StructType:
    fields = StructType.fromJson(stored_table.file_schema)
    return StructType(
        [StructField(field.name, _served_type(field)) for field in fields]
    )


def _require_values_fit(lake: Lake, stamp: str, tables: dict[str, StoredTable]) -> None:
    def find_overflows(name: str) -> DataFrame:
        checks = "".join(
            f", if(abs({field.name}) >= 1e{field.dataType.precision - field.dataType.scale}, "
            f"'{name}.{field.name}', NULL)"
            for field in _served_schema(tables[name])
            if isinstance(field.dataType, DecimalType)
        )
        return gold.read(lake, name, stamp).selectExpr(
            f"coalesce(string(NULL){checks}) AS column"
        )

    overflow_column = (
        union_all(map(find_overflows, tables)).agg(F.min("column")).first()[0]
    )
    if overflow_column:
        raise OverflowError(
            f"a value of {overflow_column} in run {stamp} does not fit its SQL type"
        )


def _get_table_locations(spark: SparkSession, database: str) -> dict[str, str]:
    """Return the storage location of each registered gold table."""
    name_pattern = "|".join(SERVED_NAMES.get(name, name) for name in gold.TABLES)
    tables_df = spark.sql(
        f"SHOW TABLE EXTENDED IN {backticked(database)} LIKE '{name_pattern}'"
    )
    return {
        row["tableName"]: re.search(
            "^Location: (.*)", row["information"], re.MULTILINE
        )[1]
        for row in tables_df.collect()
    }


def _list_served_tables(spark: SparkSession, database: str) -> list[str]:
    """List a database's gold tables, raising :class:`MixedRunsError` if they span several runs."""
    locations = _get_table_locations(spark, database)
    stamps = {
        path.rpartition("/run_ts=")[2].partition("/")[0] for path in locations.values()
    }
    if len(stamps) > 1:
        raise MixedRunsError(
            f"{database} serves the runs {', '.join(sorted(stamps))} side by side"
        )
    return list(locations)


def _set_table_location(spark: SparkSession, table: str, location: str) -> None:
    spark.sql(f"ALTER TABLE {table} SET LOCATION {sql_literal(location)}")
    spark.catalog.refreshTable(table)


def _roll_back(
    spark: SparkSession, database: str, previous_locations: dict[str, str]
) -> None:
    for name, location in _get_table_locations(spark, database).items():
        if name not in previous_locations:
            spark.sql(f"DROP TABLE {backticked(database)}.{name}")
        elif location != previous_locations[name]:
            _set_table_location(
                spark, f"{backticked(database)}.{name}", previous_locations[name]
            )


def _serve(lake: Lake, table: str, stored_table: StoredTable) -> None:
    file_format = FORMATS[stored_table.file_format]
    options = ", ".join(
        f"{key} {sql_literal(value)}" for key, value in file_format.read_options.items()
    )
    columns = ", ".join(
        f"{backticked(field.name)} {field.dataType.simpleString()}"
        for field in _served_schema(stored_table)
    )
    if lake.spark.catalog.tableExists(table):
        _set_table_location(lake.spark, table, lake.location(stored_table))
    else:
        lake.spark.sql(
            f"CREATE EXTERNAL TABLE {table} ({columns}) USING {file_format.source} "
            f"OPTIONS ({options}) LOCATION {sql_literal(lake.location(stored_table))}"
        )


def register_tables(lake: Lake, database: str = DATABASE) -> str | None:
    """Point the database's tables at the latest committed gold run and return its timestamp.

    The database and its tables are created if they are missing. Every value is validated against
    its SQL type before any table is updated, and a failed update is rolled back. If the process
    crashes midway instead, :func:`run_statement` and :func:`describe` raise
    :class:`MixedRunsError` while the tables span several runs. Returns None if there is no gold
    run.
    """
    stamp = lake.latest(gold.LAYER, *gold.TABLES)
    if stamp is None:
        log.warning("%s has no gold run to serve", lake.root)
        return None
    stored_tables = {name: lake.stored(gold.LAYER, name, stamp) for name in gold.TABLES}
    tables = {name: table for name, table in stored_tables.items() if table}
    _require_values_fit(lake, stamp, tables)
    # Use a dedicated location, because dropping a database deletes its directory.
    lake.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {backticked(database)} "
        "COMMENT 'Advertising cost and return by segment' "
        f"LOCATION {sql_literal(f'{lake.root}/catalog')}"
    )
    previous_locations = _get_table_locations(lake.spark, database)
    try:
        for name, table in tables.items():
            _serve(
                lake, f"{backticked(database)}.{SERVED_NAMES.get(name, name)}", table
            )
    except Exception:
        _roll_back(lake.spark, database, previous_locations)
        raise
    return stamp


def describe(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """Return one row per column of each registered gold table, with the table's row count."""
    gold_folders = {SERVED_NAMES.get(name, name): name for name in gold.TABLES}

    def describe_table(name: str) -> DataFrame:
        table = spark.table(f"{backticked(database)}.{name}")
        stack_args = ", ".join(
            f"{position}, {sql_literal(column)}, {sql_literal(data_type)}"
            for position, (column, data_type) in enumerate(table.dtypes, start=1)
        )
        return table.selectExpr("count(*) AS row_count").selectExpr(
            f"'{name}' AS table_name",
            f"'{gold_folders[name]}' AS gold_folder",
            f"stack({len(table.columns)}, {stack_args}) AS (position, column_name, data_type)",
            "row_count",
        )

    return union_all(map(describe_table, _list_served_tables(spark, database)))


def run_statement(
    spark: SparkSession, statement_name: str, database: str = DATABASE
) -> DataFrame:
    """Run one of ``STATEMENTS`` against the registered tables."""
    _list_served_tables(spark, database)
    return spark.sql(STATEMENTS[statement_name].format(database=backticked(database)))


def roi_rankings(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """Return the union of the device, weekday and age ROI rankings."""

    def query_ranking(statement_name: str, table: str) -> DataFrame:
        ranking_df = run_statement(spark, statement_name, database)
        has_conversions = "total_conversions" in ranking_df.columns
        conversions = (
            col("total_conversions") if has_conversions else lit(None).cast("long")
        )
        return ranking_df.select(
            lit(table).alias("table_name"),
            "position",
            col(ranking_df.columns[1]).alias("segment"),
            "avg_roi",
            conversions.alias("total_conversions"),
        )

    return union_all(
        [
            query_ranking("device_ranking", "device_performance"),
            query_ranking("day_ranking", "day_performance"),
            query_ranking("age_ranking", "age_performance"),
        ]
    )
