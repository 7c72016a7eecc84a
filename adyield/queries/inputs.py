"""Shared inputs for the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adyield.operators.cleaning import clean
from adyield.operators.kpis import to_silver
from adyield.operators.pricing import add_pricing
from adyield.sources.exports import Exports, restore_exports
from adyield.sources.lake import Lake
from adyield.sources.scratch import scratch_folder
from adyield.sources.tables import read_table


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed interaction feed as delivered."""
    return read_table(spark, data_dir, "ad_interactions")


def priced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows: every interaction with its spend and revenue."""
    return add_pricing(raw_rows(spark, data_dir))


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the first record per user and ad, drop invalid rows and normalise text."""
    return clean(priced_rows(spark, data_dir))


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cleaned rows with their KPIs and bands, without persisting them."""
    return to_silver(priced_rows(spark, data_dir))


def export_files(spark: SparkSession, data_dir: str) -> Exports:
    """Restore the archived ``export_lines`` to CSV files."""
    output_dir = f"{scratch_folder(spark, 'exports')}/files"
    return restore_exports(read_table(spark, data_dir, "export_lines"), output_dir)


def new_lake(spark: SparkSession) -> Lake:
    """Create an empty scratch lake for a single query."""
    return Lake(spark, scratch_folder(spark, "lake"))
