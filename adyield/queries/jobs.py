"""Queries that run the layer jobs against a fresh lake and read back their output."""

from __future__ import annotations

from contextlib import suppress
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from adyield.plans import archive, bronze, catalog, full_run, gold, silver
from adyield.plans.reports import log_reports
from adyield.queries.inputs import export_files, new_lake, raw_rows, silver_rows
from adyield.schemas import BRONZE_COLUMNS, RAW
from adyield.sources.exports import infer_types
from adyield.sources.lake import Lake, SnapshotNotFound
from adyield.sources.tables import read_table

AUDITED_RUN = "20250302_061544"


def _lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    lake = new_lake(spark)
    lake.publish(silver.LAYER, silver.TABLE, silver_rows(spark, data_dir))
    return lake


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV exports into typed rows, quarantining malformed lines."""
    lake = new_lake(spark)
    stamp = lake.new_stamp()
    records_df = export_files(spark, data_dir).records(spark)
    bronze.write_records(lake, records_df, stamp, layer=archive.LAYER)
    lake.commit(archive.LAYER, stamp)
    return lake.read(archive.LAYER, bronze.TABLE, stamp).select("file_name", *RAW.names)


def unreadable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export lines quarantined by a bronze run, each with its rejection reason."""
    lake = new_lake(spark)
    return bronze.unreadable_lines(
        lake, bronze.run(lake, export_files(spark, data_dir))
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export column's data type and count its values by type."""
    lines_df = read_table(spark, data_dir, "export_lines").filter(
        "line_no <> 1 AND line_text <> ''"
    )
    return infer_types(lines_df, RAW.names)


def bronze_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add pricing to the CSV exports, commit them as a bronze snapshot and read it back."""
    lake = new_lake(spark)
    stamp = bronze.run(lake, export_files(spark, data_dir))
    log_reports(bronze.reports(lake, stamp))
    return bronze.read(lake, stamp).select("file_name", *BRONZE_COLUMNS)


def snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the typed feed as a Parquet bronze snapshot and read it back by its stamp."""
    lake = new_lake(spark)
    return bronze.read(lake, bronze.run(lake, raw_rows(spark, data_dir)))


def csv_snapshot_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip a bronze snapshot through CSV; only null markers are read back as null."""
    lake = new_lake(spark)
    return bronze.read(
        lake, bronze.run(lake, raw_rows(spark, data_dir), file_format="csv")
    )


def silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a silver snapshot from the latest bronze snapshot and read it back."""
    lake = new_lake(spark)
    bronze.run(lake, raw_rows(spark, data_dir))
    stamp = silver.run(lake)
    log_reports(silver.reports(lake, stamp))
    return silver.read(lake, stamp)


def gold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nine gold tables from the latest silver snapshot and return them unpivoted."""
    lake = _lake_with_silver(spark, data_dir)
    stamp = gold.run(lake)
    log_reports(gold.reports(lake, stamp))
    return gold.read_cells(lake, stamp)


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the nine gold tables, each in its own directory, and return their row counts."""
    lake = new_lake(spark)
    gold.publish(lake, silver_rows(spark, data_dir))
    inventory_df = full_run.build_inventory(lake).filter(col("layer") == gold.LAYER)
    return inventory_df.select("table_name", "row_count")


def catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the gold tables in the catalog and list their columns, types and row counts."""
    lake = new_lake(spark)
    database = "adyield_catalog_tables"
    gold.publish(lake, silver_rows(spark, data_dir))
    catalog.register_tables(lake, database)
    return catalog.describe(spark, database)


def end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the CSV exports and query the platform budget recommendations."""
    database = "adyield_end_to_end"
    full_run.run(new_lake(spark), export_files(spark, data_dir), database=database)
    return catalog.run_statement(spark, "platforms", database).select(
        "ad_platform",
        "total_campaigns",
        "avg_roi",
        "total_profit",
        "budget_recommendation",
        "suggested_budget_allocation_pct",
    )


def gold_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the two latest exports in order; the SQL summary reflects only the newer one."""
    lake = new_lake(spark)
    database = "adyield_republish"
    exports_df = read_table(spark, data_dir, "ad_snapshots")
    stamps = archive.get_latest_runs(read_table(spark, data_dir, "snapshot_runs"), 2)
    for stamp in stamps or [None]:
        snapshot_df = exports_df.filter(col("run_ts") == stamp).drop("run_ts")
        full_run.run(lake, snapshot_df, database=database)
    return catalog.run_statement(spark, "executive_summary", database)


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run after four gold tables, resume it and return the lake inventory."""
    raw_df = raw_rows(spark, data_dir)
    lake = new_lake(spark)
    # Stop check 0 runs after bronze; check n runs before the nth gold table.
    stamp, check_counter = lake.new_stamp(), count()
    with suppress(gold.RunStoppedError):
        full_run.run(
            lake,
            raw_df,
            stamp=stamp,
            database=None,
            should_stop=lambda: next(check_counter) > 4,
        )
    reopened_lake = Lake(spark, lake.root)
    full_run.run(reopened_lake, raw_df, stamp=stamp, database=None)
    return full_run.build_inventory(reopened_lake)


def snapshot_read(
    spark: SparkSession, data_dir: str, stamp: str | None = AUDITED_RUN
) -> DataFrame:
    """Import export runs as snapshots and read ``stamp``; return no rows if it is uncommitted."""
    lake = new_lake(spark)
    exports_df = read_table(spark, data_dir, "ad_snapshots")
    archive.import_runs(lake, exports_df, read_table(spark, data_dir, "snapshot_runs"))
    try:
        return archive.read(lake, stamp)
    except SnapshotNotFound:
        return exports_df.filter(lit(False))


def latest_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest complete export, ignoring failed and in-progress runs."""
    return snapshot_read(spark, data_dir, stamp=None)
