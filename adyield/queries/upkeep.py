"""Table maintenance queries for late-arriving data, corrections and invalid records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adyield.analytics import history, quality
from adyield.functions.times import midnight
from adyield.operators.pricing import price_by_rate_card
from adyield.plans import archive, silver
from adyield.plans.daily_gold import DailyGold
from adyield.plans.live_silver import (
    LiveSilver,
    land_monthly_deliveries,
    merge_deliveries,
)
from adyield.plans.record_history import RecordHistory
from adyield.queries.inputs import new_lake, priced_rows, raw_rows
from adyield.schemas import USER_AD_KEY, RAW
from adyield.sources.scratch import scratch_folder
from adyield.sources.tables import read_table

# The initial load of the daily table uses rows received before this date.
FIRST_BUILD_DAY = date(2025, 3, 31)


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the silver table in monthly batches, and count the changes per batch."""
    scratch_dir = scratch_folder(spark, "merge")
    batches = land_monthly_deliveries(
        raw_rows(spark, data_dir), f"{scratch_dir}/landing"
    )
    return merge_deliveries(spark, LiveSilver(spark, f"{scratch_dir}/silver"), batches)


def corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table after applying the correction feed's updates, inserts and deletes."""
    silver_table = LiveSilver(spark, scratch_folder(spark, "corrections"))
    silver_table.merge_delivery(
        "feed", raw_rows(spark, data_dir).select("ingest_order", *RAW.names)
    )
    silver_table.apply_corrections(
        "corrections", read_table(spark, data_dir, "ad_corrections")
    )
    return silver_table.read().drop("ingest_order")


def daily_gold_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late-arriving rows and return the daily platform table with its revisions."""
    raw_df = raw_rows(spark, data_dir)
    is_initial_load = col("received_at") < midnight(FIRST_BUILD_DAY)
    input_columns = ["ingest_order", *RAW.names, "event_time"]
    daily_table = DailyGold(spark, scratch_folder(spark, "daily"))
    daily_table.load(
        "first-build", raw_df.filter(is_initial_load).select(*input_columns)
    )
    daily_table.load(
        "late-rows", raw_df.filter(~is_initial_load).select(*input_columns)
    )
    return daily_table.revised_since("first-build")


def rate_card_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each interaction at the CPC rate in effect on its event date."""
    rate_cards_df = read_table(spark, data_dir, "rate_cards")
    return price_by_rate_card(raw_rows(spark, data_dir), rate_cards_df).select(
        "ingest_order",
        "ad_platform",
        "event_time",
        "clicks",
        "rate_id",
        "cpc_rate",
        "amount_spent",
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records inserted, deleted or updated between the two latest complete snapshots."""
    snapshots_df = read_table(spark, data_dir, "ad_snapshots")
    run_ids = archive.get_latest_runs(read_table(spark, data_dir, "snapshot_runs"), 2)
    old_df, new_df = (
        snapshots_df.filter(col("run_ts").isin(ids))
        for ids in (run_ids[:-1], run_ids[-1:])
    )
    return history.snapshot_diff(old_df, new_df)


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all complete snapshots into a history table and return every record version."""
    snapshots_df = read_table(spark, data_dir, "ad_snapshots")
    runs_df = read_table(spark, data_dir, "snapshot_runs")
    history_table = RecordHistory(spark, scratch_folder(spark, "history"))
    for run_id in archive.get_latest_runs(runs_df, runs_df.count()):
        history_table.fold_in(run_id, snapshots_df.filter(col("run_ts") == run_id))
    return history_table.read()


def recommendation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return platform budget recommendations per retained snapshot, showing when they changed."""
    return history.recommendation_history(
        read_table(spark, data_dir, "ad_snapshots"),
        read_table(spark, data_dir, "snapshot_runs"),
    )


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records quarantined during cleaning, each with its rejection reason."""
    rejected_df = silver.quarantine(new_lake(spark), priced_rows(spark, data_dir))
    return rejected_df.select(
        "ingest_order",
        *USER_AD_KEY,
        "amount_spent",
        "reason",
        "first_ingest_order",
        "counts_differ",
    )


def daily_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation failures by arrival date, with alerts for anomalous days."""
    return quality.daily_quality_report(raw_rows(spark, data_dir))


def pricing_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend priced at the default CPC and how much is due to misspelt platform names."""
    return quality.pricing_gap_audit(priced_rows(spark, data_dir))
