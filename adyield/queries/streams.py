"""Streaming queries. Each job runs until it has processed all available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adyield.queries.inputs import export_files
from adyield.schemas import CORRECTIONS, INTERACTIONS
from adyield.sources.scratch import scratch_folder
from adyield.sources.tables import stream_parquet, table_path
from adyield.streaming.corrections import CorrectionMatcher
from adyield.streaming.ingest import BronzeIngest
from adyield.streaming.job import StreamJob
from adyield.streaming.monitors import HourlySpend, WastedSpendAlerts
from adyield.streaming.sessions import UserSessions
from adyield.streaming.silver import PlatformAdvice, SilverStream


def _interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, "ad_interactions"), INTERACTIONS)


def _run(spark: SparkSession, job: type[StreamJob], *streams: DataFrame) -> DataFrame:
    return job(spark, scratch_folder(spark, "stream")).catch_up(*streams)


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each export file into bronze exactly once, and return the file ingestion log."""
    lines_df = export_files(spark, data_dir).line_stream(spark)
    return _run(spark, BronzeIngest, lines_df).drop("file_path")


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update silver from the interaction stream."""
    return _run(spark, SilverStream, _interactions(spark, data_dir))


def stream_platform_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each platform's ROI, budget recommendation and budget share."""
    return _run(spark, PlatformAdvice, _interactions(spark, data_dir))


def stream_hourly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend and revenue by platform and hour, dropping rows more than a day late."""
    return _run(spark, HourlySpend, _interactions(spark, data_dir))


def stream_wasted_spend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ads that spend more than one conversion's value within a day without converting."""
    return _run(spark, WastedSpendAlerts, _interactions(spark, data_dir))


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize interactions by user, with spend and revenue per session."""
    return _run(spark, UserSessions, _interactions(spark, data_dir))


def stream_correction_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each correction to the interaction it corrects."""
    corrections_df = stream_parquet(
        spark, table_path(data_dir, "ad_corrections"), CORRECTIONS
    )
    return _run(
        spark, CorrectionMatcher, _interactions(spark, data_dir), corrections_df
    )
