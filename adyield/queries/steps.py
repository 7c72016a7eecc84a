"""One query per pricing, cleaning or scoring rule, for tracing how a record's metrics are derived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adyield.operators.cleaning import keep_first, normalize_text, validity_checks
from adyield.queries.inputs import priced_rows, raw_rows, silver_rows


def _filter_by_check(spark: SparkSession, data_dir: str, check_name: str) -> DataFrame:
    return priced_rows(spark, data_dir).filter(validity_checks()[check_name])


def enrich_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's spend: clicks times the platform's cost per click."""
    return priced_rows(spark, data_dir).select(
        "ingest_order", "ad_platform", "amount_spent"
    )


def enrich_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's revenue: conversions times the assumed value per conversion."""
    return priced_rows(spark, data_dir).select(
        "ingest_order", "conversion", "conversion_value"
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by user and ad, keeping the first record even if it is invalid."""
    return keep_first(raw_rows(spark, data_dir)).select(
        "ingest_order", "user_id", "ad_id"
    )


def filter_age_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a user age from 18 to 100."""
    return _filter_by_check(spark, data_dir, "bad_age").select("ingest_order", "age")


def filter_has_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with at least one impression."""
    return _filter_by_check(spark, data_dir, "no_impressions").select(
        "ingest_order", "impressions"
    )


def filter_clicks_plausible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose clicks do not exceed their impressions."""
    return _filter_by_check(spark, data_dir, "bad_clicks").select(
        "ingest_order", "impressions", "clicks"
    )


def filter_spend_nonnegative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with non-null, non-negative spend."""
    return _filter_by_check(spark, data_dir, "negative_spend").select(
        "ingest_order", "amount_spent"
    )


def normalize_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's gender in upper case."""
    return normalize_text(raw_rows(spark, data_dir)).select("ingest_order", "gender")


def normalize_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's location and platform in title case."""
    normalized_df = normalize_text(raw_rows(spark, data_dir))
    return normalized_df.select("ingest_order", "location", "ad_platform")


def kpi_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver row's click-through rate (CTR) as a percentage."""
    return silver_rows(spark, data_dir).select("ingest_order", "ctr")


def kpi_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver row's conversion rate (conversions per click) as a percentage."""
    return silver_rows(spark, data_dir).select("ingest_order", "conversion_rate")


def kpi_cost_per_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver row's cost per click (CPC)."""
    return silver_rows(spark, data_dir).select("ingest_order", "cost_per_click")


def kpi_cost_per_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver row's cost per conversion, or its full spend if it has no conversions."""
    return silver_rows(spark, data_dir).select("ingest_order", "cost_per_conversion")


def kpi_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver row's ROAS (revenue per dollar spent)."""
    return silver_rows(spark, data_dir).select("ingest_order", "roas")


def kpi_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver row's ROI as a percentage."""
    return silver_rows(spark, data_dir).select("ingest_order", "roi_percentage")


def kpi_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver row's profit (revenue minus spend)."""
    return silver_rows(spark, data_dir).select("ingest_order", "profit")


def kpi_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver row's weighted score of CTR, conversion rate and engagement."""
    return silver_rows(spark, data_dir).select("ingest_order", "quality_score")


def band_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver row's ROI category."""
    return silver_rows(spark, data_dir).select(
        "ingest_order", "roi_percentage", "roi_category"
    )


def band_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver row's performance category, based on its quality score."""
    silver_df = silver_rows(spark, data_dir)
    return silver_df.select("ingest_order", "quality_score", "performance_category")


def band_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver row's age group."""
    return silver_rows(spark, data_dir).select("ingest_order", "age", "age_group")


def band_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver row's spending tier, or null if its spend is zero."""
    return silver_rows(spark, data_dir).select(
        "ingest_order", "amount_spent", "spending_tier"
    )
