"""Gold tables and summary metrics for each layer, computed without persisting anything."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adyield.operators import cleaning, summaries
from adyield.operators.segments import compute_segment_metrics, segment_table
from adyield.queries.inputs import priced_rows, raw_rows, silver_rows


def _compute_best_segments(
    spark: SparkSession, data_dir: str, *dimensions: str
) -> DataFrame:
    metrics_df = compute_segment_metrics(
        silver_rows(spark, data_dir), dimensions, ["avg_roi", "conversions"]
    )
    return summaries.best_segments(metrics_df)


def platform_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, cost and ROI by platform, with a budget recommendation and share."""
    return segment_table(silver_rows(spark, data_dir), "platform_performance")


def age_group_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate conversions and ROI by age group."""
    return segment_table(silver_rows(spark, data_dir), "age_group_performance")


def gender_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend, ROI and engagement by gender."""
    return segment_table(silver_rows(spark, data_dir), "gender_performance")


def location_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend and ROI by location."""
    return segment_table(silver_rows(spark, data_dir), "location_performance")


def device_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clicks, conversions and ROI by device type."""
    return segment_table(silver_rows(spark, data_dir), "device_performance")


def day_of_week_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ROI and engagement by weekday, numbered in calendar order."""
    return segment_table(silver_rows(spark, data_dir), "day_of_week_performance")


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend, ROI and quality by ad category."""
    return segment_table(silver_rows(spark, data_dir), "category_performance")


def ad_type_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate response metrics and ROI by ad format."""
    return segment_table(silver_rows(spark, data_dir), "ad_type_performance")


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eleven formatted metrics, including the best platform and its recommendation."""
    metrics_df = compute_segment_metrics(
        silver_rows(spark, data_dir), summaries.EXECUTIVE_DIMENSIONS
    )
    return summaries.executive_summary(metrics_df)


def best_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the platform, age group, gender, location and weekday with the highest ROI."""
    return _compute_best_segments(spark, data_dir, *summaries.BEST_DIMENSIONS)


def best_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the platform with the highest ROI and its budget recommendation."""
    best_df = _compute_best_segments(spark, data_dir, "ad_platform").withColumnRenamed(
        "segment", "ad_platform"
    )
    return best_df.select("ad_platform", "avg_roi", "budget_recommendation")


def best_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age group, gender and location with the highest ROI."""
    return _compute_best_segments(spark, data_dir, *summaries.DEMOGRAPHICS).select(
        "dimension", "segment", "avg_roi"
    )


def best_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-performing weekday with its ROI and conversions."""
    best_df = _compute_best_segments(spark, data_dir, "day_of_week").select(
        "segment", "avg_roi", "conversions"
    )
    return best_df.toDF("day_of_week", "avg_roi", "total_conversions")


def budget_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend whether to increase, maintain or reduce each platform's budget."""
    platforms_df = platform_performance(spark, data_dir)
    return platforms_df.select("ad_platform", "avg_roi", "budget_recommendation")


def budget_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each platform's suggested share of the budget."""
    platforms_df = platform_performance(spark, data_dir)
    return platforms_df.select(
        "ad_platform", "avg_roi", "suggested_budget_allocation_pct"
    )


def weekday_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct day names from Monday to Sunday, followed by any unrecognised values."""
    days_df = day_of_week_performance(spark, data_dir)
    return days_df.select("position", "day_of_week", "campaigns").orderBy("position")


def report_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ROI, profit, budget recommendation and budget share per platform."""
    return platform_performance(spark, data_dir).select(*summaries.PLATFORM_REPORT)


def report_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ROI and conversion rate per device."""
    return device_performance(spark, data_dir).select(*summaries.DEVICE_REPORT)


def ingest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The control totals of a bronze load."""
    return summaries.ingest_totals(priced_rows(spark, data_dir))


def distinct_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List a load's distinct raw platform values in order of first appearance."""
    return summaries.platform_spellings(raw_rows(spark, data_dir))


def ingest_platform_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a bronze load's spend, clicks and conversions by raw platform value."""
    return summaries.platform_breakdown(priced_rows(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by each cleaning rule and the rows remaining."""
    return cleaning.cleaning_audit(priced_rows(spark, data_dir))


def silver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table's size and mean KPIs."""
    return summaries.silver_summary(
        silver_rows(spark, data_dir), priced_rows(spark, data_dir)
    )


def platform_roi_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank platforms by unrounded mean ROI."""
    return summaries.platform_roi_ranking(silver_rows(spark, data_dir))
