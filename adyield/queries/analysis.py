"""Analytical queries on segments, ads, budgets, audiences and attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adyield.analytics import (
    ads,
    attribution,
    budget,
    competition,
    exposure,
    journeys,
    sketches,
    slices,
    trends,
    weekly,
)
from adyield.queries.inputs import (
    clean_rows,
    new_lake,
    priced_rows,
    raw_rows,
    silver_rows,
)
from adyield.queries.performance import platform_performance


def segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a cube over platform, age group, device and weekday as a gold table."""
    cube_df = slices.segment_cube(silver_rows(spark, data_dir))
    return new_lake(spark).publish("gold", "segment_cube", cube_df)


def audience_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the placement and timing with the highest ROI for each audience."""
    return slices.audience_placement(silver_rows(spark, data_dir))


def band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each platform's record counts and monetary totals by band."""
    return slices.band_distribution(silver_rows(spark, data_dir))


def weekday_roi_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean ROI by weekday for each platform and device."""
    return slices.weekday_roi_pivot(silver_rows(spark, data_dir))


def segment_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each segment's conversion rate differs significantly from the rest."""
    return slices.segment_significance(silver_rows(spark, data_dir))


def robust_platform_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of outliers and zero-cost records on each platform's mean ROI."""
    return slices.robust_platform_roi(silver_rows(spark, data_dir))


def ad_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a budget recommendation per ad and flag ads whose mean ROI masks a loss."""
    return ads.ad_performance(silver_rows(spark, data_dir))


def top_ads_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most profitable ads for each platform and age group."""
    return ads.top_ads(silver_rows(spark, data_dir))


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated spend and revenue are among the top ads."""
    return ads.spend_concentration(clean_rows(spark, data_dir))


def budget_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a budget plan from the platform recommendations, keeping total spend constant."""
    return budget.build_budget_plan(platform_performance(spark, data_dir))


def pricing_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the sensitivity of budget recommendations to cost per click and conversion value."""
    return budget.pricing_scenarios(clean_rows(spark, data_dir))


def ad_budget_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate the current budget across ads to maximise expected revenue."""
    return budget.reallocate_ad_budgets(clean_rows(spark, data_dir))


def daily_platform_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily spend and ROI per platform, with seven-day rolling metrics."""
    return trends.daily_platform_trend(clean_rows(spark, data_dir))


def spend_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model daily revenue as a function of daily spend, per platform and category."""
    return trends.spend_response_curves(clean_rows(spark, data_dir))


def reach_and_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unique reach and impression frequency for each ad."""
    return exposure.reach_and_frequency(raw_rows(spark, data_dir))


def ad_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how click-through rate changes with a user's repeat exposures to an ad."""
    return exposure.ad_fatigue(raw_rows(spark, data_dir))


def platform_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users shared by each pair of platforms."""
    return exposure.platform_audience_overlap(clean_rows(spark, data_dir))


def suspicious_clickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with abnormally high click activity and no conversions."""
    return exposure.suspicious_clickers(priced_rows(spark, data_dir))


def conversion_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions to platforms using last-touch, first-touch and linear models."""
    return attribution.conversion_attribution(raw_rows(spark, data_dir))


def removal_effect_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of conversions lost by removing each platform from user journeys."""
    return journeys.removal_effects(raw_rows(spark, data_dir))


def similar_ad_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of ads with high audience overlap."""
    return competition.find_similar_ads(raw_rows(spark, data_dir))


def competing_ad_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of ads connected by overlapping audiences, which could share a budget."""
    return competition.find_competing_groups(raw_rows(spark, data_dir))


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each platform's 1-, 7- and 28-day reach from persisted daily sketches."""
    daily_sketches_df = sketches.daily_reach_sketches(raw_rows(spark, data_dir))
    return sketches.rolling_reach(
        new_lake(spark).publish("sketches", "daily_reach", daily_sketches_df)
    )


def approx_kpi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of spend, ROI and quality per platform and category."""
    return sketches.kpi_quantiles(silver_rows(spark, data_dir))


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ads and users that each account for at least 0.5% of all interactions."""
    return sketches.heavy_hitters(raw_rows(spark, data_dir), ["ad_id", "user_id"])


def bootstrap_roi_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bootstrap confidence interval for each platform's mean ROI."""
    return sketches.bootstrap_roi_interval(silver_rows(spark, data_dir))


def advice_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest spend and earnings under the budget recommendations as of each Monday."""
    return weekly.advice_backtest(priced_rows(spark, data_dir))


def cohort_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative profit for each weekly cohort of new users."""
    return weekly.cohort_payback(clean_rows(spark, data_dir))


def roi_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose week-over-week ROI change into traffic mix and rate effects."""
    return weekly.roi_change_drivers(silver_rows(spark, data_dir))
