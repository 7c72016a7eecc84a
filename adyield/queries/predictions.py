"""Model queries. Predictive models train on data before ``CUTOFF`` and predict from it onward."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adyield.models import (
    click_rate,
    clusters,
    conversion,
    engagement,
    forecast,
    lift,
    media_mix,
    recommendations,
    targeting,
)
from adyield.models.features import is_before
from adyield.queries.inputs import clean_rows, raw_rows, silver_rows
from adyield.sources.scratch import scratch_folder

CUTOFF = date(2025, 3, 17)


def conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a conversion model, then score interactions from the cutoff onward."""
    scratch_dir = scratch_folder(spark, "conversion")
    return conversion.train_and_score(
        clean_rows(spark, data_dir), CUTOFF, f"{scratch_dir}/model"
    )


def click_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual click-through rates for interactions from the cutoff onward."""
    return click_rate.predict_click_rates(clean_rows(spark, data_dir), CUTOFF)


def engagement_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned row's engagement score, imputing missing or invalid values."""
    return engagement.impute_engagement(clean_rows(spark, data_dir), CUTOFF)


def audience_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five behavioural audiences."""
    return clusters.audience_clusters(clean_rows(spark, data_dir))


def ad_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen ads that each user is likely to click."""
    return recommendations.recommend_ads(
        raw_rows(spark, data_dir).filter(is_before(CUTOFF))
    )


def spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily spend per platform for the next two weeks."""
    return forecast.forecast_spend(clean_rows(spark, data_dir), CUTOFF)


def targeting_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive interpretable rules that separate high-ROI from low-ROI traffic."""
    return targeting.targeting_rules(silver_rows(spark, data_dir))


def audience_adjusted_ad_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ad's click lift, adjusted for its audience's click propensity."""
    return lift.adjusted_ad_lift(clean_rows(spark, data_dir))


def media_mix_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose daily revenue into baseline and platform contributions, and allocate budget."""
    return media_mix.media_mix(clean_rows(spark, data_dir))
