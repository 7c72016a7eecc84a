"""Click-through rate (CTR) prediction for a user-ad pair before the ad is served."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from adyield.functions.columns import all_not_null
from adyield.functions.numbers import clamp
from adyield.models import features
from adyield.operators.joins import join_skewed
from adyield.schemas import USER_AD_KEY
from adyield.sources.scratch import materialize

FEATURES = ("platform", "format", "device", "age", "impressions")
_INPUT_COLUMNS = ("ad_platform", "ad_type", "device_type", "age", "impressions")

# Smoothing priors: an ad's or user's factor stays near 1 until it has about this many expected clicks.
_PRIOR_CLICKS = {"ad_id": 40, "user_id": 6}
_MIN_RATE = 1e-6


def _with_context_rate(df: DataFrame) -> DataFrame:
    model = features.fit(
        df.filter("is_history"),
        FEATURES,
        LinearRegression(solver="normal", regParam=1e-4),
        label=col("clicks") / col("impressions"),
        weight=col("impressions"),
    )
    if model is None:
        return df.withColumn("rate", lit(_MIN_RATE))
    return df.withColumn(
        "rate", clamp(features.linear_score(model, FEATURES), _MIN_RATE, 1)
    )


def _adjust_rate(df: DataFrame, key: str) -> DataFrame:
    """Scale the rate by the smoothed ratio of actual to expected historical clicks per ``key``."""
    prior = _PRIOR_CLICKS[key]
    factor = (F.sum("clicks") + prior) / (
        F.sum(col("rate") * col("impressions")) + prior
    )
    history = df.filter(col("is_history") & all_not_null(key))
    factors = materialize(history.groupBy(key).agg(factor.alias("factor")))
    return (
        join_skewed(df, factors, [key], ["ingest_order"], "left")
        .withColumn("rate", col("rate") * coalesce("factor", lit(1.0)))
        .drop("factor")
    )


def predict_click_rates(interactions: DataFrame, cutoff: date) -> DataFrame:
    """Train on rows before ``cutoff`` and predict the click rate of rows on or after it.

    A regression estimates the base rate from placement and audience features. That rate is
    multiplied by per-ad and per-user factors, each shrunk towards 1 when history is sparse.
    """
    df = materialize(
        interactions.filter(all_not_null("event_time"))
        .withColumn("is_history", features.is_before(cutoff))
        .select("ingest_order", *USER_AD_KEY, *_INPUT_COLUMNS, "clicks", "is_history")
    )
    predictions = _with_context_rate(df)
    for key in _PRIOR_CLICKS:
        predictions = _adjust_rate(predictions, key)
    return predictions.filter("NOT is_history").select(
        "ingest_order",
        "impressions",
        clamp(col("rate"), 0, 1).alias("predicted_rate"),
        (col("clicks") / col("impressions")).alias("actual_rate"),
    )
