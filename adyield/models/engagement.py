"""Imputation of missing or out-of-range engagement scores, so rows keep their quality score."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from adyield.functions.columns import is_true
from adyield.functions.numbers import clamp
from adyield.models import features
from adyield.sources.scratch import materialize

FEATURES = ("format", "device", "impressions", "click_rate", "converted")
_INPUT_COLUMNS = ("ad_type", "device_type", "impressions", "clicks", "conversion")


def impute_engagement(interactions: DataFrame, cutoff: date) -> DataFrame:
    """Predict engagement for every row and impute scores that are null or outside [0, 1].

    The model is trained on valid scores before ``cutoff``. If there are none, the prediction is 0.5.
    """
    df = materialize(
        interactions.select(
            "ingest_order", "event_time", "engagement_score", *_INPUT_COLUMNS
        )
    )
    score = col("engagement_score")
    is_valid = is_true(score.between(0, 1))
    model = features.fit(
        df.filter(is_valid & features.is_before(cutoff)),
        FEATURES,
        LinearRegression(solver="normal", regParam=1e-4),
        label=score,
    )
    prediction_expr = (
        lit(0.5)
        if model is None
        else clamp(features.linear_score(model, FEATURES), 0, 1)
    )
    predicted_score = col("predicted_score")
    return df.withColumn("predicted_score", prediction_expr).select(
        "ingest_order",
        score,
        predicted_score,
        when(is_valid, score).otherwise(predicted_score).alias("filled_score"),
        (~is_valid).alias("imputed"),
    )
