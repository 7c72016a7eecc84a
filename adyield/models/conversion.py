"""Conversion probability prediction for interactions whose outcome is not yet known."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit

from adyield.functions.columns import all_not_null
from adyield.models import features
from adyield.sources.scratch import materialize

FEATURES = (
    "platform",
    "category",
    "device",
    "weekday",
    "age",
    "clicks",
    "click_rate",
    "engagement",
)
_INPUT_COLUMNS = (
    "ad_platform",
    "ad_category",
    "device_type",
    "day_of_week",
    "age",
    "impressions",
    "clicks",
    "engagement_score",
)


def train(interactions: DataFrame, path: str) -> str | None:
    """Fit a logistic regression, save it to ``path`` (which must not exist) and return the path.

    Return None without saving a model if there are no labelled rows.
    """
    model = features.fit(
        interactions.filter(all_not_null("conversion")),
        FEATURES,
        LogisticRegression(regParam=0.002, maxIter=100, tol=1e-5),
        label=col("conversion") > 0,
    )
    if model is None:
        return None
    model.save(path)
    return path


def score(interactions: DataFrame, path: str | None) -> DataFrame:
    """Add the ``probability`` predicted by the saved model, or 0.5 if ``path`` is None."""
    if path is None:
        return interactions.withColumn("probability", lit(0.5))
    log_odds = features.linear_score(LogisticRegressionModel.load(path), FEATURES)
    return interactions.withColumn("probability", 1 / (1 + exp(-log_odds)))


def train_and_score(interactions: DataFrame, cutoff: date, path: str) -> DataFrame:
    """Train and save a model on rows before ``cutoff``, then score rows on or after it."""
    df = materialize(
        interactions.select("ingest_order", "event_time", "conversion", *_INPUT_COLUMNS)
    )
    model_path = train(df.filter(features.is_before(cutoff)), path)
    return score(df.filter(~features.is_before(cutoff)), model_path).select(
        "ingest_order", "probability", (col("conversion") > 0).alias("converted")
    )
