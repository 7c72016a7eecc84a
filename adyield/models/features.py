"""What the row-level models know about an interaction, and how they are fitted.

Every feature is a category or a bucket. Rows that agree in all of them are merged into one weighted
cell before fitting, so the solver's passes cost the same however many rows there are. Values are
hashed into a vector of fixed width: none is collected, and unseen values need no special care.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, from_json, get, lit, pmod

from adyield.functions.columns import built_once
from adyield.functions.times import midnight
from adyield.sources.scratch import materialize

LinearModel = LinearRegressionModel | LogisticRegressionModel

_NUM_HASH_BUCKETS = 1024

# Each feature as a SQL expression over cleaned rows.
FEATURES = {
    "platform": "lower(trim(ad_platform))",
    "format": "lower(trim(ad_type))",
    "category": "lower(trim(ad_category))",
    "device": "lower(trim(device_type))",
    "weekday": "lower(trim(day_of_week))",
    "age": "age div 8",
    "impressions": "floor(log2(impressions))",
    "clicks": "floor(2 * log2(clicks + 1D))",
    "click_rate": "ceil(10 * sqrt(try_divide(clicks, impressions)))",
    "engagement": "CASE WHEN engagement_score BETWEEN 0 AND 1 THEN floor(8 * engagement_score) END",
    "converted": "conversion > 0",
}


def is_before(cutoff: date) -> Column:
    """Whether a row happened before ``cutoff``; unknown for a row without a time."""
    return col("event_time") < midnight(cutoff)


@built_once
def _feature_index(feature: str) -> Column:
    """The place in the feature vector that a row's value of ``feature`` switches on."""
    return pmod(F.hash(lit(feature), expr(FEATURES[feature])), lit(_NUM_HASH_BUCKETS))


def fit(
    rows: DataFrame,
    features: Sequence[str],
    estimator: LinearRegression | LogisticRegression,
    label: Column,
    weight: Column | None = None,
) -> LinearModel | None:
    """Fit ``estimator`` to weighted cells; None if there are no rows to learn from.

    A cell's label is the weighted mean of its rows' labels. Classes are kept in separate cells.
    """
    slots = [_feature_index(name).alias(f"_{name}") for name in features]
    weight = lit(1.0) if weight is None else weight.cast("double")
    label = label.cast("double")
    classes = [label] if isinstance(estimator, LogisticRegression) else []
    switched_on = array(*(f"_{name}" for name in features)).cast("array<string>")
    cells = materialize(
        rows.groupBy(*slots, *classes)
        .agg(
            (F.sum(label * weight) / F.sum(weight)).alias("label"),
            F.sum(weight).alias("weight"),
        )
        .select(switched_on.alias("slots"), "label", "weight")
    )
    if cells.isEmpty():
        return None
    every_slot = [str(slot) for slot in range(_NUM_HASH_BUCKETS)]
    encoder = CountVectorizerModel.from_vocabulary(every_slot, "slots", "features")
    return estimator.fit(encoder.transform(cells), {estimator.weightCol: "weight"})


def linear_score(model: LinearModel, features: Sequence[str]) -> Column:
    """The intercept plus the coefficients of a row's values.

    As a plain expression this runs in generated code, without building a vector for every row.
    """
    coefficients = from_json(lit(json.dumps(list(model.coefficients))), "array<double>")
    return sum(
        (get(coefficients, _feature_index(name)) for name in features),
        lit(model.intercept),
    )
