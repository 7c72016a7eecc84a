"""Daily spend and revenue trends. Window functions run over one row per platform and day."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    log,
    to_date,
    try_divide,
    unix_date,
    var_pop,
)

from adyield.functions.numbers import cents
from adyield.operators.segments import aggregate


def daily_totals(
    clean_df: DataFrame, keys: Sequence[str], measures: Iterable[str]
) -> DataFrame:
    """Aggregate ``measures`` by ``keys`` and ``event_date``. Dates without rows are omitted."""
    dated_df = clean_df.withColumn("event_date", to_date("event_time"))
    return aggregate(dated_df, [*keys, "event_date"], measures)


def daily_platform_trend(clean_df: DataFrame) -> DataFrame:
    """Compute daily platform totals, rolling 7-day metrics and week-over-week spend change."""
    daily_df = daily_totals(
        clean_df, ["ad_platform"], ["conversions", "spend", "revenue"]
    )
    date_window = Window.partitionBy("ad_platform").orderBy(unix_date("event_date"))
    rolling_7d = date_window.rangeBetween(-6, 0)
    lag_7d = date_window.rangeBetween(-7, -7)
    spend_7d = F.sum(cents("spend")).over(rolling_7d) / 100
    revenue_7d = F.sum(cents("revenue")).over(rolling_7d) / 100
    return daily_df.withColumns(
        {
            "spend_7d": spend_7d,
            "revenue_7d": revenue_7d,
            "roi_7d": try_divide(revenue_7d - spend_7d, spend_7d) * 100,
            "spend_change": (cents("spend") - F.sum(cents("spend")).over(lag_7d)) / 100,
        }
    )


def spend_response_curves(clean_df: DataFrame, min_days: int = 5) -> DataFrame:
    """Fit ``ln(revenue) = intercept + elasticity * ln(spend)`` per platform and category.

    Only days with positive spend and revenue are used. Groups where either is constant are dropped.
    """
    keys = ["ad_platform", "ad_category"]
    daily_df = daily_totals(clean_df, keys, ["spend", "revenue"]).filter(
        "spend > 0 AND revenue > 0"
    )
    log_spend = log("spend")
    log_revenue = log("revenue")
    has_variance = (F.min("spend") < F.max("spend")) & (
        F.min("revenue") < F.max("revenue")
    )
    covariance = covar_pop(log_spend, log_revenue)
    slope = try_divide(covariance, var_pop(log_spend))
    return (
        daily_df.groupBy(*keys)
        .agg(
            count("*").alias("day_count"),
            (avg(log_revenue) - slope * avg(log_spend)).alias("intercept"),
            slope.alias("elasticity"),
            (slope * try_divide(covariance, var_pop(log_revenue))).alias("r_squared"),
            has_variance.alias("varies"),
        )
        .filter(col("varies") & (col("day_count") >= min_days))
        .drop("varies")
    )
