"""Daily spend forecasting per platform."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from adyield.analytics.trends import daily_totals
from adyield.sources.scratch import materialize


def _shrinkage_factor(signal: Column, noise: Column) -> Column:
    """Return the fraction of a measured effect that is not explained by sampling noise."""
    return greatest(1 - try_divide(noise, signal), lit(0.0))


def _weighted_mean(value: Column, window: WindowSpec) -> Column:
    return try_divide(
        F.sum(col("weight") * value).over(window), F.sum("weight").over(window)
    )


def _with_averages(daily_series: DataFrame) -> DataFrame:
    """Add each platform's mean spend (``level``), weekday mean (``usual``) and day ``offset``.

    The offset is the number of days from the weighted mean date of that weekday's history, so
    weekly seasonality is not mistaken for a trend.
    """
    weekday_window = Window.partitionBy("ad_platform", weekday("event_date"))
    epoch_day = unix_date("event_date")
    level = _weighted_mean(col("known"), Window.partitionBy("ad_platform"))
    return daily_series.withColumn("level", level).withColumns(
        {
            "usual": coalesce(_weighted_mean(col("known"), weekday_window), "level"),
            "offset": zeroifnull(epoch_day - _weighted_mean(epoch_day, weekday_window)),
        }
    )


def _forecast() -> Column:
    """Extrapolate each platform's observed spend (``known``) to the dates where it is null."""
    observed, level, weekday_mean, offset = map(
        col, ("known", "level", "usual", "offset")
    )

    def weighted_sum(value: Column) -> Column:
        return F.sum(col("weight") * value).over(Window.partitionBy("ad_platform"))

    # The weekday means use seven degrees of freedom; their deviations from the level have six.
    residual_dof = greatest(weighted_sum(lit(1)) - 7, lit(0))
    residual_var = try_divide(
        weighted_sum((observed - weekday_mean) ** 2), residual_dof
    )
    seasonal = _shrinkage_factor(
        weighted_sum((weekday_mean - level) ** 2) / 6, residual_var
    ) * (weekday_mean - level)

    offset_sum_sq = weighted_sum(offset**2)
    slope = try_divide(weighted_sum(offset * (observed - weekday_mean)), offset_sum_sq)
    growth = zeroifnull(
        try_divide(
            _shrinkage_factor(slope**2 * offset_sum_sq, residual_var) * slope, level
        )
    )
    return greatest((level + seasonal) * (1 + growth * offset), lit(0.0))


def forecast_spend(
    interactions: DataFrame, start: date, horizon_days: int = 14, recent_days: int = 112
) -> DataFrame:
    """Return each platform's forecast and actual daily spend from ``start`` onwards.

    The forecast combines the platform's recent level with weekly seasonality and a trend. Both
    effects are shrunk according to their sampling noise, so a small platform gets a flat forecast.

    All history is used: the last ``recent_days`` days get full weight, and earlier days are
    weighted by the inverse square of their age.
    """
    daily_spend = materialize(daily_totals(interactions, ["ad_platform"], ["spend"]))
    is_history = col("event_date") < lit(start)
    end_date = lit(start + timedelta(horizon_days - 1))
    age_days = greatest(datediff(lit(start), "event_date"), lit(recent_days))
    daily_series = (
        daily_spend.filter(is_history)
        .groupBy("ad_platform")
        .agg(sequence(F.min("event_date"), end_date).alias("dates"))
        .select("ad_platform", explode("dates").alias("event_date"))
        .join(daily_spend, ["ad_platform", "event_date"], "left")
        .withColumn("spend", zeroifnull("spend"))
        .withColumn("known", when(is_history, col("spend")))
        .withColumn("weight", when(is_history, (recent_days / age_days) ** 2))
    )
    return (
        _with_averages(daily_series)
        .withColumn("forecast", _forecast())
        .filter(~is_history)
        .select(
            "ad_platform",
            col("event_date").alias("forecast_date"),
            col("forecast").alias("forecast_spend"),
            col("spend").alias("actual_spend"),
        )
    )
