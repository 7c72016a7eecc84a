"""Per-segment performance metrics over silver, and the resulting budget recommendations."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number

from adyield.functions.columns import built_once, first_match, quoted_col, all_not_null
from adyield.functions.numbers import (
    cents,
    divide_half_even,
    mean_of_unchecked,
    mean_of_units,
    total,
)
from adyield.functions.times import weekday_rank
from adyield.rules import DEFAULT_RULES, Rules


@dataclass(frozen=True)
class Measure:
    """A metric that transforms ``column`` with ``per_row`` and aggregates it with ``summary``."""

    column: str | None
    per_row: Callable[[str], Column]
    summary: Callable[[Column], Column]


def _money_measure(column: str) -> Measure:
    return Measure(column, cents, lambda amounts: total(amounts) / 100)


def _mean_measure(column: str) -> Measure:
    return Measure(column, cents, mean_of_units)


# All tables share these definitions. Means are unweighted means of the rounded row-level values,
# not ratios of totals, so a segment can have a positive avg_roi and still lose money.
MEASURES = {
    "row_count": Measure(None, lambda _: lit(1), count),
    "campaigns": Measure("user_id", col, count),
    "impressions": Measure("impressions", col, total),
    "clicks": Measure("clicks", col, total),
    "conversions": Measure("conversion", col, total),
    "spend": _money_measure("amount_spent"),
    "revenue": _money_measure("conversion_value"),
    "profit": _money_measure("profit"),
    "avg_ctr": _mean_measure("ctr"),
    "avg_conversion_rate": _mean_measure("conversion_rate"),
    "avg_cpc": _mean_measure("cost_per_click"),
    "avg_cpa": _mean_measure("cost_per_conversion"),
    "avg_roi": _mean_measure("roi_percentage"),
    "avg_roas": _mean_measure("roas"),
    "avg_engagement": Measure(
        "engagement_score", col, partial(mean_of_unchecked, decimals=6)
    ),
    "avg_quality_score": Measure("quality_score", col, mean_of_unchecked),
}

# Grand-total dimension: a single segment that contains every row.
OVERALL = "overall"


@dataclass(frozen=True)
class SegmentTable:
    """A gold table with one row for each value of ``dimension``."""

    dimension: str
    measures: tuple[str, ...]


def _table(dimension: str, measure_names: str) -> SegmentTable:
    return SegmentTable(dimension, tuple(measure_names.split()))


# The eight segment tables of the gold layer, with their columns in order.
SEGMENT_TABLES = {
    "platform_performance": _table(
        "ad_platform",
        "total_campaigns total_impressions total_clicks total_conversions total_spend "
        "total_revenue avg_ctr avg_conversion_rate avg_cpc avg_cpa avg_roi avg_roas total_profit "
        "avg_engagement avg_quality_score",
    ),
    "age_group_performance": _table(
        "age_group", "campaigns conversions spend revenue avg_roi avg_conversion_rate"
    ),
    "gender_performance": _table(
        "gender", "campaigns conversions spend revenue avg_roi avg_engagement"
    ),
    "location_performance": _table(
        "location", "campaigns conversions spend revenue avg_roi"
    ),
    "device_performance": _table(
        "device_type",
        "campaigns total_clicks total_conversions total_spend total_revenue avg_ctr "
        "avg_conversion_rate avg_roi",
    ),
    "day_of_week_performance": _table(
        "day_of_week",
        "campaigns total_clicks total_conversions total_spend total_revenue avg_roi avg_engagement",
    ),
    "category_performance": _table(
        "ad_category", "campaigns conversions spend revenue avg_roi avg_quality_score"
    ),
    "ad_type_performance": _table(
        "ad_type",
        "campaigns total_clicks total_conversions avg_ctr avg_conversion_rate avg_roi",
    ),
}

DIMENSIONS = tuple(table.dimension for table in SEGMENT_TABLES.values())


def _measure_name(column_name: str) -> str:
    return column_name.removeprefix("total_")


@built_once
def _measure_expr(name: str) -> Column:
    measure = MEASURES[_measure_name(name)]
    return measure.summary(measure.per_row(measure.column)).alias(name)


@built_once
def _two_stage_measure_exprs(name: str) -> tuple[Column, Column]:
    measure = MEASURES[name]
    return measure.per_row(measure.column).alias(name), measure.summary(
        col(name)
    ).alias(name)


def measures(*names: str) -> list[Column]:
    """Return aggregate expressions for keys of ``MEASURES``, optionally prefixed ``total_``."""
    return [_measure_expr(name) for name in names]


def aggregate(
    df: DataFrame, keys: Sequence[str], measure_names: Iterable[str]
) -> DataFrame:
    """Compute the named measures grouped by ``keys``, excluding rows with a null key."""
    return df.groupBy(*keys).agg(*measures(*measure_names)).filter(all_not_null(*keys))


def explode_dimensions(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Unpivot ``dimensions`` into ``dimension`` and ``segment`` columns, dropping null segments."""
    df = df.withColumn(OVERALL, lit("")) if OVERALL in dimensions else df
    id_columns = [quoted_col(name) for name in df.columns if name not in dimensions]
    return df.unpivot(id_columns, list(dimensions), "dimension", "segment").filter(
        all_not_null("segment")
    )


def compute_segment_metrics(
    silver_df: DataFrame,
    dimensions: Sequence[str],
    measure_names: Iterable[str] = tuple(MEASURES),
) -> DataFrame:
    """Compute per-segment measures for several dimensions in one scan and one small shuffle.

    Output columns have no ``total_`` prefix. Row-level expressions are evaluated once, before the
    unpivot replicates each row.
    """
    requested = set(map(_measure_name, measure_names))
    row_exprs, agg_exprs = zip(
        *(_two_stage_measure_exprs(name) for name in MEASURES if name in requested)
    )
    projected_df = silver_df.select(
        *(name for name in dimensions if name != OVERALL), *row_exprs
    )
    return (
        explode_dimensions(projected_df, dimensions)
        .groupBy("dimension", "segment")
        .agg(*agg_exprs)
    )


def recommendation(avg_roi: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Map a mean ROI to its budget recommendation label."""
    *upper_tiers, lowest_tier = rules.advice
    return first_match(
        ((avg_roi > tier.roi_above, tier.label) for tier in upper_tiers),
        otherwise=lowest_tier.label,
    )


@built_once
def _advice_columns(rules: Rules, *within: str) -> dict[str, Column]:
    roi = cents("avg_roi")
    share_per_mille = divide_half_even(
        roi * 1000, F.sum(roi).over(Window.partitionBy(*within))
    )
    return {
        "budget_recommendation": recommendation(col("avg_roi"), rules),
        "suggested_budget_allocation_pct": share_per_mille / 10,
    }


def with_budget_advice(
    platforms_df: DataFrame, rules: Rules = DEFAULT_RULES, within: Sequence[str] = ()
) -> DataFrame:
    """Add a recommendation and a budget share to a table with one row per platform.

    The share is the platform's mean ROI as a percentage of the sum of mean ROIs, to one decimal
    place. It can be negative or above 100, and is null if the ROIs sum to zero.
    """
    return platforms_df.withColumns(_advice_columns(rules, *within))


def with_weekday_position(days_df: DataFrame) -> DataFrame:
    """Add ``position`` to a table with one row per day name: Monday to Sunday, then any others."""
    weekday_window = Window.orderBy(weekday_rank("day_of_week"), "day_of_week")
    return days_df.withColumn("position", row_number().over(weekday_window))


def _finalize_segment_table(df: DataFrame, dimension: str, rules: Rules) -> DataFrame:
    if dimension == "ad_platform":
        return with_budget_advice(df, rules)
    if dimension == "day_of_week":
        return with_weekday_position(df)
    return df


def segment_table(
    silver_df: DataFrame, name: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute one of ``SEGMENT_TABLES`` directly from silver."""
    spec = SEGMENT_TABLES[name]
    return _finalize_segment_table(
        aggregate(silver_df, [spec.dimension], spec.measures), spec.dimension, rules
    )


def segment_table_from_metrics(
    metrics_df: DataFrame, name: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one of ``SEGMENT_TABLES`` from the output of :func:`compute_segment_metrics`."""
    spec = SEGMENT_TABLES[name]
    segments_df = metrics_df.filter(col("dimension") == spec.dimension).select(
        col("segment").alias(spec.dimension),
        *(col(_measure_name(column)).alias(column) for column in spec.measures),
    )
    return _finalize_segment_table(segments_df, spec.dimension, rules)
