"""Summary metrics for each layer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    map_from_arrays,
    posexplode,
    row_number,
    struct,
    when,
)

from adyield.functions.columns import built_once, all_not_null
from adyield.functions.numbers import exact_mean, total, total_money
from adyield.functions.text import dollars, percent
from adyield.functions.times import weekday_rank
from adyield.operators.cleaning import get_file_order_columns, file_position, keep_first
from adyield.operators.segments import OVERALL, measures, recommendation
from adyield.rules import DEFAULT_RULES, Rules
from adyield.schemas import data_columns

# The dimensions and measures the two gold summaries need from ``segments.compute_segment_metrics``.
EXECUTIVE_DIMENSIONS = (OVERALL, "ad_platform")
EXECUTIVE_MEASURES = (
    *("row_count", "conversions", "spend", "revenue", "profit"),
    *("avg_roi", "avg_ctr", "avg_conversion_rate", "avg_cpa"),
)
DEMOGRAPHICS = ("age_group", "gender", "location")
BEST_DIMENSIONS = ("ad_platform", *DEMOGRAPHICS, "day_of_week")

# The columns of the platform and device tables that a gold run reports.
PLATFORM_REPORT = (
    "ad_platform",
    "avg_roi",
    "total_profit",
    "budget_recommendation",
    "suggested_budget_allocation_pct",
)
DEVICE_REPORT = ("device_type", "avg_roi", "avg_conversion_rate")


def ingest_totals(bronze_df: DataFrame) -> DataFrame:
    """Return one row of control totals over all records, including invalid ones."""
    return bronze_df.agg(
        *measures(
            "row_count",
            "total_impressions",
            "total_clicks",
            "total_conversions",
            "total_spend",
            "total_revenue",
        )
    )


def platform_spellings(df: DataFrame) -> DataFrame:
    """Return the distinct platform spellings, including null, numbered by first appearance."""
    *block_columns, line_column = get_file_order_columns(df)
    if block_columns:
        # Within a block the ordering key is a single integer, so its minimum needs no sort.
        df = df.groupBy("ad_platform", *block_columns).agg(
            F.min(line_column).alias(line_column)
        )
    spellings_df = df.groupBy("ad_platform").agg(
        F.min(file_position(df)).alias("first_ingest_order")
    )
    position = row_number().over(Window.orderBy("first_ingest_order"))
    return spellings_df.select(position.alias("position"), "*")


def platform_breakdown(bronze_df: DataFrame) -> DataFrame:
    """Sum spend, clicks and conversions by raw platform name, as spelled in the source."""
    return (
        bronze_df.filter(all_not_null("ad_platform"))
        .groupBy("ad_platform")
        .agg(
            total_money("amount_spent").alias("amount_spent"),
            total("clicks").alias("clicks"),
            total("conversion").alias("conversion"),
        )
    )


def silver_metrics(silver_df: DataFrame, bronze_df: DataFrame) -> list[Column]:
    """Return aggregate expressions for silver's row and column counts and unrounded mean KPIs.

    Only the schemas of the input DataFrames are used.
    """
    column_count = len(data_columns(silver_df))
    return [
        count("*").alias("row_count"),
        lit(column_count).alias("column_count"),
        lit(column_count - len(data_columns(bronze_df))).alias("columns_added"),
        exact_mean("roi_percentage").alias("avg_roi"),
        exact_mean("ctr").alias("avg_ctr"),
        exact_mean("conversion_rate").alias("avg_conversion_rate"),
    ]


def silver_summary(silver_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Return :func:`silver_metrics` as a single-row DataFrame."""
    return silver_df.agg(*silver_metrics(silver_df, bronze_df))


def platform_roi_ranking(silver_df: DataFrame) -> DataFrame:
    """Rank platforms by unrounded mean ROI, highest first."""
    platforms_df = (
        silver_df.filter(all_not_null("ad_platform"))
        .groupBy("ad_platform")
        .agg(exact_mean("roi_percentage").alias("mean_roi"))
    )
    rank_window = Window.orderBy(desc_nulls_last("mean_roi"), "ad_platform")
    return platforms_df.select(row_number().over(rank_window).alias("position"), "*")


def best_segments(metrics_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the segment with the highest rounded mean ROI in each dimension of ``metrics_df``.

    Ties are broken by weekday order for ``day_of_week``, then by ascending segment name.
    """
    dimension = col("dimension")
    weekday_order = when(dimension == "day_of_week", weekday_rank("segment"))
    best_df = keep_first(
        metrics_df.filter(all_not_null("avg_roi")),
        ["dimension"],
        [desc("avg_roi"), weekday_order, "segment"],
    )
    advice = when(dimension == "ad_platform", recommendation(col("avg_roi"), rules))
    return best_df.select(
        "dimension",
        "segment",
        "avg_roi",
        "conversions",
        advice.alias("budget_recommendation"),
    )


@built_once
def _executive_metric_map(rules: Rules) -> Column:
    def get_overall(name: str) -> Column:
        return F.max(when(col("dimension") == OVERALL, col(name)))

    def get_overall_or_zero(name: str) -> Column:
        return coalesce(get_overall(name), lit(0))

    is_platform_with_roi = (col("dimension") == "ad_platform") & all_not_null("avg_roi")
    best = F.min(
        when(is_platform_with_roi, struct(-col("avg_roi"), "segment", "avg_roi"))
    )
    # Metrics keyed by their business-facing labels, in display order.
    metrics = {
        "Total Campaigns": get_overall_or_zero("row_count").cast("string"),
        "Total Ad Spend": dollars(get_overall_or_zero("spend")),
        "Total Revenue": dollars(get_overall_or_zero("revenue")),
        "Total Profit": dollars(get_overall_or_zero("profit")),
        "Overall ROI %": percent(get_overall("avg_roi")),
        "Average CTR %": percent(get_overall("avg_ctr")),
        "Average Conversion Rate %": percent(get_overall("avg_conversion_rate")),
        "Total Conversions": get_overall_or_zero("conversions").cast("string"),
        "Cost Per Conversion": dollars(get_overall("avg_cpa"), grouped=False),
        "Best Performing Platform": best["segment"],
        "Recommended Action": when(
            best.isNotNull(), recommendation(best["avg_roi"], rules)
        ),
    }
    return map_from_arrays(lit(list(metrics)), array(*metrics.values()))


def executive_summary(metrics_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the eleven formatted summary metrics, even if the input is empty."""
    return (
        metrics_df.agg(_executive_metric_map(rules).alias("lines"))
        .select(posexplode("lines").alias("position", "metric", "value"))
        .withColumn("position", col("position") + 1)
    )
