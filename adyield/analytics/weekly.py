"""Weekly analytics: budget recommendation backtest, cohort payback and ROI change decomposition.

Rows are reduced to one per key and week before any window function, to avoid skew from hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    first,
    lag,
    lit,
    struct,
    when,
)

from adyield.analytics.budget import build_budget_plan
from adyield.functions.columns import all_not_null, stack_rows
from adyield.functions.numbers import cents, divide_half_even, total, total_cents
from adyield.functions.times import week_start
from adyield.operators.cleaning import clean, is_valid, keep_first, normalize_text
from adyield.operators.kpis import roi_percentage
from adyield.operators.segments import DIMENSIONS, recommendation
from adyield.rules import DEFAULT_RULES, Rules
from adyield.schemas import USER_AD_KEY
from adyield.sources.scratch import materialize


def _compute_weekly_deltas(priced_df: DataFrame, rules: Rules) -> DataFrame:
    """Compute each platform's row count and ROI deltas for the week before ``week_start``.

    The first record received in a week for a user-ad key counts only if it precedes all previously
    received records in ingest order. It then retracts the record it supersedes.
    """
    received_df = priced_df.withColumn(
        "week_start", date_add(week_start("received_at"), 7)
    )
    key_window = Window.partitionBy(*USER_AD_KEY).orderBy("week_start")
    roi = cents(roi_percentage())
    change_rows = stack_rows((lit(1), col("record")), (lit(-1), col("displaced")))
    sign = col("sign")
    return (
        normalize_text(keep_first(received_df, [*USER_AD_KEY, "week_start"]))
        .withColumn(
            "record", when(is_valid(rules), struct("ad_platform", roi.alias("roi")))
        )
        .withColumn("first_so_far", F.min("ingest_order").over(key_window))
        .filter("ingest_order = first_so_far")
        .withColumn("displaced", lag("record").over(key_window))
        .select("week_start", change_rows.alias("sign", "row"))
        .groupBy("week_start", "row.ad_platform")
        .agg(
            F.sum(sign).alias("rows"),
            F.sum(when(all_not_null("row.roi"), sign)).alias("rated_rows"),
            F.sum(sign * col("row.roi")).alias("roi_cents"),
        )
    )


def advice_backtest(priced_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Backtest budget recommendations against actual weekly spend and revenue per platform.

    Each week's recommendation uses only records received before that week, cleaned independently
    of later data. A platform with no history gets no recommendation and keeps its budget.
    """
    actuals_df = (
        clean(priced_df, rules)
        .groupBy(week_start("event_time").alias("week_start"), "ad_platform")
        .agg(
            (total_cents("amount_spent") / 100).alias("total_spend"),
            (total_cents("conversion_value") / 100).alias("total_revenue"),
        )
    )

    def cumulative_sum(col_name: str) -> Column:
        return F.sum(col_name).over(
            Window.partitionBy("ad_platform").orderBy("week_start")
        )

    recommendations_df = (
        actuals_df.unionByName(
            _compute_weekly_deltas(priced_df, rules), allowMissingColumns=True
        )
        .filter(all_not_null("week_start", "ad_platform"))
        .withColumn(
            "known_roi",
            divide_half_even(cumulative_sum("roi_cents"), cumulative_sum("rated_rows"))
            / 100,
        )
        .withColumn(
            "budget_recommendation",
            when(cumulative_sum("rows") > 0, recommendation(col("known_roi"), rules)),
        )
        .filter(all_not_null("total_spend"))
    )
    return build_budget_plan(
        recommendations_df, rules, within=["week_start"], keep=["known_roi"]
    ).select(
        "week_start",
        "ad_platform",
        "known_roi",
        "budget_recommendation",
        col("total_spend").alias("spend"),
        col("total_revenue").alias("revenue"),
        "planned_spend",
        "projected_revenue",
    )


def cohort_payback(clean_df: DataFrame) -> DataFrame:
    """Compute retention and cumulative profit per user by first-touch week and platform."""
    cohort_keys = ["cohort_week", "first_platform"]
    cohort_window = Window.partitionBy(*cohort_keys).orderBy("week_no")
    cohort_size = first("active_users").over(cohort_window)
    cumulative_profit = F.sum(col("revenue") - col("spend")).over(cohort_window) / 100
    return (
        clean_df.filter(all_not_null("user_id", "ad_platform", "event_time"))
        .groupBy("user_id", week_start("event_time").alias("week"))
        .agg(
            F.min(struct("event_time", "ingest_order", "ad_platform")).alias("first"),
            total_cents("amount_spent").alias("spend"),
            total_cents("conversion_value").alias("revenue"),
        )
        .withColumn("first", F.min("first").over(Window.partitionBy("user_id")))
        .withColumn("cohort_week", week_start("first.event_time"))
        .groupBy(
            "cohort_week",
            col("first.ad_platform").alias("first_platform"),
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(
            count("*").alias("active_users"),
            *(total(c).alias(c) for c in ("spend", "revenue")),
        )
        .select(
            *cohort_keys,
            "week_no",
            cohort_size.alias("cohort_users"),
            "active_users",
            (col("active_users") / cohort_size).alias("retention"),
            (col("spend") / 100).alias("spend"),
            (col("revenue") / 100).alias("revenue"),
            (cumulative_profit / cohort_size).alias("profit_per_user"),
        )
    )


def roi_change_drivers(silver_df: DataFrame) -> DataFrame:
    """Decompose the week-over-week change in mean ROI across each dimension's segments.

    The mix effect comes from a change in a segment's row share, and the rate effect from a change
    in its mean ROI. Null counts as a segment, so a dimension's effects sum to the total change.
    """
    segments_df = materialize(
        silver_df.filter(all_not_null("event_time", "roi_percentage"))
        .withColumns({"week": week_start("event_time"), "roi": cents("roi_percentage")})
        .unpivot(["week", "roi"], list(DIMENSIONS), "dimension", "segment")
        .groupBy("week", "dimension", "segment")
        .agg(
            count("*").alias("rows"), (F.sum("roi") / (count("*") * 100)).alias("mean")
        )
    )
    counts_df = segments_df.groupBy("week").agg(
        (F.sum("rows") / len(DIMENSIONS)).alias("week_rows")
    )
    comparable_weeks_df = counts_df.select("week").intersect(
        counts_df.select(date_add("week", 7))
    )
    is_current = col("week") == col("week_start")
    share = col("rows") / col("week_rows")
    curr_share = col("row_share")
    prev_share = col("previous_share")
    curr_roi = coalesce("mean_roi", "previous_roi")
    prev_roi = coalesce("previous_roi", "mean_roi")
    return (
        segments_df.join(counts_df, "week")
        .withColumn("week_start", explode(array("week", date_add("week", 7))))
        .join(comparable_weeks_df.toDF("week_start"), "week_start")
        .groupBy("week_start", "dimension", "segment")
        .agg(
            total(when(is_current, share)).alias("row_share"),
            total(when(~is_current, share)).alias("previous_share"),
            F.max(when(is_current, col("mean"))).alias("mean_roi"),
            F.max(when(~is_current, col("mean"))).alias("previous_roi"),
        )
        .withColumn("mix_effect", (curr_share - prev_share) * (curr_roi + prev_roi) / 2)
        .withColumn(
            "rate_effect", (curr_roi - prev_roi) * (curr_share + prev_share) / 2
        )
    )
