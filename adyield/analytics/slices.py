"""Multi-dimensional aggregations of the silver table.

All window functions here run on data that is already aggregated to one row per segment.
"""

from __future__ import annotations

from itertools import compress, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from adyield.functions.columns import all_of, first_match, all_not_null
from adyield.functions.numbers import (
    cents,
    divide_half_even,
    rounded_mean,
    total,
    total_cents,
)
from adyield.functions.times import weekday_rank
from adyield.operators.joins import join_skewed
from adyield.operators.quantiles import exact_quantiles
from adyield.operators.segments import (
    DIMENSIONS,
    OVERALL,
    aggregate,
    explode_dimensions,
    measures,
)
from adyield.rules import WEEKDAYS
from adyield.session import estimate_task_count
from adyield.sources.scratch import materialize

CUBE_DIMENSIONS = ("ad_platform", "age_group", "device_type", "day_of_week")
AUDIENCE_DIMENSIONS = ("age_group", "gender", "location")
PLACEMENT_DIMENSIONS = ("ad_platform", "device_type", "day_of_week")

# Critical z-value for a two-sided test at the 5% significance level.
SIGNIFICANT_Z = 1.96


def segment_cube(
    silver_df: DataFrame, dimensions: tuple[str, ...] = CUBE_DIMENSIONS
) -> DataFrame:
    """Compute totals, exact distinct users and mean ROI for every grouping set of ``dimensions``.

    Rows with a null grouping column are excluded from that grouping set, so a null in the result
    always means "all". ``cube`` with a distinct count would shuffle each row once per grouping set.
    Instead, rows are pre-aggregated per user and cube cell, and totals are rolled up from the cells.
    Only the distinct user count needs per-user rows in every grouping set. That expansion runs
    after the shuffle, in tasks sized for all sets, so its rows are neither shuffled nor spilled.
    """
    aggs = {
        "row_count": count("*"),
        "conversions": total("conversion"),
        "spend_cents": total_cents("amount_spent"),
        "revenue_cents": total_cents("conversion_value"),
        "roi_cents": total_cents("roi_percentage"),
        "roi_count": count("roi_percentage"),
    }
    rollup_aggs = [F.sum(name).alias(name) for name in aggs]
    grouping_sets = [
        list(compress(dimensions, mask))
        for mask in product((0, 1), repeat=len(dimensions))
    ]
    grouping_flags = [
        struct(
            lit(set_id).alias("subset"),
            *(lit(name in grouping_set).alias(f"by_{name}") for name in dimensions),
        )
        for set_id, grouping_set in enumerate(grouping_sets)
    ]
    labels = array(*(lit(",".join(grouping_set)) for grouping_set in grouping_sets))

    def expand_grouping_sets(df: DataFrame) -> DataFrame:
        return (
            df.select("*", inline(array(*grouping_flags)))
            .filter(
                all_of(~col(f"by_{name}") | all_not_null(name) for name in dimensions)
            )
            .withColumns(
                {name: when(col(f"by_{name}"), col(name)) for name in dimensions}
            )
            .select("subset", *df.columns)
        )

    user_totals_df = materialize(
        silver_df.groupBy("user_id", *dimensions).agg(
            *(aggs[name].alias(name) for name in aggs)
        )
    )
    num_partitions = estimate_task_count(
        silver_df.sparkSession, user_totals_df.count() * len(grouping_sets)
    )
    user_segments_df = user_totals_df.filter(all_not_null("user_id")).select(
        "user_id", *dimensions
    )
    user_counts_df = (
        expand_grouping_sets(user_segments_df.repartition(num_partitions, "user_id"))
        .distinct()
        .groupBy("subset", *dimensions)
        .agg(count("*").alias("users"))
    )
    return (
        expand_grouping_sets(user_totals_df.groupBy(*dimensions).agg(*rollup_aggs))
        .unionByName(user_counts_df, allowMissingColumns=True)
        .groupBy("subset", *dimensions)
        .agg(total("users").alias("users"), *rollup_aggs)
        .select(
            labels[col("subset")].alias("grouped_by"),
            *dimensions,
            "row_count",
            "users",
            "conversions",
            (col("spend_cents") / 100).alias("spend"),
            (col("revenue_cents") / 100).alias("revenue"),
            (divide_half_even(col("roi_cents"), col("roi_count")) / 100).alias(
                "avg_roi"
            ),
        )
    )


def audience_placement(
    silver_df: DataFrame, min_rows: int = 10, min_percent: int = 5
) -> DataFrame:
    """Return the platform, device and weekday with the highest mean ROI for each audience.

    A value qualifies only if it covers at least ``min_rows`` rows and ``min_percent`` percent of
    the audience's rows.
    """
    roi_df = silver_df.filter(all_not_null("roi_percentage")).select(
        *AUDIENCE_DIMENSIONS, *PLACEMENT_DIMENSIONS, "roi_percentage"
    )
    metrics_df = aggregate(
        explode_dimensions(roi_df, [OVERALL, *PLACEMENT_DIMENSIONS]),
        [*AUDIENCE_DIMENSIONS, "dimension", "segment"],
        ["row_count", "avg_roi"],
    )
    is_overall = col("dimension") == OVERALL
    overall = F.max(when(is_overall, struct("row_count", "avg_roi")))
    has_min_support = (col("row_count") >= min_rows) & (
        col("row_count") * 100 >= col("whole.row_count") * min_percent
    )
    best_segment = F.min(struct(-col("avg_roi"), "segment", "row_count", "avg_roi"))
    return (
        metrics_df.withColumn(
            "whole", overall.over(Window.partitionBy(*AUDIENCE_DIMENSIONS))
        )
        .filter(~is_overall & has_min_support)
        .groupBy(*AUDIENCE_DIMENSIONS, col("dimension").alias("lever"))
        .agg(
            best_segment["segment"].alias("best_value"),
            best_segment["row_count"].alias("row_count"),
            best_segment["avg_roi"].alias("avg_roi"),
            F.max("whole.avg_roi").alias("audience_roi"),
        )
    )


def band_distribution(silver_df: DataFrame) -> DataFrame:
    """Compute each platform's row and spend shares by ROI, performance and spending band."""
    band_cols = ["roi_category", "performance_category", "spending_tier"]
    band_totals_df = aggregate(
        silver_df.fillna("Unbanded", band_cols),
        ["ad_platform", *band_cols],
        ["row_count", "spend", "revenue"],
    )
    platform_window = Window.partitionBy("ad_platform")
    return band_totals_df.withColumns(
        {
            "row_share": col("row_count") / F.sum("row_count").over(platform_window),
            "spend_share": try_divide(
                cents("spend"), F.sum(cents("spend")).over(platform_window)
            ),
        }
    )


def weekday_roi_pivot(silver_df: DataFrame) -> DataFrame:
    """Pivot mean ROI by weekday per platform and device; unrecognised days go in ``other_days``."""
    day_cols = [*(day.lower() for day in WEEKDAYS), "other_days"]
    return (
        silver_df.withColumn("day_no", weekday_rank("day_of_week"))
        .groupBy("ad_platform", "device_type")
        .agg(
            *measures("row_count"),
            *(
                rounded_mean(
                    when(col("day_no") == day_no, col("roi_percentage"))
                ).alias(day)
                for day_no, day in enumerate(day_cols, start=1)
            ),
        )
        .filter(all_not_null("ad_platform", "device_type"))
    )


def segment_significance(silver_df: DataFrame) -> DataFrame:
    """Compare each segment's share of converting rows with the rest of its dimension.

    Significance is determined by a two-proportion z-test.
    """
    segments_df = (
        explode_dimensions(silver_df.filter(all_not_null("conversion")), DIMENSIONS)
        .groupBy("dimension", "segment")
        .agg(
            *measures("row_count"), count_if(col("conversion") > 0).alias("converting")
        )
    )
    window = Window.partitionBy("dimension")
    row_count = col("row_count")
    converting = col("converting")
    total_rows = F.sum(row_count).over(window)
    total_converting = F.sum(converting).over(window)
    pooled = total_converting / total_rows
    rest_share = try_divide(total_converting - converting, total_rows - row_count)
    variance = (
        pooled
        * (1 - pooled)
        * (1 / row_count + try_divide(lit(1), total_rows - row_count))
    )
    z_score = col("z_score")
    verdict = first_match(
        [(z_score > SIGNIFICANT_Z, "better"), (z_score < -SIGNIFICANT_Z, "worse")],
        "unclear",
    )
    return segments_df.select(
        "dimension",
        "segment",
        "row_count",
        (converting / row_count).alias("converting_share"),
        rest_share.alias("rest_share"),
        try_divide(converting / row_count - rest_share, sqrt(variance)).alias(
            "z_score"
        ),
    ).withColumn("verdict", verdict)


def robust_platform_roi(silver_df: DataFrame) -> DataFrame:
    """Compute each platform's mean ROI alongside statistics robust to outliers and zero-spend rows.

    These are the exact median and 99th percentile, the mean with values capped at that percentile,
    and the mean over rows with positive spend.
    """
    value_counts_df = materialize(
        silver_df.groupBy("ad_platform", col("roi_percentage").alias("value"))
        .agg(
            count("*").alias("weight"), count_if(col("amount_spent") > 0).alias("paid")
        )
        .filter(all_not_null("ad_platform", "value"))
    )
    bounds_df = materialize(
        value_counts_df.groupBy("ad_platform").agg(
            F.sum("weight").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    quantiles_df = materialize(
        exact_quantiles(
            value_counts_df,
            bounds_df,
            ["ad_platform"],
            {"median_roi": 0.5, "p99_roi": 0.99},
        )
    )
    row_count = F.sum("weight")
    weight = col("weight")
    paid_count = col("paid")
    mean_roi = F.sum(cents("value") * weight) / (row_count * 100)
    excess_over_p99 = F.sum(greatest(col("value") - col("p99_roi"), lit(0.0)) * weight)
    return (
        join_skewed(value_counts_df, quantiles_df, ["ad_platform"], ["value"])
        .groupBy("ad_platform")
        .agg(
            row_count.alias("row_count"),
            mean_roi.alias("mean_roi"),
            F.max("median_roi").alias("median_roi"),
            F.max("p99_roi").alias("p99_roi"),
            (mean_roi - excess_over_p99 / row_count).alias("capped_mean_roi"),
            try_divide(
                F.sum(cents("value") * paid_count), F.sum(paid_count) * 100
            ).alias("paid_mean_roi"),
        )
    )
