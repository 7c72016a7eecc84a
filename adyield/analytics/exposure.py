"""Ad exposure and audience reports. No stage needs all rows for a user or an ad in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    min_by,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from adyield.functions.columns import all_not_null
from adyield.functions.numbers import total_cents, widen_integer
from adyield.operators.segments import measures
from adyield.schemas import USER_AD_KEY
from adyield.sources.scratch import materialize


def deduplicate_exposures(df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by user, ad and event time, taking ``columns`` from the first ingested record."""
    return (
        df.filter(all_not_null(*USER_AD_KEY, "event_time") & (col("impressions") > 0))
        .groupBy(*USER_AD_KEY, "event_time")
        .agg(*(min_by(name, "ingest_order").alias(name) for name in columns))
    )


def reach_and_frequency(raw: DataFrame) -> DataFrame:
    """Compute exact reach and exposure frequency for each ad."""
    viewers = (
        deduplicate_exposures(raw, "impressions")
        .groupBy(*USER_AD_KEY)
        .agg(count("*").alias("frequency"), F.sum("impressions").alias("impressions"))
    )
    return viewers.groupBy("ad_id").agg(
        count("*").alias("reach"),
        F.sum("frequency").alias("showings"),
        F.sum("impressions").alias("impressions"),
        (F.sum("frequency") / count("*")).alias("avg_frequency"),
        count_if(col("frequency") >= 3).alias("reach_3_plus"),
        F.max("frequency").alias("max_frequency"),
    )


def ad_fatigue(raw: DataFrame, last_bucket: int = 10) -> DataFrame:
    """Compute click-through rate by ad type and the number of times the user has seen the ad.

    Exposures numbered ``last_bucket`` or higher share one bucket. Only the earlier exposures of
    each user-ad pair are ranked, so each task can apply the limit before the shuffle. The last
    bucket is derived by subtracting the earlier buckets from the totals.
    """
    valid = raw.filter(
        all_not_null("ad_type") & col("clicks").between(0, col("impressions"))
    )
    exposures = materialize(
        deduplicate_exposures(
            valid, "ad_type", "impressions", "clicks", "conversion"
        ).withColumns({"showings": lit(1), "conversions": zeroifnull("conversion")})
    )
    count_cols = ("showings", "impressions", "clicks", "conversions")
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    exposure_window = Window.partitionBy(*USER_AD_KEY).orderBy("event_time")
    ranked = exposures.withColumn("showing_no", row_number().over(exposure_window))
    buckets = (
        ranked.filter(col("showing_no") < last_bucket)
        .unionByName(exposures.withColumn("showing_no", lit(last_bucket)))
        .groupBy("ad_type", "showing_no")
        .agg(*sum_exprs)
    )
    type_window = Window.partitionBy("ad_type")
    is_last = col("showing_no") == last_bucket
    earlier_totals = {
        name: F.sum(when(~is_last, col(name))).over(type_window) for name in count_cols
    }
    first_ctr = F.max(when(col("showing_no") == 1, col("click_rate"))).over(type_window)
    return (
        buckets.withColumns(
            {
                name: col(name) - zeroifnull(when(is_last, earlier_totals[name]))
                for name in count_cols
            }
        )
        .filter("showings > 0")
        .withColumn("click_rate", col("clicks") / col("impressions"))
        .withColumn("rate_vs_first", try_divide("click_rate", first_ctr))
    )


def platform_audience_overlap(clean: DataFrame) -> DataFrame:
    """Compute the exact user overlap for every platform pair, including pairs with no overlap.

    Users are pre-aggregated by the set of platforms they appear on, so pairs are generated from a
    small table of distinct sets rather than per user.
    """
    platform_sets = materialize(
        clean.filter(all_not_null("user_id", "ad_platform"))
        .groupBy("user_id")
        .agg(sort_array(collect_set("ad_platform")).alias("platforms"))
        .groupBy("platforms")
        .agg(count("*").alias("users"))
    )
    exploded = platform_sets.select(
        "*", posexplode("platforms").alias("place", "platform_a")
    )
    remaining_platforms = F.slice(
        "platforms", col("place") + 2, array_size("platforms")
    )
    pair_counts = (
        exploded.select(
            "platform_a", "users", explode(remaining_platforms).alias("platform_b")
        )
        .groupBy("platform_a", "platform_b")
        .agg(F.sum("users").alias("shared_users"))
    )
    audiences_a = (
        exploded.groupBy("platform_a")
        .agg(F.sum("users").alias("users_a"))
        .withColumn("number", row_number().over(Window.orderBy("platform_a")))
    )
    audiences_b = audiences_a.filter("number > 1").select(
        col("platform_a").alias("platform_b"),
        col("users_a").alias("users_b"),
        explode(sequence(lit(1), col("number") - 1)).alias("number"),
    )
    shared_users = zeroifnull("shared_users")
    return (
        audiences_a.join(audiences_b, "number")
        .join(pair_counts, ["platform_a", "platform_b"], "left")
        .select(
            "platform_a",
            "platform_b",
            "users_a",
            "users_b",
            shared_users.alias("shared_users"),
            (shared_users / (col("users_a") + col("users_b") - shared_users)).alias(
                "overlap"
            ),
        )
    )


def suspicious_clickers(
    priced: DataFrame, min_clicks: int = 100, ctr_multiplier: int = 3
) -> DataFrame:
    """Find high-click users with no conversions and at least ``ctr_multiplier`` x overall CTR."""
    valid = priced.filter(
        all_not_null("user_id") & (col("impressions") > 0) & (col("clicks") >= 0)
    )
    baseline = valid.agg(struct(*measures("clicks", "impressions"))).scalar()
    sum_cols = ("row_count", "impressions", "clicks", "spend_cents", "converting")
    users = (
        valid.groupBy(*USER_AD_KEY)
        .agg(
            count("*").alias("row_count"),
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
            total_cents("amount_spent").alias("spend_cents"),
            count_if(col("conversion") > 0).alias("converting"),
        )
        .groupBy("user_id")
        .agg(
            count("ad_id").alias("ads"), *(F.sum(name).alias(name) for name in sum_cols)
        )
    )
    threshold = widen_integer("impressions") * widen_integer(
        baseline["clicks"] * ctr_multiplier
    )
    has_high_ctr = (
        widen_integer("clicks") * widen_integer(baseline["impressions"]) >= threshold
    )
    return users.filter(
        (col("clicks") >= min_clicks) & (col("converting") == 0) & has_high_ctr
    ).select(
        "user_id",
        "row_count",
        "ads",
        "impressions",
        "clicks",
        (col("clicks") / col("impressions")).alias("click_rate"),
        (col("spend_cents") / 100).alias("spend"),
    )
