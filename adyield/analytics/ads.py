"""Ad-level reports. Ad cardinality grows with the data, so single-partition sorts are avoided."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, try_divide

from adyield.functions.columns import is_true
from adyield.functions.numbers import cents, total_cents
from adyield.operators.running import add_running_aggregates
from adyield.operators.segments import aggregate, recommendation
from adyield.rules import DEFAULT_RULES, Rules
from adyield.sources.scratch import materialize


def ad_performance(silver: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return performance metrics and a budget recommendation for each ad.

    ``pooled_roi`` is computed from the ad's total spend and revenue. ``hidden_loss`` flags ads
    whose average ROI is positive even though revenue is below spend.
    """
    ads = aggregate(
        silver, ["ad_id"], ["campaigns", "conversions", "spend", "revenue", "avg_roi"]
    )
    spend, revenue = col("spend"), col("revenue")
    return ads.withColumns(
        {
            "pooled_roi": try_divide(revenue - spend, spend) * 100,
            "budget_recommendation": recommendation(col("avg_roi"), rules),
            "hidden_loss": is_true((col("avg_roi") > 0) & (revenue < spend)),
        }
    )


def top_ads(silver: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top ads by profit per platform and age group, with their segment spend share."""
    segment_keys = ["ad_platform", "age_group"]
    ads = materialize(
        aggregate(
            silver, [*segment_keys, "ad_id"], ["conversions", "spend", "total_profit"]
        )
    )
    # A rank-only window lets each task apply the top-N limit before the shuffle. Summing over the
    # same window would move all of a segment's ads to one task, so totals are joined separately.
    rank_window = Window.partitionBy(*segment_keys).orderBy(
        desc("total_profit"), "ad_id"
    )
    top_ranked = ads.withColumn("position", row_number().over(rank_window)).filter(
        f"position <= {top_n}"
    )
    totals = ads.groupBy(*segment_keys).agg(total_cents("spend").alias("segment_cents"))
    return top_ranked.join(totals, segment_keys).select(
        *segment_keys,
        "position",
        "ad_id",
        "conversions",
        "spend",
        "total_profit",
        try_divide(cents("spend"), "segment_cents").alias("spend_share"),
    )


def spend_concentration(clean: DataFrame) -> DataFrame:
    """Rank ads by descending spend and compute cumulative spend and revenue shares."""
    ads = materialize(aggregate(clean, ["ad_id"], ["spend", "revenue"]))
    ranked = add_running_aggregates(
        ads,
        keys=[],
        order=[desc("spend"), "ad_id"],
        folds={
            "position": (F.sum, lit(1).cast("long")),
            "spend_so_far": (F.sum, cents("spend")),
            "revenue_so_far": (F.sum, cents("revenue")),
        },
    )
    totals = ads.agg(total_cents("spend"), total_cents("revenue")).first()
    return ranked.select(
        "position",
        "ad_id",
        "spend",
        "revenue",
        try_divide("spend_so_far", lit(totals[0])).alias("cumulative_spend_share"),
        try_divide("revenue_so_far", lit(totals[1])).alias("cumulative_revenue_share"),
    )
