"""Change detection between full export snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    lag,
    lit,
    min_by,
    nanvl,
    struct,
    when,
)

from adyield.functions.columns import first_match, is_true, all_not_null
from adyield.operators.cleaning import file_position
from adyield.operators.joins import join_skewed
from adyield.operators.kpis import to_silver
from adyield.operators.pricing import add_pricing
from adyield.operators.segments import aggregate, with_budget_advice
from adyield.rules import DEFAULT_RULES, Rules
from adyield.schemas import USER_AD_KEY, RAW


def snapshot_diff(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Return the added, removed and changed user-ad pairs, with the columns that changed.

    Only the first record for each pair in each snapshot is compared. NaN is treated as null.
    """
    value_cols = [name for name in RAW.names if name not in USER_AD_KEY]
    combined = old_snapshot.withColumn("is_newer", lit(False)).unionByName(
        new_snapshot.withColumn("is_newer", lit(True))
    )
    position = file_position(combined)
    is_newer = col("is_newer")
    record = struct(*value_cols)
    before, after = col("before"), col("after")
    changed_cols = (
        when(
            all_not_null("before", "after") & ~before[name].eqNullSafe(after[name]),
            name,
        )
        for name in value_cols
    )
    change_kind = first_match(
        [(before.isNull(), "added"), (after.isNull(), "removed")], "changed"
    )
    return (
        combined.withColumn("engagement_score", nanvl("engagement_score", lit(None)))
        .groupBy(*USER_AD_KEY)
        .agg(
            min_by(record, when(~is_newer, position)).alias("before"),
            min_by(record, when(is_newer, position)).alias("after"),
        )
        .filter(~before.eqNullSafe(after))
        .select(
            *USER_AD_KEY,
            change_kind.alias("change_kind"),
            array_compact(array(*changed_cols)).alias("changed_columns"),
        )
    )


def recommendation_history(
    exports: DataFrame, runs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each platform's recommendation per committed run, along with its previous one.

    All runs are processed in a single pass, each as an independent input.
    """
    committed_runs = runs.filter(all_not_null("committed_at")).select(
        "run_ts", "committed_at"
    )
    committed_exports = join_skewed(
        exports, committed_runs, ["run_ts"], ["ingest_order"]
    )
    silver = to_silver(add_pricing(committed_exports, rules), rules, within=["run_ts"])
    platforms = aggregate(
        silver, ["run_ts", "committed_at", "ad_platform"], ["total_spend", "avg_roi"]
    )
    recommendation = col("budget_recommendation")
    history_window = Window.partitionBy("ad_platform").orderBy("committed_at", "run_ts")
    return (
        with_budget_advice(platforms, rules, within=["run_ts"])
        .withColumn("previous_recommendation", lag(recommendation).over(history_window))
        .withColumn(
            "advice_changed", is_true(recommendation != col("previous_recommendation"))
        )
        .drop("committed_at")
    )
