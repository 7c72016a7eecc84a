"""Interpretable targeting rules that separate high-ROI from low-ROI traffic.

The rules are the leaves of a regression tree. The input is first aggregated to one row per
combination of the four feature columns, and Spark searches those rows for each leaf's best split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from adyield.functions.columns import first_match, all_not_null
from adyield.functions.numbers import total_cents
from adyield.operators.joins import join_skewed
from adyield.operators.segments import explode_dimensions
from adyield.sources.scratch import materialize

# Maps each output column of allowed values to the feature column that it restricts.
RULE_COLUMNS = {
    "platforms": "ad_platform",
    "age_groups": "age_group",
    "devices": "device_type",
    "categories": "ad_category",
}


def _assign_leaves(agg_df: DataFrame, leaves: dict[int, Column]) -> DataFrame:
    leaf = first_match((condition, leaf_id) for leaf_id, condition in leaves.items())
    return agg_df.withColumn("leaf", leaf).filter(all_not_null("leaf"))


def _find_best_splits(
    agg_df: DataFrame, leaves: dict[int, Column], min_rows: int
) -> DataFrame:
    """Return the low-ROI values of the split that most reduces each leaf's squared error.

    The optimal binary split of a column is a cut point in its values sorted by mean (Fisher 1958).
    """
    segments_df = (
        explode_dimensions(_assign_leaves(agg_df, leaves), list(RULE_COLUMNS.values()))
        .groupBy("leaf", "dimension", "segment")
        .agg(F.sum("rows").alias("rows"), F.sum("roi").alias("roi"))
        .repartition("leaf")
    )
    dimension_window = Window.partitionBy("leaf", "dimension")
    running_window = dimension_window.orderBy(col("roi") / col("rows"), "segment")
    low_rows = F.sum("rows").over(running_window)
    low_roi = F.sum("roi").over(running_window)
    total_rows = F.sum("rows").over(dimension_window)
    total_roi = F.sum("roi").over(dimension_window)
    high_rows = total_rows - low_rows
    mean_diff = low_roi / low_rows - try_divide(total_roi - low_roi, high_rows)
    meets_min_rows = least(low_rows, high_rows) >= min_rows
    gain = when(meets_min_rows, mean_diff**2 * low_rows * high_rows / total_rows)
    best_split = F.max(struct("gain", "dimension", "place")).over(
        Window.partitionBy("leaf")
    )
    return materialize(
        segments_df.withColumns(
            {"gain": gain, "place": row_number().over(running_window)}
        )
        .withColumn("best", best_split)
        .filter("best.gain > 0 AND dimension = best.dimension AND place <= best.place")
        .select("leaf", "best.gain", "dimension", "segment")
    )


def _with_split_sides(
    agg_df: DataFrame, low_values_df: DataFrame, columns: set[str]
) -> DataFrame:
    """Append to ``low_in`` the IDs of the leaves whose split puts the row on the low-ROI side."""
    for column in sorted(columns):
        leaves_df = (
            low_values_df.filter(col("dimension") == column)
            .groupBy(col("segment").alias(column))
            .agg(collect_list("leaf").alias("leaves"))
        )
        agg_df = (
            join_skewed(
                agg_df, leaves_df, [column], list(RULE_COLUMNS.values()), "left"
            )
            .withColumn("low_in", coalesce(concat("low_in", "leaves"), "low_in"))
            .drop("leaves")
        )
    return materialize(agg_df) if columns else agg_df


def _grow_tree(gains: dict[int, float], max_rules: int) -> dict[int, Column]:
    """Apply the known splits, highest gain first. Leaf n splits into leaves 2n and 2n + 1."""
    leaves = {1: lit(True)}
    while len(leaves) < max_rules and (
        splittable := sorted(leaves.keys() & gains.keys())
    ):
        parent = max(splittable, key=gains.get)
        rule = leaves.pop(parent)
        is_low = array_contains("low_in", parent)
        leaves |= {2 * parent: rule & is_low, 2 * parent + 1: rule & ~is_low}
    return leaves


def targeting_rules(
    silver_df: DataFrame, max_rules: int = 12, min_percent: int = 2
) -> DataFrame:
    """Return disjoint rules ranked by mean ROI, each covering at least ``min_percent`` of rows."""
    agg_df = materialize(
        silver_df.filter(all_not_null("roi_percentage"))
        .groupBy(*RULE_COLUMNS.values())
        .agg(count("*").alias("rows"), total_cents("roi_percentage").alias("roi"))
        .filter(all_not_null(*RULE_COLUMNS.values()))
        .withColumn("low_in", array().cast("array<int>"))
    )
    total_rows = agg_df.agg(F.sum("rows")).first()[0] or 0
    min_rows = -(-total_rows * min_percent // 100)
    # Each iteration evaluates the new leaves of the current best tree, until none remain.
    gains: dict[int, float] = {}
    evaluated: set[int] = set()
    leaves = _grow_tree(gains, max_rules)
    while pending := {
        leaf: rule for leaf, rule in leaves.items() if leaf not in evaluated
    }:
        low_values_df = _find_best_splits(agg_df, pending, min_rows)
        splits = low_values_df.drop("segment").distinct().collect()
        gains |= {row["leaf"]: row["gain"] for row in splits}
        agg_df = _with_split_sides(
            agg_df, low_values_df, {row["dimension"] for row in splits}
        )
        evaluated.update(pending)
        leaves = _grow_tree(gains, max_rules)
    rules_df = (
        _assign_leaves(agg_df, leaves)
        .groupBy("leaf")
        .agg(
            *(
                sort_array(collect_set(c)).alias(name)
                for name, c in RULE_COLUMNS.items()
            ),
            F.sum("rows").alias("row_count"),
            (F.sum("roi") / (F.sum("rows") * 100)).alias("mean_roi"),
        )
    )
    rule_no = row_number().over(Window.orderBy(desc("mean_roi"), "leaf"))
    return rules_df.select(
        rule_no.alias("rule_no"), *RULE_COLUMNS, "row_count", "mean_roi"
    )
