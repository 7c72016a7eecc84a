"""An exact Jaccard set-similarity join that avoids comparing all pairs.

This uses prefix filtering (Chaudhuri et al. 2006; Xiao et al. 2008). Members are ordered globally,
rarest first. Two sufficiently similar sets must then share members in their prefixes, so only the
prefixes are joined, and very frequent members generate no candidate pairs.
Candidates are verified against the full sets, so there are no false negatives or approximations.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    log2,
    pmod,
    sequence,
    when,
    xxhash64,
)

from adyield.operators.joins import join_skewed
from adyield.sources.scratch import materialize

# Members are ordered by rarity level rather than individually, so that the prefix of a set of any
# size can be computed from a histogram with at most a few thousand entries.
_RARITY_STEPS_PER_DOUBLING = 4
_LEVELS_PER_STEP = 64

# Prefixes are extended by this fraction of the set size. A true match then shares that many more
# prefix members, which prunes chance overlaps before verification.
_SLACK = 0.05

_SETS_PER_SALT_BUCKET = 64
_MAX_SALT_BUCKETS = 512


def _with_rarity_levels(members_df: DataFrame) -> DataFrame:
    step = floor(log2(count("*")) * _RARITY_STEPS_PER_DOUBLING)
    rarity_df = materialize(members_df.groupBy("member").agg(step.alias("step")))
    level = col("step") * _LEVELS_PER_STEP + pmod(
        xxhash64("member"), lit(_LEVELS_PER_STEP)
    )
    return join_skewed(members_df, rarity_df, ["member"], ["set_id"]).withColumn(
        "level", level
    )


def _compute_prefix_bounds(
    member_levels_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute each set's size and its prefix bounds as the smaller and the larger set of a pair."""
    set_window = Window.partitionBy("set_id")
    histogram_df = (
        member_levels_df.groupBy("set_id", "level")
        .count()
        .withColumn("size", F.sum("count").over(set_window))
        .withColumn(
            "rest", col("size") - F.sum("count").over(set_window.orderBy("level"))
        )
    )

    def build_prefix_exprs(min_overlap: Fraction, side: str) -> list[Column]:
        suffix_size, size = col("rest"), col("size")
        is_valid_prefix = (suffix_size == 0) | (
            suffix_size < size * (float(min_overlap) - _SLACK)
        )
        return [
            F.min(when(is_valid_prefix, col("level"))).alias(f"end_{side}"),
            F.max(when(is_valid_prefix, suffix_size)).alias(f"rest_{side}"),
        ]

    return histogram_df.groupBy("set_id", "size").agg(
        *build_prefix_exprs(2 * threshold / (1 + threshold), "small"),
        *build_prefix_exprs(threshold, "large"),
    )


def _meets_jaccard_threshold(overlap: Column, threshold: Fraction) -> Column:
    union_size = col("size_small") + col("size_large") - overlap
    return overlap * threshold.denominator >= union_size * threshold.numerator


def _size_band(size: Column) -> Column:
    return floor(log2(size))


def _generate_candidate_pairs(
    member_levels_df: DataFrame, threshold: Fraction
) -> DataFrame:
    bounds_df = materialize(_compute_prefix_bounds(member_levels_df, threshold))
    # A member that occurs in only one set has step 0 and cannot be shared.
    prefixes_df = materialize(
        join_skewed(
            member_levels_df.filter("step > 0"), bounds_df, ["set_id"], ["member"]
        ).filter("level <= end_large")
    )

    # Salt frequent members that still appear in many prefixes, to spread their pairs across tasks.
    approx_set_count = F.pow(2, col("step") / _RARITY_STEPS_PER_DOUBLING)
    num_salts = least(
        ceil(approx_set_count / _SETS_PER_SALT_BUCKET), lit(_MAX_SALT_BUCKETS)
    )

    def build_join_side(side: str, salt: Column) -> DataFrame:
        return prefixes_df.filter(f"level <= end_{side}").select(
            "member",
            salt.alias("lane"),
            col("set_id").alias(f"set_{side}"),
            col("size").alias(f"size_{side}"),
            f"end_{side}",
            f"rest_{side}",
        )

    # Size filter: only join sets whose size bands could meet the threshold.
    min_size = ceil(col("size_large") * threshold.numerator / threshold.denominator)
    small_df = build_join_side("small", pmod(xxhash64("set_id"), num_salts)).withColumn(
        "band", _size_band(col("size_small"))
    )
    large_df = build_join_side(
        "large", explode(sequence(lit(0), num_salts - 1))
    ).withColumn(
        "band", explode(sequence(_size_band(min_size), _size_band(col("size_large"))))
    )
    is_ordered = (col("size_small") < col("size_large")) | (
        (col("size_small") == col("size_large")) & (col("set_small") < col("set_large"))
    )
    # The join counts every shared member up to the end of the prefix that ends first; any further
    # overlap is bounded by the size of that set's suffix.
    max_suffix_overlap = when(
        col("end_small") <= col("end_large"), col("rest_small")
    ).otherwise(col("rest_large"))
    return (
        small_df.join(large_df, ["member", "lane", "band"])
        .filter(is_ordered & _meets_jaccard_threshold(col("size_small"), threshold))
        .groupBy("set_small", "set_large", "size_small", "size_large")
        .agg((count("*") + F.max(max_suffix_overlap)).alias("at_most"))
        .filter(_meets_jaccard_threshold(col("at_most"), threshold))
        .drop("at_most")
    )


def find_similar_sets(members_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs of sets whose Jaccard similarity is at least ``threshold``.

    ``members_df`` must have distinct, non-null rows of ``set_id`` and ``member``. Each pair appears
    once, with ``set_small``, ``set_large``, their sizes and the number of ``shared`` members.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the overlap threshold must be above 0 and at most 1")
    member_levels_df = materialize(_with_rarity_levels(members_df))
    candidates_df = materialize(_generate_candidate_pairs(member_levels_df, threshold))

    def select_members(side: str) -> DataFrame:
        return member_levels_df.select(col("set_id").alias(f"set_{side}"), "member")

    return (
        join_skewed(select_members("small"), candidates_df, ["set_small"], ["member"])
        .join(select_members("large"), ["set_large", "member"])
        .groupBy(*candidates_df.columns)
        .agg(count("*").alias("shared"))
        .filter(_meets_jaccard_threshold(col("shared"), threshold))
    )
