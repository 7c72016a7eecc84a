"""Exact quantiles without a global sort or collecting a whole group in one task.

Each pass builds an equal-width histogram of each range, keeps only the bins that contain a target
rank, and narrows them to their actual min and max. Only bin counts are shuffled. A trillion
uniformly distributed values take three passes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit, rint, signum, when, zeroifnull

from adyield.functions.columns import any_of, first_match
from adyield.operators.joins import join_skewed
from adyield.sources.scratch import materialize

BINS = 16_384


def _position(probability: float) -> Column:
    return (col("value_count") - 1) * probability


def _contains_rank(rank: Column) -> Column:
    return (col("below") <= rank) & (rank < col("below") + col("inside"))


def _split_ranges(in_range_df: DataFrame, keys: Sequence[str], bins: int) -> DataFrame:
    """Split each range into bins; a range of at most ``bins`` values gets one bin per value."""
    value = col("value")
    width = col("high") - col("low")
    bin_key = first_match(
        [(col("inside") <= bins, value), (width == inf, signum(value))],
        otherwise=rint((value - col("low")) / width * bins),
    )
    preceding_bins = (
        Window.partitionBy(*keys, "below")
        .orderBy("bin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        in_range_df.groupBy(*keys, "below", bin_key.alias("bin"))
        .agg(
            F.max("value_count").alias("value_count"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.sum("weight").alias("inside"),
        )
        .withColumn(
            "below", col("below") + zeroifnull(F.sum("inside").over(preceding_bins))
        )
        .drop("bin")
    )


def _interpolate_quantile(probability: float) -> Column:
    position = _position(probability)
    lower = F.max(when(_contains_rank(floor(position)), col("low")))
    upper = F.max(when(_contains_rank(ceil(position)), col("low")))
    return lower + (upper - lower) * F.max(position - floor(position))


def exact_quantiles(
    values: DataFrame | Callable[[DataFrame], DataFrame],
    stats_df: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    bins: int = BINS,
) -> DataFrame:
    """Return one row per key that has values, with a column per entry of ``probabilities``.

    Quantile q lies at position ``q * (n - 1)`` among the n sorted values, interpolated linearly.

    ``values`` contains the keys, a finite or null double ``value`` and an integer frequency
    ``weight``; it is scanned once per pass. It may also be a function that takes the unresolved
    keys and returns only their values. ``stats_df`` is a materialized table with each key's
    ``value_count``, ``min_value`` and ``max_value``.
    """
    has_target_rank = any_of(
        _contains_rank(round_fn(_position(probability)))
        for probability in probabilities.values()
        for round_fn in (floor, ceil)
    )
    is_unresolved = col("low") < col("high")
    ranges_df = stats_df.filter("value_count > 0").select(
        *keys,
        "value_count",
        col("min_value").alias("low"),
        col("max_value").alias("high"),
        lit(0).cast("long").alias("below"),
        col("value_count").alias("inside"),
    )
    while not (unresolved_df := ranges_df.filter(is_unresolved)).isEmpty():
        df = (
            values
            if isinstance(values, DataFrame)
            else values(unresolved_df.select(*keys))
        )
        in_range_df = join_skewed(df, unresolved_df, keys, ["value"]).filter(
            "value BETWEEN low AND high"
        )
        narrowed_df = _split_ranges(in_range_df, keys, bins).filter(has_target_rank)
        ranges_df = materialize(
            ranges_df.filter(~is_unresolved).unionByName(narrowed_df)
        )
    return ranges_df.groupBy(*keys).agg(
        *(
            _interpolate_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        )
    )
