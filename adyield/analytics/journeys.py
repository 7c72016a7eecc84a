"""Markov chain attribution based on each platform's removal effect.

User journeys are reduced to transition counts between platforms, which define a first-order Markov
chain. The conversions that pass through a platform equal the number of journeys that reach it times
the probability of converting from there. Both derive from the chain's expected visit counts, so the
chain is solved once for all platforms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    lit,
    row_number,
    try_divide,
    when,
)

from adyield.analytics.attribution import touches
from adyield.operators.joins import join_skewed
from adyield.operators.running import BLOCK_COLUMN, assign_blocks
from adyield.sources.scratch import materialize, successive_steps

_CONVERGENCE_TOLERANCE = 1e-13


def count_transitions(raw: DataFrame) -> DataFrame:
    """Count total and converting touches for each transition from ``origin`` to a platform.

    ``origin`` is the platform of the user's previous touch, or null at the start of a journey. A
    journey starts at the user's first touch and at the touch following each conversion.
    """
    order_cols = ("event_time", "ingest_order")
    is_conversion = col("conversions") > 0
    next_origin = when(~is_conversion, col("ad_platform"))
    block_window = Window.partitionBy("user_id", BLOCK_COLUMN).orderBy(*order_cols)
    transitions = assign_blocks(
        materialize(touches(raw)), ["user_id"], order_cols
    ).withColumns(
        {
            "origin": lag(next_origin).over(block_window),
            "opens_block": row_number().over(block_window) == 1,
            "closes_block": lead("ingest_order").over(block_window).isNull(),
        }
    )
    # Only the first and last touch of each block are needed to resolve cross-block transitions.
    # Interior touches already have their origin, so they are pre-aggregated before the shuffle.
    is_boundary = col("opens_block") | col("closes_block")
    boundary_cols = {
        "user_id": col("user_id"),
        BLOCK_COLUMN: col(BLOCK_COLUMN),
        "leads_on": next_origin,
    }
    partial_counts = (
        transitions.withColumns(
            {name: when(is_boundary, value) for name, value in boundary_cols.items()}
        )
        .groupBy(*boundary_cols, "opens_block", "origin", "ad_platform")
        .agg(count("*").alias("touches"), count_if(is_conversion).alias("wins"))
    )
    user_window = Window.partitionBy("user_id").orderBy(
        BLOCK_COLUMN, desc("opens_block")
    )
    origin = when(col("opens_block"), lag("leads_on").over(user_window)).otherwise(
        col("origin")
    )
    return (
        partial_counts.withColumn("origin", origin)
        .groupBy("origin", "ad_platform")
        .agg(F.sum("touches").alias("touches"), F.sum("wins").alias("wins"))
    )


def _double_walk_length(walks: DataFrame) -> DataFrame:
    """Extend n-step walks to 2n steps by squaring the n-step transition matrix.

    ``chance`` is the n-step transition probability; ``visits`` is its sum over steps 1 to n.
    """
    prefixes = walks.selectExpr(
        "origin AS start", "ad_platform AS origin", "chance AS so_far"
    )
    extended_walks = join_skewed(prefixes, walks, ["origin"], ["start"]).selectExpr(
        "start", "ad_platform", "so_far * chance", "so_far * visits"
    )
    return (
        walks.withColumn("chance", lit(0.0))
        .union(extended_walks)
        .groupBy("origin", "ad_platform")
        .agg(F.sum("chance").alias("chance"), F.sum("visits").alias("visits"))
    )


def _solve_markov_chain(platforms: DataFrame, transition_probs: DataFrame) -> DataFrame:
    """Compute each platform's expected ``visits`` to itself and conversion probability (``winning``).

    Each iteration doubles the walk length until the unabsorbed probability mass is negligible.
    """
    with successive_steps(transition_probs.sparkSession) as checkpoint:
        walks = checkpoint(transition_probs.withColumn("visits", col("chance")))
        while (
            walks.agg(F.sum("chance")).first()[0] or 0
        ) ** 2 > _CONVERGENCE_TOLERANCE:
            walks = checkpoint(_double_walk_length(walks))
        walks = materialize(_double_walk_length(walks))
    zero_step_walks = platforms.selectExpr("ad_platform", "ad_platform", "0D", "1D")
    visits = col("visits")
    return (
        walks.union(zero_step_walks)
        .join(platforms, "ad_platform")
        .groupBy("origin")
        .agg(
            F.sum(when(col("origin") == col("ad_platform"), visits)).alias("visits"),
            F.sum(visits * col("wins") / col("touches")).alias("winning"),
        )
        .withColumnRenamed("origin", "ad_platform")
    )


def removal_effects(raw: DataFrame) -> DataFrame:
    """Compute the fraction of conversions lost without each platform, and its normalized share."""
    transitions = materialize(count_transitions(raw))
    platforms = transitions.groupBy("ad_platform").agg(
        *(F.sum(c).alias(c) for c in ("touches", "wins"))
    )
    origin_totals = platforms.selectExpr("ad_platform AS origin", "touches AS leaving")
    transition_probs = transitions.join(origin_totals, "origin").selectExpr(
        "origin", "ad_platform", "touches / leaving AS chance"
    )
    total_conversions = transitions.agg(F.sum("wins")).first()[0]
    effect = try_divide(
        col("touches") / col("visits") * col("winning"), lit(total_conversions or 0)
    )
    return platforms.join(
        _solve_markov_chain(platforms, transition_probs), "ad_platform"
    ).select(
        "ad_platform",
        "touches",
        effect.alias("removal_effect"),
        (effect / F.sum(effect).over(Window.partitionBy())).alias("credit_share"),
    )
