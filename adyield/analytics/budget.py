"""Budget planning, what-if pricing scenarios and ad-level budget optimization."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from adyield.functions.columns import first_match, all_not_null, stack_rows
from adyield.functions.numbers import (
    cents,
    clamp,
    divide_half_even,
    round_cents,
    total,
    total_money,
)
from adyield.operators.kpis import profit, roi_percentage
from adyield.operators.running import add_running_aggregates
from adyield.operators.segments import aggregate, with_budget_advice
from adyield.rules import DEFAULT_RULES, Rules
from adyield.sources.scratch import materialize


def build_budget_plan(
    platforms: DataFrame,
    rules: Rules = DEFAULT_RULES,
    within: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply each platform's recommendation, if any, then rescale to preserve total spend.

    Each ``within`` group is planned independently, and the columns in ``keep`` pass through.
    """
    recommendation = col("budget_recommendation")
    factor = first_match(
        ((recommendation == tier.label, tier.budget_factor) for tier in rules.advice), 1
    )
    spend = col("total_spend")
    revenue = col("total_revenue")
    plan_window = Window.partitionBy(*within)
    scale = try_divide(
        F.sum(spend).over(plan_window), F.sum("recommended_spend").over(plan_window)
    )
    return (
        platforms.select(*within, *keep, "ad_platform", recommendation, spend, revenue)
        .withColumn("recommended_spend", spend * factor)
        .withColumn(
            "planned_spend", coalesce(col("recommended_spend") * scale, lit(0.0))
        )
        .withColumn(
            "projected_revenue",
            coalesce(try_divide(col("planned_spend") * revenue, spend), revenue),
        )
    )


def pricing_scenarios(
    clean: DataFrame,
    rules: Rules = DEFAULT_RULES,
    rate_percents: Sequence[int] = (50, 100, 150),
    conversion_values: Sequence[float] = (25, 50, 75),
) -> DataFrame:
    """Compare platform recommendations to the baseline across CPC and conversion value scenarios.

    A row's ROI depends only on its spend and conversions, so rows are pre-aggregated on those
    columns and only the few distinct combinations are replicated per scenario.
    """
    if 100 not in rate_percents or rules.conversion_worth not in conversion_values:
        raise ValueError(
            "the scenarios must include today's prices, to compare the others with"
        )
    scenario_keys = ["rate_pct", "conversion_worth"]
    scenarios = (
        struct(lit(percent).alias("rate_pct"), lit(value).alias("conversion_worth"))
        for percent, value in product(rate_percents, conversion_values)
    )
    repriced = (
        clean.groupBy("ad_platform", "amount_spent", "conversion")
        .agg(count("*").alias("rows"))
        .filter(all_not_null("ad_platform"))
        .select("*", inline(array(*scenarios)))
        .withColumns(
            {
                "amount_spent": round_cents(
                    col("amount_spent") * (col("rate_pct") / 100)
                ),
                "conversion_value": col("conversion")
                * col("conversion_worth").cast("double"),
            }
        )
    )
    row_count = col("rows")
    roi = cents(roi_percentage())
    mean_roi = divide_half_even(
        F.sum(roi * row_count), F.sum(when(roi.isNotNull(), row_count))
    )
    platforms = repriced.groupBy(*scenario_keys, "ad_platform").agg(
        (total(cents("amount_spent") * row_count) / 100).alias("total_spend"),
        (total(cents(profit()) * row_count) / 100).alias("total_profit"),
        (mean_roi / 100).alias("avg_roi"),
    )
    recommendation = col("budget_recommendation")
    is_baseline = (col("rate_pct") == 100) & (
        col("conversion_worth") == rules.conversion_worth
    )
    baseline = F.max(when(is_baseline, recommendation)).over(
        Window.partitionBy("ad_platform")
    )
    scenario_results = with_budget_advice(platforms, rules, within=scenario_keys)
    return scenario_results.withColumn("advice_changed", recommendation != baseline)


def _solve_water_filling_level(
    ads: DataFrame, min_factor: float, max_factor: float
) -> float | None:
    """Find the level at which the allocations ``spend * clamp(level * pull)`` sum to the budget.

    Return None if budget remains with every revenue-generating ad at its upper bound. The total
    allocation is piecewise linear in the level, with breakpoints where an ad leaves its lower bound
    or reaches its upper bound. Running sums over them locate the segment containing the solution.
    """
    spend, weight = col("spend"), col("pull")
    budget = ads.agg(total_money("spend")).first()[0]
    lower_breakpoint = (min_factor / weight, spend * weight, -min_factor * spend)
    upper_breakpoint = (max_factor / weight, -spend * weight, max_factor * spend)
    breakpoints = ads.filter(weight > 0).select(
        stack_rows(lower_breakpoint, upper_breakpoint).alias(
            "level", "slope_step", "offset_step"
        )
    )
    deltas = breakpoints.groupBy("level").agg(
        *(F.sum(c).alias(c) for c in ("slope_step", "offset_step"))
    )
    segments = add_running_aggregates(
        deltas,
        keys=[],
        order=["level"],
        folds={
            "slope": (F.sum, col("slope_step")),
            "offset": (F.sum, col("offset_step")),
        },
    )
    allocated = min_factor * budget + col("offset") + col("slope") * col("level")
    start, end = segments.agg(
        F.max(when(allocated < budget, col("level"))),
        F.min(when(allocated >= budget, col("level"))),
    ).first()
    if start is None or end is None:
        return end
    # Long running sums accumulate floating-point error, so recompute this segment's coefficients.
    factor = (start + end) / 2 * weight
    is_unclamped = factor.between(min_factor, max_factor)
    clamped_spend, slope = ads.agg(
        total(when(~is_unclamped, spend * clamp(factor, min_factor, max_factor))),
        F.sum(when(is_unclamped, spend * weight)),
    ).first()
    return (budget - clamped_spend) / slope if slope else end


def reallocate_ad_budgets(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Reallocate the current total spend across ads to maximize expected revenue.

    Revenue is assumed to scale with the square root of an ad's budget, and budget changes are
    bounded by the recommendation tiers (-20% to +30%). At the optimum, all ads within their bounds
    have equal marginal revenue, so each budget factor is proportional to ``(revenue / spend) ** 2``.
    """
    factors = [tier.budget_factor for tier in rules.advice]
    min_factor = min(factors)
    max_factor = max(factors)
    nonnegative_revenue = greatest("revenue", lit(0.0))
    ads = materialize(
        aggregate(clean, ["ad_id"], ["spend", "revenue"])
        .filter("spend > 0")
        .withColumn("pull", F.pow(cents(nonnegative_revenue) / cents("spend"), 2))
    )
    level = _solve_water_filling_level(ads, min_factor, max_factor)
    if level is None:
        factor = when(col("pull") > 0, max_factor).otherwise(min_factor)
    else:
        factor = clamp(col("pull") * level, min_factor, max_factor)
    return ads.select(
        "ad_id",
        "spend",
        "revenue",
        (col("spend") * factor).alias("new_budget"),
        (nonnegative_revenue * sqrt(factor)).alias("expected_revenue"),
    )
