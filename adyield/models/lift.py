"""Per-ad click lift, adjusted for the click propensity of the ad's audience.

Expected clicks are the product of impressions, the overall click rate, the ad's lift and the user's
propensity. Each iteration fits propensities given the lifts, then lifts given those propensities.
Two optimizations cut the number of iterations by more than half:

* Doubling all lifts and halving all propensities barely changes the fit, so their relative scale
  converges very slowly. It is solved in closed form instead.
* Anderson acceleration (Anderson 1965) picks the next estimate as the combination of recent results
  that minimizes the residual.

Iterations shuffle only per-ad values. Rows and propensities stay in their user-partitioned blocks.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from math import log, sqrt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, monotonically_increasing_id

from adyield.functions.columns import all_not_null
from adyield.models.audience_blocks import AudienceBlocks
from adyield.schemas import USER_AD_KEY
from adyield.sources.scratch import materialize, materialize_result, successive_steps

_AD_COLUMNS = ("ad_id", "users", "impressions", "clicks")
_ACCELERATION_HISTORY = 5


@dataclass(frozen=True)
class _Iteration:
    """A solver iteration and its two ad table columns. Adding ``shift`` to its log lifts rescales the lifts."""

    number: int
    shift: float = 0.0
    error: float = 0.0

    @property
    def result(self) -> str:
        return f"result_{self.number}"

    @property
    def change(self) -> str:
        return f"change_{self.number}"


def _with_surrogate_key(df: DataFrame, key: str) -> DataFrame:
    """Materialize ``df`` with an integer surrogate ``key``, which is faster to join on than a string."""
    return materialize(df.withColumn(key, monotonically_increasing_id()))


def _compute_balancing_shift(
    lift_sum: float, propensity_sum: float, num_ads: int, num_users: int
) -> float:
    """Solve for the log scale factor, given that sum(lift - 1) = sum(propensity - 1) at the solution."""
    count_diff = num_ads - num_users
    sqrt_discriminant = sqrt(count_diff**2 + 4 * lift_sum * propensity_sum)
    if count_diff > 0:
        return log((count_diff + sqrt_discriminant) / (2 * lift_sum))
    return log(2 * propensity_sum / (sqrt_discriminant - count_diff))


def _evaluate_iteration(
    ads: DataFrame, history: list[_Iteration], iteration_number: int, num_users: int
) -> tuple[_Iteration, np.ndarray]:
    """Return the evaluated iteration and the Gram matrix of the previous and current shifted residuals."""
    latest = _Iteration(iteration_number)
    vectors = [*(iteration.change for iteration in (*history, latest)), "1D"]
    inner_products_sql = ", ".join(
        f"sum({min(pair)} * {max(pair)})" for pair in product(vectors, repeat=2)
    )
    num_ads, lift_sum, propensity_sum, min_residual, max_residual, inner_products = (
        ads.selectExpr(
            "count(*)",
            f"sum(exp({latest.result}))",
            "sum(propensities)",
            f"min({latest.change})",
            f"max({latest.change})",
            f"array({inner_products_sql})",
        ).first()
    )
    shift = _compute_balancing_shift(lift_sum, propensity_sum, num_ads, num_users)
    shifts = [*(iteration.shift for iteration in history), shift]
    shift_matrix = np.column_stack([np.eye(len(shifts)), shifts])
    gram_matrix = (
        shift_matrix @ np.reshape(inner_products, (len(vectors), -1)) @ shift_matrix.T
    )
    return (
        _Iteration(
            iteration_number,
            shift,
            max(abs(min_residual + shift), abs(max_residual + shift)),
        ),
        gram_matrix,
    )


def _blend_iterations(history: list[_Iteration], gram_matrix: np.ndarray) -> Column:
    norms = np.sqrt(np.maximum(np.diag(gram_matrix), np.finfo(float).tiny))
    correlation = gram_matrix / np.outer(norms, norms) + 1e-10 * np.eye(len(norms))
    weights = np.linalg.solve(correlation, norms.min() / norms) * norms.min() / norms
    return sum(
        (col(iteration.result) + iteration.shift) * float(weight)
        for iteration, weight in zip(history, weights / weights.sum(), strict=True)
    )


def adjusted_ad_lift(
    interactions: DataFrame,
    prior_clicks: int = 20,
    tolerance: float = 1e-9,
    max_passes: int = 300,
) -> DataFrame:
    """Return one row per ad with its ``lift``, where 1 is the baseline.

    ``prior_clicks`` is added to both the actual and the expected clicks of every ad and user,
    which shrinks estimates with little data towards 1 and makes the solution unique.
    """
    return materialize_result(
        interactions.sparkSession,
        lambda: _solve_lifts(interactions, prior_clicks, tolerance, max_passes),
    )


def _solve_lifts(
    interactions: DataFrame, prior_clicks: int, tolerance: float, max_passes: int
) -> DataFrame:
    user_ads = materialize(
        interactions.filter(all_not_null(*USER_AD_KEY)).select(
            *USER_AD_KEY, "impressions", "clicks"
        )
    )
    totals = [
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
    ]
    ads = _with_surrogate_key(
        user_ads.groupBy("ad_id").agg(count("*").alias("users"), *totals), "ad"
    )
    impressions, clicks = ads.agg(*totals).first()
    if not clicks:
        return ads.select(*_AD_COLUMNS, lit(1.0).alias("lift"))
    click_rate = clicks / impressions
    audience_blocks = AudienceBlocks(user_ads, ads, click_rate, prior_clicks)
    expected_clicks = col("exposure") * click_rate
    log_lift = F.log((col("clicks") + prior_clicks) / (expected_clicks + prior_clicks))

    def refit_lifts(estimates: DataFrame, iteration: _Iteration) -> DataFrame:
        exposures = audience_blocks.exposures(
            estimates.select("ad", exp("guess").alias("lift"))
        )
        return (
            estimates.join(exposures, "ad")
            .withColumn(iteration.result, log_lift)
            .withColumn(iteration.change, col(iteration.result) - col("guess"))
            .drop("exposure", "guess")
        )

    history: list[_Iteration] = []
    fitted, estimate_expr = ads, lit(0.0)
    with successive_steps(interactions.sparkSession) as checkpoint:
        for iteration_number in range(max_passes):
            history_columns = [
                name
                for iteration in history
                for name in (iteration.result, iteration.change)
            ]
            estimates = fitted.select(
                "ad", "clicks", *history_columns, estimate_expr.alias("guess")
            )
            fitted = checkpoint(refit_lifts(estimates, _Iteration(iteration_number)))
            latest, gram_matrix = _evaluate_iteration(
                fitted, history, iteration_number, audience_blocks.user_count
            )
            if latest.error < tolerance:
                lift = exp(col(latest.result) + latest.shift).alias("lift")
                return materialize(ads.join(fitted.select("ad", lift), "ad").drop("ad"))
            if len(history) > 1 and not latest.error < 2 * history[-1].error:
                # The accelerated step overshot. Restart from the last good result with an
                # unaccelerated iteration, which always makes progress.
                history, gram_matrix = history[-1:], np.ones((1, 1))
            else:
                history.append(latest)
            estimate_expr = _blend_iterations(history, gram_matrix)
            history = history[1 - _ACCELERATION_HISTORY :]
    raise RuntimeError(f"the lifts did not settle within {max_passes} passes")
