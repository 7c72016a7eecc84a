"""Media mix model that attributes daily revenue to a baseline and each platform's spend.

Spend is modelled with geometric adstock and a saturation curve (Jin et al. 2017). The baseline has
weekly seasonality and a trend. Spark aggregates the interactions to one row per day and platform,
fits the model to many bootstrap reweightings of those days in parallel, and averages the fits.
Variation across fits measures the uncertainty of the estimates.
"""

from __future__ import annotations

import sys
from itertools import product

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    explode,
    lit,
    percentile_approx,
    sequence,
    to_date,
)

from adyield.functions.columns import all_not_null
from adyield.operators.segments import measures
from adyield.rules import DEFAULT_RULES, Rules
from adyield.sources.scratch import materialize

# Pickle the fitting functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Response curve grid searched for each platform: the fraction of an effect retained after one day,
# and the half-saturation spend as a multiple of the platform's mean daily spend.
_DECAYS, _HALF_POINTS = np.array(
    list(product((0, 0.2, 0.4, 0.6, 0.8), (0.5, 1, 2, 8)))
).T

_MAX_ITERATIONS = 10_000

_CHANNEL_METRICS = (
    "daily_decay",
    "half_saturation",
    "marginal_return",
    "suggested_spend_share",
)
_FIT_SCHEMA = ", ".join(
    ["event_date date", "component string", "ad_platform string"]
    + [f"{name} double" for name in ("spend", "revenue", *_CHANNEL_METRICS)]
)


def _compute_responses(days: np.ndarray, relative_spend: np.ndarray) -> np.ndarray:
    """Compute responses by day, channel and curve, scaled so constant mean spend gives 1."""
    adstock = np.ones((relative_spend.shape[1], len(_DECAYS)))
    adstocks = []
    for gap, spend in zip(
        np.diff(days, prepend=days[0] - 1), relative_spend, strict=True
    ):
        adstock = adstock * _DECAYS**gap + np.outer(spend, 1 - _DECAYS)
        adstocks.append(adstock)
    return np.array(adstocks) * (1 + _HALF_POINTS) / (np.array(adstocks) + _HALF_POINTS)


def _backfit(
    responses: np.ndarray, target: np.ndarray, prior: float, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each channel's response curve and non-negative coefficient by coordinate descent."""
    n_channels = responses.shape[1]
    curve_ids = np.zeros(n_channels, int)
    coefs = np.zeros(n_channels)
    residual = target.copy()
    precision = (responses**2).sum(axis=0) + penalty
    for _ in range(_MAX_ITERATIONS):
        prev_coefs = coefs.copy()
        for channel in range(n_channels):
            residual += responses[:, channel, curve_ids[channel]] * coefs[channel]
            numerator = residual @ responses[:, channel] + penalty * prior
            candidate_coefs = np.maximum(numerator / precision[channel], 0)
            curve_ids[channel] = np.argmax(candidate_coefs**2 * precision[channel])
            coefs[channel] = candidate_coefs[curve_ids[channel]]
            residual -= responses[:, channel, curve_ids[channel]] * coefs[channel]
        if np.allclose(coefs, prev_coefs, rtol=1e-4):
            return curve_ids, coefs
    raise RuntimeError(f"the media mix did not settle within {_MAX_ITERATIONS} passes")


def _optimize_spend_shares(
    mean_spend: np.ndarray,
    coefs: np.ndarray,
    half_sat: np.ndarray,
    bounds: tuple[float, float],
) -> np.ndarray:
    """Find the spend shares that equalise marginal return across channels, within ``bounds``."""
    slope_factor = (coefs + 1e-9) * half_sat * (1 + half_sat)
    low, high = 1e-15, 1e15
    for _ in range(80):
        shadow_price = np.sqrt(low * high)
        budgets = mean_spend * np.clip(
            np.sqrt(slope_factor / shadow_price) - half_sat, *bounds
        )
        low, high = (
            (shadow_price, high)
            if budgets.sum() > mean_spend.sum()
            else (low, shadow_price)
        )
    return budgets / (budgets.sum() or 1)


class _Baseline:
    """Weekly seasonality and a linear trend, fitted with a random bootstrap weight per week.

    Weeks are weighted rather than days, because neighbouring days are not independent.
    """

    def __init__(self, days: np.ndarray, seed: int):
        weeks = np.unique(days // 7, return_inverse=True)[1]
        self._weight = np.sqrt(
            np.random.default_rng(seed).exponential(size=weeks.max() + 1)
        )[weeks]
        self._calendar = np.column_stack(
            [np.eye(7)[days % 7], (days - days.mean()) / len(days)]
        )
        self._solver = (
            np.linalg.pinv(self._calendar * self._weight[:, None]) * self._weight
        )

    def fitted_to(self, series: np.ndarray) -> np.ndarray:
        return self._calendar @ (self._solver @ series)

    def removed_from(self, series: np.ndarray) -> np.ndarray:
        """Return the weighted residuals of each daily series after fitting the baseline."""
        flat = series.reshape(len(series), -1)
        return ((flat - self.fitted_to(flat)) * self._weight[:, None]).reshape(
            series.shape
        )


def _fit(panel: pd.DataFrame, bounds: tuple[float, float]) -> pd.DataFrame:
    """Fit one bootstrap replicate to the day-by-channel panel and return ``_FIT_SCHEMA`` rows."""
    channels, platforms = pd.factorize(panel["ad_platform"], sort=True)
    panel = panel.assign(channel=channels)
    spend = panel.pivot(index="event_date", columns="channel", values="spend").fillna(0)
    revenue = panel.groupby("event_date")["revenue"].sum().to_numpy()
    days = np.array([day.toordinal() for day in spend.index])
    means = spend.mean().to_numpy()
    responses = (
        _compute_responses(days, spend.to_numpy() / np.where(means > 0, means, 1))
        * means[:, None]
    )
    baseline_model = _Baseline(days, seed=panel["fit_no"].iat[0])

    # The prior attributes half of all revenue to ads, with a standard deviation equal to its mean.
    prior = max(revenue.mean(), 1e-9) / (means.sum() or 1) / 2
    target = baseline_model.removed_from(revenue)
    noise_var = max(np.mean(target**2), 1e-6)
    curve_ids, coefs = _backfit(
        baseline_model.removed_from(responses), target, prior, noise_var / prior**2
    )

    attributed = responses[:, np.arange(len(means)), curve_ids] * coefs
    baseline = np.maximum(baseline_model.fitted_to(revenue - attributed.sum(axis=1)), 0)
    half_sat = _HALF_POINTS[curve_ids]
    metrics = (
        _DECAYS[curve_ids],
        half_sat * means,
        coefs * half_sat / (1 + half_sat),
        _optimize_spend_shares(means, coefs, half_sat, bounds),
    )
    by_channel = pd.DataFrame(
        {
            "component": np.where(spend.columns < 0, "other_platforms", "platform"),
            "ad_platform": np.append(platforms, None)[spend.columns],
            **dict(zip(_CHANNEL_METRICS, metrics)),
        },
        spend.columns,
    )
    media = pd.DataFrame({"spend": spend.stack(), "revenue": attributed.ravel()}).join(
        by_channel
    )
    non_media = {
        "baseline": baseline,
        "unexplained": revenue - baseline - attributed.sum(axis=1),
    }
    non_media_frames = (
        pd.DataFrame({"component": k, "revenue": v}, spend.index)
        for k, v in non_media.items()
    )
    return pd.concat([media.droplevel("channel"), *non_media_frames]).reset_index()


def media_mix(
    clean_df: DataFrame, rules: Rules = DEFAULT_RULES, fits: int = 32
) -> DataFrame:
    """Return one row per day and ``component``, with ``revenue`` summing to the daily total.

    The components are a non-negative ``baseline``, one ``platform`` row per platform,
    ``other_platforms`` for null platforms, and the ``unexplained`` residual. Platform rows repeat
    the platform's decay, daily half-saturation spend, marginal return per dollar and suggested
    budget share, which is bounded by the budget factors in ``rules.advice``.
    """
    daily_df = materialize(
        clean_df.where(all_not_null("event_time"))
        .groupBy("ad_platform", to_date("event_time").alias("event_date"))
        .agg(*measures("spend", "revenue"))
    )
    budget_factors = [advice.budget_factor for advice in rules.advice]
    bounds = (min(budget_factors), max(budget_factors))
    revenue_interval = percentile_approx("revenue", [0.05, 0.95])
    return (
        daily_df.withColumn("fit_no", explode(sequence(lit(1), lit(fits))))
        .repartition(
            min(fits, clean_df.sparkSession.sparkContext.defaultParallelism), "fit_no"
        )
        .groupBy("fit_no")
        .applyInPandas(lambda panel: _fit(panel, bounds), _FIT_SCHEMA)
        .groupBy("event_date", "component", "ad_platform")
        .agg(
            F.max("spend").alias("spend"),
            avg("revenue").alias("revenue"),
            revenue_interval[0].alias("revenue_low"),
            revenue_interval[1].alias("revenue_high"),
            *(avg(name).alias(name) for name in _CHANNEL_METRICS),
        )
    )
