"""Approximate aggregations that trade a small, known error for much less shuffling."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from adyield.functions.columns import any_of, all_not_null
from adyield.functions.numbers import cents
from adyield.functions.text import title_case
from adyield.operators.joins import union_all
from adyield.operators.profiling import QUANTILE_ACCURACY, SKETCH_BITS
from adyield.rules import DEFAULT_RULES, Rules
from adyield.sources.scratch import materialize

KPI_MEASURES = ("amount_spent", "roi_percentage", "quality_score")
KPI_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_reach_sketches(raw: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of users per platform and day, with the exact row count."""
    exposures = raw.where(
        all_not_null("user_id", "ad_platform", "event_time") & (col("impressions") > 0)
    )
    # Hash user IDs first because the sketch ignores empty strings.
    return exposures.groupBy(
        title_case("ad_platform").alias("ad_platform"),
        to_date("event_time").alias("event_date"),
    ).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64("user_id"), SKETCH_BITS).alias("users"),
    )


def rolling_reach(
    sketches: DataFrame, periods: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct users over trailing calendar-day windows by merging the daily sketches."""
    date_window = Window.partitionBy("ad_platform").orderBy(unix_date("event_date"))
    reach_cols = (
        hll_sketch_estimate(
            hll_union_agg("users").over(date_window.rangeBetween(1 - days, 0))
        ).alias(f"reach_{days}d")
        for days in periods
    )
    return sketches.select("ad_platform", "event_date", "row_count", *reach_cols)


def kpi_quantiles(
    silver: DataFrame, measures: Sequence[str] = KPI_MEASURES
) -> DataFrame:
    """Compute approximate quantiles of row-level KPIs per platform and category."""
    keys = ["ad_platform", "ad_category"]
    sketches = (
        struct(
            lit(name).alias("measure"),
            count(name).alias("value_count"),
            percentile_approx(
                name, list(KPI_QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("at"),
        )
        for name in measures
    )
    return (
        silver.groupBy(*keys)
        .agg(array(*sketches).alias("sketches"))
        .select(*keys, inline("sketches"))
        .where(all_not_null(*keys) & (col("value_count") > 0))
        .withColumns(
            {name: get("at", index) for index, name in enumerate(KPI_QUANTILES)}
        )
        .drop("at")
    )


def heavy_hitters(
    df: DataFrame, columns: Sequence[str], inverse_support: int = 200
) -> DataFrame:
    """Find values that account for at least ``1 / inverse_support`` of a column's non-null rows.

    A frequent-items sketch yields a bounded candidate set with no false negatives. A second scan
    counts only the candidates, which avoids shuffling all of the column's distinct values.
    """

    def find_frequent_values(name: str) -> DataFrame:
        values = df.where(all_not_null(name)).select(
            col(name).cast("string").alias("id_value")
        )
        candidates = values.freqItems(["id_value"], 0.8 / inverse_support).first()[0]
        value = col("id_value")
        return (
            values.groupBy(when(value.isin(candidates), value).alias("id_value"))
            .agg(count("*").alias("rows_estimate"))
            .withColumn("total_rows", F.sum("rows_estimate").over(Window.partitionBy()))
            .where(
                all_not_null("id_value")
                & (col("rows_estimate") * inverse_support >= col("total_rows"))
            )
            .select(lit(name).alias("id_column"), "*")
        )

    return union_all(map(find_frequent_values, columns))


def bootstrap_roi_interval(
    silver: DataFrame,
    rules: Rules = DEFAULT_RULES,
    resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each platform's mean ROI.

    ``advice_firm`` is true when the interval does not cross a recommendation threshold.

    A Poisson bootstrap can sample rows with the same ROI together, so the cost scales with distinct
    ROI values rather than rows. Each group is seeded from its platform and ROI, which keeps the
    result deterministic across retries and repartitioning.
    """

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for platform, group in batch.groupby("ad_platform"):
                sample_sizes, roi_sums = np.zeros((2, resamples), dtype=np.int64)
                for roi, row_count, key in zip(
                    group["roi"], group["rows"], group["key"]
                ):
                    weights = np.random.default_rng([seed, key % 2**64]).poisson(
                        row_count, resamples
                    )
                    sample_sizes += weights
                    roi_sums += weights * roi
                yield pd.DataFrame(
                    {
                        "ad_platform": platform,
                        "no": range(resamples),
                        "rows": sample_sizes,
                        "roi": roi_sums,
                    }
                )

    roi_counts = materialize(
        silver.groupBy("ad_platform", cents("roi_percentage").alias("roi"))
        .agg(count("*").alias("rows"))
        .where(all_not_null("ad_platform", "roi"))
    )
    bounds = percentile_approx("mean", [0.025, 0.975], accuracy=100 * resamples)
    intervals = (
        roi_counts.withColumn("key", xxhash64("ad_platform", "roi"))
        .repartition("key")
        .mapInPandas(resample, "ad_platform string, no int, rows long, roi long")
        .groupBy("ad_platform", "no")
        .agg(try_divide(F.sum("roi"), F.sum("rows") * 100).alias("mean"))
        .groupBy("ad_platform")
        .agg(bounds[0].alias("roi_low"), bounds[1].alias("roi_high"))
    )
    platforms = roi_counts.groupBy("ad_platform").agg(
        F.sum("rows").alias("row_count"),
        (F.sum(col("roi") * col("rows")) / (F.sum("rows") * 100)).alias("mean_roi"),
    )
    crosses_threshold = any_of(
        (col("roi_low") <= tier.roi_above) & (tier.roi_above < col("roi_high"))
        for tier in rules.advice[:-1]
    )
    return platforms.join(intervals, "ad_platform").withColumn(
        "advice_firm", ~crosses_threshold
    )
