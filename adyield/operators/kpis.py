"""Row-level marketing KPIs and bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from adyield.functions.columns import built_once, first_match
from adyield.functions.numbers import or_one, round_cents
from adyield.operators.cleaning import clean
from adyield.rules import DEFAULT_RULES, Band, Rules


def profit() -> Column:
    return round_cents(col("conversion_value") - col("amount_spent"))


def roi_percentage() -> Column:
    net_profit = col("conversion_value") - col("amount_spent")
    return round_cents(net_profit / or_one("amount_spent") * 100)


@built_once
def _ratio_columns() -> dict[str, Column]:
    clicks = col("clicks")
    conversions = col("conversion")
    spend = col("amount_spent")
    revenue = col("conversion_value")
    return {
        "ctr": round_cents(clicks / or_one("impressions") * 100),
        "conversion_rate": round_cents(conversions / or_one(clicks) * 100),
        "cost_per_click": round_cents(spend / or_one(clicks)),
        "cost_per_conversion": round_cents(spend / or_one(conversions)),
        "roas": round_cents(revenue / or_one(spend)),
        "roi_percentage": roi_percentage(),
        "profit": profit(),
    }


@built_once
def _quality_score(rules: Rules) -> Column:
    return round_cents(
        col("ctr") * rules.ctr_weight
        + col("conversion_rate") * rules.conversion_weight
        + col("engagement_score") * 100 * rules.engagement_weight
    )


def add_kpis(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add eight KPIs, each rounded to two decimals.

    A zero denominator is treated as 1, so a conversion with zero spend has an ROI of 5,000% rather
    than null. The quality score is computed from the rounded rates.
    """
    return df.withColumns(_ratio_columns()).withColumn(
        "quality_score", _quality_score(rules)
    )


@built_once
def band_label(band: Band) -> Column:
    """Return the label of the bin containing the value, or null if it is out of range."""
    value = col(band.source)
    bins = zip(band.edges, (None, *band.labels), strict=True)
    return first_match((value <= edge, label) for edge, label in bins)


def add_bands(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return df.withColumns({band.name: band_label(band) for band in rules.bands})


def score(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the KPI and band columns."""
    return add_bands(add_kpis(df, rules), rules)


def to_silver(
    priced_df: DataFrame, rules: Rules = DEFAULT_RULES, within: Sequence[str] = ()
) -> DataFrame:
    """Clean and score priced rows. Only deduplication requires a shuffle."""
    return score(clean(priced_df, rules, within), rules)
