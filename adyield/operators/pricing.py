"""Compute the spend and revenue of each interaction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, to_date

from adyield.functions.columns import built_once, first_match, all_not_null
from adyield.functions.numbers import finite, round_cents
from adyield.operators.joins import join_skewed
from adyield.rules import DEFAULT_RULES, Rules
from adyield.schemas import order_columns
from adyield.sources.scratch import materialize


def click_rate(platform: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the CPC in dollars. Names must match exactly: ``facebook`` gets the default rate."""
    rates = (
        (platform == name, float(rate)) for name, rate in rules.click_rates.items()
    )
    return first_match(rates, otherwise=float(rules.default_click_rate))


@built_once
def _priced_columns(rules: Rules) -> dict[str, Column]:
    return {
        "engagement_score": finite("engagement_score"),
        "amount_spent": round_cents(
            col("clicks") * click_rate(col("ad_platform"), rules)
        ),
        "conversion_value": col("conversion") * float(rules.conversion_worth),
    }


def add_pricing(raw_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``amount_spent`` and ``conversion_value``, and set non-finite engagement scores to null.

    Run this before cleaning, whose title-casing would turn ``LinkedIn`` into an unknown platform.
    """
    return raw_df.withColumns(_priced_columns(rules))


def price_by_rate_card(
    raw_df: DataFrame, rate_cards_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``rate_id``, ``cpc_rate`` and ``amount_spent`` using the rate as of each event date.

    The valid card with the latest ``valid_from`` applies, with ties broken by highest ``rate_id``.
    Unmatched rows use the default rate. Rates are resolved once per distinct platform and date, so
    the lookup is a plain equi-join with no fan-out.
    """
    join_keys = ["ad_platform", "_day"]
    dated_df = raw_df.withColumn("_day", to_date("event_time"))
    is_valid_card = all_not_null("ad_platform", "valid_from") & (
        finite("cpc_rate") >= 0
    )
    valid_cards_df = rate_cards_df.filter(is_valid_card).select(
        "ad_platform",
        col("valid_from").alias("_day"),
        struct("valid_from", "rate_id", "cpc_rate").alias("card"),
    )
    platform_dates_df = (
        dated_df.filter(all_not_null(*join_keys)).select(*join_keys).distinct()
    )
    daily_rates_df = (
        platform_dates_df.unionByName(valid_cards_df, allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(F.max("card").alias("card"))
        .withColumn(
            "card",
            F.max("card").over(Window.partitionBy("ad_platform").orderBy("_day")),
        )
        .select(*join_keys, "card.rate_id", "card.cpc_rate")
    )
    salt_cols = order_columns(raw_df) or raw_df.columns
    return (
        join_skewed(dated_df, materialize(daily_rates_df), join_keys, salt_cols, "left")
        .withColumn(
            "cpc_rate", coalesce("cpc_rate", lit(float(rules.default_click_rate)))
        )
        .select(*raw_df.columns, "rate_id", "cpc_rate")
        .withColumn("amount_spent", round_cents(col("clicks") * col("cpc_rate")))
    )
