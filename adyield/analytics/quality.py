"""Data quality monitoring for invalid records and mispriced platforms in the raw feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, to_date, trim, when

from adyield.functions.columns import first_match, is_true, all_not_null
from adyield.functions.numbers import round_cents, widen_integer
from adyield.functions.text import ascii_lower
from adyield.functions.times import hours
from adyield.operators.cleaning import validity_checks
from adyield.operators.pricing import click_rate
from adyield.operators.segments import aggregate
from adyield.rules import DEFAULT_RULES, Rules

LATE_AFTER_HOURS = 24


def is_late() -> Column:
    """Flag rows received over a day after their event time; null if either timestamp is null."""
    return col("received_at") > col("event_time") + hours(LATE_AFTER_HOURS)


def _build_failure_conditions(rules: Rules) -> dict[str, Column]:
    checks = validity_checks(rules)
    clicks = col("clicks")
    return {
        "missing_id": ~all_not_null("user_id", "ad_id"),
        "bad_age": ~is_true(checks["bad_age"]),
        "no_impressions": ~is_true(checks["no_impressions"]),
        "bad_clicks": ~is_true(clicks >= 0) | is_true(clicks > col("impressions")),
        "bad_conversion": ~is_true(col("conversion") >= 0),
        "bad_engagement": ~is_true(col("engagement_score").between(0, 1)),
        "late": is_true(is_late()),
    }


def daily_quality_report(
    raw: DataFrame,
    rules: Rules = DEFAULT_RULES,
    min_failures: int = 10,
    alert_multiplier: int = 2,
) -> DataFrame:
    """Count failed rows per received date and rule, and flag anomalously high failure rates."""
    conditions = _build_failure_conditions(rules)
    daily_counts = (
        raw.groupBy(to_date("received_at").alias("received_date"))
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
        .unpivot(
            ["received_date", "row_count"], list(conditions), "rule_name", "failed_rows"
        )
    )
    rule_window = Window.partitionBy("rule_name")
    failed_count = col("failed_rows")
    row_count = col("row_count")
    total_failed = F.sum(failed_count).over(rule_window)
    total_rows = F.sum(row_count).over(rule_window)
    is_anomalous = widen_integer(failed_count) * widen_integer(
        total_rows
    ) > widen_integer(row_count) * widen_integer(total_failed * alert_multiplier)
    return daily_counts.select(
        "received_date",
        "rule_name",
        row_count,
        failed_count,
        (failed_count / row_count).alias("failed_share"),
        ((failed_count >= min_failures) & is_anomalous).alias("alert"),
    )


def pricing_gap_audit(priced: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Report spend booked at the default rate, with corrected spend for misspelled platforms."""
    unmatched = priced.filter(~col("ad_platform").isin(list(rules.click_rates)))
    unmatched_totals = aggregate(
        unmatched, ["ad_platform"], ["row_count", "clicks", "spend"]
    )
    normalized_name = ascii_lower(trim("ad_platform"))
    canonical_name = first_match(
        (normalized_name == ascii_lower(lit(name)), name) for name in rules.click_rates
    )
    corrected_spend = when(
        canonical_name.isNotNull(),
        round_cents(col("clicks") * click_rate(canonical_name, rules)),
    )
    return unmatched_totals.select(
        "ad_platform",
        canonical_name.alias("meant_platform"),
        "row_count",
        "clicks",
        col("spend").alias("booked_spend"),
        corrected_spend.alias("proper_spend"),
        round_cents(corrected_spend - col("spend")).alias("spend_gap"),
    )
