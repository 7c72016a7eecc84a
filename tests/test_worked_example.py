"""Test every rule against sixteen synthetic records with hand-calculated expected results."""

import csv

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, LongType

from adyield.operators import cleaning, kpis, segments, summaries
from adyield.operators.pricing import add_pricing
from adyield.rules import BANDS, Advice, Band, Rules
from adyield.schemas import RAW
from tests.support import make_df, make_interactions_df, collect_sorted_rows

SAMPLE_CSV = """\
U1,A1,25,m,USA,Apparel,Facebook,Image,10,5,1,Monday,Mobile,0.5
U1,A1,40,M,USA,Apparel,Twitter,Image,10,3,0,Monday,Mobile,0.5
U2,A2,17,F,UK,Food,Instagram,Video,10,2,1,Tuesday,Mobile,0.4
U2,A2,30,F,UK,Food,Instagram,Video,10,2,1,Tuesday,Mobile,0.4
U3,A3,26,F,guinea-bissau,Food,facebook,Video,32,1,0,Wednesday,Desktop,0.2
U4,A4,35,f,UK,Food,Instagram,Image,5,0,1,Sunday,Tablet,0.0
U5,A5,100,Other,india,Travel,Instagram,Carousel,5,0,0,Holiday,Mobile,0.0
U6,A6,18,M,usa,Travel,LinkedIn,Video,4,4,0,Monday,Desktop,1.0
U7,A7,55,,Canada,Apparel,Twitter,Image,1,1,2,Friday,Mobile,0.9
,A8,45,F,Canada,Food,,Video,20,10,1,Friday,Tablet,
,A8,45,F,Canada,Food,Twitter,Video,20,10,0,Friday,Tablet,0.3
U8,A9,101,M,UK,Food,Facebook,Image,10,1,0,Monday,Mobile,0.1
U9,A9,30,M,UK,Food,Facebook,Image,0,0,0,Monday,Mobile,0.1
U10,A9,30,M,UK,Food,Facebook,Image,3,4,0,Monday,Mobile,0.1
U11,A9,30,M,UK,Food,Facebook,Image,10,-1,0,Monday,Mobile,0.1
U12,A9,,M,UK,Food,Facebook,Image,10,1,0,Monday,Mobile,0.1
"""


@pytest.fixture(scope="module")
def priced(spark):
    def cast_value(field, value):
        return {LongType(): int, DoubleType(): float}.get(field.dataType, str)(value)

    rows = (
        {
            field.name: cast_value(field, value) if value else None
            for field, value in zip(RAW, values)
        }
        for values in csv.reader(SAMPLE_CSV.splitlines())
    )
    return add_pricing(make_interactions_df(spark, *rows).repartition(5))


@pytest.fixture(scope="module")
def silver(priced):
    return kpis.to_silver(priced)


def test_kpis(silver):
    column_names = (
        "ingest_order amount_spent conversion_value ctr conversion_rate cost_per_click "
        "cost_per_conversion roas roi_percentage profit quality_score"
    )
    assert collect_sorted_rows(silver, *column_names.split()) == [
        (1, 8.6, 50, 50, 20, 1.72, 8.6, 5.81, 481.4, 41.4, 38),
        (5, 1.5, 0, 3.12, 0, 1.5, 1.5, 0, -100, -1.5, 6.94),
        (6, 0, 50, 0, 100, 0, 0, 50, 5000, 50, 40),
        (7, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        (8, 21.04, 0, 100, 0, 5.26, 21.04, 0, -100, -21.04, 60),
        (9, 0.38, 100, 100, 200, 0.38, 0.19, 263.16, 26215.79, 99.62, 137),
        (10, 15, 50, 50, 10, 1.5, 15, 3.33, 233.33, 35, None),
    ]


def test_bands(silver):
    assert collect_sorted_rows(
        silver, "ingest_order", *(band.name for band in BANDS)
    ) == [
        (1, "Excellent ROI", "Fair", "18-25", "Medium"),
        (5, "Loss", "Poor", "26-35", "Low"),
        (6, "Excellent ROI", "Fair", "26-35", None),
        (7, "Loss", None, "56+", None),
        (8, "Loss", "Good", "18-25", "Very High"),
        (9, "Excellent ROI", None, "46-55", "Low"),
        (10, "Good ROI", None, "36-45", "High"),
    ]


def test_audit_accounts_for_all_rejected_records(priced):
    assert collect_sorted_rows(cleaning.cleaning_audit(priced)) == [
        (16, 3, 3, 1, 1, 1, 9, 7)
    ]
    rejected_df = cleaning.rejected_rows(priced)
    assert set(RAW.names) <= set(rejected_df.columns)
    assert collect_sorted_rows(
        rejected_df, "ingest_order", "reason", "first_ingest_order", "counts_differ"
    ) == [
        (2, "duplicate", 1, True),
        (3, "bad_age", None, None),
        (4, "duplicate", 3, False),
        (11, "duplicate", 10, True),
        (12, "bad_age", None, None),
        (13, "no_impressions", None, None),
        (14, "bad_clicks", None, None),
        (15, "negative_spend", None, None),
        (16, "bad_age", None, None),
    ]


def test_cleaning_is_idempotent(priced):
    cleaned_df = cleaning.clean(priced)
    assert collect_sorted_rows(cleaning.clean(cleaned_df)) == collect_sorted_rows(
        cleaned_df
    )


def test_platform_table(silver):
    platforms_df = segments.segment_table(silver, "platform_performance")
    assert collect_sorted_rows(platforms_df, *summaries.PLATFORM_REPORT) == [
        ("Facebook", 190.7, 39.9, "Increase Budget +15%", 0.7),
        ("Instagram", 2500, 50, "Increase Budget +30%", 8.7),
        ("Linkedin", -100, -21.04, "Reduce Budget -20%", -0.3),
        ("Twitter", 26215.79, 99.62, "Increase Budget +30%", 91.0),
    ]


def test_weekdays_are_in_calendar_order_and_campaign_count_excludes_null_users(silver):
    weekdays_df = segments.segment_table(silver, "day_of_week_performance")
    assert collect_sorted_rows(weekdays_df, "position", "day_of_week", "campaigns") == [
        (1, "Monday", 2),
        (2, "Wednesday", 1),
        (3, "Friday", 1),
        (4, "Sunday", 1),
        (5, "Holiday", 1),
    ]


def test_executive_summary(silver):
    metrics = segments.compute_segment_metrics(silver, summaries.EXECUTIVE_DIMENSIONS)
    assert [
        value for *_, value in collect_sorted_rows(summaries.executive_summary(metrics))
    ] == [
        *(
            "7",
            "$46.52",
            "$250.00",
            "$203.48",
            "4532.93%",
            "43.30%",
            "47.14%",
            "5",
            "$6.62",
        ),
        *("Twitter", "Increase Budget +30%"),
    ]


def test_best_segments(silver):
    metrics = segments.compute_segment_metrics(silver, summaries.BEST_DIMENSIONS)
    assert collect_sorted_rows(summaries.best_segments(metrics)) == [
        ("ad_platform", "Twitter", 26215.79, 2, "Increase Budget +30%"),
        ("age_group", "46-55", 26215.79, 2, None),
        ("day_of_week", "Friday", 13224.56, 3, None),
        ("gender", "F", 1711.11, 2, None),
        ("location", "Canada", 13224.56, 3, None),
    ]


def test_best_segments_breaks_ties_by_name_or_weekday_order(spark):
    zero_spend = {"clicks": 0, "conversion": 1}
    tied_df = make_interactions_df(
        spark,
        {
            "user_id": "a",
            "ad_platform": "Twitter",
            "day_of_week": "Monday",
            **zero_spend,
        },
        {
            "user_id": "b",
            "ad_platform": "Facebook",
            "day_of_week": "Friday",
            **zero_spend,
        },
    )
    metrics = segments.compute_segment_metrics(
        kpis.to_silver(add_pricing(tied_df)), ["ad_platform", "day_of_week"]
    )
    assert collect_sorted_rows(summaries.best_segments(metrics), "segment") == [
        ("Facebook",),
        ("Monday",),
    ]


def test_recommendation_thresholds_are_exclusive(spark):
    roi_values = [None, 50, 50.01, 100, 100.01, 200, 200.01]
    df = make_df(spark, ({"avg_roi": roi} for roi in roi_values), "avg_roi double")
    recommendations = [
        row[0] for row in df.select(segments.recommendation(col("avg_roi"))).collect()
    ]
    assert [label.split()[-1] for label in recommendations] == [
        *("-20%", "-20%", "Budget", "Budget", "+15%", "+15%", "+30%")
    ]


def test_budget_shares_are_null_when_roi_sums_to_zero(spark):
    platforms_df = make_df(
        spark, ({"avg_roi": roi} for roi in (0.1, 0.2, -0.3)), "avg_roi double"
    )
    shares = collect_sorted_rows(
        segments.with_budget_advice(platforms_df), "suggested_budget_allocation_pct"
    )
    assert shares == [(None,)] * 3


def test_rules_can_be_overridden(spark):
    rules = Rules.from_json(
        """{"click_rates": {"Facebook": 2}, "conversion_worth": 10, "min_age": 13,
            "bands": [{"name": "life_stage", "source": "age", "edges": [0, 17, Infinity],
                       "labels": ["minor", "adult"]}]}"""
    )
    raw_df = make_interactions_df(spark, {"age": 15, "clicks": 2, "conversion": 1})
    silver_df = kpis.to_silver(add_pricing(raw_df, rules), rules)
    assert collect_sorted_rows(
        silver_df, "amount_spent", "roi_percentage", "life_stage"
    ) == [(4, 150, "minor")]
    assert kpis.to_silver(add_pricing(raw_df)).isEmpty()


def test_rejects_inconsistent_rules():
    with pytest.raises(ValueError, match="one more edge"):
        Band("tier", "age", (0, 1), ("a", "b"))
    with pytest.raises(ValueError, match="must rise"):
        Band("tier", "age", (0, 2, 1), ("a", "b"))
    with pytest.raises(ValueError, match="highest return to the lowest"):
        Rules(advice=(Advice(0, "keep", 1), Advice(10, "raise", 2)))
