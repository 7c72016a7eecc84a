"""Test sketches against their error bounds and iterative algorithms against reference solutions."""

import re
from collections import Counter, defaultdict
from contextlib import nullcontext
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from adyield.analytics import journeys, sketches
from adyield.models.lift import adjusted_ad_lift
from adyield.queries import inputs
from adyield.session import TASK_ROWS_SETTING, session_settings
from adyield.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    run_reference_sql,
    make_interactions_df,
    disable_broadcast_and_coalescing,
    run_queries,
    collect_sorted_rows,
)

TESTED_QUERIES = [
    "approx_profile",
    "approx_rolling_reach",
    "approx_kpi_quantiles",
    "heavy_hitters",
    "bootstrap_roi_interval",
    "removal_effect_attribution",
    "audience_adjusted_ad_lift",
]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.01" if request.param == "sample" else awkward_dir)


@pytest.fixture(scope="module")
def answers(spark, data_dir):
    return run_queries(spark, TESTED_QUERIES, data_dir, lambda df: df.collect())


def assert_near_rank(values, estimate, quantile, tolerance):
    assert (values == estimate).any()
    assert (values < estimate).mean() <= quantile + tolerance
    assert (values <= estimate).mean() >= quantile - tolerance


def test_approximate_profile(answers, data_dir):
    priced_pdf = run_reference_sql("priced_rows", data_dir)
    rows = answers["approx_profile"].result()
    assert len(rows) == 17
    for row in rows:
        values = priced_pdf[row.column_name].dropna()
        assert row.missing_count == len(priced_pdf) - len(values)
        assert row.distinct_estimate == pytest.approx(values.nunique(), rel=0.05, abs=2)
        for estimate, quantile in zip((row.p25, row.p50, row.p75), (0.25, 0.5, 0.75)):
            if pd.api.types.is_numeric_dtype(values):
                assert_near_rank(values, estimate, quantile, 0.01)
            else:
                assert estimate is None


def test_rolling_reach(answers, data_dir):
    exposures = connect_duckdb(data_dir).sql(
        "SELECT ad_platform, event_time::DATE, user_id FROM ad_interactions WHERE impressions > 0"
    )
    users = defaultdict(list)
    for platform, day, user in (row for row in exposures.fetchall() if None not in row):
        users[platform.title(), day].append(user)
    rows = answers["approx_rolling_reach"].result()
    assert {row[:2]: row.row_count for row in rows} == {
        key: len(ids) for key, ids in users.items()
    }
    for platform, day, _, *estimates in rows:
        for window_days, estimate in zip((1, 7, 28), estimates):
            daily_users = (
                users.get((platform, day - timedelta(lag)), [])
                for lag in range(window_days)
            )
            assert estimate == pytest.approx(
                len(set().union(*daily_users)), rel=0.05, abs=2
            )


def test_kpi_quantiles(answers, data_dir):
    silver_pdf = run_reference_sql("silver_job", data_dir)
    values = silver_pdf.melt(
        ["ad_platform", "ad_category"], list(sketches.KPI_MEASURES)
    ).dropna()
    groups = dict(
        list(values.groupby(["ad_platform", "ad_category", "variable"])["value"])
    )
    rows = answers["approx_kpi_quantiles"].result()
    assert {row[:3]: row.value_count for row in rows} == {
        key: len(v) for key, v in groups.items()
    }
    for row in rows:
        for name, quantile in sketches.KPI_QUANTILES.items():
            assert_near_rank(groups[row[:3]], row[name], quantile, 0.005)


def test_finds_all_heavy_hitters_with_exact_counts(answers, data_dir):
    priced_pdf = run_reference_sql("priced_rows", data_dir)
    assert sorted(answers["heavy_hitters"].result()) == sorted(
        (column, value, row_count, priced_pdf[column].count())
        for column in ("ad_id", "user_id")
        for value, row_count in priced_pdf[column].value_counts().items()
        if row_count * 200 >= priced_pdf[column].count()
    )


def test_bootstrap_intervals_match_resampling_with_replacement(answers, data_dir):
    silver_pdf = run_reference_sql("silver_job", data_dir).dropna(
        subset="roi_percentage"
    )
    groups = dict(list(silver_pdf.groupby("ad_platform")["roi_percentage"]))
    rows = answers["bootstrap_roi_interval"].result()
    assert dict(row[:2] for row in rows) == {
        name: len(values) for name, values in groups.items()
    }
    rng = np.random.default_rng(0)
    for platform, count, mean, low, high, is_conclusive in rows:
        values = groups[platform].to_numpy()
        assert mean == pytest.approx(values.mean())
        assert values.min() <= low <= high <= values.max()
        assert is_conclusive == all(
            not low <= threshold < high for threshold in (50, 100, 200)
        )
        if count >= 200:
            means = [rng.choice(values, count).mean() for _ in range(3000)]
            bounds = np.quantile(means, [0.005, 0.07, 0.93, 0.995])
            assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]


def test_bootstrap_intervals_do_not_depend_on_partitioning(spark, awkward_dir):
    silver_df = inputs.silver_rows(spark, awkward_dir)
    single_task_rows = collect_sorted_rows(sketches.bootstrap_roi_interval(silver_df))
    with disable_broadcast_and_coalescing(spark):
        assert (
            collect_sorted_rows(sketches.bootstrap_roi_interval(silver_df))
            == single_task_rows
        )


def compute_conversion_probability(transitions, removed_platform=None):
    outgoing_counts = Counter()
    for (source, _), count in transitions.items():
        outgoing_counts[source] += count
    probabilities = {}
    for _ in range(2000):
        updated = defaultdict(float, {"won": 1.0})
        for (source, target), count in transitions.items():
            if target != removed_platform:
                updated[source] += (
                    count / outgoing_counts[source] * probabilities.get(target, 0)
                )
        probabilities = updated
    return probabilities["start"]


def test_removal_effects_match_markov_chain_reference(answers, data_dir):
    touches = run_reference_sql("touches", data_dir).sort_values(
        ["event_time", "ingest_order"]
    )
    transitions = Counter()
    user_states = defaultdict(lambda: "start")
    for touch in touches.itertuples():
        transitions[user_states[touch.user_id], touch.ad_platform] += 1
        transitions[touch.ad_platform, "won"] += touch.conversions > 0
        user_states[touch.user_id] = (
            "start" if touch.conversions > 0 else touch.ad_platform
        )
    transitions.update(
        (state, "lost") for state in user_states.values() if state != "start"
    )

    counts = touches["ad_platform"].value_counts().to_dict()
    baseline = compute_conversion_probability(transitions)
    effects = {
        name: 1 - compute_conversion_probability(transitions, name) / baseline
        for name in counts
    }
    assert sorted(answers["removal_effect_attribution"].result()) == [
        (
            name,
            counts[name],
            pytest.approx(effect),
            pytest.approx(effect / sum(effects.values())),
        )
        for name, effect in sorted(effects.items())
    ]


def test_removal_effects_are_the_same_without_broadcasts(spark, awkward_dir):
    raw_df = inputs.raw_rows(spark, awkward_dir)
    expected = journeys.removal_effects(raw_df).collect()
    with disable_broadcast_and_coalescing(spark):
        assert_same_rows(journeys.removal_effects(raw_df).collect(), expected)


def test_removal_effects_are_null_without_conversions(spark):
    effects_df = journeys.removal_effects(make_interactions_df(spark, {}))
    assert collect_sorted_rows(effects_df) == [("Facebook", 1, None, None)]


def compute_reference_lifts(pdf):
    user_idx, (ad_idx, ad_ids) = pd.factorize(pdf["user_id"])[0], pd.factorize(
        pdf["ad_id"]
    )
    clicks = pdf["clicks"].to_numpy(float)
    impressions = pdf["impressions"].to_numpy(float)
    expected_clicks = impressions * clicks.sum() / impressions.sum()
    lifts, previous_lifts = np.ones(len(ad_ids)), 0
    while np.abs(lifts - previous_lifts).max() > 1e-14:
        previous_lifts = lifts
        propensity = (np.bincount(user_idx, clicks) + 20) / (
            np.bincount(user_idx, expected_clicks * lifts[ad_idx]) + 20
        )
        lifts = (np.bincount(ad_idx, clicks) + 20) / (
            np.bincount(ad_idx, expected_clicks * propensity[user_idx]) + 20
        )
    return dict(zip(ad_ids, lifts))


def test_lifts_match_fixed_point_reference(answers, data_dir):
    clean_pdf = run_reference_sql("clean_rows", data_dir).dropna(
        subset=["user_id", "ad_id"]
    )
    lifts = {
        row.ad_id: row.lift for row in answers["audience_adjusted_ad_lift"].result()
    }
    assert lifts == pytest.approx(compute_reference_lifts(clean_pdf), rel=1e-7)


def test_lifts_converge_for_disjoint_audiences_with_many_clicks(
    spark, like_a_large_input
):
    rng = np.random.default_rng(0)
    clean_df = make_interactions_df(
        spark,
        *(
            {
                "user_id": f"U{group}-{user}",
                "ad_id": f"A{group}-{ad}",
                "impressions": 5000,
                "clicks": int(rng.integers(100, 400)) * (group + 1),
            }
            for group in range(3)
            for user in range(5)
            for ad in range(3)
        ),
    )
    lifts = dict(
        collect_sorted_rows(adjusted_ad_lift(clean_df, max_passes=40), "ad_id", "lift")
    )
    assert lifts == pytest.approx(
        compute_reference_lifts(clean_df.toPandas()), rel=1e-6
    )


def make_views_df(spark, num_rows, user, ad):
    metric_exprs = ["10 + id % 7 AS impressions", "pmod(xxhash64(id), 4) AS clicks"]
    return spark.range(num_rows).selectExpr(
        f"string({user}) user_id", f"string({ad}) ad_id", *metric_exprs
    )


def test_lift_iterations_do_not_shuffle_interactions_or_users(
    spark, like_a_large_input, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain("formatted")
        return materialize(df)

    monkeypatch.setattr(
        "adyield.models.lift.successive_steps",
        lambda _: nullcontext(explain_and_materialize),
    )
    clean_df = make_views_df(spark, 300, user="id div 3", ad="id % 40")
    lifts = dict(collect_sorted_rows(adjusted_ad_lift(clean_df), "ad_id", "lift"))
    assert lifts == pytest.approx(
        compute_reference_lifts(clean_df.toPandas()), rel=1e-7
    )
    exchanges = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchanges and not any(
        re.search("user|impressions", exchange) for exchange in exchanges
    )


def test_lifts_include_user_whose_ad_count_exceeds_block_size(spark):
    skewed_user_df = make_views_df(spark, 5_000, user="-1", ad="id")
    clean_df = skewed_user_df.union(
        make_views_df(spark, 9_000, user="id div 3", ad="id % 4500 + 1000")
    )
    with session_settings(spark, {TASK_ROWS_SETTING: "400"}):
        lifts = dict(collect_sorted_rows(adjusted_ad_lift(clean_df), "ad_id", "lift"))
    assert lifts == pytest.approx(
        compute_reference_lifts(clean_df.toPandas()), rel=1e-7
    )
