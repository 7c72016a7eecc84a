"""Evaluate models on held-out data and check for target leakage."""

import re
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from adyield.models import (
    click_rate,
    clusters,
    conversion,
    engagement,
    forecast,
    media_mix,
    recommendations,
    targeting,
)
from adyield.models.features import is_before
from adyield.operators.pricing import add_pricing
from adyield.queries import inputs
from adyield.queries.predictions import CUTOFF
from adyield.session import TASK_ROWS_SETTING, session_settings
from adyield.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    make_timestamp,
    run_reference_sql,
    make_df,
    make_interactions_df,
    run_queries,
    collect_sorted_rows,
)

TESTED_QUERIES = [
    "conversion_model",
    "click_rate_model",
    "engagement_imputation",
    "audience_clusters",
    "ad_recommendations",
    "spend_forecast",
    "targeting_rules",
]


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def data_dir(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def answers(spark, data_dir):
    return run_queries(spark, TESTED_QUERIES, data_dir, lambda df: df.toPandas())


def get_train_rows(pdf):
    return pdf[pdf["event_time"] < pd.Timestamp(CUTOFF)]


def get_test_rows(pdf):
    return pdf[pdf["event_time"] >= pd.Timestamp(CUTOFF)]


def test_conversion_model_meets_auc_and_calibration_thresholds(answers, data_dir):
    scored_pdf = answers["conversion_model"].result()
    test_pdf = get_test_rows(run_reference_sql("clean_rows", data_dir))
    assert sorted(scored_pdf["ingest_order"]) == sorted(test_pdf["ingest_order"])
    assert scored_pdf["probability"].between(0, 1).all()
    labeled_pdf = scored_pdf.dropna(subset="converted")
    converted = labeled_pdf["converted"].astype(bool)
    ranks = labeled_pdf["probability"].rank()
    n_pos = converted.sum()
    auc = (ranks[converted].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (~converted).sum()
    )
    assert auc >= 0.67
    assert labeled_pdf["probability"].mean() == pytest.approx(
        converted.mean(), rel=0.25
    )


def test_click_rate_model_beats_global_ctr_baseline(answers, data_dir):
    scored_pdf = answers["click_rate_model"].result()
    clean_pdf = run_reference_sql("clean_rows", data_dir)
    assert sorted(scored_pdf["ingest_order"]) == sorted(
        get_test_rows(clean_pdf)["ingest_order"]
    )
    assert scored_pdf["predicted_rate"].between(0, 1).all()
    global_ctr = (
        get_train_rows(clean_pdf)["clicks"].sum()
        / get_train_rows(clean_pdf)["impressions"].sum()
    )
    model_mse, baseline_mse = (
        np.average(
            (scored_pdf["actual_rate"] - pred) ** 2, weights=scored_pdf["impressions"]
        )
        for pred in (scored_pdf["predicted_rate"], global_ctr)
    )
    assert model_mse <= 0.8 * baseline_mse


def test_engagement_imputation_beats_mean_baseline(answers, data_dir):
    imputed_pdf = answers["engagement_imputation"].result()
    clean_pdf = run_reference_sql("clean_rows", data_dir)
    pdf = imputed_pdf.merge(clean_pdf[["ingest_order", "event_time"]], validate="1:1")
    assert len(pdf) == len(clean_pdf) and pdf["predicted_score"].between(0, 1).all()
    is_valid = pdf["engagement_score"].between(0, 1)
    assert (pdf["imputed"] == ~is_valid).all()
    expected = pdf["engagement_score"].where(is_valid, pdf["predicted_score"])
    assert (pdf["filled_score"] == expected).all()
    test_pdf = get_test_rows(pdf[is_valid])
    train_mean = get_train_rows(pdf[is_valid])["engagement_score"].mean()
    model_mse, baseline_mse = (
        ((test_pdf["engagement_score"] - pred) ** 2).mean()
        for pred in (test_pdf["predicted_score"], train_mean)
    )
    assert model_mse <= 0.9 * baseline_mse


def test_clusters_have_low_inertia(answers, data_dir):
    users_pdf = answers["audience_clusters"].result().set_index("user_id")
    clean_pdf = run_reference_sql("clean_rows", data_dir)
    by_user = clean_pdf[clean_pdf["engagement_score"].between(0, 1)].groupby("user_id")
    expected = [
        np.log(by_user["impressions"].mean()),
        by_user["clicks"].sum() / by_user["impressions"].sum(),
        by_user["engagement_score"].mean(),
    ]
    features = users_pdf.sort_index()[list(clusters.FEATURES)]
    np.testing.assert_allclose(features, np.column_stack(expected), atol=1e-12)

    scaled = (features - features.mean()) / features.std(ddof=0)
    labels = users_pdf.sort_index()["cluster_no"].to_numpy()
    centroids = scaled.groupby(labels).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    inertia_ratio = (
        sq_distances[np.arange(len(labels)), labels].sum()
        / (scaled.to_numpy() ** 2).sum()
    )
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.9
    assert inertia_ratio <= 0.45


def test_identical_users_share_a_cluster(spark):
    clean_df = make_interactions_df(spark, {"user_id": "a"}, {"user_id": "b"})
    assert collect_sorted_rows(clusters.audience_clusters(clean_df), "cluster_no") == [
        (0,),
        (0,),
    ]
    extended_df = clean_df.union(
        make_interactions_df(spark, {"user_id": "c", "clicks": 5})
    )
    a, b, c = (
        row[-1] for row in collect_sorted_rows(clusters.audience_clusters(extended_df))
    )
    assert a == b != c


def test_recommendations_beat_popularity_baseline(answers, data_dir):
    priced_pdf = run_reference_sql("priced_rows", data_dir).dropna(
        subset=["user_id", "ad_id"]
    )
    clicks_pdf = priced_pdf[priced_pdf["clicks"].fillna(0) > 0]
    seen_ads = get_train_rows(priced_pdf).groupby("user_id")["ad_id"].agg(set)
    test_clicks = get_test_rows(clicks_pdf).groupby("user_id")["ad_id"].agg(set)
    clicker_counts = get_train_rows(clicks_pdf).groupby("ad_id")["user_id"].nunique()
    popular_ads = list(clicker_counts.sort_values(ascending=False, kind="stable").index)

    recs_pdf = answers["ad_recommendations"].result().sort_values("position")
    assert set(recs_pdf["user_id"]) == set(get_train_rows(clicks_pdf)["user_id"])
    assert set(recs_pdf["ad_id"]) <= set(popular_ads)
    assert (recs_pdf.groupby("user_id").cumcount() + 1 == recs_pdf["position"]).all()
    assert (recs_pdf.groupby("user_id")["score"].diff().dropna() <= 0).all()
    model_hits = baseline_hits = 0
    for user, ads in recs_pdf.groupby("user_id")["ad_id"].agg(set).items():
        baseline_ads = [
            ad
            for ad in popular_ads[: len(seen_ads[user]) + 10]
            if ad not in seen_ads[user]
        ][:10]
        assert len(ads) == len(baseline_ads) and not ads & seen_ads[user]
        model_hits += bool(ads & test_clicks.get(user, set()))
        baseline_hits += bool(set(baseline_ads) & test_clicks.get(user, set()))
    assert model_hits > baseline_hits


def test_recommendations_match_brute_force_top_k_of_unseen_ads(spark):
    rng = np.random.default_rng(0)
    seen_ads = {
        f"U{n}": rng.choice(60, rng.choice([1, 3, 10, 30, 55, 60]), False)
        for n in range(80)
    }
    history_pdf = pd.DataFrame(
        {
            "user_id": user,
            "ad_id": f"A{ad}",
            "ad_category": f"c{ad % 4}",
            "clicks": rng.integers(2),
        }
        for user, ads in seen_ads.items()
        for ad in ads
    )
    ads = history_pdf.groupby("ad_id").agg(
        category=("ad_category", "max"), clickers=("clicks", "sum")
    )
    share_in_category = ads["clickers"] / ads.groupby("category")["clickers"].transform(
        "sum"
    )
    expected = []
    for user, user_pdf in history_pdf.groupby("user_id"):
        affinity = ads["category"].map(user_pdf["ad_category"].value_counts()).fillna(0)
        prior = 3 * (ads["clickers"] / ads["clickers"].sum())
        scores = ((affinity * share_in_category + prior) / (len(user_pdf) + 3)).drop(
            user_pdf["ad_id"]
        )
        top_k = scores.sort_values(ascending=False, kind="stable")[
            : 10 * user_pdf["clicks"].max()
        ]
        expected += [
            (user, rank, *rec) for rank, rec in enumerate(top_k.items(), start=1)
        ]
    history_df = make_interactions_df(spark, *history_pdf.to_dict("records"))
    assert_same_rows(
        recommendations.recommend_ads(history_df, page_size=4).collect(), expected
    )


def test_recommendations_respect_task_row_limit(spark):
    history_df = spark.range(1_000).selectExpr(
        "string(id) user_id", "string(id % 50) ad_id", "'c' ad_category", "1 clicks"
    )
    with session_settings(spark, {TASK_ROWS_SETTING: "500"}):
        recs_df = recommendations.recommend_ads(history_df)
        partition_sizes = [
            size for _, size in recs_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 10 * 1_000 and max(partition_sizes) <= 500


def test_skewed_user_history_is_distributed_across_partitions(
    spark, like_a_large_input, monkeypatch, capsys
):
    ranks_per_partition = []

    def materialize_spy(df):
        df.explain("formatted")
        if "seen" in df.columns:
            by_partition = df.where("user_id = 'shared'").groupBy(spark_partition_id())
            ranks_per_partition.extend(
                n for _, n in by_partition.agg(F.sum(F.size("seen"))).collect()
            )
        return materialize(df)

    monkeypatch.setattr(recommendations, "materialize", materialize_spy)
    ads_df = spark.range(3_000).selectExpr(
        "id", "string(id) ad_id", "'c' ad_category", "1 clicks"
    )
    hot_user_df = ads_df.where("id % 300 > 0").withColumn("user_id", lit("shared"))
    history_df = hot_user_df.unionByName(ads_df.withColumn("user_id", col("ad_id")))
    recs_df = recommendations.recommend_ads(history_df, page_size=32).where(
        "user_id = 'shared'"
    )
    assert {row.ad_id for row in recs_df.collect()} == set(
        map(str, range(0, 3_000, 300))
    )
    assert (
        sum(ranks_per_partition) == 2 * 2_990
        and max(ranks_per_partition) < 0.3 * 2 * 2_990
    )
    user_shuffles = re.findall(
        r"Input .*\nArguments: hashpartitioning\(user_id#\d+, \d+\)",
        capsys.readouterr().out,
    )
    assert user_shuffles and not any(
        re.search(r"\b(seen|ad_id)#", shuffle) for shuffle in user_shuffles
    )


def test_spend_forecast_error_relative_to_daily_mean_baseline(answers, data_dir):
    forecast_pdf = answers["spend_forecast"].result()
    clean_pdf = run_reference_sql("clean_rows", data_dir).dropna(subset="ad_platform")
    train_pdf = get_train_rows(clean_pdf)
    assert len(forecast_pdf) == 14 * train_pdf["ad_platform"].nunique()
    assert forecast_pdf["actual_spend"].sum() == pytest.approx(
        get_test_rows(clean_pdf)["amount_spent"].sum()
    )
    train_days = (CUTOFF - train_pdf["event_time"].min().date()).days
    means = forecast_pdf["ad_platform"].map(
        train_pdf.groupby("ad_platform")["amount_spent"].sum() / train_days
    )
    model_error, baseline_error = (
        (forecast_pdf["actual_spend"] - pred).abs().sum()
        for pred in (forecast_pdf["forecast_spend"], means)
    )
    assert model_error <= (0.7 if len(train_pdf) >= 100_000 else 1.1) * baseline_error


def test_forecast_captures_weekly_seasonality_and_is_flat_for_new_platform(spark):
    seasonal_rows = (
        {"event_time": make_timestamp(days=day), "clicks": day % 7} for day in range(28)
    )
    new_platform_row = {
        "ad_platform": "New",
        "event_time": make_timestamp(days=26),
        "clicks": 4,
    }
    forecast_df = forecast.forecast_spend(
        add_pricing(make_interactions_df(spark, *seasonal_rows, new_platform_row)),
        date(2025, 2, 3),
    )
    assert [row[2] for row in collect_sorted_rows(forecast_df)] == pytest.approx(
        [1.72 * (day % 7) for day in range(14)] + [3.0] * 14
    )


def test_early_spend_history_affects_forecast(spark):
    def forecast_first_day(early_clicks):
        clicks = [early_clicks] * 165 + [5] * 200
        daily_rows = (
            {"event_time": make_timestamp(days=day), "clicks": count}
            for day, count in enumerate(clicks)
        )
        history_df = add_pricing(make_interactions_df(spark, *daily_rows))
        return collect_sorted_rows(
            forecast.forecast_spend(history_df, date(2026, 1, 6))
        )[0][2]

    assert forecast_first_day(5) == pytest.approx(8.6)
    assert forecast_first_day(9) < 8.5 and forecast_first_day(1) > 8.7


def test_targeting_rules_match_each_row_once_and_beat_platform_baseline(
    answers, data_dir
):
    columns = targeting.RULE_COLUMNS
    silver_pdf = run_reference_sql("silver_job", data_dir)
    valid_pdf = silver_pdf.dropna(subset=["roi_percentage", *columns.values()])
    rules = [rule for _, rule in answers["targeting_rules"].result().iterrows()]
    rules.sort(key=lambda rule: rule.rule_no)
    assert [rule.rule_no for rule in rules] == list(range(1, len(rules) + 1)) and len(
        rules
    ) <= 12
    assert [rule.mean_roi for rule in rules] == sorted(
        (r.mean_roi for r in rules), reverse=True
    )
    roi = valid_pdf["roi_percentage"]
    match_counts = 0
    model_sse = 0
    for rule in rules:
        mask = np.all(
            [valid_pdf[column].isin(rule[name]) for name, column in columns.items()],
            axis=0,
        )
        assert rule.row_count == mask.sum() >= 0.02 * len(valid_pdf)
        assert rule.mean_roi == pytest.approx(roi[mask].mean())
        match_counts = match_counts + mask
        model_sse = model_sse + ((roi[mask] - rule.mean_roi) ** 2).sum()
    assert (match_counts == 1).all()
    baseline_sse = (
        (roi - roi.groupby(valid_pdf["ad_platform"]).transform("mean")) ** 2
    ).sum()
    assert model_sse < baseline_sse


def test_media_mix_assigns_contribution_and_spend_share_to_every_platform(spark):
    rng = np.random.default_rng(1)
    rows = (
        {
            "ad_platform": platform,
            "event_time": make_timestamp(days=day),
            "clicks": int(rng.integers(10)),
            "conversion": int(rng.integers(2)),
        }
        for day in range(21)
        for platform in (None, *(f"P{i}" for i in range(40)))
    )
    mix_pdf = media_mix.media_mix(
        add_pricing(make_interactions_df(spark, *rows)), fits=4
    ).toPandas()
    by_platform = mix_pdf[mix_pdf["component"] == "platform"].groupby("ad_platform")
    assert (
        by_platform.ngroups == 40
        and (by_platform["suggested_spend_share"].min() > 0).all()
    )
    assert mix_pdf["revenue"].notna().all()
    assert (mix_pdf.loc[mix_pdf["component"] == "baseline", "revenue"] >= 0).all()


def test_media_mix_recovers_adstock_and_identifies_zero_effect_platform(spark):
    rng = np.random.default_rng(0)
    rows, adstock, total_effect = [], 100.0, 0
    for day in range(280):
        effective_spend, ineffective_spend = rng.uniform(0, 200, size=2).round(2)
        adstock = 0.6 * adstock + 0.4 * effective_spend
        effect = 900 * adstock / (adstock + 200)
        total_effect += effect
        revenue = round(500 + 80 * (day % 7 == 5) + effect + rng.normal(0, 5), 2)
        # Attribute all revenue to the platform that has no incremental effect.
        for platform, spend, attributed_revenue in [
            ("Useful", effective_spend, 0.0),
            ("Useless", ineffective_spend, revenue),
        ]:
            rows.append(
                {
                    "ad_platform": platform,
                    "event_time": make_timestamp(days=day),
                    "amount_spent": spend,
                    "conversion_value": attributed_revenue,
                }
            )
    schema = "ad_platform string, event_time timestamp_ntz, amount_spent double"
    mix_pdf = media_mix.media_mix(
        make_df(spark, rows, f"{schema}, conversion_value double")
    ).toPandas()
    daily_revenue = mix_pdf.groupby("event_date")["revenue"].sum()
    assert list(daily_revenue) == pytest.approx(
        [row["conversion_value"] for row in rows[1::2]]
    )
    platform_means = mix_pdf.groupby("ad_platform").mean(numeric_only=True)
    assert platform_means["revenue"]["Useful"] == pytest.approx(
        total_effect / 280, rel=0.2
    )
    assert platform_means["revenue"]["Useless"] < 0.05 * total_effect / 280
    assert platform_means["daily_decay"]["Useful"] == pytest.approx(0.6, abs=0.05)
    assert platform_means["suggested_spend_share"]["Useful"] > 0.57
    assert platform_means["suggested_spend_share"].sum() == pytest.approx(1)


@pytest.mark.parametrize(
    ("model", "hidden", "outputs"),
    [
        (conversion.train_and_score, ["conversion"], ["ingest_order", "probability"]),
        (
            click_rate.predict_click_rates,
            ["clicks", "conversion", "engagement_score", "amount_spent"],
            ["ingest_order", "predicted_rate"],
        ),
        (
            engagement.impute_engagement,
            ["engagement_score"],
            ["ingest_order", "predicted_score"],
        ),
        (
            forecast.forecast_spend,
            ["amount_spent"],
            ["ad_platform", "forecast_date", "forecast_spend"],
        ),
    ],
)
def test_no_target_leakage(spark, awkward_dir, tmp_path, model, hidden, outputs):
    clean_df = inputs.clean_rows(spark, awkward_dir)
    masked_df = clean_df.withColumns(
        {name: when(is_before(CUTOFF), col(name)).otherwise(0) for name in hidden}
    )

    def collect_predictions(df, name):
        model_path_args = (
            [str(tmp_path / name)] if model is conversion.train_and_score else []
        )
        return collect_sorted_rows(model(df, CUTOFF, *model_path_args), *outputs)

    expected = collect_predictions(clean_df, "first")
    assert expected and all(row[-1] >= 0 for row in expected)
    assert_same_rows(collect_predictions(masked_df, "second"), expected)


@pytest.mark.parametrize(
    ("history", "expected"), [([], 0.5), ([0, 0], 0.0), ([1, 2], 1.0)]
)
def test_conversion_model_handles_empty_or_single_class_training_data(
    spark, tmp_path, history, expected
):
    test_row = {
        "event_time": make_timestamp(days=90),
        "ad_platform": None,
        "engagement_score": None,
    }
    clean_df = make_interactions_df(
        spark, *({"conversion": count} for count in history), test_row
    )
    scored_df = conversion.train_and_score(clean_df, CUTOFF, str(tmp_path / "model"))
    assert collect_sorted_rows(scored_df, "probability") == [(expected,)]


def test_regression_models_handle_constant_target(spark):
    zero_row = {"clicks": 0, "engagement_score": 0.0}
    clean_df = make_interactions_df(
        spark,
        zero_row,
        {**zero_row, "age": 60},
        {"event_time": make_timestamp(days=90)},
    )
    rates_df = click_rate.predict_click_rates(clean_df, CUTOFF)
    assert rates_df.first()["predicted_rate"] == pytest.approx(0, abs=1e-5)
    assert (
        collect_sorted_rows(
            engagement.impute_engagement(clean_df, CUTOFF), "predicted_score"
        )
        == [(0,)] * 3
    )
