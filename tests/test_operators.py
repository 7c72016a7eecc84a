"""Test the skew-resistant operators against naive reference implementations."""

import random
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    floor,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    when,
)

from adyield.analytics import attribution, competition
from adyield.operators import cleaning, profiling
from adyield.operators.components import connected_components
from adyield.operators.joins import (
    BROADCAST_SETTING,
    BucketedJoiner,
    fits_broadcast,
    join_skewed,
)
from adyield.operators.pricing import add_pricing
from adyield.operators.quantiles import exact_quantiles
from adyield.operators.running import (
    BLOCK_COLUMN,
    assign_blocks,
    add_running_aggregates,
)
from adyield.operators.similarity import find_similar_sets
from adyield.schemas import INTERACTIONS
from adyield.session import TASK_ROWS_SETTING, session_settings
from adyield.sources.scratch import materialize
from adyield.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    make_interactions_df,
    records,
    collect_sorted_rows,
    write_parquet,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and some keys are null."""
    key = when(F.col("id") % 3 == 0, 0).when(F.col("id") % 50 > 0, F.col("id") % 2003)
    return spark.range(12_000).select(
        "id", key.alias("key"), (F.hash("id") % 100).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join_and_distributes_hot_key(
    spark, skewed, like_a_large_input, how
):
    right_df = materialize(
        spark.range(3000).select((F.col("id") % 1500).alias("key"), -F.col("id"))
    )
    assert not fits_broadcast(right_df)
    joined_df = join_skewed(skewed, right_df, ["key"], ["id"], how)
    assert_same_rows(joined_df.collect(), skewed.join(right_df, "key", how).collect())
    partition_ids = [
        pid
        for key, pid in collect_sorted_rows(joined_df, "key", spark_partition_id())
        if key == 0
    ]
    assert max(np.bincount(partition_ids)) < len(partition_ids) / 4


def test_only_materialized_tables_of_known_size_are_broadcast(spark):
    assert fits_broadcast(materialize(spark.range(10)))
    assert not fits_broadcast(spark.range(10**12))


def test_running_aggregates_match_window_functions(skewed, like_a_large_input):
    value = nullif("value", lit(0))
    aggregates = {"total": (F.sum, value), "peak": (F.max, value)}
    window = Window.partitionBy("key").orderBy("id")
    expected_df = skewed.withColumns(
        {name: agg_fn(col).over(window) for name, (agg_fn, col) in aggregates.items()}
    )
    actual_df = add_running_aggregates(
        skewed, ["key"], ["id"], aggregates, block=floor(F.col("id") / 700)
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
    assert collect_sorted_rows(
        add_running_aggregates(skewed, ["key"], ["id"], aggregates)
    ) == collect_sorted_rows(expected_df)


def test_assign_blocks_splits_hot_key(skewed, like_a_large_input):
    block_sizes_df = (
        assign_blocks(skewed, ["key"], ["id"]).groupBy(BLOCK_COLUMN).count()
    )
    assert max(size for _, size in block_sizes_df.collect()) < 12_000 / 5


def test_running_count_without_keys_matches_global_row_number(
    skewed, like_a_large_input
):
    order_by = [desc("value"), "id"]
    actual_df = add_running_aggregates(skewed, [], order_by, {"place": (F.sum, lit(1))})
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        skewed.select("*", row_number().over(Window.orderBy(*order_by)))
    )


def test_quantiles_stay_exact_over_several_passes(spark, like_a_large_input):
    rng = np.random.default_rng(0)
    groups = {
        "four": [1.0, 2.0, 3.0, 10.0],
        "single": [7.0],
        "tied": [0.0] * 900 + rng.normal(size=300).tolist(),
        "outliers": [-1.7e308, 1.7e308, *rng.uniform(size=2000).tolist()],
        "adjacent": [5e-324 * step for step in range(300)],
    }
    values_df = make_df(
        spark,
        (
            {"key": key, "value": v, "weight": 3}
            for key, group in groups.items()
            for v in group
        ),
        "key string, value double, weight long",
    )
    stats_df = values_df.groupBy("key").agg(
        F.sum("weight").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    probabilities = {"low": 0.0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "high": 1.0}
    actual_df = exact_quantiles(
        values_df, materialize(stats_df), ["key"], probabilities, bins=32
    )
    for key, *quantiles in actual_df.collect():
        expected = np.quantile(groups.pop(key) * 3, list(probabilities.values()))
        np.testing.assert_allclose(quantiles, expected, rtol=1e-12, atol=5e-324)
    assert not groups


def test_profiling_supports_arbitrary_column_names_and_types(spark):
    rows = [{"a.b": value, "position": [1], "flag": None} for value in (10, 1, 3, 2)]
    df = make_df(spark, rows, "`a.b` float, position array<int>, flag boolean")
    profile_columns = ("column_name", "missing_count", "p25", "p50", "p75")
    assert collect_sorted_rows(profiling.profile(df), *profile_columns) == [
        ("a.b", 0, 1.75, 2.5, 4.75),
        ("flag", 4, None, None, None),
        ("position", 0, None, None, None),
    ]
    assert profiling.describe(df.select("flag")).isEmpty()
    assert [row[:2] for row in profiling.preview(df, 2).collect()] == [(1, 10), (2, 1)]


def generate_overlapping_sets(num_sets, seed):
    """Generate sets that each include member 0 and a random subset of the previous set."""
    rng = random.Random(seed)
    sets, members = {}, set()
    for i in range(num_sets):
        overlap = rng.sample(sorted(members), round(len(members) * rng.uniform(0.4, 1)))
        members = {0, *overlap, *rng.sample(range(600), rng.choice([0, 1, 3, 12, 30]))}
        sets[f"S{i:03}"] = members
    return sets


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 30), Fraction(1, 2), Fraction(9, 10)]
)
def test_similarity_join_matches_brute_force_jaccard(spark, threshold):
    sets = generate_overlapping_sets(200, seed=1) | {
        "half": set(range(20)),
        "whole": set(range(40)),
    }
    members = (
        {"set_id": name, "member": member} for name in sets for member in sets[name]
    )
    similar_df = find_similar_sets(
        make_df(spark, members, "set_id string, member long"), threshold
    )
    pairs = [
        (*sorted((row.set_small, row.set_large)), row.shared)
        for row in similar_df.collect()
    ]
    assert sorted(pairs) == [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= threshold
    ]


def test_connected_components_of_chain_star_and_clique(spark):
    expected = [range(300), range(1000, 1200), range(2000, 2008)]
    edges = [
        *pairwise(expected[0]),
        *((1100, n) for n in expected[1]),
        *combinations(expected[2], 2),
    ]
    edges_df = materialize(
        make_df(spark, ({"a": a, "b": b} for a, b in edges), "a long, b long")
    )
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_rows(
        connected_components(edges_df), "node", "component"
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == list(map(list, expected))


def test_ads_with_identical_and_overlapping_audiences(
    spark, tmp_path, like_a_large_input
):
    audiences = generate_overlapping_sets(60, seed=2) | {
        f"twin{n}": range(700, 725) for n in range(4)
    }
    rows = (
        {"ad_id": ad, "user_id": str(user)}
        for ad in audiences
        for user in audiences[ad]
    )
    write_parquet(tmp_path / "ad_interactions.parquet", records(*rows), INTERACTIONS)
    raw_df = read_table(spark, tmp_path, "ad_interactions")
    assert_matches_sql(
        competition.find_similar_ads(raw_df), "similar_ad_audiences", tmp_path
    )
    assert_matches_sql(
        competition.find_competing_groups(raw_df), "competing_ad_groups", tmp_path
    )


def test_identical_audience_pairs_are_distributed_across_partitions(
    spark, like_a_large_input
):
    raw_df = spark.range(20_000).selectExpr(
        "string(id % 20) AS user_id", "string(id DIV 20) AS ad_id"
    )
    pair_counts_df = (
        competition.find_similar_ads(raw_df).groupBy(spark_partition_id()).count()
    )
    partition_sizes = [size for _, size in pair_counts_df.collect()]
    assert sum(partition_sizes) == 499_500 and max(partition_sizes) < 0.3 * 499_500


def test_table_with_large_uncompressed_size_is_not_broadcast(spark):
    ids_df = spark.range(20_000, numPartitions=1)
    with session_settings(spark, {BROADCAST_SETTING: "200000"}):
        assert fits_broadcast(materialize(ids_df))
        assert not fits_broadcast(
            materialize(ids_df.withColumn("text", lit("x" * 1000)))
        )


def test_bucketed_join_does_not_reshuffle_bucketed_side(spark, like_a_large_input):
    df = spark.range(3_000).selectExpr("id", "if(id < 1000, 0, id % 50) AS key")
    lookup_df = materialize(
        spark.range(50).selectExpr("id AS key", "2 * id AS doubled")
    )
    joined_df = BucketedJoiner(df, ["key"], ["id"]).join(lookup_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key")
    )
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("SelectedBucketsCount")]


def test_attribution_paths_may_span_many_blocks(spark, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "ad_interactions")
    attribution_df = attribution.conversion_attribution(raw_df, touches_per_block=7)
    assert_matches_sql(attribution_df, "conversion_attribution", awkward_dir)


def test_rejected_rows_are_found_with_one_shuffle(spark, like_a_large_input, capsys):
    df = make_interactions_df(
        spark, {"age": 5}, {}, {"clicks": None}, {"user_id": "kept"}
    )
    rejected_df = cleaning.rejected_rows(add_pricing(df))
    rejected_df.explain()
    assert re.findall("Exchange|Join", capsys.readouterr().out) == ["Exchange"]
    assert collect_sorted_rows(
        rejected_df, "ingest_order", "reason", "first_ingest_order", "counts_differ"
    ) == [
        (1, "bad_age", None, None),
        (2, "duplicate", 1, False),
        (3, "duplicate", 1, True),
    ]


def test_hot_key_duplicates_are_rejected_without_partition_skew(
    spark, like_a_large_input
):
    hot_key_rows = [
        {"user_id": None, "conversion": None if n % 2 else 1} for n in range(1, 301)
    ]
    other_rows = [{"user_id": f"U{n // 2}"} for n in range(100)]
    priced_df = add_pricing(
        make_interactions_df(spark, *hot_key_rows, *other_rows)
    ).repartition(8, "ingest_order")
    with session_settings(spark, {TASK_ROWS_SETTING: "100"}):
        rejected_df = cleaning.rejected_rows(priced_df)
    assert collect_sorted_rows(
        rejected_df, "ingest_order", "first_ingest_order", "counts_differ"
    ) == [
        *((order, 1, order % 2 == 0) for order in range(2, 301)),
        *((order, order - 1, False) for order in range(302, 401, 2)),
    ]
    assert (
        max(n for _, n in rejected_df.groupBy(spark_partition_id()).count().collect())
        <= 100
    )
