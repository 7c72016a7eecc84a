"""Test the physical plan properties that keep the core jobs fast on large inputs."""

import re

import pytest

from adyield import queries
from adyield.analytics.slices import segment_cube
from adyield.operators.kpis import to_silver
from adyield.operators.pricing import add_pricing
from adyield.queries import inputs
from adyield.session import TASK_ROWS_SETTING, session_settings
from tests.support import make_interactions_df, collect_sorted_rows

LAZY_QUERIES = [
    "clean_rows",
    "platform_performance",
    "executive_summary",
    "best_segments",
    "audience_placement",
    "pricing_scenarios",
    "reach_and_frequency",
    "suspicious_clickers",
    "recommendation_history",
    "daily_quality_report",
]


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_python_udfs_or_cross_joins(spark, data_dir, plan_of, name):
    plan = plan_of(queries.get_queries()[name](spark, data_dir))
    assert not re.search("Python|InPandas|CartesianProduct|NestedLoop", plan)


def test_silver_uses_one_shuffle_with_map_side_deduplication(spark, data_dir, plan_of):
    plan = plan_of(inputs.silver_rows(spark, data_dir), "simple")
    post_shuffle, pre_shuffle = plan.split("Exchange")
    assert "Final" in post_shuffle and re.search(
        "WindowGroupLimit.*Partial", pre_shuffle
    )


def test_segment_table_prunes_columns_and_normalizes_case_once(
    spark, data_dir, plan_of
):
    plan = plan_of(queries.performance.location_performance(spark, data_dir))
    scanned_columns = re.findall(
        r"(\w+):", re.search("ReadSchema: struct<(.*)>", plan).group(1)
    )
    expected_columns = "ingest_order user_id ad_id age location ad_platform impressions clicks conversion"
    assert scanned_columns == expected_columns.split()
    assert plan.count("initcap") == 1


def test_executive_summary_scans_input_once(spark, data_dir, plan_of):
    assert (
        plan_of(queries.performance.executive_summary(spark, data_dir)).count(
            "ReadSchema"
        )
        == 1
    )


def test_filters_are_pushed_down_to_scan(spark, data_dir, plan_of):
    plan = plan_of(queries.analysis.reach_and_frequency(spark, data_dir))
    assert re.search(r"PushedFilters:.*GreaterThan\(impressions,0\)", plan)


def test_codegen_methods_stay_below_jit_size_limit(spark, data_dir, plan_of):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        bronze_df = add_pricing(inputs.export_files(spark, data_dir).records(spark))
        for df in (bronze_df, inputs.silver_rows(spark, data_dir)):
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen")
            )
            assert max(map(int, method_sizes)) < 8000


def test_cube_sizes_user_shuffle_for_all_grouping_sets(spark, plan_of):
    rows = [
        {"user_id": f"U{user}", "ad_id": device, "device_type": device}
        for user in range(100)
        for device in ("Mobile", "Tablet")
    ]
    silver_df = to_silver(
        add_pricing(
            make_interactions_df(spark, *rows, {"user_id": None, "device_type": "TV"})
        )
    )
    with session_settings(spark, {TASK_ROWS_SETTING: "100"}):
        cube_df = segment_cube(silver_df)
    user_shuffle_pattern = (
        r"Input (.*)\nArguments: hashpartitioning\(user_id#\d+, (\d+)\)"
    )
    [(shuffled_columns, num_partitions)] = re.findall(
        user_shuffle_pattern, plan_of(cube_df)
    )
    assert (
        int(num_partitions) >= 16 * len(rows) / 100 and "cents" not in shuffled_columns
    )
    devices_df = cube_df.where("grouped_by IN ('', 'device_type')")
    assert collect_sorted_rows(devices_df, "device_type", "row_count", "users") == [
        ("Mobile", 100, 100),
        ("TV", 1, 0),
        ("Tablet", 100, 100),
        (None, 201, 100),
    ]
