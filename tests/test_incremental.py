import re
from datetime import date

import pytest

from adyield.plans.daily_gold import DailyGold
from adyield.plans.live_silver import LiveSilver
from adyield.queries import upkeep
from adyield.session import TASK_ROWS_SETTING, session_settings
from adyield.sources.buckets import write_buckets
from adyield.sources.versioned import BUCKET_SETTING, VersionedTable
from tests.support import (
    assert_matches_sql,
    make_timestamp,
    corrections,
    get_file_mtimes,
    make_interactions_df,
    collect_sorted_rows,
)


@pytest.fixture
def silver(spark, tmp_path):
    return LiveSilver(spark, str(tmp_path))


def test_late_record_with_lower_ingest_order_updates_deletes_or_inserts_its_key(
    spark, silver, tmp_path
):
    silver.merge_delivery(
        "january",
        make_interactions_df(
            spark,
            {"ingest_order": 10, "user_id": None},
            {"ingest_order": 11, "user_id": "removed"},
            {"ingest_order": 12, "user_id": "revived", "age": 5},
            {"ingest_order": 13, "user_id": "kept out", "age": 5},
            {"ingest_order": 14, "user_id": "kept"},
        ),
    )
    february_df = make_interactions_df(
        spark,
        {"ingest_order": 1, "user_id": None, "clicks": 3},
        {"ingest_order": 4, "user_id": None, "clicks": 4},
        {"ingest_order": 2, "user_id": "removed", "age": 5},
        {"ingest_order": 3, "user_id": "revived"},
        {"ingest_order": 20, "user_id": "kept out"},
        {"ingest_order": 21, "user_id": "kept", "clicks": 9},
    )
    silver.merge_delivery("february", february_df)
    merged_rows = collect_sorted_rows(silver.read(), "ingest_order", "user_id")
    assert merged_rows == [(1, None), (3, "revived"), (14, "kept")]
    assert collect_sorted_rows(silver.change_counts("february")) == [(1, 1, 1, 344)]

    mtimes_before = get_file_mtimes(tmp_path)
    silver.merge_delivery("february", february_df)
    assert get_file_mtimes(tmp_path) == mtimes_before
    silver.merge_delivery("february again", february_df)
    assert collect_sorted_rows(silver.change_counts("february again")) == [(0, 0, 0, 0)]


def test_latest_correction_wins_regardless_of_arrival_order(spark, silver):
    user_rows = (
        {"user_id": name, "event_time": make_timestamp(days=3)}
        for name in ("a", "b", "c")
    )
    silver.merge_delivery("first", make_interactions_df(spark, *user_rows))
    newer_df = corrections(
        spark,
        {"user_id": "a", "clicks": 7, "issued_at": make_timestamp(days=9)},
        {"user_id": "b", "change_type": "delete", "issued_at": make_timestamp(days=9)},
        {"user_id": "c", "change_type": "pending"},
        {"user_id": "d", "clicks": 2},
    )
    older_df = corrections(
        spark,
        {"correction_id": 8, "user_id": "a", "change_type": "delete"},
        {"correction_id": 9, "user_id": "b"},
    )
    silver.apply_corrections("newer", newer_df.union(newer_df))
    silver.apply_corrections("older", older_df)
    silver.apply_corrections("newer again", newer_df)
    silver.merge_delivery(
        "late", make_interactions_df(spark, {"ingest_order": -1, "user_id": "b"})
    )
    assert collect_sorted_rows(
        silver.read(), "user_id", "clicks", "correction_id", "event_time"
    ) == [
        ("a", 7, 1, make_timestamp(days=3)),
        ("c", 1, None, make_timestamp(days=3)),
        ("d", 2, 4, None),
    ]
    assert collect_sorted_rows(silver.set_aside(), "correction_id", "change_type") == [
        (3, "pending")
    ]


def test_backfill_writes_only_affected_date_partitions(spark, tmp_path):
    daily = DailyGold(spark, str(tmp_path))
    daily.load(
        "first",
        make_interactions_df(
            spark,
            {
                "ingest_order": 10,
                "user_id": "moves",
                "event_time": make_timestamp(days=0),
            },
            {
                "ingest_order": 11,
                "user_id": "stays",
                "event_time": make_timestamp(days=1),
            },
            {
                "ingest_order": 12,
                "user_id": "beside",
                "event_time": make_timestamp(days=2),
            },
        ),
    )
    initial_mtimes = get_file_mtimes(tmp_path / "daily")
    late_df = make_interactions_df(
        spark,
        {"user_id": "moves", "event_time": make_timestamp(days=2), "ad_platform": "x"},
    )
    daily.load("late", late_df)
    revisions_df = daily.revised_since("first")
    assert collect_sorted_rows(
        revisions_df, "event_date", "ad_platform", "spend", "revised"
    ) == [
        (date(2025, 1, 7), "Facebook", 1.72, False),
        (date(2025, 1, 8), "Facebook", 1.72, False),
        (date(2025, 1, 8), "X", 1.5, True),
    ]
    backfill_mtimes = get_file_mtimes(tmp_path / "daily")
    assert initial_mtimes.items() <= backfill_mtimes.items()
    new_files = backfill_mtimes.keys() - initial_mtimes.keys()
    written_partitions = {
        path.parent.name for path in new_files if path.suffix == ".parquet"
    }
    assert written_partitions == {"event_date=2025-01-06", "event_date=2025-01-08"}

    daily.load("late", late_df)
    assert get_file_mtimes(tmp_path / "daily") == backfill_mtimes

    daily.correct("fix", corrections(spark, {"user_id": "stays", "clicks": 5}))
    assert collect_sorted_rows(
        daily.revised_since("late").filter("revised"), "event_date", "spend"
    ) == [(date(2025, 1, 7), 8.6)]


@pytest.mark.parametrize("retried", [True, False])
def test_changes_committed_only_to_silver_are_applied_to_gold_in_order(
    spark, tmp_path, retried
):
    daily = DailyGold(spark, str(tmp_path))
    daily.load(
        "a", make_interactions_df(spark, {"ingest_order": 5, "user_id": "stays"})
    )
    interrupted_df = make_interactions_df(
        spark, {"ingest_order": 9, "event_time": make_timestamp(days=1)}
    )
    daily.silver.merge_delivery("b", interrupted_df)
    daily.silver.apply_corrections(
        "fix", corrections(spark, {"user_id": "stays", "clicks": 5})
    )
    daily.load(
        "c",
        make_interactions_df(
            spark, {"ingest_order": 1, "event_time": make_timestamp(days=2)}
        ),
    )
    if retried:
        daily.load("b", interrupted_df)
    assert collect_sorted_rows(daily.read(), "event_date", "row_count", "spend") == [
        (date(2025, 1, 6), 1, 8.6),
        (date(2025, 1, 8), 1, 1.72),
    ]


def test_merges_into_bucketed_silver_match_full_rebuild(
    spark, awkward_dir, like_a_large_input
):
    with session_settings(spark, {BUCKET_SETTING: "40000"}):
        for query in (upkeep.silver_incremental_merge, upkeep.corrections_upsert):
            assert_matches_sql(
                query(spark, str(awkward_dir)), query.__name__, awkward_dir
            )


def test_large_batch_is_shuffled_once_and_written_once(
    spark, silver, tmp_path, monkeypatch, capsys
):
    def explain_and_write_buckets(df, *args):
        df.explain("formatted")
        write_buckets(df, *args)

    monkeypatch.setattr(
        "adyield.sources.versioned.write_buckets", explain_and_write_buckets
    )
    initial_rows = [
        {"ingest_order": 1000 + user, "user_id": f"U{user}"} for user in range(300)
    ]
    late_rows = [
        {"ingest_order": user, "user_id": f"U{user}"} for user in range(200, 500)
    ]
    with session_settings(spark, {BUCKET_SETTING: "4000", TASK_ROWS_SETTING: "100"}):
        for change_id, rows in {
            "first": initial_rows,
            "late": late_rows,
            "late again": late_rows,
        }.items():
            silver.merge_delivery(change_id, make_interactions_df(spark, *rows))
            plan = capsys.readouterr().out
            assert len(re.findall(r"\) Exchange\nInput .*landing_url#", plan)) == 1
    assert len(list((tmp_path / "pairs" / "data").iterdir())) == 3
    assert collect_sorted_rows(silver.read(), "ingest_order") == [
        (order,) for order in (*range(200, 500), *range(1000, 1200))
    ]
    assert collect_sorted_rows(silver.change_counts("late")) == [
        (200, 100, 0, 200 * 172)
    ]
    assert collect_sorted_rows(silver.change_counts("late again")) == [(0, 0, 0, 0)]


def test_merges_partitioned_directly_into_buckets_match_full_rebuild(
    spark, awkward_dir
):
    with session_settings(spark, {TASK_ROWS_SETTING: "100"}):
        for query in (upkeep.silver_incremental_merge, upkeep.corrections_upsert):
            assert_matches_sql(
                query(spark, str(awkward_dir)), query.__name__, awkward_dir
            )


def test_large_batch_is_priced_after_shuffle(spark, silver, monkeypatch):
    original_deal = VersionedTable.deal
    shuffled_columns = set()

    def record_shuffled_columns(table, df, **kwargs):
        shuffled_columns.update(df.columns)
        return original_deal(table, df, **kwargs)

    monkeypatch.setattr(VersionedTable, "deal", record_shuffled_columns)
    user_rows = ({"user_id": f"U{user}"} for user in range(20))
    with session_settings(spark, {TASK_ROWS_SETTING: "10"}):
        silver.merge_delivery("first", make_interactions_df(spark, *user_rows))
    assert "clicks" in shuffled_columns and not shuffled_columns & {
        "amount_spent",
        "conversion_value",
        "in_silver",
    }
    assert collect_sorted_rows(silver.read(), "amount_spent") == [(1.72,)] * 20
