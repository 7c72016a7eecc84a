from decimal import Decimal
from itertools import count

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from adyield.plans import archive, catalog, full_run, gold, silver
from adyield.sources.lake import Lake, SnapshotNotFound
from tests.support import get_file_mtimes, make_interactions_df, collect_sorted_rows


def summary(spark, database):
    return dict(
        collect_sorted_rows(catalog.run_statement(spark, "executive_summary", database))
    )


def test_stages_without_input_write_nothing(lake, database, tmp_path):
    assert silver.run(lake) is None
    assert gold.run(lake) is None
    assert catalog.register_tables(lake, database) is None
    assert not get_file_mtimes(tmp_path)


def test_failed_stage_commits_nothing_and_skips_downstream_stages(
    spark, lake, database
):
    failing_df = make_interactions_df(spark, {}).withColumn(
        "gender", raise_error("boom").cast("string")
    )
    with pytest.raises(PySparkException, match="boom"):
        full_run.run(lake, failing_df, database=database)
    assert collect_sorted_rows(
        full_run.build_inventory(lake).select("committed_snapshots").distinct()
    ) == [(0,)]
    assert not spark.catalog.databaseExists(database)


def test_interrupted_run_is_not_published_and_resumes_idempotently(
    spark, lake, database, tmp_path
):
    old_df = make_interactions_df(spark, {"impressions": 1000, "clicks": 1000})
    new_df = make_interactions_df(
        spark, {"impressions": 2000, "clicks": 2000, "location": "N/A"}
    )
    first_stamp = full_run.run(lake, old_df, database=database)
    assert summary(spark, database)["Total Ad Spend"] == "$1,720.00"

    stop_checks = count()
    with pytest.raises(gold.RunStoppedError):
        full_run.run(lake, new_df, stamp="b", should_stop=lambda: next(stop_checks) > 4)
    pending_tables = {
        name for name in gold.TABLES if not lake.stored(gold.LAYER, name, "b")
    }
    assert len(pending_tables) == 5
    assert catalog.register_tables(lake, database) == first_stamp
    assert summary(spark, database)["Total Ad Spend"] == "$1,720.00"

    mtimes_before = get_file_mtimes(tmp_path)
    full_run.run(Lake(spark, lake.root), old_df, stamp="b", database=database)
    mtimes_after = get_file_mtimes(tmp_path)
    assert mtimes_before.items() <= mtimes_after.items()
    new_files = mtimes_after.keys() - mtimes_before.keys()
    assert {
        path.parts[-4] for path in new_files if path.name.startswith("part-")
    } == pending_tables
    assert catalog.run_statement(spark, "executive_summary", database).count() == 11
    assert summary(spark, database)["Total Ad Spend"] == "$3,440.00"
    assert collect_sorted_rows(
        spark.table(f"{database}.location_performance"), "location"
    ) == [("N/A",)]
    assert collect_sorted_rows(
        gold.read(lake, "gender_performance", first_stamp), "spend"
    ) == [(Decimal(1720),)]

    full_run.run(lake, old_df, stamp="b", database=database)
    assert get_file_mtimes(tmp_path) == mtimes_after
    assert {table.tableType for table in spark.catalog.listTables(database)} == {
        "EXTERNAL"
    }


def test_sql_type_overflow_fails_registration(spark, lake, database):
    high_roi_df = make_interactions_df(spark, {"clicks": 0, "conversion": 20_000})
    with pytest.raises(OverflowError, match="avg_roi"):
        full_run.run(lake, high_roi_df, database=database)
    assert collect_sorted_rows(gold.read(lake, "platform_performance"), "avg_roi") == [
        (Decimal(10**8),)
    ]
    assert not spark.catalog.databaseExists(database)


def test_storage_paths_support_spaces_and_quotes(spark, tmp_path, database):
    lake = Lake(spark, tmp_path / "team's lake 100%")
    for clicks in (1, 2):
        full_run.run(
            lake, make_interactions_df(spark, {"clicks": clicks}), database=database
        )
        assert summary(spark, database)["Total Ad Spend"] == f"${1.72 * clicks:.2f}"


def test_incomplete_export_runs_are_stored_but_not_readable(spark, lake, awkward_dir):
    snapshots_df, runs_df = (
        spark.read.parquet(str(awkward_dir / f"{name}.parquet"))
        for name in ("ad_snapshots", "snapshot_runs")
    )
    archive.import_runs(lake, snapshots_df, runs_df)
    assert lake.stored(archive.LAYER, archive.TABLE, "20250302_020003")
    with pytest.raises(SnapshotNotFound):
        archive.read(lake, "20250302_020003")
    assert archive.read(lake, "20250201_000000").isEmpty()
    assert (
        len({path.rsplit("/", 1)[0] for path in archive.read(lake).inputFiles()}) == 1
    )


def test_failed_registration_rolls_back_and_partial_registration_blocks_reads(
    spark, lake, database, monkeypatch
):
    full_run.run(lake, make_interactions_df(spark, {"clicks": 1}), database=database)
    full_run.run(lake, make_interactions_df(spark, {"clicks": 2}), database=None)
    original_serve = catalog._serve
    original_locations = catalog._get_table_locations(spark, database)

    def register_with_failure(fail_at, error_type):
        call_counter = count()

        def serve_then_fail(*args):
            original_serve(*args)
            if next(call_counter) == fail_at:
                raise error_type

        with monkeypatch.context() as patch, pytest.raises(error_type):
            patch.setattr(catalog, "_serve", serve_then_fail)
            catalog.register_tables(lake, database)

    for fail_at in range(len(gold.TABLES)):
        register_with_failure(fail_at, OSError)
        assert catalog._get_table_locations(spark, database) == original_locations
    assert summary(spark, database)["Total Ad Spend"] == "$1.72"

    register_with_failure(2, SystemExit)
    for read in (summary, catalog.describe):
        with pytest.raises(catalog.MixedRunsError):
            read(spark, database)
    catalog.register_tables(lake, database)
    assert summary(spark, database)["Total Ad Spend"] == "$3.44"


def test_gold_tolerates_out_of_range_engagement_scores(spark, lake):
    outliers = [
        {"engagement_score": 1e13},
        {"user_id": "U2", "gender": "M", "engagement_score": 1e20},
    ]
    full_run.run(
        lake,
        make_interactions_df(spark, *outliers, {"user_id": "U3", "gender": "X"}),
        database=None,
    )
    means = collect_sorted_rows(
        gold.read(lake, "gender_performance"), "gender", "avg_engagement"
    )
    assert [float(mean) for _, mean in means] == [1e13, 1e20, 0.5]
