import random
import tempfile
from datetime import datetime
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, monotonically_increasing_id

from adyield.session import session_settings
from adyield.sources.buckets import write_buckets
from adyield.sources.files import Files
from adyield.sources.lake import STAMP_FORMAT, SnapshotNotFound
from adyield.sources.scratch import (
    materialize,
    materialize_result,
    scratch_folder,
    successive_steps,
)
from adyield.sources.versioned import BUCKET_SETTING, VersionedTable
from tests.support import get_file_mtimes, make_df, collect_sorted_rows


def inject_failure(df):
    """Return a DataFrame that raises when a row with id >= 90 is evaluated."""
    return df.selectExpr("if(id < 90, id, raise_error('boom')) AS id")


def record_calls(func, on_result):
    def wrapper(*args):
        result = func(*args)
        on_result(result)
        return result

    return wrapper


def test_read_returns_latest_committed_snapshot(spark, lake):
    assert lake.latest("bronze", "t") is None
    for row_count, run_ts in enumerate(["1", "2", "3"], start=1):
        lake.write("bronze", "t", run_ts, spark.range(row_count))
    with pytest.raises(SnapshotNotFound):
        lake.read("bronze", "t")
    lake.commit("bronze", "1")
    lake.commit("bronze", "2")
    lake.publish("bronze", "another table", spark.range(9), "4")
    assert lake.read("bronze", "t").count() == 2
    assert all("/run_ts=2/" in path for path in lake.read("bronze", "t").inputFiles())
    assert lake.read("bronze", "t", "1").count() == 1
    with pytest.raises(SnapshotNotFound):
        lake.read("bronze", "t", "3")


def test_snapshots_are_ordered_by_commit_time_then_run_timestamp(lake):
    lake.commit("gold", "z", datetime(999, 1, 1))
    lake.commit("gold", "a/b", datetime(2025, 1, 2))
    lake.commit("gold", "a-b", datetime(2025, 1, 2))
    lake.commit("gold", "z", datetime(2026, 1, 1))
    assert lake.stamps("gold") == ["z", "a-b", "a/b"]


def test_failed_write_is_retryable_and_completed_write_is_immutable(spark, lake):
    with pytest.raises(PySparkException, match="boom"):
        lake.publish("bronze", "t", inject_failure(spark.range(100)), "1")
    assert lake.latest("bronze", "t") is None
    assert lake.publish("bronze", "t", spark.range(100), "1").count() == 100
    with pytest.raises(FileExistsError):
        lake.write("bronze", "t", "1", spark.range(5))


def test_runs_within_one_second_get_unique_timestamps(spark, lake):
    for _ in range(4):
        lake.publish("bronze", "t", spark.range(1))
    timestamps = [
        datetime.strptime(run_ts, STAMP_FORMAT) for run_ts in lake.stamps("bronze")
    ]
    assert len(timestamps) == 4 and timestamps == sorted(timestamps)


def test_csv_round_trip_preserves_values(spark, lake):
    rng = random.Random(0)
    # Generate text from characters and tokens that CSV writers and readers often mishandle.
    tokens = [*'",\\\r\n\t #\0é霧', "\r\n", "NA", "null", "a"]
    rows = [
        {
            "id": i,
            "text": "".join(rng.choices(tokens, k=rng.randrange(6))) if i % 9 else None,
            "number": rng.uniform(-1, 1) * 10.0 ** rng.randrange(-300, 300),
            "moment": datetime(
                rng.randrange(1, 9999), 3, 9, 2, 30, 0, rng.randrange(10**6)
            ),
        }
        for i in range(3000)
    ]
    df = make_df(
        spark, rows, "text string, id long, number double, moment timestamp_ntz"
    )
    lake.write("gold", "t", "1", df, "verbatim-csv")
    lake.commit("gold", "1")
    assert [
        row.asDict() for row in lake.read("gold", "t").orderBy("id").collect()
    ] == rows


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", tempfile.gettempdir())
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_materialize_result_deletes_intermediate_files(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(materialize(spark.range(5)))
        return intermediate_dfs[0].filter("id > 2")

    assert collect_sorted_rows(materialize_result(spark, compute)) == [(3,), (4,)]
    assert not any(map(Files(spark).exists, intermediate_dfs[0].inputFiles()))


def test_each_iteration_deletes_previous_checkpoint(spark):
    with successive_steps(spark) as checkpoint:
        first_df = checkpoint(spark.range(3))
        second_df = checkpoint(first_df.selectExpr("id + 1 AS id"))
        assert not any(map(Files(spark).exists, first_df.inputFiles()))
        assert collect_sorted_rows(second_df) == [(1,), (2,), (3,)]
    assert not any(map(Files(spark).exists, second_df.inputFiles()))


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "step")


def test_write_buckets_preserves_order_of_prepartitioned_rows(spark, tmp_path):
    df = spark.range(1000).repartition(4, "id").sortWithinPartitions(desc("id"))
    df = df.withColumn("place", monotonically_increasing_id())
    write_buckets(df, str(tmp_path / "rows"), ["id"], 4, is_dealt=True)
    buckets = [
        pq.read_table(file)["place"].to_pylist()
        for file in tmp_path.glob("rows/*.parquet")
    ]
    assert len(buckets) == 4 and sum(map(len, buckets)) == 1000
    assert all(positions == sorted(positions) for positions in buckets)


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return VersionedTable(spark, str(tmp_path), keys=["id"])

    @pytest.fixture
    def rows(self, spark):
        def build_df(values_by_id):
            records = (
                {"id": key, "value": value} for key, value in values_by_id.items()
            )
            return make_df(spark, records, "id long, value string").coalesce(1)

        return build_df

    def test_upserts_and_deletes_do_not_modify_existing_files(
        self, table, rows, tmp_path
    ):
        table.apply("first", rows({1: "a", 2: "b", None: "c"}))
        mtimes_before = get_file_mtimes(tmp_path)
        table.apply("second", rows({None: "d", 3: "e"}), removed=rows({1: ""}))
        assert collect_sorted_rows(table.read()) == [(2, "b"), (3, "e"), (None, "d")]
        assert collect_sorted_rows(table.read(as_of="first")) == [
            (1, "a"),
            (2, "b"),
            (None, "c"),
        ]
        assert collect_sorted_rows(table.written_by("second")) == [
            (3, "e"),
            (None, "d"),
        ]
        assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()

    def test_apply_is_idempotent(self, table, rows):
        for change_id, value in [("a/1", "old"), ("b-2", "new"), ("a/1", "old")]:
            table.apply(change_id, rows({1: value}))
        assert list(table.latest_changes()) == ["b-2", "a/1"]
        assert collect_sorted_rows(table.read()) == [(1, "new")]

    def test_failed_change_preserves_previous_version(self, spark, table):
        table.apply("first", spark.range(3))
        with pytest.raises(PySparkException, match="boom"):
            table.apply("second", inject_failure(spark.range(100)))
        assert table.read().count() == 3
        table.apply("second", spark.range(100))
        assert table.read().count() == 100

    def test_rejects_change_with_mismatched_columns(self, spark, table, rows):
        table.apply("first", rows({1: "a"}))
        with pytest.raises(ValueError, match="does not have the columns"):
            table.apply("second", spark.range(3))

    def test_many_changes_are_compacted(self, table, rows):
        expected = {}
        for i in range(11):
            table.apply(str(i), rows({i % 4: str(i)}), rows({(i + 1) % 4: ""}))
            expected[i % 4] = str(i)
            expected.pop((i + 1) % 4, None)
        assert dict(collect_sorted_rows(table.read())) == expected
        assert len(table.read().inputFiles()) <= 5
        assert table.has("0")
        superseded = table.superseded_folders()
        assert len(superseded) == 9
        assert not any(
            folder in path
            for folder in superseded
            for path in table.read().inputFiles()
        )

    def test_small_appends_are_compacted(self, spark, tmp_path):
        table = VersionedTable(spark, str(tmp_path))
        table.apply("large", spark.range(100, 100_000).coalesce(1))
        (large_file,) = table.read().inputFiles()
        for i in range(10):
            table.apply(str(i), spark.range(i, i + 1).coalesce(1))
        assert (
            large_file in table.read().inputFiles()
            and len(table.read().inputFiles()) == 3
        )
        assert collect_sorted_rows(table.read(where=col("id") < 100)) == [
            (i,) for i in range(10)
        ]
        assert collect_sorted_rows(table.written_by("3")) == [(3,)]

    def test_partial_compaction_preserves_deletes(self, spark, table):
        table.apply("large", spark.range(100_000).coalesce(1))
        for i in range(10):
            table.apply(str(i), spark.range(0), spark.range(i, i + 1).coalesce(1))
        assert len(table.superseded_folders()) == 9
        assert table.read().agg(F.min("id"), count("*")).first() == (10, 99_990)

    def test_filesystem_calls_do_not_grow_with_history(
        self, spark, tmp_path, monkeypatch
    ):
        def measure_file_access(num_versions):
            path = tmp_path / str(num_versions)
            VersionedTable(spark, str(path), keys=["id"]).apply("first", spark.range(1))
            manifest = (path / "versions/1").read_text()
            for version in range(2, num_versions + 1):
                (path / f"versions/{version}").write_text(
                    manifest.replace("first", f"n{version}")
                )
            table = VersionedTable(spark, str(path), keys=["id"])
            opened = []
            listed = []
            with monkeypatch.context() as patch:
                patch.setattr(Files, "_open", record_calls(Files._open, opened.append))
                patch.setattr(Files, "names", record_calls(Files.names, listed.extend))
                table.apply("next", spark.range(2))
                assert table.has("first") and table.read().count() == 2
            return len(opened), len(listed)

        assert measure_file_access(10_000) == measure_file_access(10)

    def test_crash_before_version_commit_does_not_apply_change(
        self, spark, table, monkeypatch
    ):
        table.apply("first", spark.range(1))
        original_publish = Files.publish_text

        def fail_on_version_write(files, folder, name, text):
            if folder.endswith("/versions"):
                raise OSError("stopped")
            original_publish(files, folder, name, text)

        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(Files, "publish_text", fail_on_version_write)
            table.apply("stopped", spark.range(5))
        table.apply("other", spark.range(2))
        assert not table.has("stopped")
        table.apply("stopped", spark.range(5))
        assert table.has("stopped") and table.read().count() == 5

    def test_lookups_prune_files_and_avoid_shuffling_table(
        self, spark, table, like_a_large_input
    ):
        with session_settings(spark, {BUCKET_SETTING: "20000"}):
            table.apply("first", spark.range(50_000).selectExpr("id", "id AS value"))
            table.apply(
                "second", spark.sql("SELECT 7L AS id, -1L AS value"), spark.range(8, 9)
            )
        assert len(table.read().inputFiles()) > 16 and table.read().count() == 49_999
        matched_df = table.rows_matching(spark.range(6, 9))
        assert collect_sorted_rows(matched_df) == [(6, 6), (7, -1)]
        assert (
            len(
                set(matched_df.inputFiles())
                - set(table.written_by("second").inputFiles())
            )
            <= 3
        )
        assert table.rows_matching(spark.range(0)).isEmpty()
        for result_df in (table.rows_that_may_match(spark.range(20_000)), table.read()):
            plan = result_df._jdf.queryExecution().executedPlan().toString()
            bucketed_side_plan = plan[: plan.index("SelectedBucketsCount")].rpartition(
                "Join"
            )[2]
            assert "Exchange" not in bucketed_side_plan
