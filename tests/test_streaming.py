"""Test that streaming results match batch results regardless of micro-batching or restarts."""

import os
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from adyield.operators.kpis import to_silver
from adyield.plans.live_silver import LiveSilver
from adyield.schemas import CORRECTIONS, INTERACTIONS
from adyield.session import TASK_ROWS_SETTING, session_settings
from adyield.sources.files import Files
from adyield.sources.tables import stream_parquet
from adyield.sources.versioned import BUCKET_SETTING, VersionedTable
from adyield.streaming.corrections import CorrectionMatcher
from adyield.streaming.monitors import HourlySpend, WastedSpendAlerts
from adyield.streaming.sessions import UserSessions
from adyield.streaming.silver import PlatformAdvice, SilverStream
from tests.support import (
    assert_matches_sql,
    make_timestamp,
    records,
    collect_sorted_rows,
    write_parquet,
)

JOBS = {
    "stream_silver": SilverStream,
    "stream_platform_advice": PlatformAdvice,
    "stream_hourly_spend": HourlySpend,
    "stream_wasted_spend_alerts": WastedSpendAlerts,
    "stream_user_sessions": UserSessions,
    "stream_correction_match": CorrectionMatcher,
}
SCHEMAS = {"ad_interactions": INTERACTIONS, "ad_corrections": CORRECTIONS}


@contextmanager
def crashing_after_a_table_write():
    """Simulate a crash after a batch is written to a table but before the checkpoint commit."""
    original_publish = Files.publish_text

    def publish_and_crash(*args):
        original_publish(*args)
        raise OSError("simulated crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Files, "publish_text", publish_and_crash)
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            yield


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_after_restarts_and_crash(
    spark, awkward_dir, tmp_path, name
):
    tables = list(SCHEMAS)[: 2 if JOBS[name] is CorrectionMatcher else 1]

    def write_input_batch(batch_index):
        for table in tables:
            rows = pq.read_table(awkward_dir / f"{table}.parquet")
            pq.write_table(
                rows[batch_index::3], tmp_path / table / f"{batch_index}.parquet"
            )

    def run_job():
        streams = (
            stream_parquet(spark, str(tmp_path / t), SCHEMAS[t], 1) for t in tables
        )
        return JOBS[name](spark, tmp_path / "job").catch_up(*streams)

    for table in tables:
        (tmp_path / table).mkdir()
    assert run_job().isEmpty()
    write_input_batch(0)
    run_job()
    write_input_batch(1)
    write_input_batch(2)
    with crashing_after_a_table_write():
        run_job()
    assert_matches_sql(run_job(), name, awkward_dir)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes a new interactions file and runs a job on the pending input."""
    landing_dir = tmp_path / "landing"

    def write_and_run(job, *rows):
        file_index = len(list(landing_dir.glob("*")))
        write_parquet(
            landing_dir / f"{file_index}.parquet", records(*rows), INTERACTIONS
        )
        return job.catch_up(stream_parquet(spark, str(landing_dir), INTERACTIONS))

    return write_and_run


def test_very_late_conversion_retracts_alerts_for_its_windows(spark, tmp_path, deliver):
    job = WastedSpendAlerts(spark, tmp_path / "job")
    alerts_df = deliver(
        job,
        {"clicks": 30, "event_time": make_timestamp(hours=18)},
        {"event_time": make_timestamp(days=90)},
    )
    assert collect_sorted_rows(alerts_df, "window_start") == [
        (make_timestamp(hours=hour),) for hour in (0, 6, 12, 18)
    ]
    alerts_df = deliver(job, {"conversion": 1, "event_time": make_timestamp(hours=30)})
    assert collect_sorted_rows(alerts_df, "window_start", "spend") == [
        (make_timestamp(hours=0), 51.6),
        (make_timestamp(hours=6), 51.6),
    ]


def test_late_event_merges_two_sessions(spark, tmp_path, deliver):
    job = UserSessions(spark, tmp_path / "job")
    event_times = [
        make_timestamp(minutes=0),
        make_timestamp(minutes=60),
        make_timestamp(minutes=90, microseconds=1),
    ]
    assert deliver(job, *({"event_time": ts} for ts in event_times)).count() == 3
    sessions_df = deliver(job, {"event_time": make_timestamp(minutes=30)})
    assert collect_sorted_rows(
        sessions_df, "session_start", "session_end", "row_count"
    ) == [
        (event_times[0], event_times[1], 3),
        (event_times[2], event_times[2], 1),
    ]


def test_running_job_quarantines_rows_with_late_or_null_event_time(spark, tmp_path):
    rows = records(
        {"received_at": make_timestamp(hours=24)},
        {"received_at": make_timestamp(hours=24, microseconds=1)},
        {"event_time": None},
    )
    write_parquet(tmp_path / "landing/0.parquet", rows, INTERACTIONS)
    job = HourlySpend(spark, tmp_path / "job")
    stream_df = stream_parquet(spark, str(tmp_path / "landing"), INTERACTIONS)
    for query in job.start(stream_df, every="1 second"):
        query.processAllAvailable()
        query.stop()
    assert collect_sorted_rows(job.read(), "hour_start", "row_count") == [
        (make_timestamp(hours=0), 1)
    ]
    assert collect_sorted_rows(job.late_rows(), "ingest_order") == [(2,), (3,)]


def test_large_batch_is_written_once_without_partition_skew(
    spark, tmp_path, monkeypatch
):
    original_deal = VersionedTable.deal
    partition_sizes = []

    def record_partition_sizes(*args, **kwargs):
        df = original_deal(*args, **kwargs)
        partition_sizes.extend(
            n for _, n in df.groupBy(spark_partition_id()).count().collect()
        )
        return df

    monkeypatch.setattr(VersionedTable, "deal", record_partition_sizes)
    rows = records(
        *({"user_id": f"U{i}"} for i in range(400)), *[{"user_id": None}] * 300
    )
    write_parquet(tmp_path / "feed" / "part.parquet", rows, INTERACTIONS)
    with session_settings(spark, {BUCKET_SETTING: "4000", TASK_ROWS_SETTING: "100"}):
        stream_df = stream_parquet(spark, str(tmp_path / "feed"), INTERACTIONS)
        silver_df = SilverStream(spark, tmp_path / "job").catch_up(stream_df)
    assert collect_sorted_rows(silver_df, "ingest_order") == [
        (order,) for order in range(1, 402)
    ]
    [data_dir] = (tmp_path / "job" / "silver" / "pairs" / "data").iterdir()
    assert (
        len(list(data_dir.glob("*.parquet"))) == len(partition_sizes)
        and max(partition_sizes) <= 100
    )


def test_wide_rows_are_partitioned_by_byte_size(spark, tmp_path, deliver):
    # The URL is synthetic test data.
    wide_fields = {"landing_url": "https://shop.example/" + "x" * 2000}
    user_ids = [*(f"U{i}" for i in range(4000)), *[None] * 900]
    with session_settings(spark, {TASK_ROWS_SETTING: "4000"}):
        job = SilverStream(spark, tmp_path / "job")
        silver_df = deliver(
            job, *({"user_id": user_id, **wide_fields} for user_id in user_ids)
        )
    assert collect_sorted_rows(silver_df, "ingest_order") == [
        (order,) for order in range(1, 4002)
    ]
    bucket_files = (tmp_path / "job" / "silver").rglob("*.parquet")
    assert max(pq.read_metadata(path).num_rows for path in bucket_files) <= 400


@pytest.mark.parametrize(("chosen", "expected"), [(None, "16m"), ("64m", "64m")])
def test_silver_stream_uses_small_input_splits_unless_overridden(
    spark, tmp_path, deliver, monkeypatch, chosen, expected
):
    conf_key = "spark.sql.files.maxPartitionBytes"
    original_merge = LiveSilver.merge_delivery
    conf_values = []

    def record_conf_value(live_silver, change_id, batch_df):
        conf_values.append(batch_df.sparkSession.conf.get(conf_key))
        original_merge(live_silver, change_id, batch_df)

    monkeypatch.setattr(LiveSilver, "merge_delivery", record_conf_value)
    with session_settings(spark, {conf_key: chosen} if chosen else {}):
        assert deliver(SilverStream(spark, tmp_path / "job"), {}).count() == 1
        assert conf_values == [expected] and spark.conf.get(conf_key, None) == chosen


def test_silver_backlog_is_read_in_small_input_splits(spark, tmp_path, monkeypatch):
    original_merge = LiveSilver.merge_delivery
    partition_counts = []

    def record_partition_count(live_silver, change_id, batch_df):
        partition_counts.append(batch_df.rdd.getNumPartitions())
        original_merge(live_silver, change_id, batch_df)

    monkeypatch.setattr(LiveSilver, "merge_delivery", record_partition_count)
    for file_index, row in enumerate(records(*[{}] * 8)):
        write_parquet(tmp_path / "feed" / f"{file_index}.parquet", [row], INTERACTIONS)
    large_file_conf = {
        "spark.sql.files.openCostInBytes": "8m",
        "spark.sql.files.minPartitionNum": "1",
    }
    with session_settings(spark, large_file_conf):
        stream_df = stream_parquet(spark, str(tmp_path / "feed"), INTERACTIONS)
        SilverStream(spark, tmp_path / "job").catch_up(stream_df)
    assert partition_counts == [4]
