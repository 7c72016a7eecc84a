"""Snapshots of each run's full raw export, used to reproduce or audit past runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from adyield.functions.columns import all_not_null
from adyield.sources.lake import Lake, Output

LAYER = "raw"
TABLE = "exports"


def get_latest_runs(run_log_df: DataFrame, count: int) -> list[str]:
    """Return the timestamps of the last ``count`` committed runs in a run log, oldest first."""
    committed_df = run_log_df.filter(all_not_null("committed_at")).orderBy(
        desc("committed_at"), desc("run_ts")
    )
    return [run["run_ts"] for run in reversed(committed_df.take(count))]


def import_runs(lake: Lake, records_df: DataFrame, run_log_df: DataFrame) -> None:
    """Write a snapshot for each run in a run log, and commit those that have a ``committed_at``.

    ``records_df`` holds the records of all runs, identified by ``run_ts``, and is read once. The
    log has one row per run; records whose run is not in the log are skipped.
    """
    runs = run_log_df.select("run_ts", "committed_at").collect()
    if not runs:
        return
    outputs = {
        run["run_ts"]: Output(TABLE, run["run_ts"], records_df.columns) for run in runs
    }
    matched_df = records_df.filter(col("run_ts").isin(list(outputs)))
    lake.write_many(
        LAYER, matched_df.withColumn("stamp", col("run_ts")), "stamp", outputs
    )
    for run in runs:
        if run["committed_at"] is not None:
            lake.commit(LAYER, run["run_ts"], run["committed_at"])


def read(lake: Lake, stamp: str | None = None) -> DataFrame:
    """Read the export for ``stamp``, defaulting to the latest committed one."""
    return lake.read(LAYER, TABLE, stamp)
