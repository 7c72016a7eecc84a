"""Versioned snapshots of the bronze, silver and gold layers under one storage root.

::

    <root>/<layer>/<table>/run_ts=<run_id>/attempt-<id>/part-*   data files
    <root>/<layer>/<table>/run_ts=<run_id>/_table.json           points to the successful attempt
    <root>/<layer>/_commits/<commit time>-<run_id>               makes the run visible to readers

A single marker atomically commits all of a run's tables in a layer. Nothing is ever overwritten
or deleted: files from a failed write stay in place, and the retry writes to a new directory.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta, timezone
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from adyield.sources.files import Files, unique_suffix
from adyield.sources.formats import FORMATS

STAMP_FORMAT = "%Y%m%d_%H%M%S"

_METADATA_FILE = "_table.json"


class SnapshotNotFound(LookupError):
    """Raised when a layer has no committed snapshot matching the request."""


@dataclass(frozen=True)
class StoredTable:
    """Metadata for a completed write, with its ``source`` run ID and observed metrics (``figures``)."""

    folder: str
    file_format: str
    file_schema: dict
    columns: list[str]
    source: str | None = None
    figures: dict | None = None


@dataclass(frozen=True)
class Output:
    """One target table of a single-pass, multi-table write."""

    table: str
    stamp: str
    columns: Sequence[str]


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _run_folder(layer: str, table: str, run_id: str) -> str:
    return f"{layer}/{table}/run_ts={quote(run_id, safe='')}"


class Lake:
    """Writes, commits and reads snapshots. All write and commit state is kept in storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = Files(spark)
        self.root = self._files.qualified(str(root)).rstrip("/")

    def new_stamp(self) -> str:
        """Return a ``YYYYMMDD_HHMMSS`` run ID for the current UTC time or the next unused second."""
        layers = self._files.names(self.root)
        tables = [(layer, table) for layer in layers for table in self.tables(layer)]
        run_time = _now()
        while True:
            run_id = run_time.strftime(STAMP_FORMAT)
            if not any(
                self._files.exists(self._run_path(*table, run_id)) for table in tables
            ):
                return run_id
            run_time += timedelta(seconds=1)

    def write(
        self,
        layer: str,
        table: str,
        run_id: str,
        df: DataFrame,
        file_format: str = "parquet",
        source_run_id: str | None = None,
        metrics: Sequence[Column] = (),
    ) -> None:
        """Write one table of a run, collecting the aggregate ``metrics`` in the same pass.

        The table is not visible to readers until :meth:`commit` is called.
        """
        if self.stored(layer, table, run_id):
            raise FileExistsError(f"{layer}/{table} already has run {run_id}")
        attempt_dir = f"{_run_folder(layer, table, run_id)}/attempt-{unique_suffix()}"
        observation = Observation()
        observed_df = df.observe(observation, *metrics) if metrics else df
        FORMATS[file_format].write(observed_df, f"{self.root}/{attempt_dir}")
        schema = df.schema.jsonValue()
        metric_values = observation.get if metrics else None
        metadata = StoredTable(
            attempt_dir, file_format, schema, df.columns, source_run_id, metric_values
        )
        self._record(layer, table, run_id, metadata)

    def write_many(
        self,
        layer: str,
        df: DataFrame,
        partition_column: str,
        outputs: Mapping[str, Output],
        file_format: str = "parquet",
    ) -> None:
        """Write several tables or runs in one pass; ``outputs`` maps partition values to targets.

        All outputs share an attempt directory under the last output's table. Outputs completed by
        an earlier attempt are left unchanged.
        """
        *_, primary = outputs.values()
        is_single_run = all(
            output.stamp == primary.stamp for output in outputs.values()
        )
        base_dir = (
            _run_folder(layer, primary.table, primary.stamp)
            if is_single_run
            else f"{layer}/{primary.table}"
        )
        attempt_dir = f"{base_dir}/attempt-{unique_suffix()}"
        FORMATS[file_format].write(df, f"{self.root}/{attempt_dir}", [partition_column])
        partitions = self._files.partitions(f"{self.root}/{attempt_dir}")
        schema = df.drop(partition_column).schema.jsonValue()
        for value, output in outputs.items():
            if not self.stored(layer, output.table, output.stamp):
                partition_dir = f"{attempt_dir}/{partitions.get(value, 'empty')}"
                self._files.make_folder(f"{self.root}/{partition_dir}")
                metadata = StoredTable(
                    partition_dir, file_format, schema, list(output.columns)
                )
                self._record(layer, output.table, output.stamp, metadata)

    def commit(
        self, layer: str, run_id: str, commit_time: datetime | None = None
    ) -> None:
        """Atomically make all tables written under ``run_id`` visible to readers."""
        if not self.is_committed(layer, run_id):
            timestamp = (commit_time or _now()).isoformat(timespec="microseconds")
            digits = "".join(filter(str.isdigit, timestamp))
            marker = f"{digits}-{quote(run_id, safe='')}"
            self._files.publish_text(f"{self.root}/{layer}/_commits", marker, timestamp)

    def publish(
        self, layer: str, table: str, df: DataFrame, run_id: str | None = None
    ) -> DataFrame:
        """Write and commit a single-table run, and return the committed snapshot."""
        run_id = self.new_stamp() if run_id is None else run_id
        if not self.stored(layer, table, run_id):
            self.write(layer, table, run_id, df)
        self.commit(layer, run_id)
        return self.read(layer, table, run_id)

    def stamps(self, layer: str) -> list[str]:
        """Return committed run IDs from oldest to newest, sorted by commit time, then run ID."""
        names = self._files.names(f"{self.root}/{layer}/_commits")
        markers = (name.split("-", 1) for name in names)
        return [
            run_id
            for _, run_id in sorted(
                (ts, unquote(encoded_id)) for ts, encoded_id in markers
            )
        ]

    def latest(self, layer: str, *tables: str) -> str | None:
        """Return the ID of the latest committed run containing any of ``tables``, or ``None``."""
        for run_id in reversed(self.stamps(layer)):
            if any(self.stored(layer, table, run_id) for table in tables):
                return run_id
        return None

    def is_committed(self, layer: str, run_id: str) -> bool:
        return run_id in self.stamps(layer)

    def tables(self, layer: str) -> list[str]:
        return self._files.names(f"{self.root}/{layer}")

    def stored(self, layer: str, table: str, run_id: str) -> StoredTable | None:
        """Return metadata for a completed write, committed or not, or ``None`` if there is none."""
        metadata_path = f"{self._run_path(layer, table, run_id)}/{_METADATA_FILE}"
        if not self._files.exists(metadata_path):
            return None
        return StoredTable(**json.loads(self._files.read_text(metadata_path)))

    def snapshot(
        self, layer: str, table: str, run_id: str | None = None
    ) -> StoredTable:
        """Return metadata for the committed snapshot ``run_id``, defaulting to the latest."""
        run_id = self.latest(layer, table) if run_id is None else run_id
        metadata = (
            self.stored(layer, table, run_id) if run_id in self.stamps(layer) else None
        )
        if metadata is None:
            run_suffix = "" if run_id is None else f" {run_id}"
            raise SnapshotNotFound(
                f"{layer}/{table} has no committed snapshot{run_suffix}"
            )
        return metadata

    def location(self, metadata: StoredTable) -> str:
        return f"{self.root}/{metadata.folder}"

    def read(self, layer: str, table: str, run_id: str | None = None) -> DataFrame:
        """Read a committed snapshot without listing or reading other snapshots' data files."""
        metadata = self.snapshot(layer, table, run_id)
        schema = StructType.fromJson(metadata.file_schema)
        df = FORMATS[metadata.file_format].read(
            self.spark, self.location(metadata), schema
        )
        extra_columns = [name for name in schema.names if name not in metadata.columns]
        return df.drop(*extra_columns) if extra_columns else df

    def _record(
        self, layer: str, table: str, run_id: str, metadata: StoredTable
    ) -> None:
        metadata_json = json.dumps(asdict(metadata))
        self._files.publish_text(
            self._run_path(layer, table, run_id), _METADATA_FILE, metadata_json
        )

    def _run_path(self, layer: str, table: str, run_id: str) -> str:
        return f"{self.root}/{_run_folder(layer, table, run_id)}"
