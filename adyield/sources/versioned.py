"""A versioned Parquet table with atomic, idempotent commits identified by a change ID.

Each change is written to its own folder, ``<path>/data/write_id=<version>-<id>``, and then
committed as a new version. A change writes only its own rows, existing files are immutable, and a
failure at any point leaves the previous version readable. Concurrent writers are not supported.

Recent folders are compacted once their total size reaches that of the preceding folder, which
keeps the folder count logarithmic. Large folders of a keyed table are bucketed by key hash, so a
lookup reads only the relevant buckets and never shuffles unrelated rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    lit,
    pmod,
    rank,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from adyield.functions.columns import backticked
from adyield.operators.joins import join_null_safe, union_all
from adyield.session import task_rows, estimate_task_count
from adyield.sources.buckets import read_buckets, write_buckets
from adyield.sources.files import Files, unique_suffix
from adyield.sources.versions import Folder, Version, VersionLog

# Spark config key for the target on-disk size of a bucket, in bytes.
BUCKET_SETTING = "spark.adyield.bucketBytes"
_BUCKET_BYTES = 64 * 2**20

_WRITE_ID = "write_id"
_REMOVED = "is_removed"
_KEY_HASH = "key_hash"

_COMPACTION_FOLDER_THRESHOLD = 8
# Rows in append-only tables never change, so folders of this size are not worth rewriting.
_COMPACTED_FOLDER_BYTES = 64 * 2**30


class VersionedTable:
    """A table that upserts by ``keys``, or is append-only if it has none.

    An upsert replaces all existing rows for each key in the change. Rows are partitioned by
    ``partition_by`` if set, and otherwise hash-bucketed by ``lookup_by``: the key columns used for
    lookups, which default to all of ``keys``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        lookup_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.keys = list(keys)
        self._partition_by = list(partition_by)
        self._lookup_by = list(lookup_by or keys)
        self._files = Files(spark)
        self._data = f"{path}/data"
        self._log = VersionLog(self._files, str(path))

    def latest_changes(self) -> Iterator[str]:
        """Lazily iterate over the IDs of committed changes, newest first."""
        change_ids = (version.change_id for version in self._log.newest_first())
        return (change_id for change_id in change_ids if change_id is not None)

    def exists(self) -> bool:
        return self._log.newest_number() > 0

    def has(self, change_id: str) -> bool:
        return self._log.find(change_id) is not None

    def buckets_for_rows(self, row_count: int) -> int:
        """Return the bucket count to pass to :meth:`deal`, or 0 for a small change."""
        is_large = row_count > task_rows(self.spark)
        return (
            self._bucket_count(estimate_task_count(self.spark, row_count))
            if is_large
            else 0
        )

    def deal(self, rows: DataFrame, buckets: int, hash_column: str) -> DataFrame:
        """Add the key hash as ``hash_column``, with one partition per bucket if ``buckets`` > 0.

        Windows whose partition keys include that column need no extra shuffle, so a large change
        can be computed and written with a single shuffle.
        """
        key_hash = xxhash64(*self._lookup_by)
        rows = rows.repartition(buckets, key_hash) if buckets else rows
        return rows.withColumn(hash_column, key_hash)

    def apply(
        self,
        change_id: str,
        rows: DataFrame,
        removed: DataFrame | None = None,
        dealt_into: int = 0,
    ) -> None:
        """Upsert ``rows`` and delete the existing rows for the keys in ``removed``.

        An already committed change is skipped. Rows that :meth:`deal` has repartitioned into
        ``dealt_into`` buckets are written directly to those buckets.
        """
        if self.has(change_id):
            return
        if not self.exists():
            self.replace(change_id, rows, dealt_into)
            return
        current_version = self._version()
        change = rows.withColumn(_REMOVED, lit(False))
        schema = StructType.fromJson(current_version.schema)
        if dict(change.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(
                f"change {change_id} does not have the columns of {self._data}"
            )
        if removed is not None:
            tombstones = removed.select(*self.keys, lit(True).alias(_REMOVED))
            change = change.unionByName(tombstones, allowMissingColumns=True)
        change = change.select(*map(backticked, schema.names))
        is_prepartitioned = removed is None
        self._tidy(
            self._publish(
                change_id,
                change,
                current_version.folders,
                dealt_into,
                is_prepartitioned,
            )
        )

    def replace(self, change_id: str, rows: DataFrame, dealt_into: int = 0) -> None:
        """Overwrite the table with ``rows``, unless the change is already committed."""
        if not self.has(change_id):
            rows = rows.withColumn(_REMOVED, lit(False))
            self._tidy(self._publish(change_id, rows, [], dealt_into, is_dealt=True))

    def compact(self) -> None:
        """Rewrite the current rows into one folder so that reads become a plain scan."""
        self._merge_from(self._version(), 0)

    def read(self, as_of: str | None = None, where: Column | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot right after the change ``as_of``.

        ``where`` is pushed down to the file scan, so it must reference only columns that are
        immutable for a given key.
        """
        version = self._version(as_of)
        condition = lit(True) if where is None else where
        base_folder, *delta_folders = version.folders
        if not (self.keys and delta_folders):
            return self._visible(
                version, self._scan(version, version.folders).filter(condition)
            )
        base_rows, delta_rows = (
            self._scan(version, folders).filter(condition)
            for folders in ([base_folder], delta_folders)
        )
        # Use only the hash as the equi-join key so the join can reuse the base folder's bucketing.
        keys = struct(*self.keys)
        delta_keys = delta_rows.select(
            col(_KEY_HASH).alias("_hash"), keys.alias("_keys")
        )
        delta_keys = (
            delta_keys.repartition(base_folder.buckets, "_hash")
            if base_folder.buckets
            else delta_keys
        )
        join_condition = (col(_KEY_HASH) == col("_hash")) & keys.between(
            *[col("_keys")] * 2
        )
        unchanged_rows = base_rows.join(delta_keys, join_condition, "left_anti")
        return self._visible(
            version, unchanged_rows.unionByName(self._newest(delta_rows))
        )

    def rows_matching(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the current rows that match ``lookup_keys`` on the ``lookup_by`` columns."""
        keys = lookup_keys.select(*self._lookup_by).distinct()
        return join_null_safe(
            self.rows_that_may_match(lookup_keys), keys, keys.columns, "left_semi"
        )

    def rows_that_may_match(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the rows of :meth:`rows_matching` plus rare false matches from hash collisions."""
        version = self._version()
        key_hashes = lookup_keys.select(xxhash64(*self._lookup_by).alias(_KEY_HASH))
        distinct_hashes = key_hashes.distinct()
        matches = []
        if unbucketed := [folder for folder in version.folders if not folder.buckets]:
            matches.append(
                self._scan(version, unbucketed).join(
                    distinct_hashes, _KEY_HASH, "left_semi"
                )
            )
        if bucketed := [folder for folder in version.folders if folder.buckets]:
            # Bucket counts are powers of two, so bucket IDs for the largest count determine the rest.
            bucket = pmod(
                F.hash(_KEY_HASH), lit(max(folder.buckets for folder in bucketed))
            )
            bucket_ids = key_hashes.agg(collect_set(bucket)).first()[0]
            for folder in bucketed:
                rows = self._buckets(
                    version,
                    folder,
                    {bucket_id % folder.buckets for bucket_id in bucket_ids},
                )
                partitioned_hashes = distinct_hashes.repartition(
                    folder.buckets, _KEY_HASH
                )
                matches.append(rows.join(partitioned_hashes, _KEY_HASH, "left_semi"))
        rows = union_all(matches)
        return self._visible(
            version, self._newest(rows) if len(version.folders) > 1 else rows
        )

    def written_by(self, change_id: str) -> DataFrame:
        """Return the rows written by the given change."""
        version = self._version(change_id)
        return self._visible(version, self._scan(version, version.folders[-1:]))

    def superseded_folders(self) -> list[str]:
        """List older folders that the current version does not reference and that can be expired."""
        active_names = {folder.name for folder in self._version().folders}
        older_names = (
            name for name in self._files.names(self._data) if name < max(active_names)
        )
        return [
            f"{self._data}/{name}" for name in older_names if name not in active_names
        ]

    def _version(self, change_id: str | None = None) -> Version:
        if not self.exists():
            raise FileNotFoundError(f"nothing is stored in {self._data} yet")
        version = (
            next(self._log.newest_first())
            if change_id is None
            else self._log.find(change_id)
        )
        if version is None:
            raise KeyError(change_id)
        return version

    def _publish(
        self,
        change_id: str | None,
        rows: DataFrame,
        retained_folders: list[Folder],
        buckets: int,
        is_dealt: bool = False,
    ) -> Version:
        number = self._log.newest_number() + 1
        name = f"{_WRITE_ID}={number:012d}-{unique_suffix()}"
        if buckets:
            hashed = rows.withColumn(_KEY_HASH, xxhash64(*self._lookup_by))
            write_buckets(
                hashed, f"{self._data}/{name}", [_KEY_HASH], buckets, is_dealt
            )
        else:
            rows.write.partitionBy(*self._partition_by).parquet(f"{self._data}/{name}")
        folder = Folder(name, self._files.folder_bytes(f"{self._data}/{name}"), buckets)
        version = Version(
            number, change_id, rows.schema.jsonValue(), [*retained_folders, folder]
        )
        self._log.append(version)
        return version

    def _buckets_for(self, size_bytes: int) -> int:
        bucket_bytes = int(self.spark.conf.get(BUCKET_SETTING, str(_BUCKET_BYTES)))
        return self._bucket_count(size_bytes / bucket_bytes)

    def _bucket_count(self, estimated_buckets: float) -> int:
        if self._partition_by or not self.keys or estimated_buckets <= 1:
            return 0
        max_buckets = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return 2 ** min(
            math.ceil(math.log2(estimated_buckets)), max_buckets.bit_length() - 1
        )

    def _tidy(self, version: Version) -> None:
        sizes = [folder.size for folder in version.folders]
        for index, size in enumerate(sizes[:-_COMPACTION_FOLDER_THRESHOLD]):
            if sum(sizes[index + 1 :]) >= size and (
                self.keys or size < _COMPACTED_FOLDER_BYTES
            ):
                self._merge_from(version, index)
                return
        if not version.folders[-1].buckets and self._buckets_for(sizes[-1]):
            self._merge_from(version, len(sizes) - 1)

    def _merge_from(self, version: Version, start_index: int) -> None:
        retained_folders = version.folders[:start_index]
        folders_to_merge = version.folders[start_index:]
        rows = self._scan(version, folders_to_merge)
        rows = self._newest(rows) if self.keys and len(folders_to_merge) > 1 else rows
        # Tombstones are needed only while an earlier folder may still contain the deleted rows.
        rows = rows if retained_folders else rows.filter(~col(_REMOVED))
        rows = rows.select(*map(backticked, StructType.fromJson(version.schema).names))
        buckets = self._buckets_for(sum(folder.size for folder in folders_to_merge))
        rows = rows if buckets else rows.hint("rebalance", *self._partition_by)
        self._publish(None, rows, retained_folders, buckets)

    def _newest(self, rows: DataFrame) -> DataFrame:
        """Return each key's rows from the latest write that contains that key."""
        newest_first = Window.partitionBy(*self.keys).orderBy(desc(_WRITE_ID))
        return (
            rows.withColumn("_age", rank().over(newest_first))
            .filter("_age = 1")
            .drop("_age")
        )

    def _buckets(
        self, version: Version, folder: Folder, bucket_ids: set[int] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(version.schema).add(_KEY_HASH, "long")
        path = f"{self._data}/{folder.name}"
        bucket_ids = (
            None
            if bucket_ids is None or len(bucket_ids) == folder.buckets
            else sorted(bucket_ids)
        )
        rows = read_buckets(
            self.spark, path, schema, [_KEY_HASH], folder.buckets, bucket_ids
        )
        return rows.withColumn(_WRITE_ID, lit(folder.name.partition("=")[2]))

    def _scan(self, version: Version, folders: Sequence[Folder]) -> DataFrame:
        scans = [self._buckets(version, folder) for folder in folders if folder.buckets]
        if unbucketed_paths := [
            f"{self._data}/{folder.name}" for folder in folders if not folder.buckets
        ]:
            schema = StructType.fromJson(version.schema).add(_WRITE_ID, "string")
            rows = (
                self.spark.read.schema(schema)
                .option("basePath", self._data)
                .parquet(*unbucketed_paths)
            )
            hash_columns = {_KEY_HASH: xxhash64(*self._lookup_by)} if self.keys else {}
            scans.append(rows.withColumns(hash_columns))
        return union_all(scans)

    @staticmethod
    def _visible(version: Version, rows: DataFrame) -> DataFrame:
        data_columns = [
            name
            for name in StructType.fromJson(version.schema).names
            if name != _REMOVED
        ]
        return rows.filter(~col(_REMOVED)).select(*map(backticked, data_columns))
