"""Skew-aware joins that keep partitions balanced when one key has a large share of the rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from adyield.functions.columns import all_of
from adyield.session import shuffle_partitions, task_rows
from adyield.sources.buckets import read_buckets, write_buckets
from adyield.sources.files import Files
from adyield.sources.scratch import scratch_folder

# Spark config key for the broadcast threshold, in bytes on disk.
BROADCAST_SETTING = "spark.adyield.broadcastBytes"
_BROADCAST_BYTES = 32 * 2**20
# A table's JSON-serialised size may be up to this multiple of the threshold.
_EXPANSION_FACTOR = 4
_TINY_TABLE_FRACTION = 1 / 16

# A key with at least this fraction of the rows is hot, so there are at most 1,000 hot keys.
_HOT_KEY_FRACTION = 0.001
_SALT_BUCKETS = 512
# A hot key is oversized if it exceeds this fraction of the target rows per task.
_OVERSIZED_KEY_FRACTION = 1 / 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join on ``keys`` using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a file-backed DataFrame is small enough to broadcast.

    Compression can hide the true size, so the serialised size is checked too unless files are tiny.
    """
    spark = df.sparkSession
    files, disk_bytes = Files(spark), 0
    threshold = int(spark.conf.get(BROADCAST_SETTING, str(_BROADCAST_BYTES)))
    for uri in df.inputFiles():
        disk_bytes += files.file_bytes(uri)
        if disk_bytes > threshold:
            return False
    if disk_bytes <= max(threshold, 0) * _TINY_TABLE_FRACTION:
        return disk_bytes > 0
    json_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return json_bytes <= threshold * _EXPANSION_FACTOR


def _find_hot_key_hashes(rows: DataFrame, key_hash: Column) -> list[int]:
    """Find the hashes of all hot keys with a frequent-items sketch. May include false positives."""
    return (
        rows.select(key_hash.alias("hash"))
        .freqItems(["hash"], _HOT_KEY_FRACTION)
        .first()[0]
    )


def oversized_key_condition(
    rows: DataFrame,
    keys: Sequence[str],
    row_count: int,
    rows_per_task: int | None = None,
) -> Column | None:
    """Return a predicate matching keys with too many rows for one task, or None if there are none.

    There are at most 1,000 such keys, so a table with one row for each can be broadcast.
    """
    max_rows = (rows_per_task or task_rows(rows.sparkSession)) * _OVERSIZED_KEY_FRACTION
    if row_count <= max_rows:
        return None
    key_hash = xxhash64(*keys)
    counts_df = (
        rows.filter(key_hash.isin(_find_hot_key_hashes(rows, key_hash)))
        .groupBy(key_hash)
        .count()
    )
    oversized_hashes = [
        value for value, _ in counts_df.filter(col("count") > max_rows).collect()
    ]
    return key_hash.isin(oversized_hashes) if oversized_hashes else None


class SkewedJoiner:
    """Join a large DataFrame to other tables on ``keys`` that may be skewed.

    Small tables are broadcast. Others use a salted shuffle join: rows with a hot key are salted by
    a hash of ``spread_by``, and the right side's rows for that key are replicated to every salt
    bucket. Hot keys are detected once and reused across joins.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str]):
        self._rows = rows
        self._keys = list(keys)
        self._spread_by = list(spread_by)

    @cached_property
    def _salt_count(self) -> Column:
        """Number of salt buckets per key. Hot keys are detected with a frequent-items sketch."""
        key_hash = xxhash64(*self._keys)
        hot_hashes = _find_hot_key_hashes(self._rows, key_hash)
        return when(key_hash.isin(hot_hashes), _SALT_BUCKETS).otherwise(1).cast("long")

    def join(
        self,
        right: DataFrame,
        how: str = "inner",
        size_proxy_df: DataFrame | None = None,
    ) -> DataFrame:
        """Perform an inner or left join with ``right``.

        ``right`` should be file-backed, or no larger than the file-backed ``size_proxy_df``.
        """
        if fits_broadcast(right if size_proxy_df is None else size_proxy_df):
            return self._rows.join(broadcast(right), self._keys, how)
        replicated_df = right.withColumn(
            "_salt", explode(sequence(lit(0), self._salt_count - 1))
        )
        return self._salted.join(replicated_df, [*self._keys, "_salt"], how).drop(
            "_salt"
        )

    @property
    def _salted(self) -> DataFrame:
        salt = pmod(xxhash64(*self._spread_by), self._salt_count)
        return self._rows.withColumn("_salt", salt)


class BucketedJoiner(SkewedJoiner):
    """A :class:`SkewedJoiner` that buckets the large side, so repeated joins shuffle it once."""

    @cached_property
    def _salted(self) -> DataFrame:
        salted_df = super()._salted
        spark = self._rows.sparkSession
        path = f"{scratch_folder(spark, 'buckets')}/rows"
        bucket_spec = [*self._keys, "_salt"], shuffle_partitions(spark)
        write_buckets(salted_df, path, *bucket_spec)
        return read_buckets(spark, path, salted_df.schema, *bucket_spec)


def join_skewed(
    rows: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a single join with :class:`SkewedJoiner`."""
    return SkewedJoiner(rows, keys, spread_by).join(right, how)
