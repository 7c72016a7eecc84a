"""SCD Type 2 history of every record across complete exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    isnull,
    lit,
    nanvl,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from adyield.operators.cleaning import keep_first
from adyield.schemas import USER_AD_KEY, RAW
from adyield.sources.tables import empty_dataframe
from adyield.sources.versioned import VersionedTable

_VERSION_SCHEMA = (
    StructType()
    .add("version_no", "integer")
    .add("valid_from", "string")
    .add("valid_to", "string")
)
_VALUE_COLUMNS = [name for name in RAW.names if name not in USER_AD_KEY]


class RecordHistory:
    """SCD Type 2 table with one row per version of each user-ad key's first record.

    ``valid_to`` is the first export that no longer contains the version, or null if it is current.
    Merging an export writes only the versions that it opens or closes, is atomic, and is skipped
    if the export was already merged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._versions = VersionedTable(spark, path, keys=[*USER_AD_KEY, "version_no"])

    def read(self) -> DataFrame:
        if self._versions.exists():
            return self._versions.read()
        return empty_dataframe(
            self._versions.spark, StructType([*RAW, *_VERSION_SCHEMA])
        )

    def fold_in(self, stamp: str, export_df: DataFrame) -> None:
        """Merge the next export in sequence into the history. NaN is treated as null."""
        if self._versions.has(stamp):
            return
        incoming_df = keep_first(export_df).withColumn(
            "engagement_score", nanvl("engagement_score", lit(None))
        )
        values = struct(*_VALUE_COLUMNS).alias("values")
        existing_df = self.read().select(
            *USER_AD_KEY, struct(*_VERSION_SCHEMA.names, values).alias("last")
        )
        latest_version = col("last")
        is_open = col("last").isNotNull() & isnull("last.valid_to")
        closed_version = when(is_open, latest_version.withField("valid_to", lit(stamp)))
        new_version = struct(
            (zeroifnull(latest_version["version_no"]) + 1).alias("version_no"),
            lit(stamp).alias("valid_from"),
            lit(None).cast("string").alias("valid_to"),
            "values",
        )
        changed_versions = array_compact(
            array(closed_version, when(col("values").isNotNull(), new_version))
        )
        changes_df = (
            existing_df.unionByName(
                incoming_df.select(*USER_AD_KEY, values), allowMissingColumns=True
            )
            .groupBy(*USER_AD_KEY)
            .agg(F.max("last").alias("last"), F.max("values").alias("values"))
            .filter(~when(is_open, latest_version["values"]).eqNullSafe(col("values")))
            .select(*USER_AD_KEY, inline(changed_versions))
        )
        self._versions.apply(
            stamp, changes_df.select(*USER_AD_KEY, "values.*", *_VERSION_SCHEMA.names)
        )
