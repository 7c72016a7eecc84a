"""Maintain silver incrementally by merging deliveries and corrections instead of rebuilding."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    desc,
    isnull,
    lag,
    lit,
    row_number,
    struct,
    to_date,
    trunc,
    when,
)

from adyield.functions.columns import ColumnLike, backticked, is_true, stack_rows
from adyield.functions.numbers import total_cents
from adyield.operators.cleaning import is_valid, keep_first, normalize_text
from adyield.operators.joins import oversized_key_condition, union_all
from adyield.operators.kpis import score
from adyield.operators.pricing import add_pricing
from adyield.rules import DEFAULT_RULES, Rules
from adyield.schemas import CORRECTIONS, USER_AD_KEY, RAW, require_columns
from adyield.session import (
    count_raw_and_weighted_rows,
    session_defaults,
    session_settings,
    task_rows,
)
from adyield.sources.files import Files
from adyield.sources.versioned import VersionedTable

CHANGE_TYPES = ("upsert", "delete")

# Columns that downstream aggregates need to retract a row's contribution.
DELTA_COLUMNS = (
    "ad_platform",
    "event_time",
    "conversion",
    "amount_spent",
    "conversion_value",
    "roi_percentage",
)

_DELIVERY_REPORT_SCHEMA = (
    "delivery_month date, rows_received long, inserted long, replaced long, removed long, "
    "silver_rows long, silver_spend double"
)

# One open writer per month avoids the sort and spill before a partitioned write.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

# A task that shuffles into many buckets buffers its whole input split, at 10x its Parquet size.
SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}


def _precedence() -> Column:
    """Rank corrections above deliveries, then prefer the latest correction or earliest record."""
    return struct(
        col("correction_id").isNotNull().alias("is_correction"),
        "issued_at",
        "correction_id",
        bitwise_not("ingest_order").alias("earliness"),
    )


def _delta_struct(df: DataFrame) -> Column:
    return struct(*(name for name in DELTA_COLUMNS if name in df.columns))


def _resolve_upserts(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    order: Sequence[ColumnLike],
    inherited_columns: Sequence[str],
    repartition: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each key's first incoming record if it is new or outranks the existing one.

    ``displaced`` holds the delta columns of the silver row being replaced. A narrow projection of
    the existing rows sorts ahead of the incoming records for each key, so one shuffle handles both
    deduplication and comparison. ``repartition`` sets the partitioning and adds ``pair_hash``.
    """
    existing_state = struct(
        _precedence().alias("precedence"),
        when(col("in_silver"), _delta_struct(existing_df)).alias("displaced"),
        *map(backticked, inherited_columns),
    )
    key_window = Window.partitionBy("pair_hash", *USER_AD_KEY).orderBy("is_new", *order)
    should_upsert = (col("turn") == 1) | (_precedence() > col("held.precedence"))
    combined_df = incoming_df.unionByName(
        existing_df.select(*USER_AD_KEY, existing_state.alias("held")),
        allowMissingColumns=True,
    )
    return (
        repartition(combined_df)
        .withColumn("is_new", isnull("held"))
        .withColumn("turn", row_number().over(key_window))
        .filter("turn <= 2")
        .withColumn("held", lag("held").over(key_window))
        .filter(col("is_new") & should_upsert)
        .select(
            *map(backticked, incoming_df.columns),
            *(
                col("held")[name].alias(name)
                for name in (*inherited_columns, "displaced")
            ),
        )
    )


class LiveSilver:
    """Incremental silver table backed by the highest-precedence record for each user-ad key.

    Invalid first records and delete tombstones are stored too, because they suppress later
    arrivals. The result therefore matches a full rebuild regardless of arrival order. Each change
    has an ID, is atomic, and is skipped if it was already applied.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES):
        self._rules = rules
        self._pairs = VersionedTable(spark, f"{path}/pairs", keys=USER_AD_KEY)
        self._set_aside = VersionedTable(
            spark, f"{path}/set_aside", keys=["correction_id"]
        )

    def read(self) -> DataFrame:
        """Read the current silver rows. ``correction_id`` identifies a row's source correction."""
        silver_df = self._pairs.read().filter("in_silver")
        columns = silver_df.drop(
            "correction_id", "issued_at", "in_silver", "displaced"
        ).columns
        return silver_df.select(*map(backticked, columns), "correction_id")

    def set_aside(self) -> DataFrame:
        """Return the corrections quarantined because their change type is unknown."""
        return self._set_aside.read()

    def latest_changes(self) -> Iterator[str]:
        """Return the IDs of applied deliveries and correction feeds, newest first."""
        return self._pairs.latest_changes()

    def merge_delivery(self, change_id: str, raw_df: DataFrame) -> None:
        """Upsert raw records. A record with an earlier ``ingest_order`` replaces the stored one."""
        require_columns(
            raw_df.columns, ["ingest_order", *RAW.names], f"delivery {change_id}"
        )
        null_columns = {
            name: lit(None).cast(CORRECTIONS[name].dataType)
            for name in ("correction_id", "issued_at", "change_type")
        }
        self._merge(change_id, raw_df.withColumns(null_columns), order=["ingest_order"])

    def apply_corrections(self, change_id: str, corrections_df: DataFrame) -> None:
        """Apply the latest upsert or delete for each user-ad key.

        An invalid upsert removes the key from silver. Columns absent from corrections, such as
        ``event_time``, keep their stored values.
        """
        if not self._pairs.exists():
            raise FileNotFoundError("corrections need a first delivery to apply to")
        require_columns(
            corrections_df.columns, CORRECTIONS.names, f"correction feed {change_id}"
        )
        feed_df = corrections_df.select(*CORRECTIONS.names)
        is_known_type = is_true(col("change_type").isin(*CHANGE_TYPES))
        self._set_aside.apply(
            change_id, feed_df.filter(~is_known_type).dropDuplicates(["correction_id"])
        )
        latest_first = [desc("issued_at"), desc("correction_id")]
        incoming_df = feed_df.filter(is_known_type).withColumn(
            "ingest_order", lit(None).cast("long")
        )
        self._merge(change_id, incoming_df, order=latest_first)

    def movements(self, change_id: str) -> DataFrame:
        """Return the silver rows that a change added (``sign`` 1) and retracted (``sign`` -1)."""
        change_df = self._pairs.written_by(change_id)
        added_row = when(
            col("in_silver"), struct(*change_df.schema["displaced"].dataType.names)
        )
        signed_rows = stack_rows((lit(1), added_row), (lit(-1), col("displaced")))
        return (
            change_df.select(*USER_AD_KEY, signed_rows.alias("sign", "row"))
            .filter(col("row").isNotNull())
            .select("sign", *USER_AD_KEY, "row.*")
        )

    def change_counts(self, change_id: str) -> DataFrame:
        """Return one row with a change's insert, update and delete counts and net spend delta."""
        is_in_silver = col("in_silver")
        was_in_silver = col("displaced").isNotNull()
        new_spend_cents = total_cents(when(is_in_silver, col("amount_spent")))
        return self._pairs.written_by(change_id).agg(
            count_if(is_in_silver & ~was_in_silver).alias("inserted"),
            count_if(is_in_silver & was_in_silver).alias("replaced"),
            count_if(~is_in_silver & was_in_silver).alias("removed"),
            (new_spend_cents - total_cents("displaced.amount_spent")).alias(
                "added_cents"
            ),
        )

    def _merge(
        self, change_id: str, incoming_df: DataFrame, order: Sequence[ColumnLike]
    ) -> None:
        """Upsert each key's first record by ``order`` if it is new or outranks the stored one.

        A large change is shuffled and sorted once, before pricing and scoring, into buckets that
        each fit in a task's memory. Only skewed keys too large for a task are deduplicated earlier.
        """
        if self._pairs.has(change_id):
            return
        row_count, weighted_count = count_raw_and_weighted_rows(incoming_df)
        num_buckets = self._pairs.buckets_for_rows(weighted_count)
        repartition = partial(
            self._pairs.deal, buckets=num_buckets, hash_column="pair_hash"
        )
        candidates_df = incoming_df
        if num_buckets:
            rows_per_task = math.ceil(
                task_rows(incoming_df.sparkSession) * row_count / weighted_count
            )
            if (
                is_skewed := oversized_key_condition(
                    incoming_df, USER_AD_KEY, row_count, rows_per_task
                )
            ) is not None:
                deduped_df = keep_first(
                    incoming_df.filter(is_skewed), USER_AD_KEY, order
                )
                candidates_df = incoming_df.filter(~is_skewed).unionByName(deduped_df)
        if self._pairs.exists():
            existing_df = self._pairs.rows_that_may_match(incoming_df)
            derived_columns = {*self._scored(incoming_df).columns, "displaced"}
            inherited_columns = [
                name for name in existing_df.columns if name not in derived_columns
            ]
            upserts_df = self._scored(
                _resolve_upserts(
                    existing_df, candidates_df, order, inherited_columns, repartition
                )
            )
        else:
            deduped_df = keep_first(
                repartition(candidates_df), ["pair_hash", *USER_AD_KEY], order
            )
            upserts_df = self._scored(deduped_df.drop("pair_hash"))
            upserts_df = upserts_df.withColumn(
                "displaced", when(lit(False), _delta_struct(upserts_df))
            )
        with session_defaults(
            upserts_df.sparkSession, SMALL_SPLIT_SETTINGS if num_buckets else {}
        ):
            self._pairs.apply(change_id, upserts_df, dealt_into=num_buckets)

    def _scored(self, df: DataFrame) -> DataFrame:
        in_silver = ~is_true(col("change_type") == "delete") & is_valid(self._rules)
        priced_df = (
            add_pricing(df, self._rules)
            .withColumn("in_silver", in_silver)
            .drop("change_type")
        )
        return score(normalize_text(priced_df), self._rules)


def land_monthly_deliveries(raw_df: DataFrame, path: str) -> dict[date, DataFrame]:
    """Write a backlog partitioned by ``received_at`` month and return one DataFrame per month."""
    spark = raw_df.sparkSession
    month = trunc(to_date("received_at"), "month")
    with session_settings(spark, _CONCURRENT_WRITER_SETTINGS):
        raw_df.withColumn("delivery", month).write.partitionBy("delivery").parquet(path)
    reader = spark.read.schema(raw_df.schema)
    return {
        date.fromisoformat(month_start): reader.parquet(f"{path}/{partition_dir}")
        for month_start, partition_dir in Files(spark).partitions(path).items()
    }


def merge_deliveries(
    spark: SparkSession, silver: LiveSilver, deliveries: Mapping[date, DataFrame]
) -> DataFrame:
    """Merge monthly deliveries into silver, oldest first, and return metrics for each merge."""
    if not deliveries:
        return spark.createDataFrame([], _DELIVERY_REPORT_SCHEMA)
    report_dfs = []
    for month, delivery_df in sorted(deliveries.items()):
        change_id = f"delivery-{month}"
        silver.merge_delivery(change_id, delivery_df)
        received_count = delivery_df.agg(count("*")).scalar()
        report_dfs.append(
            silver.change_counts(change_id).select(
                lit(month).alias("delivery_month"),
                received_count.alias("rows_received"),
                "*",
            )
        )
    cumulative_window = Window.orderBy("delivery_month")
    return (
        union_all(report_dfs)
        .withColumn(
            "silver_rows",
            F.sum(col("inserted") - col("removed")).over(cumulative_window),
        )
        .withColumn("silver_spend", F.sum("added_cents").over(cumulative_window) / 100)
        .drop("added_cents")
    )
