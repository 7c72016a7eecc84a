"""Incremental daily platform aggregates; late-arriving rows rewrite only the affected dates."""

from __future__ import annotations

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    raise_error,
    struct,
    to_date,
    unix_date,
    when,
)

from adyield.functions.columns import any_of, all_not_null
from adyield.functions.numbers import total, total_money
from adyield.plans.live_silver import LiveSilver
from adyield.rules import DEFAULT_RULES, Rules
from adyield.sources.scratch import materialize
from adyield.sources.versioned import VersionedTable

KEYS = ("event_date", "ad_platform")
METRICS = ("row_count", "conversions", "spend", "revenue")


def _aggregate_daily_totals(df: DataFrame) -> DataFrame:
    return df.groupBy(*KEYS).agg(
        total("row_count").alias("row_count"),
        total("conversions").alias("conversions"),
        total_money("spend").alias("spend"),
        total_money("revenue").alias("revenue"),
    )


class DailyGold:
    """Row count, conversions, spend and revenue per event date and platform, partitioned by date.

    Each batch is merged into silver first. Only the rows inserted into or deleted from silver are
    then aggregated, and only the date partitions whose metrics change are rewritten.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES):
        self.silver = LiveSilver(spark, f"{path}/silver", rules)
        self._days = VersionedTable(
            spark, f"{path}/daily", keys=["event_date"], partition_by=["event_date"]
        )

    def load(self, change_id: str, raw_df: DataFrame) -> None:
        """Ingest raw records, however late they arrive. Loads are idempotent."""
        self.silver.merge_delivery(change_id, raw_df)
        self.catch_up()

    def correct(self, change_id: str, corrections_df: DataFrame) -> None:
        """Apply a correction feed."""
        self.silver.apply_corrections(change_id, corrections_df)
        self.catch_up()

    def catch_up(self) -> None:
        """Apply all pending silver changes in order, e.g. after an interrupted run."""
        last_applied_id = next(self._days.latest_changes(), None)
        pending_ids = takewhile(
            lambda change_id: change_id != last_applied_id, self.silver.latest_changes()
        )
        for change_id in reversed(list(pending_ids)):
            self._follow(change_id)

    def read(self) -> DataFrame:
        return self._days.read()

    def revised_since(self, change_id: str) -> DataFrame:
        """Return the table with ``revised`` flagging rows added or changed since ``change_id``."""
        previous_df = self._days.read(as_of=change_id).select(
            *KEYS, struct(*METRICS).alias("before")
        )
        is_revised = ~struct(*METRICS).eqNullSafe(col("before"))
        joined_df = self.read().join(previous_df, list(KEYS), "left")
        return joined_df.select(*KEYS, *METRICS, is_revised.alias("revised"))

    def _follow(self, change_id: str) -> None:
        sign = col("sign")
        changes_df = self.silver.movements(change_id).select(
            to_date("event_time").alias("event_date"),
            "ad_platform",
            sign.alias("row_count"),
            (sign * col("conversion")).alias("conversions"),
            (sign * col("amount_spent")).alias("spend"),
            (sign * col("conversion_value")).alias("revenue"),
        )
        deltas_df = _aggregate_daily_totals(changes_df.filter(all_not_null(*KEYS)))
        if not self._days.exists():
            self._days.apply(change_id, deltas_df.repartition("event_date"))
            return
        deltas_df = materialize(
            deltas_df.filter(any_of(col(name) != 0 for name in METRICS))
        )
        dates_df = deltas_df.select("event_date").distinct()
        epoch_day = unix_date("event_date")
        is_affected = epoch_day.isin(dates_df.agg(collect_list(epoch_day)).first()[0])
        updated_df = _aggregate_daily_totals(
            self._days.read(where=is_affected).unionByName(deltas_df)
        )
        negative_count_error = raise_error(
            f"change {change_id} takes more rows from a day than it has"
        )
        has_rows = when(col("row_count") < 0, negative_count_error).otherwise(
            col("row_count") > 0
        )
        self._days.apply(
            change_id, updated_df.filter(has_rows).repartition("event_date"), dates_df
        )
