"""Streaming spend monitors that run on raw interactions, before any cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    inline,
    struct,
    when,
    window,
)

from adyield.analytics.quality import is_late
from adyield.functions.columns import is_true, all_not_null
from adyield.functions.numbers import total, total_money
from adyield.functions.times import hours
from adyield.operators.pricing import add_pricing
from adyield.operators.segments import measures
from adyield.rules import DEFAULT_RULES, Rules
from adyield.sources.scratch import materialize
from adyield.sources.versioned import VersionedTable
from adyield.streaming.job import Flow, StreamJob

_WINDOW_STARTS = (0, 6, 12, 18)


class HourlySpend(StreamJob):
    """Aggregates spend and revenue per platform in one-hour tumbling windows.

    Late rows and rows with a missing timestamp go to a side table. Lateness is determined from each
    row's own two timestamps, since a watermark would make it depend on micro-batch boundaries.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, path, rules)
        self._hours = VersionedTable(
            spark, f"{path}/hours", keys=["hour_start", "ad_platform"]
        )
        self._set_aside = VersionedTable(spark, f"{path}/late_rows")

    def flows(self, interactions: DataFrame) -> list[Flow]:
        priced = add_pricing(interactions, self.rules)
        is_on_time = is_true(~is_late())
        totals = (
            priced.filter(is_on_time & all_not_null("ad_platform"))
            .groupBy(
                window("event_time", "1 hour").start.alias("hour_start"), "ad_platform"
            )
            .agg(*measures("row_count", "clicks", "conversions", "spend", "revenue"))
        )
        return [
            Flow("hours", totals, self._store_hours, "update"),
            Flow("late_rows", priced.filter(~is_on_time), self._set_aside.apply),
        ]

    def read(self) -> DataFrame:
        return self._hours.read()

    def late_rows(self) -> DataFrame:
        return self._set_aside.read()

    def _store_hours(self, change_id: str, totals: DataFrame) -> None:
        if self._hours.has(change_id):
            # Spark commits aggregation state only if the batch is evaluated, even on a replay.
            totals.write.format("noop").mode("append").save()
        self._hours.apply(change_id, totals)


def _window_metrics(start_hour: int) -> Column:
    """Build a struct of aggregates for the 24-hour window starting at ``start_hour`` on ``day``."""
    start = col("day") + hours(start_hour)
    end = col("day") + hours(start_hour + 24)
    in_window = (start <= col("event_time")) & (col("event_time") < end)
    return struct(
        start.alias("window_start"),
        end.alias("window_end"),
        count_if(in_window).alias("row_count"),
        total(when(in_window, col("clicks"))).alias("clicks"),
        total_money(when(in_window, col("amount_spent"))).alias("spend"),
        count_if(in_window & (col("conversion") > 0)).alias("converting"),
    )


class WastedSpendAlerts(StreamJob):
    """Alerts on ads whose 24-hour spend exceeds the value of a conversion without converting.

    Windows slide every six hours. A conversion retracts the alert no matter how late it arrives.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, path, rules)
        self._alerts = VersionedTable(
            spark, f"{path}/alerts", keys=["ad_id", "window_start"]
        )

    def flows(self, interactions: DataFrame) -> list[Flow]:
        # Windows starting on the same day share a state entry, reducing state size to a third.
        # The last window extends into the next day by its start hour, so look back that far.
        timestamps = array("event_time", col("event_time") - hours(_WINDOW_STARTS[-1]))
        days = array_distinct(timestamps.cast("array<date>")).cast(
            "array<timestamp_ntz>"
        )
        windows = (
            add_pricing(interactions, self.rules)
            .filter(all_not_null("ad_id", "event_time"))
            .withColumn("day", explode(days))
            .groupBy("ad_id", "day")
            .agg(array(*map(_window_metrics, _WINDOW_STARTS)).alias("windows"))
            .select("ad_id", inline("windows"))
        )
        return [Flow("alerts", windows, self._store, "update")]

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _store(self, change_id: str, windows: DataFrame) -> None:
        is_wasteful = (col("spend") > self.rules.conversion_worth) & (
            col("converting") == 0
        )
        retracted = None
        if self._alerts.exists():
            windows = materialize(windows)
            retracted = self._alerts.rows_matching(windows.filter(~is_wasteful))
        self._alerts.apply(
            change_id, windows.filter(is_wasteful).drop("converting"), retracted
        )
