"""Match streaming corrections to the interactions they update."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bitwise_not,
    col,
    collect_set,
    struct,
    to_date,
    unix_date,
    when,
)

from adyield.functions.columns import all_not_null
from adyield.functions.numbers import floor_div
from adyield.functions.times import hours
from adyield.operators.cleaning import keep_first
from adyield.operators.joins import join_skewed
from adyield.operators.running import add_running_aggregates
from adyield.rules import DEFAULT_RULES, Rules
from adyield.schemas import USER_AD_KEY
from adyield.sources.scratch import materialize
from adyield.sources.versioned import VersionedTable
from adyield.streaming.job import Flow, StreamJob

LOOKBACK_HOURS = 168

_COUNT_COLUMNS = ("clicks", "conversion")
_INTERACTION_COLUMNS = (*USER_AD_KEY, "event_time", "ingest_order", *_COUNT_COLUMNS)
_CORRECTION_COLUMNS = (*USER_AD_KEY, "issued_at", "correction_id", *_COUNT_COLUMNS)


def _with_week(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn(
        "week", floor_div(unix_date(to_date(time_col)), LOOKBACK_HOURS // 24)
    )


def _adjacent_weeks_condition(df: DataFrame, offset: int) -> Column:
    """Build a partition filter for the weeks in ``df`` and those weeks shifted by ``offset``."""
    weeks = df.agg(collect_set("week")).first()[0]
    return col("week").isin(sorted({*weeks, *(week + offset for week in weeks)}))


def _filter_to_time_range(
    df: DataFrame, time_col: str, reference_df: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Keep rows whose ``time_col`` is in the range ``reference_df`` covers for that user and ad."""
    bounds = reference_df.groupBy(*USER_AD_KEY).agg(
        F.min(start).alias("start"), F.max(end).alias("end")
    )
    joined = join_skewed(df, materialize(bounds), USER_AD_KEY, spread_by=df.columns)
    return joined.filter(col(time_col).between(col("start"), col("end"))).drop(
        "start", "end"
    )


def match_corrections(corrections: DataFrame, interactions: DataFrame) -> DataFrame:
    """Add ``match``: the latest interaction for the same user and ad in the prior week, or null.

    This as-of join unions both sides, orders them by time per key and forward-fills the latest
    interaction, which avoids joining each correction to all of its candidates.
    """
    # Invert ingest_order so that max() breaks event_time ties by the lowest ingest order.
    candidate = struct(
        "event_time", bitwise_not("ingest_order"), "ingest_order", *_COUNT_COLUMNS
    )
    candidates = interactions.select(
        *USER_AD_KEY, "event_time", candidate.alias("candidate")
    )
    correction_events = corrections.withColumn("event_time", col("issued_at"))
    forward_filled = add_running_aggregates(
        correction_events.unionByName(candidates, allowMissingColumns=True),
        keys=USER_AD_KEY,
        order=["event_time", asc_nulls_first("correction_id")],
        folds={"match": (F.max, col("candidate"))},
    )
    in_lookback = col("match.event_time") >= col("issued_at") - hours(LOOKBACK_HOURS)
    return forward_filled.filter(all_not_null("correction_id")).select(
        *corrections.columns, when(in_lookback, col("match")).alias("match")
    )


class CorrectionMatcher(StreamJob):
    """Reports how late each correction is and how it changes clicks and conversions.

    Either side may arrive first and arbitrarily late, which a watermarked stream-stream join does
    not support. Both sides are stored partitioned by week. Each micro-batch reads only its own and
    adjacent weeks, and rematches only the corrections it can affect.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, path, rules)
        self._interactions = VersionedTable(
            spark, f"{path}/interactions", partition_by=["week"]
        )
        self._matches = VersionedTable(
            spark, f"{path}/matches", ["correction_id"], ["week"]
        )

    def flows(self, interactions: DataFrame, corrections: DataFrame) -> list[Flow]:
        events = interactions.filter(all_not_null(*USER_AD_KEY, "event_time")).select(
            *_INTERACTION_COLUMNS
        )
        upserts = corrections.filter("change_type = 'upsert'").select(
            *_CORRECTION_COLUMNS
        )
        return [
            Flow(
                "matches",
                events.unionByName(upserts, allowMissingColumns=True),
                self._store,
            )
        ]

    def read(self) -> DataFrame:
        return self._matches.read().select(
            "correction_id",
            "issued_at",
            "match.ingest_order",
            "match.event_time",
            (col("clicks") - col("match.clicks")).alias("click_change"),
            (col("conversion") - col("match.conversion")).alias("conversion_change"),
        )

    def _store(self, change_id: str, batch: DataFrame) -> None:
        if self._matches.has(change_id):
            return
        is_correction = all_not_null("correction_id")
        events = _with_week(
            batch.filter(~is_correction).select(*_INTERACTION_COLUMNS), "event_time"
        )
        self._interactions.apply(change_id, events)

        event_time = col("event_time")
        issued_at = col("issued_at")
        lookback = hours(LOOKBACK_HOURS)
        affected = batch.filter(is_correction).select(*_CORRECTION_COLUMNS)
        if self._matches.exists():
            new_events = self._interactions.written_by(change_id)
            stored = self._matches.read(
                where=_adjacent_weeks_condition(new_events, 1)
            ).select(*_CORRECTION_COLUMNS)
            to_rematch = _filter_to_time_range(
                stored, "issued_at", new_events, event_time, event_time + lookback
            )
            affected = affected.unionByName(to_rematch)
        affected = materialize(_with_week(affected.distinct(), "issued_at"))
        recent = self._interactions.read(where=_adjacent_weeks_condition(affected, -1))
        in_range = _filter_to_time_range(
            recent, "event_time", affected, issued_at - lookback, issued_at
        )
        candidates = materialize(keep_first(in_range, [*USER_AD_KEY, "event_time"]))
        self._matches.apply(change_id, match_corrections(affected, candidates))
