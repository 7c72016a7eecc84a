"""Streaming sessionization of user interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from adyield.functions.columns import is_true, all_not_null
from adyield.functions.numbers import total, total_money
from adyield.functions.times import minutes, time_slot
from adyield.operators.pricing import add_pricing
from adyield.operators.segments import measures
from adyield.rules import DEFAULT_RULES, Rules
from adyield.sources.scratch import materialize
from adyield.sources.versioned import VersionedTable
from adyield.streaming.job import Flow, StreamJob

GAP_MINUTES = 30

_INPUT_COLUMNS = (
    "user_id",
    "event_time",
    "clicks",
    "conversion",
    "amount_spent",
    "conversion_value",
)
_KEYS = ("user_id", "session_start")
_COUNT_COLUMNS = ("row_count", "clicks", "conversions")
_AMOUNT_COLUMNS = ("spend", "revenue")


def _build_partial_sessions(interactions: DataFrame) -> DataFrame:
    """Pre-aggregate interactions by user and 30-minute slot.

    A user's rows in the same slot always share a session, so they can be merged before sorting.
    """
    return (
        interactions.groupBy(
            "user_id", time_slot("event_time", GAP_MINUTES).alias("slot")
        )
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            *measures(*_COUNT_COLUMNS, *_AMOUNT_COLUMNS),
        )
        .drop("slot")
    )


def _with_merged_session_start(sessions: DataFrame) -> DataFrame:
    """Add ``joined_start``: the start of the merged session each partial session belongs to."""
    window = Window.partitionBy("user_id").orderBy("session_start", "is_new")
    latest_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = is_true(col("session_start") <= latest_end + minutes(GAP_MINUTES))
    with_starts = sessions.withColumn(
        "joined_start", when(~within_gap, col("session_start"))
    )
    return with_starts.withColumn("joined_start", F.max("joined_start").over(window))


class UserSessions(StreamJob):
    """Sessionizes interactions, starting a new session after more than 30 minutes of inactivity.

    An arbitrarily late row can extend a session or merge two. ``session_window`` needs a watermark
    and sorts all of a user's rows in one task. Instead, each micro-batch is reduced to at most one
    partial session per user and 30-minute slot, then merged with those users' stored sessions.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, path, rules)
        self._sessions = VersionedTable(
            spark, f"{path}/sessions", _KEYS, lookup_by=["user_id"]
        )

    def flows(self, interactions: DataFrame) -> list[Flow]:
        priced = add_pricing(interactions, self.rules).filter(
            all_not_null("user_id", "event_time")
        )
        return [Flow("sessions", priced.select(*_INPUT_COLUMNS), self._store)]

    def read(self) -> DataFrame:
        return self._sessions.read()

    def _store(self, change_id: str, batch: DataFrame) -> None:
        if self._sessions.has(change_id):
            return
        sessions = _build_partial_sessions(batch).withColumn("is_new", lit(True))
        if self._sessions.exists():
            stored = self._sessions.rows_that_may_match(batch)
            sessions = sessions.unionByName(stored.withColumn("is_new", lit(False)))
            sessions = materialize(_with_merged_session_start(sessions))
        else:
            sessions = _with_merged_session_start(sessions)
        upserts = (
            sessions.groupBy("user_id", col("joined_start").alias("session_start"))
            .agg(
                F.max("session_end").alias("session_end"),
                *(total(name).alias(name) for name in _COUNT_COLUMNS),
                *(total_money(name).alias(name) for name in _AMOUNT_COLUMNS),
                bool_or("is_new").alias("is_new"),
            )
            .filter("is_new")
            .drop("is_new")
        )
        superseded = sessions.filter("NOT is_new AND session_start <> joined_start")
        self._sessions.apply(change_id, upserts, superseded)
