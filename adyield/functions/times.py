"""Date and time arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import array_position, expr, lit, to_date, trunc, when

from adyield.functions.columns import ColumnLike, as_column
from adyield.functions.numbers import floor_div
from adyield.rules import WEEKDAYS


def hours(count: int) -> Column:
    return expr(f"INTERVAL {int(count)} HOURS")


def minutes(count: int) -> Column:
    return expr(f"INTERVAL {int(count)} MINUTES")


def midnight(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz``."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def week_start(timestamp: ColumnLike) -> Column:
    """Truncate a timestamp to the date of the Monday that starts its week."""
    return trunc(to_date(timestamp), "week")


def time_slot(timestamp: ColumnLike, slot_minutes: int) -> Column:
    """Return the index of a timestamp's ``slot_minutes`` bucket, non-decreasing over time."""
    seconds = (as_column(timestamp) - midnight(date.min)).cast("long")
    return floor_div(seconds, slot_minutes * 60)


def weekday_rank(name: ColumnLike) -> Column:
    """Return 1 for ``Monday`` through 7 for ``Sunday``, and 8 for any other value or null."""
    position = array_position(lit(list(WEEKDAYS)), as_column(name))
    return when(position > 0, position).otherwise(len(WEEKDAYS) + 1)
