"""Multi-touch attribution of conversions to ad platforms.

Shared or bot user IDs can cause heavy skew, so each user's touches are sorted in evenly sized
blocks and the results are combined across blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    explode,
    greatest,
    lit,
    when,
)

from adyield.functions.columns import all_not_null, stack_rows
from adyield.functions.numbers import floor_div, total
from adyield.functions.text import title_case
from adyield.functions.times import hours
from adyield.operators.cleaning import keep_first
from adyield.operators.running import add_running_aggregates
from adyield.schemas import USER_AD_KEY
from adyield.sources.scratch import materialize

# Shares are added at the start of a path and subtracted after its end; decimals cancel exactly.
_SHARE = "decimal(38,18)"


def touches(raw: DataFrame) -> DataFrame:
    """Return deduplicated click or conversion records, with ``conversions`` floored at zero."""
    interactions = raw.filter(
        all_not_null("user_id", "ad_platform", "event_time")
        & ((col("clicks") > 0) | (col("conversion") > 0))
    )
    return keep_first(interactions, [*USER_AD_KEY, "event_time"]).select(
        "user_id",
        "event_time",
        "ingest_order",
        title_case("ad_platform").alias("ad_platform"),
        greatest("conversion", lit(0)).alias("conversions"),
    )


def _add_touch_numbers(raw: DataFrame, lookback_hours: int) -> DataFrame:
    """Add a 1-based ``touch_no`` per user and a marker row at the start of each conversion path.

    A marker is a copy of a converting touch with ``is_touch`` false and its event time shifted back
    by the lookback. Its ``touch_no`` counts the touches before the lookback window.
    """
    is_touch = col("is_touch")
    touch_flags = when(col("conversions") > 0, lit([True, False])).otherwise(
        lit([True])
    )
    adjusted_time = when(is_touch, col("event_time")).otherwise(
        col("event_time") - hours(lookback_hours)
    )
    events = (
        materialize(touches(raw))
        .withColumn("is_touch", explode(touch_flags))
        .withColumn("event_time", adjusted_time)
    )
    return add_running_aggregates(
        events,
        keys=["user_id"],
        order=["event_time", "is_touch", "ingest_order"],
        folds={"touch_no": (F.sum, is_touch.cast("long"))},
    ).drop("event_time")


def conversion_attribution(
    raw: DataFrame, lookback_hours: int = 168, touches_per_block: int = 100_000
) -> DataFrame:
    """Compute last-touch, first-touch and linear (equal-share) attribution per platform.

    A conversion path is the user's touches within the lookback window, which form a contiguous
    range of touch numbers. Each path emits a positive delta at its first touch and a negative delta
    after its last, so a running sum gives each touch its credit. First-touch credit works the same
    way over a one-touch range. This avoids a range join between conversions and touches.
    """
    numbered = materialize(_add_touch_numbers(raw, lookback_hours))
    paths = (
        numbered.filter("conversions > 0")
        .groupBy("user_id", "ingest_order", "conversions")
        .agg(
            (F.min("touch_no") + 1).alias("first"),
            (F.max("touch_no") + 1).alias("after"),
        )
    )
    path_length = (col("after") - col("first")).cast("decimal(17,0)")
    share = (col("conversions").cast("decimal(19,0)") / path_length).cast(_SHARE)
    path_start = col("first")
    conversions = col("conversions")
    delta_rows = stack_rows(
        (path_start, share, conversions),
        (path_start + 1, lit(None), -conversions),
        (col("after"), -share, lit(None)),
    )
    deltas = paths.select(
        "user_id", delta_rows.alias("touch_no", "share_step", "first_step")
    )
    attributed = add_running_aggregates(
        numbered.filter("is_touch").unionByName(
            materialize(deltas), allowMissingColumns=True
        ),
        keys=["user_id"],
        order=["touch_no", asc_nulls_first("is_touch")],
        folds={
            "share": (F.sum, col("share_step")),
            "opened": (F.sum, col("first_step")),
        },
        block=floor_div("touch_no", touches_per_block),
    )
    return (
        attributed.filter("is_touch")
        .groupBy("ad_platform")
        .agg(
            count("*").alias("touches"),
            total("conversions").alias("last_touch"),
            total("opened").alias("first_touch"),
            total("share").cast("double").alias("equal_share"),
        )
    )
