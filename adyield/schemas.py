"""Schemas and key columns for the advertising data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Each raw record describes one user's interaction with one ad.
RAW = StructType(
    [
        StructField("user_id", StringType()),
        StructField("ad_id", StringType()),
        StructField("age", LongType()),
        StructField("gender", StringType()),
        StructField("location", StringType()),
        StructField("ad_category", StringType()),
        StructField("ad_platform", StringType()),
        StructField("ad_type", StringType()),
        StructField("impressions", LongType()),
        StructField("clicks", LongType()),
        StructField("conversion", LongType()),
        StructField("day_of_week", StringType()),
        StructField("device_type", StringType()),
        StructField("engagement_score", DoubleType()),
    ]
)

INTERACTIONS = StructType(
    [
        StructField("ingest_order", LongType()),
        *RAW,
        StructField("event_time", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        StructField("landing_url", StringType()),
    ]
)

CORRECTIONS = StructType(
    [
        StructField("correction_id", LongType()),
        StructField("issued_at", TimestampNTZType()),
        StructField("change_type", StringType()),
        *RAW,
    ]
)

# Deduplication key: silver has at most one record per user and ad.
USER_AD_KEY = ("user_id", "ad_id")

BRONZE_COLUMNS = (*RAW.names, "amount_spent", "conversion_value")

# Sort key that restores the original file order of rows read from CSV exports.
FILE_POSITION = ("file_name", "file_path", "file_part", "block_start", "block_row")


def order_columns(df: DataFrame) -> list[str]:
    """Return the columns that record the file order of ``df``, or an empty list if absent."""
    for candidate in (("ingest_order",), FILE_POSITION):
        if set(candidate) <= set(df.columns):
            return list(candidate)
    return []


def data_columns(df: DataFrame) -> list[str]:
    """Return all columns except those that only record file order."""
    sort_columns = order_columns(df)
    return [name for name in df.columns if name not in sort_columns]


def require_columns(
    available: Iterable[str], required: Iterable[str], dataset_name: str
) -> None:
    """Fail fast with ``ValueError`` if the dataset is missing a required column."""
    missing = sorted(set(required) - set(available))
    if missing:
        raise ValueError(f"{dataset_name} lacks required columns: {', '.join(missing)}")
