"""Deduplicate, validate and normalise priced rows, and audit the rejected records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    first,
    min_by,
    row_number,
    struct,
    upper,
    when,
)

from adyield.functions.columns import (
    ColumnLike,
    all_of,
    built_once,
    first_match,
    is_true,
)
from adyield.functions.numbers import total
from adyield.functions.text import title_case
from adyield.operators.joins import oversized_key_condition, join_null_safe
from adyield.rules import DEFAULT_RULES, Rules
from adyield.schemas import USER_AD_KEY, order_columns
from adyield.session import estimate_task_count

_COUNT_COLUMNS = ("impressions", "clicks", "conversion")


def get_file_order_columns(df: DataFrame) -> list[str]:
    """Return the columns that record file order, raising ``ValueError`` if there are none."""
    order_cols = order_columns(df)
    if not order_cols:
        raise ValueError("telling which record came first needs an ingest_order column")
    return order_cols


def file_position(df: DataFrame) -> Column:
    """Return a single sort key for a row's position in file order."""
    order_cols = get_file_order_columns(df)
    return col(order_cols[0]) if len(order_cols) == 1 else struct(*order_cols)


def keep_first(
    df: DataFrame,
    keys: Sequence[str] = USER_AD_KEY,
    order_by: Sequence[ColumnLike] = (),
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by`` (default: file order).

    Null keys compare equal. Spark keeps one row per key in each task before the shuffle, so a
    heavily duplicated key does not cause skew.
    """
    # Leading with a hash lets both sorts compare integers; text is compared only on a collision.
    window = Window.partitionBy(F.hash(*keys), *keys).orderBy(
        *(order_by or get_file_order_columns(df))
    )
    return (
        df.withColumn("_copy", row_number().over(window))
        .filter("_copy = 1")
        .drop("_copy")
    )


def validity_checks(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the conditions a valid record must meet, in check order, keyed by rejection reason."""
    return {
        "bad_age": col("age").between(rules.min_age, rules.max_age),
        "no_impressions": col("impressions") > 0,
        "bad_clicks": col("clicks") <= col("impressions"),
        "negative_spend": col("amount_spent") >= 0,
    }


@built_once
def is_valid(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a record passes every check. A null value fails its check."""
    return is_true(all_of(validity_checks(rules).values()))


@built_once
def _normalized_columns() -> dict[str, Column]:
    return {
        "gender": upper("gender"),
        "location": title_case("location"),
        "ad_platform": title_case("ad_platform"),
    }


def normalize_text(df: DataFrame) -> DataFrame:
    """Upper-case gender and title-case location and platform. Whitespace is not trimmed."""
    return df.withColumns(_normalized_columns())


def clean(
    priced_df: DataFrame, rules: Rules = DEFAULT_RULES, within: Sequence[str] = ()
) -> DataFrame:
    """Keep the first record of each user-ad pair if it is valid, and normalise its text.

    Deduplication runs before validation, so a pair whose first record is invalid is dropped even if
    a later one is valid. ``within`` lists grouping columns; each group is deduplicated separately.
    """
    return normalize_text(
        keep_first(priced_df, [*within, *USER_AD_KEY]).filter(is_valid(rules))
    )


def cleaning_audit(priced_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return a one-row summary that counts each record under the first cleaning rule it fails."""
    checks = validity_checks(rules)
    valid_code = len(checks)
    status_code = first_match(
        ((~is_true(check), code) for code, check in enumerate(checks.values())),
        otherwise=valid_code,
    )
    pairs_df = priced_df.groupBy(*USER_AD_KEY).agg(
        count("*").alias("copies"),
        min_by(status_code, file_position(priced_df)).alias("fault"),
    )
    valid_count = count_if(col("fault") == valid_code)
    return pairs_df.agg(
        total("copies").alias("input_rows"),
        (total("copies") - count("*")).alias("duplicate_rows"),
        *(
            count_if(col("fault") == code).alias(name)
            for code, name in enumerate(checks)
        ),
        (total("copies") - valid_count).alias("removed_rows"),
        valid_count.alias("remaining_rows"),
    )


def _with_first_value_per_pair(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add column ``name`` with the ``value`` of each user-ad pair's first row, in one shuffle.

    Pairs with too many rows for one task use a broadcast join, so their rows are not shuffled.
    """
    row_count = df.count()
    is_oversized = oversized_key_condition(df, USER_AD_KEY, row_count)
    window = Window.partitionBy(F.hash(*USER_AD_KEY), *USER_AD_KEY).orderBy(
        *get_file_order_columns(df)
    )
    first_value = first(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    regular_df = df if is_oversized is None else df.filter(~is_oversized)
    num_partitions = estimate_task_count(df.sparkSession, row_count)
    regular_df = regular_df.repartition(num_partitions, *USER_AD_KEY).withColumn(
        name, first_value
    )
    if is_oversized is None:
        return regular_df
    oversized_df = df.filter(is_oversized)
    first_values_df = oversized_df.groupBy(*USER_AD_KEY).agg(
        min_by(value, file_position(df)).alias(name)
    )
    return regular_df.unionByName(
        join_null_safe(oversized_df, broadcast(first_values_df), USER_AD_KEY, "inner")
    )


def rejected_rows(priced_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return every record that :func:`clean` removes, with all its columns and the ``reason``.

    Duplicates also get ``first_ingest_order``, the position of the pair's first record, and
    ``counts_differ``, which flags count columns that differ from that record's.
    """
    position = file_position(priced_df)
    counts = struct(*_COUNT_COLUMNS)
    record = struct(position.alias("position"), counts.alias("counts"))
    df = _with_first_value_per_pair(priced_df, "_first", record)
    is_duplicate = position > col("_first.position")
    failure_cases = (
        (~is_true(check), name) for name, check in validity_checks(rules).items()
    )
    return (
        df.withColumns(
            {
                "reason": first_match([(is_duplicate, "duplicate"), *failure_cases]),
                "first_ingest_order": when(is_duplicate, col("_first.position")),
                "counts_differ": when(is_duplicate, counts != col("_first.counts")),
            }
        )
        .filter(col("reason").isNotNull())
        .drop("_first")
    )
