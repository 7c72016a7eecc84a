"""Silver to gold: eight segment tables and the executive summary, each in its own directory.

Gold tables have one row per segment and are read by people and dashboards, so they are stored as
CSV; the catalog defines SQL tables with fixed schemas over the same files.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DecimalType, StringType

from adyield.operators import segments, summaries
from adyield.operators.joins import union_all
from adyield.plans import silver
from adyield.rules import DEFAULT_RULES, Rules
from adyield.session import run_concurrently
from adyield.sources.lake import Lake
from adyield.sources.scratch import materialize

log = logging.getLogger(__name__)

LAYER = "gold"
SUMMARY_TABLE = "executive_summary"
TABLES = (*segments.SEGMENT_TABLES, SUMMARY_TABLE)
FILE_FORMAT = "verbatim-csv"


class RunStoppedError(RuntimeError):
    """Raised when a run is stopped on request. Rerun with the same stamp to resume it."""


def never() -> bool:
    """Default ``should_stop`` callback, which never requests a stop."""
    return False


def _compute_metrics(rows: DataFrame, table_names: list[str]) -> DataFrame:
    table_specs = [
        segments.SEGMENT_TABLES[name] for name in table_names if name != SUMMARY_TABLE
    ]
    dimensions = {spec.dimension for spec in table_specs}
    measures = {measure for spec in table_specs for measure in spec.measures}
    if SUMMARY_TABLE in table_names:
        measures.update(summaries.EXECUTIVE_MEASURES)
        dimensions.update(summaries.EXECUTIVE_DIMENSIONS)
    return segments.compute_segment_metrics(rows, sorted(dimensions), measures)


def _table(metrics_df: DataFrame, name: str, rules: Rules) -> DataFrame:
    if name == SUMMARY_TABLE:
        return summaries.executive_summary(metrics_df, rules)
    return segments.segment_table_from_metrics(metrics_df, name, rules)


def _format_for_export(df: DataFrame) -> DataFrame:
    """Cast doubles to decimals, sort within partitions and drop any ``position`` column."""
    sort_column = "position" if "position" in df.columns else df.columns[0]
    decimal_columns = {
        name: col(name).cast(DecimalType(38, 1 if name.endswith("_pct") else 2))
        for name, data_type in df.dtypes
        if data_type == "double"
    }
    return (
        df.withColumns(decimal_columns)
        .sortWithinPartitions(sort_column)
        .drop("position")
    )


def publish(
    lake: Lake,
    rows: DataFrame,
    rules: Rules = DEFAULT_RULES,
    stamp: str | None = None,
    source: str | None = None,
    tables: tuple[str, ...] = TABLES,
    should_stop: Callable[[], bool] = never,
) -> str:
    """Write gold tables from silver ``rows``, commit them together and return their stamp.

    Silver is scanned once for all tables. Tables already written under ``stamp`` are skipped.
    ``should_stop`` is checked before each write; if it returns True, :class:`RunStoppedError` is
    raised and readers continue to see the previous run.
    """
    stamp = lake.new_stamp() if stamp is None else stamp
    missing_tables = [name for name in tables if not lake.stored(LAYER, name, stamp)]
    if missing_tables:
        metrics_df = materialize(_compute_metrics(rows, missing_tables))

        def write_table(name: str) -> None:
            if should_stop():
                raise RunStoppedError(f"run {stamp} stopped before {name} was written")
            table_df = _format_for_export(_table(metrics_df, name, rules))
            lake.write(LAYER, name, stamp, table_df, FILE_FORMAT, source)

        run_concurrently(lake.spark, write_table, missing_tables)
    lake.commit(LAYER, stamp)
    return stamp


def run(
    lake: Lake,
    rules: Rules = DEFAULT_RULES,
    stamp: str | None = None,
    source: str | None = None,
    should_stop: Callable[[], bool] = never,
) -> str | None:
    """Build and commit the nine gold tables from silver snapshot ``source`` (default: latest).

    Returns their stamp, or None without writing anything if there is no silver snapshot. A
    resumed run uses the silver snapshot it started with.
    """
    stamp = lake.new_stamp() if stamp is None else stamp
    existing = next(
        filter(None, (lake.stored(LAYER, name, stamp) for name in TABLES)), None
    )
    if existing and existing.source is not None:
        source = existing.source
    source = lake.latest(silver.LAYER, silver.TABLE) if source is None else source
    if source is None:
        log.warning("%s has no silver snapshot to aggregate", lake.root)
        return None
    return publish(
        lake, silver.read(lake, source), rules, stamp, source, should_stop=should_stop
    )


def read(lake: Lake, name: str, stamp: str | None = None) -> DataFrame:
    """Read a gold table from run ``stamp`` (default: latest)."""
    return lake.read(LAYER, name, stamp)


def read_cells(lake: Lake, stamp: str) -> DataFrame:
    """Unpivot a run's gold tables into one long table keyed by table, segment and measure."""

    def unpivot_table(name: str) -> DataFrame:
        table_df = read(lake, name, stamp)
        key_column, *measures = table_df.columns
        stack_args = ", ".join(
            (
                f"'{measure}', NULL, {measure}"
                if isinstance(table_df.schema[measure].dataType, StringType)
                else f"'{measure}', double({measure}), NULL"
            )
            for measure in measures
        )
        return table_df.selectExpr(
            f"'{name}' AS table_name",
            f"{key_column} AS segment",
            f"stack({len(measures)}, {stack_args}) AS (measure, number_value, text_value)",
        )

    return union_all(map(unpivot_table, TABLES))


def _best_segments(lake: Lake, stamp: str, dimensions: tuple[str, ...]) -> DataFrame:
    def read_metrics(name: str, spec: segments.SegmentTable) -> DataFrame:
        conversions_column = next(
            column for column in spec.measures if column.endswith("conversions")
        )
        return read(lake, name, stamp).select(
            lit(spec.dimension).alias("dimension"),
            col(spec.dimension).alias("segment"),
            "avg_roi",
            col(conversions_column).alias("conversions"),
        )

    metrics_df = union_all(
        read_metrics(name, spec)
        for name, spec in segments.SEGMENT_TABLES.items()
        if spec.dimension in dimensions
    )
    return (
        summaries.best_segments(metrics_df)
        .drop("budget_recommendation")
        .orderBy("dimension")
    )


def reports(lake: Lake, stamp: str) -> dict[str, DataFrame]:
    """Build a run's summary reports from its stored tables, keyed by title."""
    dimensions = (*summaries.DEMOGRAPHICS, "day_of_week")
    return {
        "Executive summary": read(lake, SUMMARY_TABLE, stamp),
        "Platforms": read(lake, "platform_performance", stamp).select(
            *summaries.PLATFORM_REPORT
        ),
        "Best demographics and day": _best_segments(lake, stamp, dimensions),
        "Devices": read(lake, "device_performance", stamp).select(
            *summaries.DEVICE_REPORT
        ),
    }
