"""Bronze to silver: one valid record per user and ad, with KPIs and bands."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from adyield.operators import cleaning, summaries
from adyield.operators.kpis import to_silver
from adyield.plans import bronze
from adyield.rules import DEFAULT_RULES, Rules
from adyield.schemas import BRONZE_COLUMNS, require_columns
from adyield.sources.lake import Lake

log = logging.getLogger(__name__)

LAYER = "silver"
TABLE = "clean_campaigns"
QUARANTINE_LAYER = "quarantine"
REJECTED_TABLE = "rejected_rows"


def run(
    lake: Lake,
    rules: Rules = DEFAULT_RULES,
    stamp: str | None = None,
    source: str | None = None,
    file_format: str = "parquet",
) -> str | None:
    """Build and commit a silver snapshot from bronze snapshot ``source`` (default: latest).

    Returns its stamp, or None without writing anything if there is no bronze snapshot. Extra
    columns pass through. Output already written under ``stamp`` is not recomputed.
    """
    source = lake.latest(bronze.LAYER, bronze.TABLE) if source is None else source
    if source is None:
        log.warning("%s has no bronze snapshot to clean", lake.root)
        return None
    stamp = lake.new_stamp() if stamp is None else stamp
    if not lake.stored(LAYER, TABLE, stamp):
        bronze_df = bronze.read(lake, source)
        require_columns(bronze_df.columns, BRONZE_COLUMNS, f"bronze snapshot {source}")
        silver_df = to_silver(bronze_df, rules)
        metrics = summaries.silver_metrics(silver_df, bronze_df)
        lake.write(LAYER, TABLE, stamp, silver_df, file_format, source, metrics)
    lake.commit(LAYER, stamp)
    return stamp


def read(lake: Lake, stamp: str | None = None) -> DataFrame:
    """Read silver snapshot ``stamp`` (default: latest)."""
    return lake.read(LAYER, TABLE, stamp)


def read_source_snapshot(lake: Lake, stamp: str) -> DataFrame:
    """Read the bronze snapshot that a silver snapshot was built from."""
    return bronze.read(lake, lake.snapshot(LAYER, TABLE, stamp).source)


def quarantine(
    lake: Lake,
    bronze_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
    stamp: str | None = None,
) -> DataFrame:
    """Quarantine and return the records rejected by cleaning, with all columns and the reason."""
    rejected_df = cleaning.rejected_rows(bronze_df, rules)
    return lake.publish(QUARANTINE_LAYER, REJECTED_TABLE, rejected_df, stamp)


def reports(lake: Lake, stamp: str) -> dict[str, DataFrame]:
    """Build reports on cleaning row counts and silver KPIs, keyed by title."""
    metrics = lake.snapshot(LAYER, TABLE, stamp).figures
    remaining_count = lit(metrics["row_count"])
    return {
        "Rows removed and remaining": read_source_snapshot(lake, stamp).agg(
            (count("*") - remaining_count).alias("removed_rows"),
            remaining_count.alias("remaining_rows"),
        ),
        "Size and mean KPIs": lake.spark.range(1, numPartitions=1).select(
            *(lit(value).alias(name) for name, value in metrics.items())
        ),
        "Platforms by mean return": summaries.platform_roi_ranking(read(lake, stamp)),
    }
