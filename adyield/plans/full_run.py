"""End-to-end pipeline under one run timestamp: bronze, silver, gold and the SQL catalog."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from adyield.operators.joins import union_all
from adyield.plans import bronze, catalog, gold, silver
from adyield.rules import DEFAULT_RULES, Rules
from adyield.sources.exports import Exports
from adyield.sources.lake import Lake

_TABLES = (
    (bronze.LAYER, bronze.TABLE),
    (silver.LAYER, silver.TABLE),
    *((gold.LAYER, name) for name in gold.TABLES),
)


def run(
    lake: Lake,
    source: Exports | DataFrame,
    rules: Rules = DEFAULT_RULES,
    stamp: str | None = None,
    database: str | None = catalog.DATABASE,
    file_format: str = "parquet",
    should_stop: Callable[[], bool] = gold.never,
) -> str:
    """Run the pipeline from raw data to SQL tables, or only to gold if ``database`` is None.

    Each stage reads the previous stage's stored output, and a failure stops downstream stages. To
    resume a run, call this again with its ``stamp``: only missing outputs are computed.
    ``should_stop`` is checked after bronze and before each gold write.
    """
    stamp = lake.new_stamp() if stamp is None else stamp
    bronze.run(lake, source, rules, stamp, file_format)
    if should_stop():
        raise gold.RunStoppedError(f"run {stamp} stopped after bronze")
    silver.run(lake, rules, stamp, source=stamp, file_format=file_format)
    gold.run(lake, rules, stamp, source=stamp, should_stop=should_stop)
    if database:
        catalog.register_tables(lake, database)
    return stamp


def build_inventory(lake: Lake) -> DataFrame:
    """Return the committed snapshot count and latest row count per table in all three layers."""

    def summarize_table(layer: str, table: str) -> DataFrame:
        stamps = [
            stamp for stamp in lake.stamps(layer) if lake.stored(layer, table, stamp)
        ]
        latest_df = (
            lake.read(layer, table, stamps[-1]) if stamps else lake.spark.range(0)
        )
        return latest_df.agg(
            lit(layer).alias("layer"),
            lit(table).alias("table_name"),
            lit(len(stamps)).cast("long").alias("committed_snapshots"),
            count("*").alias("row_count"),
        )

    return union_all(summarize_table(*table) for table in _TABLES)
