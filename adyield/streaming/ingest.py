"""Streaming ingestion of export files into the bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, isnull, when
from pyspark.sql.types import StructType

from adyield.functions.numbers import total, total_money
from adyield.operators.pricing import add_pricing
from adyield.rules import DEFAULT_RULES, Rules
from adyield.schemas import RAW
from adyield.sources.exports import DAMAGE, number_lines, parse_lines
from adyield.sources.versioned import VersionedTable
from adyield.streaming.job import Flow, StreamJob

_FILE_COLUMNS = ("file_name", "file_path")


class BronzeIngest(StreamJob):
    """Appends priced rows from ``Exports.line_stream`` to bronze and keeps a per-file audit log."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Rules = DEFAULT_RULES,
        schema: StructType = RAW,
    ):
        super().__init__(spark, path, rules)
        self._schema = schema
        self._lines = VersionedTable(spark, f"{path}/bronze", partition_by=["outcome"])
        self._ledger = VersionedTable(spark, f"{path}/ledger")

    def flows(self, lines: DataFrame) -> list[Flow]:
        return [Flow("bronze", lines, self._store)]

    def read(self) -> DataFrame:
        """Return the loaded row count, malformed line count, spend and revenue for each file."""
        return (
            self._ledger.read()
            .groupBy(*_FILE_COLUMNS)
            .agg(
                *(
                    total(name).alias(name)
                    for name in ("loaded_rows", "unreadable_lines")
                ),
                *(total_money(name).alias(name) for name in ("spend", "revenue")),
            )
        )

    def bronze(self) -> DataFrame:
        return self._lines.read().filter("outcome = 'loaded'").drop(*DAMAGE, "outcome")

    def unreadable_lines(self) -> DataFrame:
        return (
            self._lines.read()
            .filter("outcome = 'unreadable'")
            .select(*_FILE_COLUMNS, *DAMAGE)
        )

    def _store(self, change_id: str, lines: DataFrame) -> None:
        lines = number_lines(lines).withColumn(
            "outcome", when(isnull("line_text"), "listed")
        )
        status = when(isnull("fault"), "loaded").otherwise("unreadable")
        records = add_pricing(parse_lines(lines, self._schema), self.rules)
        self._lines.apply(
            change_id, records.withColumn("outcome", coalesce("outcome", status))
        )

        is_loaded = col("outcome") == "loaded"
        file_stats = (
            self._lines.written_by(change_id)
            .groupBy(*_FILE_COLUMNS)
            .agg(
                count_if(is_loaded).alias("loaded_rows"),
                count_if(col("outcome") == "unreadable").alias("unreadable_lines"),
                total_money(when(is_loaded, col("amount_spent"))).alias("spend"),
                total_money(when(is_loaded, col("conversion_value"))).alias("revenue"),
            )
        )
        self._ledger.apply(change_id, file_stats)
