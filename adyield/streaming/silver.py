"""Maintain the silver table and platform budget recommendations from streaming raw interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from adyield.functions.columns import all_not_null
from adyield.functions.numbers import cents, divide_half_even, total
from adyield.operators.segments import with_budget_advice
from adyield.plans.live_silver import SMALL_SPLIT_SETTINGS, LiveSilver
from adyield.rules import DEFAULT_RULES, Rules
from adyield.schemas import RAW
from adyield.sources.versioned import VersionedTable
from adyield.streaming.job import Flow, StreamJob


class SilverStream(StreamJob):
    """Merges each micro-batch into the silver table.

    Spark's streaming deduplication keeps the first record to arrive. This job keeps the first in
    file order, no matter how late it arrives, so it uses the stored table as its state.
    """

    settings = SMALL_SPLIT_SETTINGS

    def __init__(self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, path, rules)
        self.silver = LiveSilver(spark, f"{path}/silver", rules)

    def flows(self, interactions: DataFrame) -> list[Flow]:
        return [Flow("silver", interactions, self.silver.merge_delivery)]

    def read(self) -> DataFrame:
        return self.silver.read().drop("correction_id")


class PlatformAdvice(StreamJob):
    """Incrementally updates each platform's ROI, budget recommendation and budget allocation.

    The table stores exact sums. Each micro-batch adds the rows written to silver and subtracts the
    rows they replaced, which avoids re-aggregating the whole silver table.
    """

    settings = SMALL_SPLIT_SETTINGS

    def __init__(self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, path, rules)
        self._silver = LiveSilver(spark, f"{path}/silver", rules)
        self._platforms = VersionedTable(spark, f"{path}/platforms")

    def flows(self, interactions: DataFrame) -> list[Flow]:
        return [
            Flow("advice", interactions.select("ingest_order", *RAW.names), self._store)
        ]

    def read(self) -> DataFrame:
        return self._platforms.read().select(
            "ad_platform",
            "total_campaigns",
            "total_conversions",
            "total_spend",
            "total_revenue",
            "avg_roi",
            "budget_recommendation",
            "suggested_budget_allocation_pct",
        )

    def _store(self, change_id: str, interactions: DataFrame) -> None:
        self._silver.merge_delivery(change_id, interactions)
        metrics = {
            "row_count": lit(1),
            "total_campaigns": all_not_null("user_id").cast("long"),
            "total_conversions": col("conversion"),
            "spend_cents": cents("amount_spent"),
            "revenue_cents": cents("conversion_value"),
            "roi_cents": cents("roi_percentage"),
            "roi_count": all_not_null("roi_percentage").cast("long"),
        }
        rows = self._silver.movements(change_id).select(
            "ad_platform",
            *((expr * col("sign")).alias(name) for name, expr in metrics.items()),
        )
        if self._platforms.exists():
            rows = rows.unionByName(self._platforms.read().select(*rows.columns))
        platforms = (
            rows.groupBy("ad_platform")
            .agg(*(total(name).alias(name) for name in metrics))
            .filter(all_not_null("ad_platform") & (col("row_count") > 0))
            .withColumns(
                {
                    "total_spend": col("spend_cents") / 100,
                    "total_revenue": col("revenue_cents") / 100,
                    "avg_roi": divide_half_even(col("roi_cents"), col("roi_count"))
                    / 100,
                }
            )
        )
        self._platforms.replace(change_id, with_budget_advice(platforms, self.rules))
