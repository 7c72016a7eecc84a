"""Base class for streaming jobs, handling checkpoints, triggers and exactly-once writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adyield.rules import DEFAULT_RULES, Rules
from adyield.session import session_defaults
from adyield.sources.files import Files
from adyield.sources.scratch import scratch_scope
from adyield.sources.tables import empty_dataframe

# Without a watermark, state is never evicted and may outgrow memory. Row count tracking is disabled
# because it costs a read per write. Explicit session settings override these defaults.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Flow:
    """A streaming DataFrame and the function that writes each micro-batch under a change id."""

    name: str
    stream: DataFrame
    store: Callable[[str, DataFrame], None]
    output_mode: str = "append"


class StreamJob(ABC):
    """A streaming job that maintains its tables and checkpoints under ``path``.

    On restart, Spark replays the unfinished micro-batch with the same id. Tables skip change ids
    that are already committed, which gives exactly-once semantics.
    """

    # Default Spark config for the job's queries. Explicit session settings take precedence.
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES):
        self.spark = spark
        self.path = str(path)
        self.rules = rules

    @abstractmethod
    def flows(self, *streams: DataFrame) -> list[Flow]:
        """Define the streaming queries to run on the input streams."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def start(
        self, *streams: DataFrame, every: str = "1 minute"
    ) -> list[StreamingQuery]:
        """Start the queries with the trigger interval ``every``. They run until stopped."""
        return [
            self._start(flow, processingTime=every) for flow in self.flows(*streams)
        ]

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run and return the result."""
        flows = self.flows(*streams)
        queries: list[StreamingQuery] = []
        try:
            # File sources split each batch using this session's config, not the query's clone.
            with session_defaults(self.spark, self.settings):
                queries.extend(self._start(flow, availableNow=True) for flow in flows)
                for query in queries:
                    query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        for flow in flows:
            if not Files(self.spark).names(f"{self._checkpoint(flow)}/commits"):
                flow.store(
                    "before-any-input", empty_dataframe(self.spark, flow.stream.schema)
                )
        return self.read()

    def _checkpoint(self, flow: Flow) -> str:
        return f"{self.path}/checkpoints/{flow.name}"

    def _start(self, flow: Flow, **trigger: object) -> StreamingQuery:
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                flow.store(f"batch-{batch_id}", batch)

        with session_defaults(self.spark, {**_ROCKSDB_STATE_SETTINGS, **self.settings}):
            return (
                flow.stream.writeStream.outputMode(flow.output_mode)
                .foreachBatch(write_batch)
                .option("checkpointLocation", self._checkpoint(flow))
                .trigger(**trigger)
                .start()
            )
