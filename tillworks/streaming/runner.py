"""Run streaming queries that write to an environment's tables with exactly-once semantics."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillworks.session import temporary_settings
from tillworks.sources.scratch import staged
from tillworks.sources.warehouse import Warehouse

# RocksDB keeps state on disk rather than on the heap. Row count tracking is off because it adds a read per write.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Sentinel batch ID for pending rows flushed after a feed has permanently ended.
FINAL_BATCH_ID = 2**31 - 1
# Sentinel batch ID for all batches merged by compaction.
COMPACTED_BATCH_ID = -1

_ROWS_PER_STATE_PARTITION = 1_000_000

BatchHandler = Callable[[DataFrame, int], None]


def estimate_state_partitions(spark: SparkSession, expected_rows: int) -> int:
    """Return a partition count that uses every core and bounds rows per task for a query with per-row state.

    Adaptive query execution cannot repartition a stateful operator, and each task sorts its entire
    partition of a micro-batch.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(expected_rows / _ROWS_PER_STATE_PARTITION),
    )


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries for a warehouse, storing checkpoints alongside its tables.

    Without a trigger `interval`, such as "1 minute", a query processes the available data and stops.
    `state_partitions` defaults to the session's shuffle partitions. `lanes` is the number of salt values,
    which limits how many tasks share one order's rows in a stream-stream join. Both `state_partitions`
    and `lanes` are fixed when a query first starts.
    """

    warehouse: Warehouse
    interval: str | None = None
    state_partitions: int | None = None
    lanes: int = 4

    def append_to_table(self, df: DataFrame, table: str) -> StreamingQuery:
        writer = (
            self._writer(df, table)
            .format("parquet")
            .option("path", self.warehouse.path(table))
        )
        return writer.toTable(self.warehouse.name(table))

    def for_each_batch(
        self,
        df: DataFrame,
        name: str,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `handler(batch_df, batch_id)` for each micro-batch.

        The handler must be idempotent because the latest batch may be replayed.
        """
        settings = {
            **STATE_SETTINGS,
            # Skip no-data micro-batches in update mode, where they produce no output.
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                output_mode != "update"
            ).lower(),
            # Changelog checkpointing suits long-running queries; one that stops would replay every changelog on restart.
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": str(
                bool(self.interval)
            ).lower(),
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        writer = self._writer(df, name).outputMode(output_mode).foreachBatch(handler)
        # A streaming query copies the session config when it starts.
        with temporary_settings(self.warehouse.spark, settings):
            return writer.start()

    def for_each_update(
        self, aggregates: DataFrame, name: str, handler: BatchHandler
    ) -> StreamingQuery:
        """Run `for_each_batch` in update mode, passing the handler a staged copy of the updated aggregates.

        The copy can be read repeatedly without recomputing the stateful operators. It is also planned
        with adaptive query execution, which is disabled for stateful streaming queries.
        """

        def stage_and_process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with staged(self.warehouse.spark, batch_df) as staged_df:
                handler(staged_df, batch_id)

        return self.for_each_batch(aggregates, name, stage_and_process_batch, "update")

    def _writer(self, df: DataFrame, name: str) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = f"{self.warehouse.location}/_checkpoints/{name}"
        return df.writeStream.option("checkpointLocation", checkpoint_path).trigger(
            **trigger
        )


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


class BatchTable:
    """A table partitioned by `batch_id` for idempotent writes: a replayed batch overwrites its own partition."""

    def __init__(self, warehouse: Warehouse, name: str, schema: str):
        self._name = name
        self._warehouse = warehouse
        warehouse.declare(name, f"{schema}, batch_id bigint", "batch_id")

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._warehouse.write_partition(self._name, df, "batch_id", batch_id)

    def before(self, batch_id: int) -> DataFrame:
        return (
            self._warehouse.read(self._name)
            .filter(col("batch_id") < batch_id)
            .drop("batch_id")
        )

    def batch(self, batch_id: int) -> DataFrame:
        return (
            self._warehouse.read(self._name)
            .filter(col("batch_id") == batch_id)
            .drop("batch_id")
        )


def compact_batches(warehouse: Warehouse, table: str) -> None:
    """Compact the small partitions of a `BatchTable`. Its streaming query must be stopped first.

    The latest batch keeps its own partition because the query may still replay it.
    """
    df = warehouse.read(table)
    batch_id = col("batch_id")
    if "batch_id" not in df.columns:
        raise ValueError(f"{table} does not grow by batches")
    latest_batch_id = (
        df.filter(batch_id < FINAL_BATCH_ID).agg(F.max(batch_id)).first()[0]
    )
    new_batch_id = when(batch_id < latest_batch_id, COMPACTED_BATCH_ID).otherwise(
        batch_id
    )
    warehouse.replace(table, df.withColumn("batch_id", new_batch_id), "batch_id")
