"""Start streaming queries and replay stored tables as streams."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playmart.operators.layout import (
    estimate_size_bytes,
    get_shuffle_partitions,
    temporarily,
    estimate_parallelism,
)
from playmart.scratch import scratch_path, scratch_scope

REPLAY_BATCHES = 3
_MIN_PARTITION_BYTES = 1024 * 1024

# Events can be arbitrarily late, so state is never evicted. Use RocksDB to keep it on disk instead of the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint, trigger and partition settings for a streaming query.

    Attributes:
        checkpoint: A directory on shared storage. A job resumes when it is restarted with the same
            checkpoint and warehouse; the two must always be used together.
        every: A trigger interval such as ``"15 minutes"``. If omitted, the query processes all available
            input and then stops.
        partitions: The number of shuffle partitions and state stores per operator, defaulting to the
            session setting. Spark fixes it permanently when a checkpoint is first used.
    """

    checkpoint: str
    every: str | None = None
    partitions: int | None = None

    @classmethod
    def temporary(cls, input_df: DataFrame) -> StreamRun:
        """Create a one-off run with a temporary checkpoint and a partition count sized to the full input."""
        spark = input_df.sparkSession
        estimated_partitions = estimate_size_bytes(input_df) // _MIN_PARTITION_BYTES + 1
        return cls(
            scratch_path(spark, "stream"),
            partitions=min(estimated_partitions, get_shuffle_partitions(spark)),
        )

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch and its ID to ``process_batch``, which must be idempotent."""
        spark = stream_df.sparkSession

        def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(spark):
                process_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(process_batch_with_cleanup)
            .trigger(**trigger)
        )
        settings = {
            name: value
            for name, value in _STATE_DEFAULTS.items()
            if spark.conf.get(name, None) is None
        }
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        # A streaming query copies the session config at startup, so the overrides can be temporary.
        with temporarily(spark, settings):
            return writer.start(checkpointLocation=self.checkpoint)


def replay(
    spark: SparkSession, path: str, schema: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Read a Parquet table as a stream of about ``num_batches`` micro-batches to backfill a streaming job.

    The table is read in place unless it has too few files to split into batches. In that case it is first
    rewritten as smaller files in the shared scratch directory.
    """
    df = spark.read.schema(schema).parquet(path)
    num_files = len(df.inputFiles())
    if num_files < max(num_batches, 2):
        path = scratch_path(spark, "replay")
        rows_per_file = math.ceil(df.count() / (num_batches * estimate_parallelism(df)))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        num_files = len(spark.read.schema(schema).parquet(path).inputFiles())
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", math.ceil(num_files / num_batches))
        .parquet(path)
    )
