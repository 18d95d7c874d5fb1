"""Shared file source and query runner for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Read Parquet files arriving in ``path`` as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default Spark ignores files a week older than the latest one; late files must still be read.
    return reader.option("maxFileAge", "36500d").parquet(path)


@dataclass(frozen=True)
class StreamRun:
    """Starts streaming queries with a given checkpoint location and trigger.

    Without an ``interval`` (such as ``"1 minute"``), a query processes all available input and
    stops, resuming from the checkpoint on the next start. Batch IDs in the outputs are specific
    to the checkpoint, so a new checkpoint requires new outputs.

    ``partitions`` overrides the session's shuffle partition count for this query. The number of
    state partitions is fixed by the first run.
    """

    checkpoint: str
    interval: str | None = None
    partitions: int | None = None

    def each_batch(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` per micro-batch; the last may be replayed."""
        writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        return self._start(df.sparkSession, writer)

    def append_to(self, df: DataFrame, path: str) -> StreamingQuery:
        """Start a query that appends to a Parquet directory with exactly-once semantics."""
        writer = df.writeStream.format("parquet").option("path", path)
        return self._start(df.sparkSession, writer)

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option("checkpointLocation", self.checkpoint)
        if self.partitions is None:
            return writer.start()
        # A query copies the session config on start, so the setting can be restored immediately.
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, self.partitions)
        try:
            return writer.start()
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)
