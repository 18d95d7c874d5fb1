"""Spark session configuration and checkpointing of intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lendlake.sources import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# With wide rows, each open Parquet writer buffers tens of megabytes of pages and dictionaries.
MAX_WRITERS_PER_TASK = 8

# Divide Parquet's default per-file buffer sizes among the concurrent writers.
_WRITER_BUFFER_SETTINGS = {
    "parquet.block.size": 128 * 2**20 // MAX_WRITERS_PER_TASK,
    "parquet.page.size": 2**20 // MAX_WRITERS_PER_TASK,
    "parquet.dictionary.page.size": 2**20 // MAX_WRITERS_PER_TASK,
}

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if it adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Whole-stage codegen for a full tape row is too large to JIT-compile and would be interpreted.
    "spark.sql.codegen.maxFields": "40",
    # These two settings let loops and restarted streams reuse cached generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a call site for each of several hundred column expressions slows planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The streams accept arbitrarily late data, so their state must be kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# For local runs on a few megabytes of data, where per-task overhead dominates.
SMALL_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.buffer.pageSize": "2m",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    app_name: str = "lendlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session with the recommended settings; sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lendlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return storage.join(
        get_checkpoint_dir(spark), "lendlake-scratch", f"{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily let each task in a partitioned write keep one writer open per partition.

    Spark otherwise sorts each task's rows by partition, spilling to disk if they exceed memory.
    A task with more than ``MAX_WRITERS_PER_TASK`` partitions still sorts the remaining rows.
    """
    previous_max_writers = spark.conf.get(_MAX_WRITERS_SETTING)
    # Add one because Spark falls back to sorting as soon as it reaches the limit.
    spark.conf.set(_MAX_WRITERS_SETTING, MAX_WRITERS_PER_TASK + 1)
    try:
        yield
    finally:
        spark.conf.set(_MAX_WRITERS_SETTING, previous_max_writers)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_as_table(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialise ``df`` as Parquet; prefer this to :func:`checkpoint` for large results and loops.

    Parquet provides compression, column pruning and accurate size statistics. A plain checkpoint
    inherits its plan's size estimate, which iterative self-joins square on every iteration.

    ``partition_by`` names a column with at most ``MAX_WRITERS_PER_TASK`` distinct values. The
    output is partitioned by it without a shuffle or sort, enabling partition pruning on read.
    """
    spark = df.sparkSession
    path = make_scratch_path(spark, "table")
    if partition_by is None:
        df.write.parquet(path)
    else:
        with unsorted_writes(spark):
            df.write.partitionBy(partition_by).options(
                **_WRITER_BUFFER_SETTINGS
            ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
