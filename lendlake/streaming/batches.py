"""Exactly-once appends from ``foreachBatch`` to tables partitioned by ``batch_id``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.sources.parquet import ParquetTable, PartitionValue


def write_batch(table: ParquetTable, batch_df: DataFrame, batch_id: int) -> None:
    """Write a micro-batch idempotently: a replay overwrites the batch's previous output."""
    table.replace_partitions(batch_df.withColumn("batch_id", F.lit(batch_id)))


def earlier_rows(
    table: ParquetTable,
    batch_df: DataFrame,
    batch_id: int,
    slot_col: str | None = None,
    partitions: Sequence[PartitionValue] | None = None,
) -> DataFrame:
    """Read the rows that earlier batches wrote to the partitions present in ``batch_df``.

    ``slot_col`` names a column that divides each day into a few time slots. Only slots present in
    the batch are read; files for other slots are skipped using Parquet statistics.
    Rows from a failed attempt at this batch are excluded, so replays are deterministic.
    Pass the batch's ``partitions``, if known, to avoid an extra scan.
    """
    if partitions is None:
        partitions = table.partitions_of(batch_df)
    previous_df = table.read_partitions(partitions).filter(F.col("batch_id") < batch_id)
    if slot_col is None:
        return previous_df
    batch_slots = [
        row[slot_col] for row in batch_df.select(slot_col).distinct().collect()
    ]
    return previous_df.filter(F.col(slot_col).isin(batch_slots))


def compact_days(table: ParquetTable, days: Sequence[date]) -> None:
    """Compact each day's batch partitions. Run only while the table's stream is stopped.

    The latest batch keeps its own partition because the stream may still replay it.
    """
    latest_id = table.read_partitions(days).agg(F.max("batch_id")).first()[0]
    if latest_id is not None:
        compacted_id = F.when(F.col("batch_id") == latest_id, latest_id).otherwise(-1)
        table.update(days, lambda df: df.withColumn("batch_id", compacted_id))
