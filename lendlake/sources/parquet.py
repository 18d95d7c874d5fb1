"""Warehouse tables stored as plain Parquet directories, written with Spark's writer.

Writes match columns by name. Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendlake.operators.columns import conform_to_schema, create_literal_df
from lendlake.operators.sets import union_all
from lendlake.session import MAX_WRITERS_PER_TASK, checkpoint, unsorted_writes
from lendlake.sources import storage

# Holds a table's metadata and staged rows. The leading underscore hides it from readers.
METADATA_DIR = "_lendlake"

# Intermediate data may be partitioned by this column; a write group holds a few whole partitions.
WRITE_GROUP_COLUMN = "_lot"

# Every task receives the write's full query plan, so limit the number of scans per write.
_SCANS_PER_WRITE = 8

PartitionValue = date | int
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet directory with a fixed schema and partitioning. A missing table reads as empty.

    Partition arguments are values of the first column in ``partition_by``.

    Partitioned writes are rebalanced first to avoid small files while still spreading large
    partitions across tasks. When writing only a few partitions, set ``gather=False`` on the table
    or on a single write to skip that shuffle and the sort by partition.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    gather: bool = True

    @classmethod
    def for_rows(cls, df: DataFrame, path: str) -> ParquetTable:
        """Return the unpartitioned table at ``path``, using the schema of ``df`` if it is new."""
        spark = df.sparkSession
        table = cls(spark, path, df.schema.toNullable())
        table._require_only_table()
        if storage.read_text_file(spark, table._reload_note):
            return cls(spark, path, spark.read.parquet(table._reloaded.path).schema)
        if table.read().inputFiles():
            return cls(spark, path, spark.read.parquet(path).schema)
        return table

    @property
    def sql_name(self) -> str:
        """The table's path-based SQL identifier. Its files are listed again for every statement."""
        return f"parquet.`{storage.qualify_path(self.spark, self.path).replace('`', '``')}`"

    def declare(self, partition: PartitionValue | None = None) -> None:
        """If there are no files, write an empty one to ``partition`` for SQL schema inference."""
        if not self.read().inputFiles():
            (self._partition(partition) if self.partition_by else self).clear()

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self._read([self.path])

    def read_partition(self, value: PartitionValue) -> DataFrame:
        """Read a single partition."""
        return self.read_partitions([value])

    def read_partitions(self, values: Iterable[PartitionValue]) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        return self._read([self._partition(value).path for value in values])

    def partitions_of(self, df: DataFrame) -> list[PartitionValue]:
        """Collect the distinct partition values in ``df`` (dates or buckets, so a short list)."""
        return [row[0] for row in df.select(self.partition_by[0]).distinct().collect()]

    def is_complete(self) -> bool:
        """Return whether the last :meth:`overwrite` completed successfully."""
        return storage.exists(self.spark, storage.join(self.path, "_SUCCESS"))

    def append(self, df: DataFrame) -> None:
        """Append rows. Not idempotent: repeating the call creates duplicates."""
        self.recover()
        self._write(df, "append")

    def append_values(self, values: Iterable[Sequence]) -> None:
        """Append a few metadata rows, with values given in schema order."""
        self.append(create_literal_df(self.spark, values, self.schema).coalesce(1))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite all rows in place. Use for tables that can be rebuilt; see :meth:`reload`."""
        self._require_only_table()
        self._write(df, "overwrite", partitionOverwriteMode="static")

    def reload(self, df: DataFrame) -> None:
        """Replace all rows with a recoverable write, preserving the schema and partitioning.

        The new rows are fully staged in a sibling directory before existing data is deleted. A
        marker file lets :meth:`recover` complete an interrupted commit. An initial load has no
        data to protect and skips staging.
        """
        self._require_only_table()
        self.recover()
        if not storage.exists(self.spark, self.path):
            self.overwrite(df)
            return
        self._reloaded.overwrite(df)
        storage.write_text_file(self.spark, self._reload_note, "all")
        self.recover()

    def clear(self) -> None:
        """Truncate the table."""
        self.overwrite(create_literal_df(self.spark, [], self.schema))

    def replace_partitions(self, df: DataFrame, gather: bool = True) -> None:
        """Overwrite the partitions present in ``df``. Existing rows remain until the commit."""
        self.recover()
        self._swap_in(df, gather)

    def fill_partitions(
        self,
        values: Sequence[PartitionValue | None],
        df: DataFrame,
        write_groups: Mapping[PartitionValue | None, int] | None = None,
    ) -> None:
        """Like :meth:`replace_partitions`, but limited to ``values`` and with no shuffle or sort.

        Suits large, wide datasets that are cheap to rescan. The input is scanned once per batch of
        partitions, and each task writes its own file to every partition it encounters. The scans
        run in parallel within a write, so they reuse any broadcasts in the plan of ``df``.

        If the input is partitioned by ``WRITE_GROUP_COLUMN``, ``write_groups`` maps each partition
        value to its write group, so each scan reads only the groups it needs.
        """
        self.recover()
        partition_col = F.col(self.partition_by[0])
        scans = []
        for batch in _batch_partitions(values, write_groups or {}):
            in_batch = partition_col.isin(batch) | (
                partition_col.isNull() & F.lit(None in batch)
            )
            if write_groups:
                in_batch &= F.col(WRITE_GROUP_COLUMN).isin(
                    sorted({write_groups[v] for v in batch})
                )
            scans.append(df.filter(in_batch))
        for scan_batch in _chunks(scans, _SCANS_PER_WRITE):
            self._swap_in(union_all(scan_batch), gather=False)

    def replace_partition(self, value: PartitionValue, df: DataFrame) -> None:
        """Overwrite a single partition with ``df``, truncating it if ``df`` is empty."""
        self.recover()
        if df.isEmpty():
            self._empty(value)
        else:
            self._swap_in(
                df.withColumn(self.partition_by[0], F.lit(value)), gather=False
            )

    def clear_partition(self, value: PartitionValue) -> None:
        """Truncate a single partition."""
        self.recover()
        self._empty(value)

    def write_partition_once(self, value: PartitionValue, df: DataFrame) -> bool:
        """Write a partition unless it is already complete. Return whether this call wrote it."""
        partition = self._partition(value)
        if partition.is_complete():
            return False
        partition.overwrite(df)
        return True

    def update(
        self,
        partitions: Sequence[PartitionValue],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the given partitions by applying ``transform`` to their rows.

        The new rows are fully staged before existing data is deleted, and a marker file lists the
        partitions being committed. An interrupted job therefore leaves either the original rows
        or everything :meth:`recover` needs to complete the commit.
        """
        if not partitions:
            return
        self.recover()
        self._staged.overwrite(transform(self.read_partitions(partitions)))
        storage.write_text_file(
            self.spark, self._note, json.dumps([str(p) for p in partitions])
        )
        self.recover()

    def merge(self, updates_df: DataFrame, merge_fn: MergeFunction) -> None:
        """Rewrite the affected partitions with ``merge_fn(existing_df, updates_df)``."""
        updates_df = checkpoint(updates_df)
        self.update(self.partitions_of(updates_df), lambda df: merge_fn(df, updates_df))

    def recover(self) -> None:
        """Complete a :meth:`reload` or :meth:`update` that was interrupted during its commit."""
        if storage.read_text_file(self.spark, self._reload_note):
            self.overwrite(self._reloaded.read())
            storage.write_text_file(self.spark, self._reload_note, "")
            self._reloaded.clear()
        marker_json = storage.read_text_file(self.spark, self._note)
        if not marker_json:
            return
        df = self._staged.read()
        partitions = set(json.loads(marker_json))
        # Dynamic overwrite only replaces leaf partitions that receive rows, so truncate the rest.
        is_nested = len(self.partition_by) > 1
        for value in (
            partitions
            if is_nested
            else partitions - set(map(str, self.partitions_of(df)))
        ):
            self._empty(value)
        self._swap_in(df, gather=len(partitions) > 1)
        storage.write_text_file(self.spark, self._note, "")

    @property
    def _staged(self) -> ParquetTable:
        return ParquetTable(
            self.spark, storage.join(self.path, METADATA_DIR, "staged"), self.schema
        )

    @property
    def _note(self) -> str:
        return storage.join(self.path, METADATA_DIR, "swapping")

    @property
    def _reloaded(self) -> ParquetTable:
        return ParquetTable(self.spark, self._beside("rows"), self.schema)

    @property
    def _reload_note(self) -> str:
        return self._beside("swapping")

    def _beside(self, name: str) -> str:
        """Return a path in a hidden sibling directory that survives a table overwrite."""
        parent_dir, table_name = posixpath.split(self.path.rstrip("/"))
        return posixpath.join(parent_dir, f".{table_name}{METADATA_DIR}", name)

    def _require_only_table(self) -> None:
        partition_patterns = [f"{column}=*" for column in self.partition_by[:1]]
        allowed_patterns = ["part-*.parquet", METADATA_DIR, *partition_patterns]
        storage.validate_overwrite_target(self.spark, self.path, allowed_patterns)

    def _read(self, paths: Sequence[str]) -> DataFrame:
        existing_paths = [path for path in paths if storage.exists(self.spark, path)]
        if not existing_paths:
            return create_literal_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*existing_paths).to(self.schema)

    def _partition(self, value: PartitionValue | str) -> ParquetTable:
        partition_col, *subpartition_cols = self.partition_by
        schema = StructType(
            [field for field in self.schema if field.name != partition_col]
        )
        path = storage.join(self.path, f"{partition_col}={value}")
        return ParquetTable(self.spark, path, schema, tuple(subpartition_cols))

    def _empty(self, value: PartitionValue | str) -> None:
        partition = self._partition(value)
        if storage.exists(self.spark, partition.path):
            partition.clear()

    def _swap_in(self, df: DataFrame, gather: bool = True) -> None:
        self._write(df, "overwrite", gather, partitionOverwriteMode="dynamic")

    def _write(
        self, df: DataFrame, mode: str, gather: bool = True, **options: str
    ) -> None:
        df = conform_to_schema(df, self.schema)
        gather = gather and self.gather
        if self.partition_by and gather:
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write.mode(mode).partitionBy(*self.partition_by).options(**options)
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        with nullcontext() if gather else unsorted_writes(df.sparkSession):
            writer.parquet(self.path)


def _batch_partitions(
    values: Iterable[PartitionValue | None],
    write_groups: Mapping[PartitionValue | None, int],
) -> list[list[PartitionValue | None]]:
    """Batch partitions up to the per-task writer limit, splitting only oversized write groups."""
    by_group, batches = {}, []
    for value in sorted(set(values), key=lambda value: (value is None, value)):
        by_group.setdefault(write_groups.get(value), []).append(value)
    chunks = [
        chunk
        for group in by_group.values()
        for chunk in _chunks(group, MAX_WRITERS_PER_TASK)
    ]
    for chunk in sorted(chunks, key=len):
        if batches and len(batches[-1]) + len(chunk) <= MAX_WRITERS_PER_TASK:
            batches[-1] += chunk
        else:
            batches.append(chunk)
    return batches


def _chunks(items: list, size: int) -> list[list]:
    return [items[start : start + size] for start in range(0, len(items), size)]
