"""Parquet tables that support upserts and merges by key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendlake.operators.columns import conform_to_schema
from lendlake.operators.dedupe import keep_latest
from lendlake.schemas import INT, extend
from lendlake.sources import storage
from lendlake.sources.parquet import METADATA_DIR, MergeFunction, ParquetTable


def upsert_by_key(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that upserts incoming rows on ``keys``."""

    def merge_fn(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        combined_df = existing_df.withColumn("_incoming", F.lit(False)).unionByName(
            updates_df.withColumn("_incoming", F.lit(True))
        )
        return keep_latest(combined_df, keys, ["_incoming"]).drop("_incoming")

    return merge_fn


@dataclass(frozen=True)
class KeyedTable:
    """A table that is hash-partitioned by key into ``buckets`` partitions.

    Updates rewrite only the affected buckets. The bucket count is fixed until the table is
    reloaded.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...]
    buckets: int

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self._current(self._files.read())

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows matching the keys in ``keys_df``, scanning only their buckets."""
        buckets = self._files.partitions_of(self._with_bucket(keys_df))
        existing_df = self._current(self._files.read_partitions(buckets))
        return existing_df.join(keys_df, list(self.keys), "left_semi")

    def reload(self, df: DataFrame) -> None:
        """Replace all rows."""
        self._files.reload(self._with_bucket(df))
        self._require_same_buckets()

    def merge(self, updates_df: DataFrame, merge_fn: MergeFunction) -> None:
        """Rewrite the affected buckets with ``merge_fn(existing_df, updates_df)``."""
        self._require_same_buckets()
        self._files.merge(
            self._with_bucket(updates_df),
            lambda old, new: self._with_bucket(
                merge_fn(old.drop("bucket"), new.drop("bucket"))
            ),
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, replacing existing rows that have the same key."""
        self.merge(conform_to_schema(df, self.schema), upsert_by_key(self.keys))

    def recover(self) -> None:
        """Complete a write that was interrupted while committing its buckets."""
        self._files.recover()

    @property
    def _files(self) -> ParquetTable:
        return ParquetTable(
            self.spark, self.path, extend(self.schema, bucket=INT), ("bucket",)
        )

    def _current(self, base_df: DataFrame) -> DataFrame:
        return base_df.drop("bucket")

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        key_cols = (F.col(name).cast(self.schema[name].dataType) for name in self.keys)
        return df.withColumn(
            "bucket", F.pmod(F.xxhash64(*key_cols), self.buckets).cast(INT)
        )

    def _require_same_buckets(self) -> None:
        metadata_path = storage.join(self.path, METADATA_DIR, "buckets")
        stored_count = storage.read_text_file(self.spark, metadata_path)
        if not stored_count:
            storage.write_text_file(self.spark, metadata_path, str(self.buckets))
        elif int(stored_count) != self.buckets:
            raise ValueError(
                f"{self.path} has {stored_count} buckets, not {self.buckets}"
            )


@dataclass(frozen=True)
class VersionedTable(KeyedTable):
    """A merge-on-read table that keeps the highest ``version`` per key across many small batches.

    Even a small batch touches every bucket, so merging on write would rewrite the whole table.
    New versions are appended as delta files instead and are immediately visible to this library's
    readers. :meth:`compact` merges them into the buckets without changing query results.
    """

    version: tuple[str, ...]

    def add_versions(self, df: DataFrame) -> None:
        """Append row versions. A version no newer than its key's current row has no effect."""
        self.recover()
        self._recent.append(
            keep_latest(conform_to_schema(df, self.schema), self.keys, self.version)
        )

    def compact(self) -> None:
        """Merge the delta files into the buckets. This operation is idempotent."""
        self.recover()
        delta_df = self._recent.read()
        if not delta_df.isEmpty():
            super().merge(delta_df, self._newest)
            self._recent.clear()

    def reload(self, df: DataFrame) -> None:
        """Replace all rows, including those in delta files."""
        super().reload(df)
        self._declare_parts()

    def merge(self, updates_df: DataFrame, merge_fn: MergeFunction) -> None:
        """Compact the table, then merge ``updates_df`` regardless of row versions."""
        self.compact()
        super().merge(updates_df, merge_fn)

    def create_view(self, name: str) -> None:
        """Create or replace a catalog view that resolves the latest row per key at query time."""
        self._declare_parts()
        columns = ", ".join(self.schema.names)
        keys = ", ".join(self.keys)
        base_table = self._files.sql_name
        delta_table = self._recent.sql_name
        order_by = ", ".join(f"{column} DESC NULLS LAST" for column in self.version)
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {name} AS
            SELECT {columns} FROM {base_table} LEFT ANTI JOIN {delta_table} USING ({keys})
            UNION ALL
            SELECT {columns} FROM (
                SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) AS age
                FROM (SELECT {columns} FROM {base_table} LEFT SEMI JOIN {delta_table} USING ({keys})
                      UNION ALL SELECT {columns} FROM {delta_table}))
            WHERE age = 1
            """)

    @property
    def _recent(self) -> ParquetTable:
        return ParquetTable(
            self.spark, _get_recent_versions_path(self.path), self.schema
        )

    def _declare_parts(self) -> None:
        self._files.declare(0)
        self._recent.declare()

    def _current(self, base_df: DataFrame) -> DataFrame:
        return with_recent_versions(
            super()._current(base_df), self.path, self.keys, self.version
        )

    def _newest(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        return _newest(base_df, delta_df, self.keys, self.version)


def with_recent_versions(
    base_df: DataFrame, path: str, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Merge ``base_df``, the base rows of the table at ``path``, with any of its delta files."""
    spark = base_df.sparkSession
    if not storage.exists(spark, _get_recent_versions_path(path)):
        return base_df
    delta_df = ParquetTable(
        spark, _get_recent_versions_path(path), base_df.schema
    ).read()
    return _newest(base_df, delta_df, keys, order_by)


def _newest(
    base_df: DataFrame,
    delta_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the latest row per key, sorting only rows whose key appears in ``delta_df``."""
    changed_df = base_df.join(delta_df, list(keys), "left_semi").unionByName(delta_df)
    unchanged_df = base_df.join(delta_df, list(keys), "left_anti")
    return unchanged_df.unionByName(keep_latest(changed_df, keys, order_by)).select(
        *base_df.columns
    )


def _get_recent_versions_path(path: str) -> str:
    return storage.join(path, METADATA_DIR, "recent")
