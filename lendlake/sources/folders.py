"""Readers for source directories that store each table as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.rules import VERSION_ORDER
from lendlake.schemas import SOURCE_TABLES, VERSIONED_STAGE
from lendlake.sources import storage
from lendlake.sources.keyed import with_recent_versions


def get_table_path(source_dir: str, name: str) -> str:
    """Return the path of source table ``name``, which may be a file or a directory."""
    return storage.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema to avoid opening files for schema inference.

    ``source_dir`` may be a warehouse, in which case its stage table includes all upserted batches.
    """
    path = get_table_path(source_dir, name)
    schema = SOURCE_TABLES[name]
    if name == "contract_stage":
        base_df = spark.read.schema(VERSIONED_STAGE).parquet(path).to(VERSIONED_STAGE)
        return with_recent_versions(base_df, path, ["orderid"], VERSION_ORDER).to(
            schema
        )
    # Spark moves partition columns to the end; ``to`` restores the declared order.
    return spark.read.schema(schema).parquet(path).to(schema)


def read_tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple source tables in the given order."""
    return [read_table(spark, source_dir, name) for name in names]
