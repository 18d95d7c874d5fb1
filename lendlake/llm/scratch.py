"""Materialize intermediate tables to shared storage so that they survive executor loss."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from lendlake.session import make_scratch_path
from lendlake.sources import storage

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back.

    The write's shuffle files are never reused, so Spark is configured to delete them immediately.
    """
    spark = df.sparkSession
    path = path or make_scratch_path(spark, "result")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


class ScratchDir:
    """Context manager that stores tables in a new temporary directory and deletes it on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = make_scratch_path(spark, "steps")
        self._numbers = count()

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a table that remains valid until the context exits."""
        return materialize(df, storage.join(self._folder, str(next(self._numbers))))

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_) -> None:
        file_system, path = storage.get_filesystem_and_path(self._spark, self._folder)
        file_system.delete(path, True)
