"""Run NumPy and Arrow code in Spark tasks on record batches of a few megabytes."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Target batch size, kept small because intermediate arrays use tens of times the input's memory.
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]


def map_batches(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``transform`` to each Arrow batch of ``df`` and return the resulting columns."""
    configure_workers(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slice_size = batch.num_rows // max(1, round(batch.nbytes / BATCH_BYTES)) + 1
            for start in range(0, batch.num_rows, slice_size):
                yield pa.RecordBatch.from_pydict(
                    transform(batch.slice(start, slice_size)), arrow_schema
                )

    return df.mapInArrow(process_partition, schema)


def replace_column(
    df: DataFrame, column: str, transform: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Replace ``column`` with the output of ``transform``, overwriting columns of the same name."""
    added_schema = StructType.fromDDL(schema)
    df = df.drop(*(name for name in added_schema.names if name != column))
    passthrough_columns = df.drop(column).columns
    # Alias passthrough columns by position, since mapInArrow cannot handle names containing a dot.
    aliases = (
        f"_{i}" if name in passthrough_columns else column
        for i, name in enumerate(df.columns)
    )
    aliased_df = df.toDF(*aliases)
    passthrough_schema = aliased_df.drop(column).schema

    def transform_batch(batch: pa.RecordBatch) -> Columns:
        return {
            **{name: batch[name] for name in passthrough_schema.names},
            **transform(batch[column]),
        }

    return map_batches(
        aliased_df, transform_batch, StructType([*passthrough_schema, *added_schema])
    ).toDF(*passthrough_columns, *added_schema.names)


def configure_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already set, and add the package to workers' PYTHONPATH.

    Workers that share the driver's filesystem import the package in place. Remote workers need
    it shipped with ``--py-files`` or installed locally.
    """
    spark.conf.set(
        _BATCH_BYTES_CONF, spark.conf.get(_BATCH_BYTES_CONF, f"{BATCH_BYTES}b")
    )
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
