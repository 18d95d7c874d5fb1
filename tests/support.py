"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from functools import cache
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendlake.operators.columns import create_literal_df


def get_sample_data_path(name: str) -> str:
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def make_df(
    spark: SparkSession, schema: StructType, *rows: Mapping, **defaults
) -> DataFrame:
    """Build a DataFrame from partial rows, filling missing columns from ``defaults`` or with null."""
    records = [{**defaults, **row} for row in rows]
    assert all(record.keys() <= set(schema.names) for record in records)
    return create_literal_df(
        spark, [tuple(map(record.get, schema.names)) for record in records], schema
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect ``df`` as a multiset of tuples, selecting only ``columns`` if given."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_dict(df: DataFrame, key_column: str, value_column: str) -> dict:
    """Collect two columns as a dict, asserting that ``key_column`` is unique."""
    pairs = df.select(key_column, value_column).collect()
    assert len(dict(pairs)) == len(pairs), f"{key_column} is not unique"
    return dict(pairs)


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session config values and restore them on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(owner: object, method: str, call: int = 1) -> Iterator[None]:
    """Inject a crash just before the given call (1-based) of ``owner.method`` and expect the block to fail."""
    original = getattr(owner, method)
    call_counter = count(1)

    def crash_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash("the job was stopped")
        return original(*args, **kwargs)

    with patch.object(owner, method, crash_on_nth_call), pytest.raises(
        Exception, match="was stopped"
    ):
        yield


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


@contextmanager
def written_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame that the block writes or checkpoints."""
    df_class, plans = type(spark.range(0)), []

    def capture_plan(original):
        def wrapper(df):
            with redirect_stdout(StringIO()) as stdout:
                df.explain()
            plans.append(stdout.getvalue())
            return original(df)

        return wrapper

    write = property(capture_plan(df_class.write.fget))
    checkpoint = capture_plan(df_class.checkpoint)
    with patch.object(df_class, "write", write), patch.object(
        df_class, "checkpoint", checkpoint
    ):
        yield plans


@cache
def sql_engine(folder: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as ``sql`` in DuckDB, ignoring row order."""
    actual = df.toArrow()
    expected = pa.table(sql_engine(folder).sql(sql))
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> Iterator[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-15)
    return found == wanted
