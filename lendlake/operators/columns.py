"""Rename and cast DataFrame columns, using a single projection per operation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

# Each integer type with the maximum decimal precision it can hold without overflow.
_INTEGER_DIGITS = (
    (ByteType(), 2),
    (ShortType(), 4),
    (IntegerType(), 9),
    (LongType(), 18),
)


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase all column names; source databases often return them in uppercase."""
    return df.toDF(*(name.lower() for name in df.columns))


def cast_columns(
    df: DataFrame, column_types: Mapping[str, DataType | str]
) -> DataFrame:
    """Cast the named columns in place and pass the others through."""
    return df.withColumns(
        {name: F.col(name).cast(data_type) for name, data_type in column_types.items()}
    )


def best_fit_type(data_type: DataType) -> DataType:
    """Map a decimal of up to 18 digits to a primitive type; return any other type unchanged."""
    if isinstance(data_type, DecimalType):
        for integer_type, max_precision in _INTEGER_DIGITS:
            if data_type.precision <= max_precision:
                return DoubleType() if data_type.scale > 0 else integer_type
    return data_type


def narrow_decimals(df: DataFrame) -> DataFrame:
    """Downcast decimal columns based on their declared precision and scale, not their values."""
    return cast_columns(
        df,
        {
            field.name: best_fit_type(field.dataType)
            for field in df.schema
            if isinstance(field.dataType, DecimalType)
        },
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``df`` to a table schema by column name, as an insert would.

    Raises on a missing column or an unsafe cast. Columns not in the schema are dropped.
    """
    existing_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in schema.names if name.lower() not in existing_cols]
    if missing_cols:
        raise ValueError(
            f"the rows lack these columns of the table: {', '.join(missing_cols)}"
        )
    return df.to(schema.toNullable())


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of literals. Arrow embeds them in the plan, so no Python task runs."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
