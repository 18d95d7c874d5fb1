"""Strict parsing of external JSON documents. Malformed or mistyped documents are rejected."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

from lendlake.functions.logic import any_of, is_true
from lendlake.schemas import DOUBLE, TEXT, declare, extend
from lendlake.sources.topics import JSON_OPTIONS

_STRICT_JSON_OPTIONS = {
    **JSON_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "enableDateTimeParsingFallback": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def read_document_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of JSON Lines files into a ``payload`` column, including empty lines."""
    return spark.read.text(path).withColumnRenamed("value", "payload")


def parse_documents(
    df: DataFrame, column: str, schema: StructType, required_fields: Sequence[str] = ()
) -> DataFrame:
    """Parse the JSON in ``column``, adding the fields of ``schema`` and an ``error`` column.

    JSON field names are uppercase; unknown fields are ignored. ``error`` is null for valid
    documents. For invalid ones it holds the rejection reason, and all parsed fields are null.
    """
    document = F.from_json(
        column,
        extend(_to_parsing_schema(schema), unreadable=TEXT),
        _STRICT_JSON_OPTIONS,
    )
    result = F.struct(
        document.alias("document"), _is_single_json_object(column).alias("whole")
    )
    # Use explode so Spark cannot inline the expression and reparse the JSON in each later filter.
    parsed_df = df.withColumn("_json", F.explode(F.array(result)))

    values = {field.name: _cast_field(field) for field in schema}
    has_type_error = F.col("_json.document.unreadable").isNotNull() | any_of(
        map(_has_invalid_value, schema)
    )
    error = (
        F.when(F.col(column).isNull() | (F.trim(column) == ""), "empty document")
        .when(~F.col("_json.whole"), "no JSON object")
        .when(has_type_error, "a field does not fit its type")
    )
    for name in required_fields:
        error = error.when(values[name].isNull(), f"{name.upper()} is missing")

    is_valid = F.col("error").isNull()
    fields = [F.when(is_valid, value).alias(name) for name, value in values.items()]
    return parsed_df.withColumn("error", error).select(*df.columns, *fields, "error")


def _is_single_json_object(column: str) -> Column:
    """Check that the input is exactly one JSON object, which ``from_json`` does not enforce.

    The input is parsed as the first element of an array, followed by a sentinel holding its hash.
    The input cannot forge that sentinel, and closing the array early leaves the sentinel unparsed.
    """
    digest = F.sha2(column, 256)
    json_array = F.concat(
        F.lit("["), F.col(column), F.lit(',{"seal":"'), digest, F.lit('"}]')
    )
    parsed = F.from_json(
        json_array, ArrayType(declare(seal=TEXT)), _STRICT_JSON_OPTIONS
    )

    def has_valid_sentinel(items: Column) -> Column:
        return (
            (F.size(items) == 2)
            & F.get(items, 0).isNotNull()
            & (F.get(items, 1).seal == digest)
        )

    return is_true(F.exists(F.array(parsed), has_valid_sentinel))


def _has_invalid_value(field: StructField) -> Column:
    """Detect errors the parser misses: non-string values in string fields and double overflow."""
    if field.dataType == TEXT:
        return ~F.schema_of_variant(_get_raw_field(field)).isin("STRING", "VOID")
    return (
        F.abs(_get_raw_field(field)) >= math.inf
        if field.dataType == DOUBLE
        else F.lit(False)
    )


def _to_parsing_schema(schema: StructType) -> StructType:
    """Uppercase field names and use variants for strings, which would accept any JSON value."""
    return declare(
        **{
            field.name.upper(): (
                VariantType() if field.dataType == TEXT else field.dataType
            )
            for field in schema
        }
    )


def _get_raw_field(field: StructField) -> Column:
    return F.col("_json.document")[field.name.upper()]


def _cast_field(field: StructField) -> Column:
    return _get_raw_field(field).cast(field.dataType)
