"""CSV exports for users and downstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendlake.session import checkpoint
from lendlake.sources import storage

# Standard CSV quoting. Preserves whitespace, line breaks and the empty string/null distinction.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(rows: DataFrame, folder: str, files: int = 1) -> None:
    """Overwrite the export in ``folder`` with sorted CSV output, including a header.

    ``files`` sets the number of output files. The rows are materialized in parallel first, so only
    the write is limited to one task per file, and a failed computation preserves the last export.
    """
    storage.validate_overwrite_target(rows.sparkSession, folder, ["part-*.csv"])
    rows = checkpoint(rows)
    sorted_df = rows.repartitionByRange(files, *rows.columns).sortWithinPartitions(
        *rows.columns
    )
    writer = sorted_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=0)
    writer.mode("overwrite").csv(folder)


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read an export written by :func:`export_csv`."""
    # With the default nullValue, quoted empty strings would also be read as null.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, nullValue="\0"
    )
    return reader.csv(folder)
