"""Daily reconciliation of the tape's sale fields against the system of record."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendlake.plans.reconciliation import select_sale_fields, sale_mismatches
from lendlake.plans.tape import filter_by_day
from lendlake.rules import get_snapshot_day
from lendlake.schemas import TEXT, declare
from lendlake.session import checkpoint
from lendlake.sources.exports import export_csv, read_export

log = logging.getLogger(__name__)

TAPE_VIEW = "tape_sales"
SOURCE_VIEW = "source_sales"
MISMATCH_VIEW = "sale_mismatches"


@dataclass(frozen=True)
class Extract:
    """A materialized DataFrame and its row count."""

    rows: DataFrame
    count: int


@dataclass(frozen=True)
class SaleCheck:
    """The tape and source extracts, and the mismatched tape rows."""

    tape: Extract
    source: Extract
    mismatches: Extract


def materialize_extract(df: DataFrame, view_name: str) -> Extract:
    """Checkpoint ``df``, register it as a temporary view and count its rows.

    A checkpoint is used because a cache would re-read the live source after an executor loss,
    so the count might no longer match the data.
    """
    checkpointed = checkpoint(df)
    checkpointed.createOrReplaceTempView(view_name)
    extract = Extract(checkpointed, checkpointed.count())
    log.info("%s has %d rows", view_name, extract.count)
    return extract


def check_sales(tape: DataFrame, source: DataFrame, run_date: date) -> SaleCheck:
    """Compare the snapshot for the day before ``run_date`` with the system of record.

    Either input may be backed by files, a database table or a database query. Only the sale
    fields are fetched, and the tape is filtered to that day.
    """
    tape_extract = materialize_extract(
        select_sale_fields(filter_by_day(tape, get_snapshot_day(run_date))), TAPE_VIEW
    )
    source_extract = materialize_extract(select_sale_fields(source), SOURCE_VIEW)
    mismatches = materialize_extract(
        sale_mismatches(tape_extract.rows, source_extract.rows), MISMATCH_VIEW
    )
    return SaleCheck(tape_extract, source_extract, mismatches)


def export_mismatched_ids(mismatches: DataFrame, folder: str) -> DataFrame:
    """Export the distinct mismatched order IDs to CSV and read them back from the export."""
    export_csv(mismatches.select("orderid").distinct(), folder)
    return read_mismatched_ids(mismatches.sparkSession, folder)


def read_mismatched_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Read previously exported mismatched order IDs."""
    return read_export(spark, folder, declare(orderid=TEXT))
