"""Incremental merges that update tables without rereading historical source rows."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.logic import is_true
from lendlake.functions.money import total
from lendlake.operators.dedupe import merge_duplicates
from lendlake.operators.spells import build_spells
from lendlake.plans import ledger
from lendlake.plans.participation import compute_monthly_participation
from lendlake.rules import LedgerRules
from lendlake.session import checkpoint
from lendlake.sources.keyed import KeyedTable
from lendlake.sources.parquet import ParquetTable

log = logging.getLogger(__name__)

CLIENT_ATTRIBUTES = ("account_name", "client_grade", "industry")


def merge_client_dimension(tape_df: DataFrame, dimension: KeyedTable) -> int:
    """Merge tape snapshots into the SCD Type 2 client dimension, closing superseded versions.

    Snapshots on or before a client's last merged date are skipped, making the merge idempotent.
    Correcting or backfilling those dates requires a rebuild, so the number of skipped client-days
    is logged and returned.
    """
    valid_df = tape_df.filter(F.col("contracthostid").isNotNull())
    snapshots_df = checkpoint(
        merge_duplicates(valid_df, ["contracthostid", "as_of_date"], CLIENT_ATTRIBUTES)
    )
    dimension.recover()
    current_df = dimension.read_keys(snapshots_df).filter("is_current")
    skipped_count = (
        snapshots_df.join(current_df, "contracthostid")
        .filter("as_of_date <= last_seen")
        .count()
    )
    if skipped_count:
        log.warning(
            "%d client days are no later than the last merged and were ignored",
            skipped_count,
        )
    dimension.merge(snapshots_df, _extend_versions)
    return skipped_count


def _extend_versions(versions: DataFrame, days: DataFrame) -> DataFrame:
    watermarks_df = versions.filter("is_current").select("contracthostid", "last_seen")
    new_snapshots_df = (
        days.join(watermarks_df, "contracthostid", "left")
        .filter(~is_true(F.col("as_of_date") <= F.col("last_seen")))
        .drop("last_seen")
    )
    # A version can be reconstructed from its first and last snapshot dates alone.
    boundary_dates = F.explode(
        F.array_distinct(F.array("valid_from", "last_seen"))
    ).alias("as_of_date")
    existing_snapshots_df = versions.select(
        "contracthostid", boundary_dates, *CLIENT_ATTRIBUTES
    )
    history_df = build_spells(
        existing_snapshots_df.unionByName(new_snapshots_df),
        "contracthostid",
        "as_of_date",
        CLIENT_ATTRIBUTES,
    )
    return history_df.withColumn("is_current", F.col("valid_to").isNull())


def merge_daily_cash(
    txns_df: DataFrame,
    codes_df: DataFrame,
    subtotals_table: KeyedTable,
    totals_table: ParquetTable,
    rules: LedgerRules = LedgerRules(),
) -> None:
    """Update the daily cash totals from ``txns_df``, which must contain complete posting days.

    Subtotals by posting date and transaction date are upserted into ``subtotals_table``, so
    repeated or overlapping loads never double-count, and late postings correct the original
    transaction date. Both tables grow with the date range rather than transaction volume.
    """
    subtotals_df = (
        ledger.filter_cash_txns(txns_df, codes_df, rules)
        .groupBy(*subtotals_table.keys)
        .agg(
            F.count("*").alias("txn_count"),
            total("transaction_amount").alias("amount"),
            F.count_if(F.col("gl_date") > F.col("transaction_date")).alias(
                "late_count"
            ),
        )
    )
    subtotals_table.upsert(subtotals_df)
    totals_table.overwrite(
        subtotals_table.read()
        .groupBy("transaction_date", "transaction_code")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            total("amount").alias("amount"),
            F.sum("late_count").alias("late_count"),
        )
    )


def load_participation(
    employees_df: DataFrame, table: ParquetTable, first_day: date, last_day: date
) -> None:
    """Overwrite only the monthly partitions covering ``first_day`` through ``last_day``."""
    month_indices = range(
        first_day.year * 12 + first_day.month - 1, last_day.year * 12 + last_day.month
    )
    months = [date(index // 12, index % 12 + 1, 1) for index in month_indices]
    table.update(months, lambda _: compute_monthly_participation(employees_df, months))
