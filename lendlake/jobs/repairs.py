"""Single-day repairs of the tape history. Each repair reads and writes only that partition."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.dates import timestamp_literal
from lendlake.jobs.errors import CheckFailed
from lendlake.operators.dedupe import keep_latest
from lendlake.operators.joins import flag_presence, lookup_join
from lendlake.plans.contracts import change_timestamp, filter_by_keys
from lendlake.plans.reconciliation import (
    mismatched_orders,
    select_sale_fields,
    classify_stage_upserts,
)
from lendlake.plans.tape import filter_by_day
from lendlake.rules import SALE_FIELDS, get_snapshot_day
from lendlake.schemas import LONG, TEXT, declare
from lendlake.session import checkpoint
from lendlake.sources.keyed import KeyedTable
from lendlake.sources.parquet import ParquetTable

log = logging.getLogger(__name__)

_REPAIR_PLAN_SCHEMA = declare(orderid=TEXT, tape_rows_before=LONG, stage_action=TEXT)


@dataclass(frozen=True)
class RowCounts:
    """Row counts of a partition before and after a repair."""

    before: int
    after: int


def back_up_day(history: ParquetTable, backup: ParquetTable, day: date) -> bool:
    """Copy a day's partition to ``backup``. Return False if it is empty or a backup exists."""
    history.recover()
    day_df = history.read_partition(day)
    return not day_df.isEmpty() and backup.write_partition_once(day, day_df)


def move_day_to_backup(history: ParquetTable, backup: ParquetTable, day: date) -> None:
    """Move a day's partition to ``backup``, failing if an existing backup lacks any of its rows."""
    if not back_up_day(history, backup, day):
        missing_from_backup = history.read_partition(day).exceptAll(
            backup.read_partition(day)
        )
        if not missing_from_backup.isEmpty():
            raise CheckFailed(
                f"{backup.path} holds another version of {day}; use a new backup"
            )
    history.clear_partition(day)
    log.info("withdrew %s into %s", day, backup.path)


def repair_duplicates(
    history: ParquetTable, backup: ParquetTable, day: date
) -> RowCounts:
    """Undo a double load: back up the partition, then deduplicate to one intact row per order."""
    back_up_day(history, backup, day)
    return _rewrite_day(history, day, lambda df: keep_latest(df, ["orderid"]))


def delete_orders(history: ParquetTable, day: date, keys: DataFrame) -> RowCounts:
    """Delete the orders in ``keys`` from a day's partition."""
    return _rewrite_day(
        history, day, lambda df: _filter_by_order_ids(df, keys, "left_anti")
    )


def insert_orders(
    history: ParquetTable, day: date, keys: DataFrame, new_df: DataFrame
) -> RowCounts:
    """Insert rows from ``new_df`` for the orders in ``keys`` that are not yet in the partition."""
    history.recover()
    missing_keys = keys.join(
        history.read_partition(day).select("orderid").distinct(), "orderid", "anti"
    )
    return replace_orders(history, day, missing_keys, new_df)


def replace_orders(
    history: ParquetTable, day: date, keys: DataFrame, new_df: DataFrame
) -> RowCounts:
    """Replace a day's rows for the orders in ``keys`` with the matching rows from ``new_df``.

    The delete and insert run as a single update, so an interruption cannot lose an order.
    """
    keys = checkpoint(keys)
    inserted = _filter_by_order_ids(filter_by_day(new_df, day), keys, "left_semi")
    return _rewrite_day(
        history,
        day,
        lambda df: _filter_by_order_ids(df, keys, "left_anti").unionByName(inserted),
    )


def repair_mismatches(
    history: ParquetTable, source: DataFrame, day: date, keys: DataFrame | None = None
) -> RowCounts:
    """Update a day's sale fields from the system of record for the orders in ``keys``.

    ``keys`` defaults to the currently mismatched orders.
    """
    history.recover()
    day_df = history.read_partition(day)
    if keys is None:
        keys = mismatched_orders(day_df, source)
    sales = checkpoint(filter_by_keys(select_sale_fields(source), keys))
    return replace_orders(history, day, sales, _with_sale_fields(day_df, sales))


def reconcile_and_repair(
    history: ParquetTable,
    stage: KeyedTable,
    source: DataFrame,
    now: datetime,
    plan_folder: str,
) -> DataFrame:
    """Find yesterday's mismatches, re-extract them into staging, repair the tape and verify it.

    The repair plan is saved to ``plan_folder`` before any data changes. All later steps are
    idempotent, so a restart with the same folder completes the same repair and returns the same
    report, with one row per repaired order.
    """
    day = get_snapshot_day(now.date())
    history.recover()
    stage.recover()
    plan = ParquetTable(history.spark, plan_folder, _REPAIR_PLAN_SCHEMA)
    if not plan.is_complete():
        plan.overwrite(_plan_repair(history.read_partition(day), stage.read(), source))
    keys = plan.read().select("orderid")

    # Correcting a sale does not advance the CDC timestamp, so upsert the extract unconditionally.
    metadata_columns = {
        "cdc_field": change_timestamp(),
        "loaded_at": timestamp_literal(now),
        "msg_offset": F.lit(None).cast(LONG),
    }
    stage.upsert(filter_by_keys(source, keys).withColumns(metadata_columns))

    staged_sales = select_sale_fields(filter_by_keys(stage.read(), keys))
    corrected = keep_latest(
        _with_sale_fields(history.read_partition(day), staged_sales), ["orderid"]
    )
    replace_orders(history, day, keys, corrected)

    repaired = history.read_partition(day)
    mismatches = checkpoint(mismatched_orders(repaired, source))
    if count := mismatches.count():
        raise CheckFailed(
            f"{count} orders of {day} still differ from the system of record"
        )
    return _build_repair_report(plan.read(), repaired, mismatches)


def _plan_repair(day_df: DataFrame, stage: DataFrame, source: DataFrame) -> DataFrame:
    contracts = filter_by_keys(source, mismatched_orders(day_df, source))
    row_counts = day_df.groupBy("orderid").agg(F.count("*").alias("tape_rows_before"))
    return classify_stage_upserts(stage, contracts).join(row_counts, "orderid")


def _build_repair_report(
    plan: DataFrame, repaired: DataFrame, mismatches: DataFrame
) -> DataFrame:
    order_summary = repaired.groupBy("orderid").agg(
        F.count("*").alias("tape_rows_after"),
        *(F.max(name).alias(name) for name in SALE_FIELDS),
    )
    report = plan.join(order_summary, "orderid", "left").select(
        "orderid",
        "tape_rows_before",
        F.zeroifnull("tape_rows_after").alias("tape_rows_after"),
        "stage_action",
        *SALE_FIELDS,
    )
    return flag_presence(report, mismatches, ["orderid"], "still_differs")


def _filter_by_order_ids(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    return lookup_join(df, keys.select("orderid").distinct(), ["orderid"], how)


def _with_sale_fields(df: DataFrame, sales: DataFrame) -> DataFrame:
    """Keep only the orders in ``sales`` and overwrite their sale fields from it, nulls included."""
    return lookup_join(df.drop(*SALE_FIELDS), sales, ["orderid"], "inner")


def _rewrite_day(
    history: ParquetTable, day: date, transform: Callable[[DataFrame], DataFrame]
) -> RowCounts:
    history.recover()
    count_before = history.read_partition(day).count()
    history.update([day], transform)
    counts = RowCounts(count_before, history.read_partition(day).count())
    log.info("%s had %d rows and now has %d", day, counts.before, counts.after)
    return counts
