"""Daily, monthly and backfill jobs for loading preloads and publishing the tape.

A daily snapshot is published only if its preloads have arrived, as its balances are wrong without
them. Publishing overwrites the day's partition, so a retry cannot cause a double load.
"""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.dates import month_of
from lendlake.functions.logic import is_true
from lendlake.functions.money import sum_or_null
from lendlake.jobs.errors import CheckFailed
from lendlake.operators.dedupe import distinct_rows
from lendlake.operators.sets import combine_summaries
from lendlake.plans.monitoring import count_preloads_per_snapshot
from lendlake.plans.tape import (
    list_month_end_days,
    count_failures_per_day,
    filter_by_day,
    filter_by_days,
    list_snapshot_days,
    with_failed_rules,
)
from lendlake.rules import TAPE_KEY, LoadSchedule, get_snapshot_day
from lendlake.schemas import TAPE, require_schema
from lendlake.sources.parquet import ParquetTable

log = logging.getLogger(__name__)


def load_stage(df: DataFrame, stage: ParquetTable) -> int:
    """Overwrite ``stage`` with ``df``, reading the input once, and return the staged row count."""
    stage.overwrite(df)
    count = stage.read().count()
    log.info("staged %d rows in %s", count, stage.path)
    return count


def append_via_stage(
    df: DataFrame, stage: ParquetTable, target: ParquetTable, load_no: int
) -> int:
    """Stage a numbered load, append it to ``target`` and return the staged row count.

    The append is idempotent: a completed load is skipped and a partially written one is replaced.
    """
    count = load_stage(df, stage)
    target.write_partition_once(
        load_no, stage.read().withColumn("staged_count", F.lit(count))
    )
    return count


def require_credit_standing(day_df: DataFrame) -> None:
    """Raise if a non-empty snapshot has no row with both employment status and days past due.

    No row in such a snapshot could count as performing, so no client could be flagged delinquent.
    """
    classifiable = day_df.dropna(subset=["empstatus", "pcpddays"])
    if classifiable.isEmpty() and not day_df.isEmpty():
        raise CheckFailed(
            "no row has an employment status and days past due; nothing is published"
        )


def publish_day(
    view: DataFrame, history: ParquetTable, day: date, guard: DataFrame
) -> bool:
    """Overwrite the ``day`` partition from ``view``, or return False if ``guard`` is empty."""
    if guard.isEmpty():
        return False
    history.replace_partition(day, filter_by_day(view, day))
    return True


def load_daily_tape(
    run_time: datetime,
    preloads: DataFrame,
    view: DataFrame,
    preload_stage: ParquetTable,
    preload_table: ParquetTable,
    history: ParquetTable,
    schedule: LoadSchedule = LoadSchedule(),
) -> DataFrame:
    """Load today's preloads and, if there are any, publish yesterday's snapshot.

    Returns a one-row report computed from the stored tables. Its ``status`` is ``'loaded'``,
    ``'no_preloads'``, or ``'skipped'`` outside working hours. See :func:`require_fresh`.
    """
    run_date = run_time.date()
    day = get_snapshot_day(run_date)
    status = "skipped"
    if schedule.is_open(run_time):
        load_stage(preloads.filter(F.col("imp_date") == run_date), preload_stage)
        staged = preload_stage.read()
        preload_table.replace_partitions(staged)
        status = (
            "loaded" if publish_day(view, history, day, guard=staged) else "no_preloads"
        )
    log.info("daily load of %s: %s", day, status)

    preload_stats = preload_table.read_partition(run_date).agg(
        F.count("*").alias("preload_rows"), sum_or_null("preloads").alias("preload_amt")
    )
    history_stats = history.read().agg(
        F.count_if(F.col("as_of_date") == day).alias("day_rows"),
        F.count("*").alias("history_rows"),
        F.max("as_of_date").alias("latest_as_of_date"),
        is_true(F.max("as_of_date") == day).alias("is_fresh"),
    )
    return combine_summaries([preload_stats, history_stats]).select(
        F.lit(run_date).alias("run_date"), F.lit(status).alias("status"), "*"
    )


def require_fresh(report: DataFrame) -> None:
    """Raise if the history is stale after a run that was not skipped, so the scheduler retries."""
    run = report.first()
    if run.status != "skipped" and not run.is_fresh:
        raise CheckFailed(
            f"the tape ends on {run.latest_as_of_date} after the run of {run.run_date} "
            f"({run.status})"
        )


def backfill_tape(
    tape: DataFrame,
    preloads: DataFrame,
    history: ParquetTable,
    progress_table: ParquetTable,
    first_day: date | None = None,
    last_day: date | None = None,
    days_per_step: int = 31,
) -> DataFrame:
    """Publish distinct rows for each day in the range with preloads, and return a per-day report.

    Completed days are recorded in ``progress_table`` after each batch and skipped on restart.
    Input row counts are computed once and used both to select the days and to build the report.
    """
    if first_day:
        tape = tape.filter(F.col("as_of_date") >= first_day)
    if last_day:
        tape = tape.filter(F.col("as_of_date") <= last_day)
    daily_counts = _count_rows_by_day(tape, preloads)
    has_preloads = F.col("preload_rows") > 0
    loadable_days = {
        row.as_of_date for row in daily_counts.filter(has_preloads).collect()
    }
    pending_days = sorted(
        loadable_days.difference(list_snapshot_days(progress_table.read().dropna()))
    )
    for start in range(0, len(pending_days), days_per_step):
        batch = pending_days[start : start + days_per_step]
        history.fill_partitions(
            batch, distinct_rows(filter_by_days(tape, batch), TAPE_KEY)
        )
        progress_table.append_values([(day,) for day in batch])
        log.info("backfilled %s to %s", batch[0], batch[-1])

    published_counts = (
        history.read().groupBy("as_of_date").agg(F.count("*").alias("published_rows"))
    )
    report = combine_summaries([daily_counts, published_counts], ["as_of_date"])
    return report.filter(F.col("source_rows").isNotNull()).select(
        "as_of_date",
        F.zeroifnull("preload_rows").alias("preload_rows"),
        "source_rows",
        F.when(has_preloads, "loaded").otherwise("no_preloads").alias("status"),
        F.zeroifnull("published_rows").alias("published_rows"),
    )


def _count_rows_by_day(tape: DataFrame, preloads: DataFrame) -> DataFrame:
    """Eagerly count tape rows and preloads by day. One row per day is small enough to collect."""
    tape_counts = tape.groupBy("as_of_date").agg(F.count("*").alias("source_rows"))
    counts = tape_counts.join(
        count_preloads_per_snapshot(preloads), "as_of_date", "left"
    )
    return tape.sparkSession.createDataFrame(counts.toArrow(), counts.schema)


def load_monthly_tape(tape: DataFrame, monthly_table: ParquetTable) -> None:
    """Overwrite the partition of each month in ``tape`` with its distinct month-end rows."""
    days = list_month_end_days(tape)
    month_end_df = distinct_rows(filter_by_days(tape, days), TAPE_KEY)
    months = [day.replace(day=1) for day in days]
    monthly_table.fill_partitions(
        months, month_end_df.withColumn("tape_month", month_of("as_of_date"))
    )


def validate_tape(tape: DataFrame, target: ParquetTable) -> DataFrame:
    """Split the tape into clean and quarantined rows, and return failure counts per day.

    Both outputs are written in one pass, as the ``verdict=clean`` and ``verdict=quarantined``
    partitions of ``target``. Quarantined rows list the rules they failed.
    """
    require_schema(tape.schema, TAPE)
    verdict = F.when(F.size("failed_rules") == 0, "clean").otherwise("quarantined")
    target.overwrite(with_failed_rules(tape).withColumn("verdict", verdict))
    return count_failures_per_day(target.read())
