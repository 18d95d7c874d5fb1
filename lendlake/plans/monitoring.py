"""Load and feed monitoring checks. Each returns status rows; callers pass in the current time."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.dates import (
    timestamp_at,
    compact_date,
    elapsed_seconds,
    outside_hours,
    timestamp_literal,
)
from lendlake.functions.logic import is_true
from lendlake.functions.money import cents, total, sum_or_null
from lendlake.functions.text import preview
from lendlake.operators.sets import combine_summaries, union_all
from lendlake.rules import TAPE_KEY, LoadSchedule


def preload_totals(preloads: DataFrame) -> DataFrame:
    """Return the row count, total amount and last arrival time per import. Supports streaming."""
    return preloads.groupBy("imp_date").agg(
        F.count("*").alias("cnt"),
        sum_or_null("preloads").alias("preload_amt"),
        F.max("received_at").alias("last_received"),
    )


def count_preloads_per_snapshot(preloads: DataFrame) -> DataFrame:
    """Count preload rows per snapshot date, which is the day before their import date."""
    imports = preloads.filter(F.col("imp_date").isNotNull())
    return imports.groupBy(F.date_sub("imp_date", 1).alias("as_of_date")).agg(
        F.count("*").alias("preload_rows")
    )


def reconcile_preload_totals(
    preloads: DataFrame, tape: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Reconcile each import's total with the tape. ``tolerance`` is a fraction of that total."""

    def aggregate_totals(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("imp_date").agg(
            F.count("*").alias(f"{prefix}_rows"),
            total("preloads").alias(f"{prefix}_amt"),
        )

    source_totals = aggregate_totals(
        preloads.filter(F.col("imp_date").isNotNull()), "source"
    )
    tape_totals = aggregate_totals(
        tape.withColumn("imp_date", F.date_add("as_of_date", 1)), "tape"
    )
    difference = cents(F.col("source_amt") - F.col("tape_amt"))
    return combine_summaries([source_totals, tape_totals], ["imp_date"]).withColumns(
        {
            "diff_amt": difference,
            "in_range": is_true(
                F.abs(difference) <= F.abs("source_amt") * F.lit(tolerance)
            ),
        }
    )


def check_preload_timeliness(
    preloads: DataFrame, schedule: LoadSchedule = LoadSchedule()
) -> DataFrame:
    """Report how much of each import arrived after its deadline or outside load hours."""
    received_at = F.col("received_at")
    is_late = received_at > timestamp_at("imp_date", schedule.preloads_due)
    imports = preloads.filter(F.col("imp_date").isNotNull())
    return imports.groupBy("imp_date").agg(
        F.count("*").alias("row_count"),
        F.min(received_at).alias("first_received"),
        F.max(received_at).alias("last_received"),
        F.count_if(is_late).alias("late_rows"),
        total("preloads", where=is_late).alias("late_amt"),
        F.count_if(outside_hours(received_at, schedule)).alias("outside_hours_rows"),
    )


def check_freshness(tape: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Check whether the latest snapshot is dated exactly one day before each run date.

    A tape that is empty or has a future-dated snapshot is not considered fresh.
    """
    latest = tape.agg(F.max("as_of_date").alias("latest_as_of_date"))
    days_behind = F.datediff(F.date_sub("run_date", 1), "latest_as_of_date")
    return latest.withColumn("run_date", F.explode(F.lit(list(run_dates)))).select(
        "run_date",
        "latest_as_of_date",
        compact_date("latest_as_of_date").alias("latest_text"),
        days_behind.alias("days_behind"),
        is_true(days_behind == 0).alias("is_fresh"),
    )


def find_missing_snapshots(
    tape: DataFrame,
    preloads: DataFrame,
    end_date: date,
    daily_from: date,
    schedule: LoadSchedule = LoadSchedule(),
) -> DataFrame:
    """Return missing snapshot dates with their adjacent snapshots and preload row counts.

    From ``daily_from`` onwards, a snapshot is expected for the day before each load day. Before
    that, only month-end snapshots are expected.
    """
    # Safe to collect into one array: the number of dates is bounded regardless of tape size.
    snapshot_dates = tape.select("as_of_date").distinct()
    sorted_dates = snapshot_dates.agg(
        F.sort_array(F.collect_list("as_of_date")).alias("previous_snapshot")
    )
    next_dates = F.slice("previous_snapshot", 2, F.size("previous_snapshot")).alias(
        "next_snapshot"
    )
    snapshot_pairs = sorted_dates.select(
        F.inline(F.arrays_zip("previous_snapshot", next_dates))
    )

    gap_start = F.date_add("previous_snapshot", 1)
    gap_end = F.least(F.date_sub("next_snapshot", 1), F.lit(end_date))
    missing_date = F.col("missing_date")
    is_expected = F.when(
        missing_date < daily_from, missing_date == F.last_day(missing_date)
    ).otherwise(F.weekday(F.date_add(missing_date, 1)).isin(*schedule.weekdays))
    preload_counts = count_preloads_per_snapshot(preloads).withColumnRenamed(
        "as_of_date", "missing_date"
    )
    missing = (
        snapshot_pairs.filter(gap_start <= gap_end)
        .select(F.explode(F.sequence(gap_start, gap_end)).alias("missing_date"), "*")
        .filter(is_expected)
        .join(preload_counts, "missing_date", "left")
    )
    return missing.withColumn("preload_rows", F.zeroifnull("preload_rows"))


def detect_duplicate_loads(tape: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Check each snapshot for excess rows, duplicate orders and conflicting duplicates.

    Duplicates are compared by a 64-bit hash of their non-key columns to avoid shuffling wide
    rows. A hash collision makes two different rows compare equal with probability 2 ** -64.
    """
    # xxhash64 skips nulls, so hash each column's null indicator as well.
    value_columns = [name for name in tape.columns if name not in TAPE_KEY]
    row_hash = F.xxhash64(*value_columns, *map(F.isnull, value_columns))
    orders = (
        tape.select(*TAPE_KEY, row_hash.alias("print"))
        .groupBy(*TAPE_KEY)
        .agg(
            F.count("*").alias("copies"),
            (F.min("print") != F.max("print")).alias("conflicting"),
        )
    )
    row_count = F.sum("copies")
    order_count = F.count("*")
    return orders.groupBy("as_of_date").agg(
        row_count.alias("row_count"),
        order_count.alias("order_count"),
        (row_count - order_count).alias("extra_rows"),
        F.count_if("conflicting").alias("conflicting_orders"),
        (row_count > max_rows).alias("over_limit"),
        (row_count > order_count).alias("has_duplicates"),
    )


@dataclass(frozen=True)
class MonitoredFeed:
    """A table monitored for freshness, with its maximum allowed lag."""

    name: str
    rows: DataFrame
    time_column: str
    allowance: timedelta


def compute_feed_lag(feeds: Iterable[MonitoredFeed], now: datetime) -> DataFrame:
    """Compute the lag between each feed's latest row and ``now``. An empty feed fails the check."""
    latest_per_feed = union_all(
        feed.rows.agg(
            F.lit(feed.name).alias("feed"),
            F.max(feed.time_column).alias("newest_at"),
            F.lit(feed.allowance.total_seconds()).cast("long").alias("allowed_seconds"),
        )
        for feed in feeds
    )
    lag = elapsed_seconds(F.col("newest_at"), now)
    return latest_per_feed.select(
        "feed",
        "newest_at",
        lag.alias("lag_seconds"),
        "allowed_seconds",
        is_true(lag <= F.col("allowed_seconds")).alias("within_allowance"),
    )


def recent_arrivals(
    feed: DataFrame, now: datetime, window: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Return deduplicated messages from the last ``window``, to confirm a re-extract arrived."""
    arrived_at = F.col("arrived_at")
    recent = feed.filter(
        (arrived_at > timestamp_literal(now - window))
        & (arrived_at <= timestamp_literal(now))
    )
    messages = recent.groupBy(*feed.columns).agg(F.count("*").alias("deliveries"))
    return messages.withColumn("age_seconds", elapsed_seconds(arrived_at, now))


def find_long_running_sessions(
    session_log: DataFrame, now: datetime, preview_length: int = 100
) -> DataFrame:
    """Return non-idle database sessions ordered by descending duration, nulls first."""
    active_sessions = session_log.filter(F.col("state") != "idle").select(
        "pid",
        "usename",
        "state",
        "query_start",
        elapsed_seconds(F.col("query_start"), now).alias("duration_seconds"),
        preview("query", preview_length).alias("query_preview"),
    )
    return active_sessions.orderBy(F.desc_nulls_first("duration_seconds"))
