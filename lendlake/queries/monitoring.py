"""Data quality and freshness checks for loads and feeds."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lendlake.plans import monitoring, sketches
from lendlake.queries.defaults import NOW, RUN_DATE
from lendlake.queries.sql_parts import total
from lendlake.rules import get_snapshot_day
from lendlake.sources.folders import read_table, read_tables


def preload_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the preload row count and total amount for each import date."""
    totals = monitoring.preload_totals(read_table(spark, folder, "preload_imports"))
    return totals.drop("last_received")


PRELOAD_CONTROL_TOTALS_SQL = """
SELECT imp_date, count(*) AS cnt, sum(preloads)::DECIMAL(28, 2) AS preload_amt
FROM preload_imports GROUP BY ALL
"""


def preload_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each import's preload total against the tape, with a 1% tolerance."""
    inputs = read_tables(spark, folder, "preload_imports", "tape_daily")
    return monitoring.reconcile_preload_totals(*inputs)


PRELOAD_DIFFERENCE_SQL = f"""
WITH imported AS (
    SELECT imp_date, count(*) AS source_rows, {total("preloads")} AS source_amt
    FROM preload_imports WHERE imp_date IS NOT NULL GROUP BY ALL
),
published AS (
    SELECT as_of_date + 1 AS imp_date, count(*) AS tape_rows, {total("preloads")} AS tape_amt
    FROM tape_daily GROUP BY ALL
)
SELECT *, (source_amt - tape_amt)::DECIMAL(28, 2) AS diff_amt,
    (100 * abs(diff_amt) <= abs(source_amt)) IS TRUE AS in_range
FROM imported FULL JOIN published USING (imp_date)
"""


def preload_arrival_timeliness(spark: SparkSession, folder: str) -> DataFrame:
    """Count the preloads in each import that arrived late or outside the load window."""
    return monitoring.check_preload_timeliness(
        read_table(spark, folder, "preload_imports")
    )


PRELOAD_ARRIVAL_TIMELINESS_SQL = f"""
SELECT imp_date, count(*) AS row_count, min(received_at) AS first_received,
    max(received_at) AS last_received, count(*) FILTER (late) AS late_rows,
    {total("preloads", "late")} AS late_amt,
    count(*) FILTER (isodow(received_at) > 5 OR received_at::TIME >= TIME '22:31:00')
        AS outside_hours_rows
FROM (SELECT *, received_at > imp_date + TIME '12:00:00' AS late FROM preload_imports)
WHERE imp_date IS NOT NULL GROUP BY imp_date
"""


def snapshot_freshness(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Check tape freshness for runs on ``run_date``, the day before and the day after."""
    run_dates = [run_date + timedelta(days=offset) for offset in (-1, 0, 1)]
    return monitoring.check_freshness(
        read_table(spark, folder, "tape_daily"), run_dates
    )


SNAPSHOT_FRESHNESS_SQL = """
WITH runs AS (
    SELECT unnest([DATE '2024-01-30', DATE '2024-01-31', DATE '2024-02-01']) AS run_date,
        (SELECT max(as_of_date) FROM tape_daily) AS latest_as_of_date
)
SELECT *, strftime(latest_as_of_date, '%Y%m%d') AS latest_text,
    (run_date - 1 - latest_as_of_date)::INT AS days_behind, (days_behind = 0) IS TRUE AS is_fresh
FROM runs
"""


def snapshot_calendar_gaps(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    daily_from: date = date(2024, 1, 1),
) -> DataFrame:
    """Return scheduled snapshots missing from the tape, with their imported preload counts."""
    inputs = read_tables(spark, folder, "tape_daily", "preload_imports")
    return monitoring.find_missing_snapshots(
        *inputs, get_snapshot_day(run_date), daily_from
    )


SNAPSHOT_CALENDAR_GAPS_SQL = """
WITH calendar AS (
    SELECT unnest(generate_series(min(as_of_date), DATE '2024-01-30', INTERVAL 1 DAY))::DATE AS day
    FROM tape_daily
)
SELECT day AS missing_date,
    (SELECT max(as_of_date) FROM tape_daily WHERE as_of_date < day) AS previous_snapshot,
    (SELECT min(as_of_date) FROM tape_daily WHERE as_of_date > day) AS next_snapshot,
    (SELECT count(*) FROM preload_imports WHERE imp_date = day + 1) AS preload_rows
FROM calendar
WHERE if(day >= DATE '2024-01-01', dayofweek(day) <= 4, day = last_day(day))
    AND day NOT IN (SELECT as_of_date FROM tape_daily)
"""


def duplicate_load_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check each tape snapshot for signs of a duplicate load."""
    return monitoring.detect_duplicate_loads(read_table(spark, folder, "tape_daily"))


DUPLICATE_LOAD_CHECK_SQL = """
WITH versions AS (SELECT *, count(*) AS copies FROM tape_daily GROUP BY ALL),
per_order AS (
    SELECT as_of_date, sum(copies) AS copies, count(*) AS versions
    FROM versions GROUP BY as_of_date, orderid
)
SELECT as_of_date, sum(copies)::BIGINT AS row_count, count(*) AS order_count,
    row_count - order_count AS extra_rows, count(*) FILTER (versions > 1) AS conflicting_orders,
    row_count > 2000000 AS over_limit, extra_rows > 0 AS has_duplicates
FROM per_order GROUP BY as_of_date
"""


def feed_lag(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Check the lag of the order feed and staging table at ``now`` against their thresholds."""
    source, stage = read_tables(spark, folder, "contract_master", "contract_stage")
    feeds = [
        monitoring.MonitoredFeed(
            "orders", source, "creationdate", timedelta(minutes=45)
        ),
        monitoring.MonitoredFeed("stage", stage, "loaded_at", timedelta(hours=2)),
    ]
    return monitoring.compute_feed_lag(feeds, now)


FEED_LAG_SQL = """
WITH feeds AS (
    SELECT 'orders' AS feed, max(creationdate) AS newest_at, 2700 AS allowed FROM contract_master
    UNION ALL SELECT 'stage', max(loaded_at), 7200 FROM contract_stage
)
SELECT feed, newest_at,
    date_sub('second', newest_at, TIMESTAMP '2024-01-31 13:00:00') AS lag_seconds,
    allowed::BIGINT AS allowed_seconds, (lag_seconds <= allowed) IS TRUE AS within_allowance
FROM feeds
"""


def recent_arrivals(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Return the change feed messages that arrived in the 15 minutes up to ``now``."""
    return monitoring.recent_arrivals(read_table(spark, folder, "contract_feed"), now)


RECENT_ARRIVALS_SQL = """
SELECT *, count(*) AS deliveries,
    date_sub('second', arrived_at, TIMESTAMP '2024-01-31 13:00:00') AS age_seconds
FROM contract_feed
WHERE arrived_at > TIMESTAMP '2024-01-31 12:45:00' AND arrived_at <= TIMESTAMP '2024-01-31 13:00:00'
GROUP BY ALL
"""


def approx_distinct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct order and borrower counts alongside exact row counts.

    This is a low-cost check for duplicate loads.
    """
    return sketches.estimate_distinct_counts(read_table(spark, folder, "tape_daily"))


def approx_balance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of funded balance per buyer and day."""
    return sketches.estimate_balance_quantiles(read_table(spark, folder, "tape_daily"))


def approx_hot_feed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot keys in the change feed, such as a contract stuck in a resend loop."""
    return sketches.find_hot_keys(read_table(spark, folder, "contract_feed"), "msg_key")
