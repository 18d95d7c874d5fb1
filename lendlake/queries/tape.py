"""Queries that inspect, derive and validate the loan tape and load its history tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from lendlake.jobs import tape_loads
from lendlake.plans import tape
from lendlake.plans.derivation import DESCRIPTIVE_SOURCES, SOURCES, derive_tape_day
from lendlake.queries.defaults import REPORT_COLUMNS, RUN_DATE
from lendlake.queries.sql_parts import (
    DEDUPLICATED_TAPE_CTE,
    REPORT_COLUMN_LIST,
    cents,
    month,
)
from lendlake.rules import get_snapshot_day
from lendlake.schemas import TAPE
from lendlake.sources.folders import read_table, read_tables, get_table_path
from lendlake.warehouse import Warehouse

LATEST_ROWS_VIEW = "latest_tape_rows"
DERIVED_DAY_VIEW = "derived_tape_day"


def latest_tape_row_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest tape row per order, with all columns in the ``latest_tape_rows`` view."""
    latest_df = tape.latest_rows(read_table(spark, folder, "tape_daily"))
    latest_df.createOrReplaceTempView(LATEST_ROWS_VIEW)
    return spark.table(LATEST_ROWS_VIEW).select(*REPORT_COLUMNS)


LATEST_TAPE_ROW_PER_ORDER_SQL = f"""
SELECT {REPORT_COLUMN_LIST} FROM tape_daily
QUALIFY 1 = row_number() OVER (
    PARTITION BY orderid ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in TAPE.names)})
"""


def most_delinquent_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most overdue orders in each daily snapshot."""
    return tape.get_most_delinquent_orders(read_table(spark, folder, "tape_daily"))


MOST_DELINQUENT_PREVIEW_SQL = """
SELECT as_of_date,
    row_number() OVER (PARTITION BY as_of_date ORDER BY
        pcpddays DESC, spv DESC NULLS FIRST, orderid, contracthostid NULLS LAST)::INT AS position,
    orderid, contracthostid, pcpddays, spv
FROM (SELECT DISTINCT as_of_date, orderid, contracthostid, pcpddays, spv FROM tape_daily)
WHERE pcpddays IS NOT NULL
QUALIFY position <= 20
"""


def tape_snapshot_diff(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return orders added, removed or changed between the run's snapshot and the previous day."""
    snapshot_day = get_snapshot_day(run_date)
    return tape.diff_snapshots(
        read_table(spark, folder, "tape_daily"),
        snapshot_day - timedelta(days=1),
        snapshot_day,
    )


TAPE_SNAPSHOT_DIFF_SQL = f"""
WITH {DEDUPLICATED_TAPE_CTE},
compared AS (
    SELECT orderid, o.spv AS spv_old, n.spv AS spv_new,
        CASE WHEN o.as_of_date IS NULL THEN 'added' WHEN n.as_of_date IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
        concat_ws(',',
            if(o.contractstate IS DISTINCT FROM n.contractstate, 'contractstate', NULL),
            if(o.soldamt IS DISTINCT FROM n.soldamt, 'soldamt', NULL),
            if(o.soldpool IS DISTINCT FROM n.soldpool, 'soldpool', NULL),
            if(o.soldto IS DISTINCT FROM n.soldto, 'soldto', NULL),
            if(o.spv IS DISTINCT FROM n.spv, 'spv', NULL)) AS differing
    FROM (FROM merged WHERE as_of_date = DATE '2024-01-29') o
    FULL JOIN (FROM merged WHERE as_of_date = DATE '2024-01-30') n USING (orderid)
)
SELECT orderid, change, if(change = 'changed', differing, NULL) AS changed_columns, spv_old, spv_new
FROM compared WHERE change <> 'changed' OR differing <> ''
"""


def sale_ownership_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's buyer and pool history with effective date ranges."""
    return tape.ownership_history(read_table(spark, folder, "tape_daily"))


SALE_OWNERSHIP_HISTORY_SQL = f"""
WITH {DEDUPLICATED_TAPE_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY orderid ORDER BY as_of_date)
        - row_number() OVER (PARTITION BY orderid, soldto, soldpool ORDER BY as_of_date) AS run
    FROM merged
)
SELECT orderid, min(as_of_date) AS valid_from, soldto, soldpool, max(as_of_date) AS last_seen,
    lead(min(as_of_date)) OVER (PARTITION BY orderid ORDER BY min(as_of_date)) AS valid_to,
    count(*) AS snapshots
FROM numbered GROUP BY orderid, soldto, soldpool, run
"""


def daily_tape_derivation(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Derive the snapshot from contracts, ledger and preloads as the ``derived_tape_day`` view."""
    source_dfs = read_tables(spark, folder, *SOURCES)
    descriptive_dfs = read_tables(spark, folder, *DESCRIPTIVE_SOURCES)
    derived_df = derive_tape_day(
        *source_dfs, get_snapshot_day(run_date), *descriptive_dfs
    )
    derived_df.createOrReplaceTempView(DERIVED_DAY_VIEW)
    return spark.table(DERIVED_DAY_VIEW)


def tape_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine tape rows that fail validation and count the failures per day."""
    raw_df = spark.read.parquet(get_table_path(folder, "tape_daily"))
    return tape_loads.validate_tape(
        raw_df, Warehouse.scratch(spark).table("tape_validated")
    )


TAPE_VALIDATION_SQL = f"""
WITH checked AS (
    SELECT as_of_date,
        count(*) OVER (PARTITION BY as_of_date, orderid) > 1 AS repeated,
        contracthostid IS NULL OR pcpddays IS NULL OR empstatus IS NULL OR spv IS NULL AS missing,
        (soldto IS NULL)::INT + (soldpool IS NULL)::INT + (soldamt IS NULL)::INT IN (1, 2) AS part,
        {cents("balance")} <> {cents("original")} + {cents("adjusted_total")}
            - {cents("credited_total")} - {cents("applied_total")} AS broken
    FROM tape_daily
)
SELECT as_of_date, count(*) AS row_count,
    count(*) FILTER (repeated) AS repeated_key, count(*) FILTER (missing) AS missing_input,
    count(*) FILTER (part) AS partial_sale, count(*) FILTER (broken) AS balance_break,
    count(*) FILTER (repeated OR missing OR part OR broken) AS quarantined_rows,
    row_count - quarantined_rows AS clean_rows
FROM checked GROUP BY as_of_date
"""


def monthly_tape_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the monthly tape table with the last snapshot of each calendar month."""
    monthly_table = Warehouse.scratch(spark).table("tape_monthly")
    tape_loads.load_monthly_tape(read_table(spark, folder, "tape_daily"), monthly_table)
    return monthly_table.read().select("tape_month", *REPORT_COLUMNS)


MONTHLY_TAPE_LOAD_SQL = f"""
SELECT {month("as_of_date")} AS tape_month, {REPORT_COLUMN_LIST}
FROM (SELECT DISTINCT * FROM tape_daily)
WHERE as_of_date IN (SELECT max(as_of_date) FROM tape_daily GROUP BY {month("as_of_date")})
"""


def tape_backfill(
    spark: SparkSession, folder: str, pause_after: date = date(2023, 12, 31)
) -> DataFrame:
    """Backfill the tape history in two runs: through ``pause_after``, then the remaining days."""
    warehouse = Warehouse.scratch(spark)
    input_dfs = read_tables(spark, folder, "tape_daily", "preload_imports")
    output_tables = warehouse.table("tape_daily"), warehouse.table(
        "tape_backfilled_days"
    )
    tape_loads.backfill_tape(*input_dfs, *output_tables, last_day=pause_after)
    return tape_loads.backfill_tape(*input_dfs, *output_tables)


TAPE_BACKFILL_SQL = """
WITH days AS (
    SELECT as_of_date, sum(copies)::BIGINT AS source_rows, count(*) AS distinct_rows,
        (SELECT count(*) FROM preload_imports WHERE imp_date = as_of_date + 1) AS preload_rows
    FROM (SELECT *, count(*) AS copies FROM tape_daily GROUP BY ALL) GROUP BY as_of_date
)
SELECT as_of_date, preload_rows, source_rows,
    if(preload_rows > 0, 'loaded', 'no_preloads') AS status,
    if(preload_rows > 0, distinct_rows, 0) AS published_rows
FROM days
"""
