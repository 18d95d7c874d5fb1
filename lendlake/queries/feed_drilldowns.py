"""Drill-down queries on contracts, the change feed and imports, for debugging failed checks."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.dates import elapsed_seconds, outside_hours
from lendlake.operators.dedupe import keep_latest
from lendlake.operators.running import running_totals
from lendlake.operators.sets import combine_summaries, union_all
from lendlake.plans import contracts, monitoring
from lendlake.queries.defaults import NOW, RUN_DATE
from lendlake.queries.reconciliation import read_snapshot
from lendlake.queries.sql_parts import (
    CHANGE_TIME_EXPR,
    DEDUCTIONS_CTE,
    MODIFICATION_FLAG_EXPR,
    TAPE_DAY_CTE,
)
from lendlake.schemas import CONTRACT_AMOUNTS
from lendlake.sources.folders import read_table, read_tables

_LOADED_TABLES = (
    "tape_daily",
    "preload_imports",
    "contract_master",
    "contract_stage",
    "loan_txns",
)


def table_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count of each table that the daily run depends on."""
    return union_all(
        read_table(spark, folder, name).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in _LOADED_TABLES
    )


TABLE_SIZES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in _LOADED_TABLES
)


def latest_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest snapshot date, import date and arrival time to show which load lags."""
    tape, preloads = read_tables(spark, folder, "tape_daily", "preload_imports")
    latest_snapshot = tape.agg(F.max("as_of_date").alias("as_of_date"))
    latest_import = preloads.agg(
        *(F.max(name).alias(name) for name in ("imp_date", "received_at"))
    )
    return combine_summaries([latest_snapshot, latest_import])


LATEST_LOADS_SQL = """
SELECT (SELECT max(as_of_date) FROM tape_daily) AS as_of_date, max(imp_date) AS imp_date,
    max(received_at) AS received_at
FROM preload_imports
"""


def preloads_per_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Count imported preloads per snapshot date."""
    return monitoring.count_preloads_per_snapshot(
        read_table(spark, folder, "preload_imports")
    )


PRELOADS_PER_SNAPSHOT_SQL = """
SELECT imp_date - 1 AS as_of_date, count(*) AS preload_rows
FROM preload_imports WHERE imp_date IS NOT NULL GROUP BY ALL
"""


def largest_preloads(spark: SparkSession, folder: str, limit: int = 20) -> DataFrame:
    """Return the largest imported preloads. Check these first when totals do not reconcile."""
    preloads = read_table(spark, folder, "preload_imports")
    tie_breakers = map(F.asc_nulls_last, ("orderid", "imp_date", "received_at"))
    return preloads.orderBy(F.desc_nulls_last("preloads"), *tie_breakers).limit(limit)


LARGEST_PRELOADS_SQL = """
FROM preload_imports ORDER BY preloads DESC NULLS LAST, orderid, imp_date, received_at LIMIT 20
"""


def stage_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Rank staged contracts within each contract state by change time, descending, nulls first."""
    stage = read_table(spark, folder, "contract_stage")
    ranked = running_totals(
        stage.select("contractstate", "orderid", "cdc_field"),
        ["contractstate"],
        [F.desc_nulls_first("cdc_field"), F.asc("orderid")],
        {"position": F.lit(1)},
    )
    return ranked.orderBy(F.asc_nulls_last("contractstate"), "position")


STAGE_CHANGE_LOG_SQL = """
SELECT contractstate, orderid, cdc_field, row_number() OVER (
    PARTITION BY contractstate ORDER BY cdc_field DESC NULLS FIRST, orderid) AS position
FROM contract_stage ORDER BY contractstate NULLS LAST, position
"""


def stage_row_ages(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Return the seconds elapsed since each staged contract was last loaded."""
    age = elapsed_seconds(F.col("loaded_at"), now).alias("age_seconds")
    return read_table(spark, folder, "contract_stage").select(
        "orderid", "loaded_at", age
    )


STAGE_ROW_AGES_SQL = """
SELECT orderid, loaded_at,
    date_sub('second', loaded_at, TIMESTAMP '2024-01-31 13:00:00') AS age_seconds
FROM contract_stage
"""


def stage_rows_on_tape(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the staged contracts that appear in the run's tape snapshot."""
    snapshot_keys = read_snapshot(spark, folder, run_date).select("orderid")
    return contracts.filter_by_keys(
        read_table(spark, folder, "contract_stage"), snapshot_keys
    )


STAGE_ROWS_ON_TAPE_SQL = (
    f"WITH {TAPE_DAY_CTE} FROM contract_stage SEMI JOIN tape_day USING (orderid)"
)


def last_message_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the change feed, keeping the latest arrival per key even if it is invalid."""
    feed = read_table(spark, folder, "contract_feed")
    return keep_latest(feed, ["msg_key"], ["arrived_at", "msg_offset"])


LAST_MESSAGE_PER_KEY_SQL = """
SELECT DISTINCT ON (msg_key) * FROM contract_feed ORDER BY msg_key, arrived_at DESC, msg_offset DESC
"""


def messages_outside_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return messages that were delayed because they arrived outside the load window."""
    feed = read_table(spark, folder, "contract_feed").drop("payload")
    return feed.filter(outside_hours(F.col("arrived_at")))


MESSAGES_OUTSIDE_HOURS_SQL = """
SELECT msg_offset, arrived_at, msg_key FROM contract_feed
WHERE isodow(arrived_at) > 5 OR arrived_at::TIME >= TIME '22:31:00'
"""


def sale_register(spark: SparkSession, folder: str) -> DataFrame:
    """Return each contract's sale from the system of record, with buyer-facing column names."""
    return read_table(spark, folder, "contract_master").select(
        "orderid",
        F.col("soldto").alias("buyer"),
        F.col("soldpool").alias("pool"),
        F.col("soldamt").alias("price"),
        F.col("solddate").alias("sold_on"),
        F.lit("source").alias("layer"),
    )


SALE_REGISTER_SQL = """
SELECT orderid, soldto AS buyer, soldpool AS pool, soldamt AS price, solddate AS sold_on,
    'source' AS layer
FROM contract_master
"""


def contract_stamps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each contract's update and creation timestamps, filling nulls as the extract does."""
    timestamps = (
        contracts.or_unknown_time(name).alias(name) for name in contracts.CHANGE_STAMPS
    )
    return read_table(spark, folder, "contract_master").select("orderid", *timestamps)


CONTRACT_STAMPS_SQL = """
SELECT orderid, coalesce(nightlyupdate, TIMESTAMP '2001-01-01') AS nightlyupdate,
    coalesce(creationdate, TIMESTAMP '2001-01-01') AS creationdate
FROM contract_master
"""


def contract_change_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each contract's CDC timestamp, which determines the poll that extracts it."""
    cdc_timestamp = contracts.change_timestamp().alias("cdc_field")
    return read_table(spark, folder, "contract_master").select("orderid", cdc_timestamp)


CONTRACT_CHANGE_TIMES_SQL = (
    f"SELECT orderid, {CHANGE_TIME_EXPR} AS cdc_field FROM contract_master"
)


def contracts_with_feed_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return contracts with amounts cast to double for comparison with the change feed."""
    return contracts.cast_amounts_to_double(
        read_table(spark, folder, "contract_master")
    )


CONTRACTS_WITH_FEED_AMOUNTS_SQL = f"""
SELECT * REPLACE ({", ".join(f"{name}::VARCHAR::DOUBLE AS {name}" for name in CONTRACT_AMOUNTS)})
FROM contract_master
"""


def contract_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Return long contract IDs as strings to avoid precision loss in tools that use doubles."""
    string_ids = (F.col(name).cast("string") for name in ("invoice_no", "legacy_ref"))
    return read_table(spark, folder, "contract_master").select(
        "orderid", "contractid", *string_ids
    )


CONTRACT_IDENTIFIERS_SQL = """
SELECT orderid, contractid, invoice_no::VARCHAR AS invoice_no, legacy_ref::VARCHAR AS legacy_ref
FROM contract_master
"""


def modification_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag contracts whose terms were ever modified. The tape's own flag lags behind this one."""
    inputs = read_tables(spark, folder, "contract_master", "contract_activity")
    return contracts.build_change_records(*inputs).select("orderid", "modification_flg")


MODIFICATION_FLAGS_SQL = f"""
SELECT orderid, {MODIFICATION_FLAG_EXPR} AS modification_flg FROM contract_master
"""


def first_deduction_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date each contract's first deduction was sent, or null if there is none."""
    source, activity = read_tables(
        spark, folder, "contract_master", "contract_activity"
    )
    return source.select("orderid").join(
        contracts.first_deductions(activity), "orderid", "left"
    )


FIRST_DEDUCTION_DATES_SQL = f"""
WITH {DEDUCTIONS_CTE}
SELECT orderid, first_ded_date FROM contract_master LEFT JOIN deductions USING (orderid)
"""
