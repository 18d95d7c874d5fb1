"""Contract extracts from the system of record."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from lendlake.jobs import extracts
from lendlake.operators.columns import narrow_decimals
from lendlake.plans import contracts
from lendlake.queries.defaults import RUN_DATE
from lendlake.queries.reconciliation import mismatched_orders
from lendlake.queries.sql_parts import (
    CHANGE_TIME_EXPR,
    DEDUCTIONS_CTE,
    MISMATCHED_CTE,
    MODIFICATION_FLAG_EXPR,
)
from lendlake.schemas import CONTRACT_AMOUNTS
from lendlake.sources.folders import read_table, read_tables
from lendlake.streaming.contract_feed import consume_full_polls
from lendlake.streaming.runtime import StreamRun
from lendlake.warehouse import Warehouse

_SALE_COLUMNS = ("soldto", "soldamt", "solddate", "soldpool")


def _build_cast_columns_sql(**type_overrides: str) -> str:
    types = {
        "contractversion": "TINYINT",
        "numpmts": "SMALLINT",
        "invoice_no": "BIGINT",
    }
    types |= dict.fromkeys(CONTRACT_AMOUNTS, "DOUBLE") | type_overrides
    casts = (
        f"{name}::VARCHAR::{sql_type} AS {name}" for name, sql_type in types.items()
    )
    return f"contract_master.* REPLACE ({', '.join(casts)})"


def numeric_best_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contract table with decimals downcast to the best-fitting primitive types."""
    return narrow_decimals(read_table(spark, folder, "contract_master"))


NUMERIC_BEST_FIT_SQL = f"""
SELECT {_build_cast_columns_sql(feespddays="INT", feespdcnt="SMALLINT")} FROM contract_master
"""


def contract_change_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every contract as a CDC message and return the messages decoded from the topic."""
    inputs = read_tables(spark, folder, "contract_master", "contract_activity")
    return extracts.publish_changes(
        *inputs, Warehouse.scratch(spark).topic(extracts.CHANGE_TOPIC)
    )


CONTRACT_CHANGE_EXTRACT_SQL = f"""
WITH {DEDUCTIONS_CTE}
SELECT {_build_cast_columns_sql()}, {CHANGE_TIME_EXPR} AS cdc_field, first_ded_date,
    {MODIFICATION_FLAG_EXPR} AS modification_flg
FROM contract_master LEFT JOIN deductions USING (orderid)
"""


def mismatch_reextract(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Republish only the mismatched contracts and return the decoded CDC messages."""
    republished = extracts.republish_contracts(
        *read_tables(spark, folder, "contract_master", "contract_activity"),
        mismatched_orders(spark, folder, run_date),
        Warehouse.scratch(spark).topic(extracts.CHANGE_TOPIC),
    )
    return republished.select(
        "orderid",
        "contractid",
        *_SALE_COLUMNS,
        "cdc_field",
        "first_ded_date",
        "modification_flg",
    )


MISMATCH_REEXTRACT_SQL = f"""
WITH {MISMATCHED_CTE}, {DEDUCTIONS_CTE}
SELECT orderid, contractid, soldto, soldamt, solddate, soldpool, {CHANGE_TIME_EXPR} AS cdc_field,
    first_ded_date, {MODIFICATION_FLAG_EXPR} AS modification_flg
FROM source JOIN mismatched USING (orderid) LEFT JOIN deductions USING (orderid)
"""


def incremental_contract_extract(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE, polls: int = 3
) -> DataFrame:
    """Extract changed contracts at each of the last ``polls`` midnights up to ``run_date``."""
    source = read_table(spark, folder, "contract_master")
    warehouse = Warehouse.scratch(spark)
    output = warehouse.table("contract_polls")
    watermarks = warehouse.table("contract_poll_marks")
    for days_back in reversed(range(polls)):
        poll_time = datetime.combine(run_date - timedelta(days=days_back), time.min)
        extracts.poll_changes(source, output, watermarks, poll_time)
    return output.read().select(
        "orderid", "poll_no", "cdc_field", "contractstate", *_SALE_COLUMNS, "balance"
    )


INCREMENTAL_CONTRACT_EXTRACT_SQL = f"""
WITH stamped AS (SELECT *, {CHANGE_TIME_EXPR} AS cdc_field FROM contract_master)
SELECT orderid,
    CASE WHEN cdc_field <= TIMESTAMP '2024-01-29' THEN 1
        WHEN cdc_field <= TIMESTAMP '2024-01-30' THEN 2 ELSE 3 END AS poll_no,
    cdc_field, contractstate, soldto, soldamt, solddate, soldpool, balance
FROM stamped WHERE cdc_field <= TIMESTAMP '2024-01-31'
"""


def first_deduction_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the delay from contract creation to first payroll deduction per client."""
    inputs = read_tables(spark, folder, "contract_master", "contract_activity")
    return contracts.first_deduction_delay(*inputs)


FIRST_DEDUCTION_DELAY_SQL = f"""
WITH {DEDUCTIONS_CTE}
SELECT contracthostid, count(*) AS contract_count,
    count(*) - count(first_ded_date) AS without_deduction,
    median(first_ded_date - creationdate::DATE) AS median_delay_days,
    max(first_ded_date - creationdate::DATE)::INT AS max_delay_days
FROM contract_master LEFT JOIN deductions USING (orderid) GROUP BY contracthostid
"""


def bulk_poll_feed(spark: SparkSession, folder: str, polls: int = 2) -> DataFrame:
    """For each poll, publish all contracts and then consume the feed from its checkpoint."""
    source = read_table(spark, folder, "contract_master")
    warehouse = Warehouse.scratch(spark)
    topic = warehouse.topic("contract-polls")
    target = warehouse.keyed("polled_contracts")
    runner = StreamRun(
        warehouse.folder("checkpoints", topic.name), partitions=warehouse.buckets
    )
    for poll_no in range(1, polls + 1):
        extracts.publish_full_poll(source, topic, poll_no)
        consume_full_polls(topic.stream(), target, runner).awaitTermination()
    return target.read()


BULK_POLL_FEED_SQL = """
SELECT orderid, soldto, soldamt::VARCHAR::DOUBLE AS soldamt, solddate, soldpool,
    balance::VARCHAR::DOUBLE AS balance, 2::BIGINT AS deliveries, 2 AS last_poll
FROM contract_master
"""
