"""Outputs for downstream consumers: archive tables, file exports, topics and SQL views."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.logic import is_true
from lendlake.plans.eligibility import pool_eligible_balance
from lendlake.queries.defaults import CREDIT_RULES, RUN_DATE
from lendlake.queries.monitoring import (
    PRELOAD_CONTROL_TOTALS_SQL,
    preload_control_totals,
)
from lendlake.queries.sql_parts import ELIGIBILITY_FLAGS_CTE, total
from lendlake.rules import CreditRules
from lendlake.sources.exports import export_csv, read_export
from lendlake.sources.folders import read_table
from lendlake.sources.topics import decode
from lendlake.warehouse import Warehouse


def preload_archive(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Archive the imports received before ``run_date``, then the rest, keeping duplicates."""
    archive = Warehouse.scratch(spark).table("preload_imports")
    preloads = read_table(spark, folder, "preload_imports")
    before_run_date = is_true(preloads.received_at.cast("date") < run_date)
    for batch_filter in (before_run_date, ~before_run_date):
        archive.append(preloads.filter(batch_filter))
    return archive.read()


PRELOAD_ARCHIVE_SQL = "FROM preload_imports"


def control_totals_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the preload control totals as a CSV file for the treasury."""
    totals = preload_control_totals(spark, folder)
    export_path = Warehouse.scratch(spark).folder("exports", "control_totals")
    export_csv(totals, export_path)
    return read_export(spark, export_path, totals.schema)


CONTROL_TOTALS_EXPORT_SQL = PRELOAD_CONTROL_TOTALS_SQL


def stage_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the whole stage as keyed messages, to seed a new consumer of the change feed."""
    stage = read_table(spark, folder, "contract_stage")
    topic = Warehouse.scratch(spark).topic("stage-replay")
    return decode(topic.publish(stage, "orderid", publication=1), stage.schema)


STAGE_REPLAY_SQL = "FROM contract_stage"


def buyer_funding_view(
    spark: SparkSession, folder: str, rules: CreditRules = CREDIT_RULES
) -> DataFrame:
    """Create the ``buyer_funding`` view of each buyer's eligible balance and its daily change."""
    pools = pool_eligible_balance(read_table(spark, folder, "tape_daily"), rules)
    pools.createOrReplaceTempView("pool_eligible_balance")
    spark.sql("""
        CREATE OR REPLACE TEMPORARY VIEW buyer_funding AS
        WITH buyers AS (
            SELECT as_of_date, soldto, cast(sum(eligible_spv) AS DECIMAL(28, 2)) AS eligible_spv
            FROM pool_eligible_balance GROUP BY as_of_date, soldto
        ),
        compared AS (
            SELECT *, lag(eligible_spv) OVER (PARTITION BY soldto ORDER BY as_of_date) AS earlier
            FROM buyers
        )
        SELECT as_of_date, soldto, eligible_spv,
            cast(eligible_spv - earlier AS DECIMAL(28, 2)) AS eligible_change
        FROM compared
        """)
    return spark.table("buyer_funding")


BUYER_FUNDING_VIEW_SQL = f"""
WITH {ELIGIBILITY_FLAGS_CTE}
SELECT as_of_date, soldto, {total("spv", "spv_eligible = 'Yes'")} AS eligible_spv,
    (eligible_spv - lag(eligible_spv) OVER (PARTITION BY soldto ORDER BY as_of_date))
        ::DECIMAL(28, 2) AS eligible_change
FROM tape_daily LEFT JOIN flags USING (as_of_date, contracthostid) GROUP BY as_of_date, soldto
"""
