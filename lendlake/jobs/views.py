"""Persistent catalog views for dashboards and other SQL consumers."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from lendlake.rules import CreditRules
from lendlake.sources.parquet import ParquetTable


def create_eligibility_view(
    history: ParquetTable, view_name: str, rules: CreditRules = CreditRules()
) -> None:
    """Create a view that adds the client's daily eligibility flag to every row of ``history``.

    The view is not materialized, so any session sharing the catalog sees correct flags after each
    load. Catalog views must be defined in SQL, so this query mirrors
    :func:`lendlake.plans.eligibility.tape_with_eligibility`.

    The history table is referenced once because Spark lists its files again for each reference.
    It is deliberately scanned twice: a window function would need only one scan, but would put all
    of a skewed client's rows for a day in a single task.
    """
    history.declare(date(1970, 1, 1))
    blocked_clients_sql = (
        ", ".join(map(_quote_sql_string, rules.blocked_clients)) or "NULL"
    )
    history.spark.sql(f"""
        CREATE OR REPLACE VIEW {view_name} AS
        WITH tape AS (SELECT * FROM {history.sql_name}),
        classed AS (
            SELECT as_of_date, contracthostid,
                cast(cast(spv AS DECIMAL(28, 2)) * 100 AS BIGINT) AS cents,
                pcpddays > {rules.delinquent_after_days:d} AS late,
                pcpddays > {rules.default_after_days:d} OR bankrupttype IS NOT NULL
                    OR upper(empstatus) = {_quote_sql_string(rules.deceased_status)} AS lost
            FROM tape WHERE contracthostid IS NOT NULL
        ),
        exposure AS (
            SELECT as_of_date, contracthostid, sum(cents) AS book,
                sum(if(lost, cents, 0)) AS defaulted,
                sum(if(NOT lost, cents, 0)) AS performing,
                sum(if(NOT lost AND late, cents, 0)) AS delinquent
            FROM classed GROUP BY as_of_date, contracthostid
        ),
        flags AS (
            SELECT /*+ REBALANCE */ as_of_date, contracthostid, CASE
                WHEN (delinquent != 0 AND performing = 0) OR (defaulted != 0 AND book = 0)
                    THEN raise_error('division by zero: the balances of client '
                        || contracthostid || ' cancel out on ' || string(as_of_date))
                WHEN contracthostid IN ({blocked_clients_sql})
                    OR {_ratio_exceeds_sql("delinquent", "performing", rules.delinquency_limit)}
                    OR {_ratio_exceeds_sql("defaulted", "book", rules.default_limit)} THEN 'No'
                ELSE 'Yes' END AS spv_eligible
            FROM exposure
        )
        SELECT {", ".join(history.schema.names)}, spv_eligible
        FROM tape LEFT JOIN flags USING (as_of_date, contracthostid)
        """)


def _ratio_exceeds_sql(numerator: str, denominator: str, limit: Decimal) -> str:
    return f"if({denominator} < 0, -{numerator}, {numerator}) > abs({denominator}) * {Decimal(str(limit)):f}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
