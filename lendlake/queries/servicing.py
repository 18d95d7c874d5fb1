"""Servicing fact tables: order returns, instalment settlements and employee participation."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from lendlake.jobs import merges, reloads
from lendlake.queries.defaults import RUN_DATE
from lendlake.queries.sql_parts import PAYMENTS_CTE, total
from lendlake.rules import get_snapshot_day
from lendlake.sources.folders import read_table
from lendlake.sources.upstream import Upstream
from lendlake.warehouse import Warehouse


def order_returns_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table of returns joined to their item, original invoice, order and client."""
    target_path = Warehouse.scratch(spark).path("returns_fact")
    return reloads.reload_returns_fact(Upstream(spark, folder), target_path)


ORDER_RETURNS_FACT_SQL = """
SELECT r.transrefno, r.transaction_date AS return_date, -r.transaction_amount AS returned_amt,
    loan_number AS orderid, contracthostid, collateral_id, c.userdef04 AS product,
    userdef11 AS category, userdef14 AS reason_code, i.transrefno AS invoice_transrefno,
    i.transaction_amount AS invoiced_amt,
    (r.transaction_date - i.transaction_date)::INT AS days_to_return
FROM (FROM loan_txns WHERE transaction_code = 120) r
LEFT JOIN loan_accounts a ON a.acctrefno = r.acctrefno
LEFT JOIN contract_master m ON m.orderid = loan_number
LEFT JOIN loan_collateral c ON c.acctrefno = r.acctrefno AND collateral_id::VARCHAR = r.userdef04
LEFT JOIN (FROM loan_txns WHERE transaction_code = 100) i ON i.acctrefno = r.acctrefno
    AND i.userdef04 = r.userdef04 AND i.transaction_date <= r.transaction_date
QUALIFY 1 = row_number() OVER (
    PARTITION BY r.transrefno ORDER BY i.transaction_date DESC, i.transrefno DESC)
"""


def instalment_settlement_fact(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the instalment fact table with paid and outstanding amounts and settlement dates."""
    target_path = Warehouse.scratch(spark).path("settlement_fact")
    return reloads.reload_settlement_fact(
        Upstream(spark, folder), target_path, get_snapshot_day(run_date)
    )


INSTALMENT_SETTLEMENT_FACT_SQL = f"""
WITH {PAYMENTS_CTE},
cash AS (
    SELECT *, sum(paid) OVER (PARTITION BY orderid ORDER BY paid_on) AS cash
    FROM (SELECT loan_number AS orderid, transaction_date AS paid_on,
                 {total("transaction_amount")} AS paid
          FROM payments JOIN loan_accounts USING (acctrefno)
          WHERE transaction_date <= DATE '2024-01-30' GROUP BY ALL)
),
owed AS (
    SELECT *, sum(amount_due) OVER (PARTITION BY orderid ORDER BY due_date, instalment_id) AS owed
    FROM instalment_schedule WHERE due_date IS NOT NULL AND amount_due > 0
),
applied AS (
    SELECT instalment_id, orderid, due_date, amount_due,
        least(greatest(owed - coalesce(sum(paid), 0), 0), amount_due)::DECIMAL(18, 2) AS open_amt,
        max(paid_on) FILTER (cash >= owed AND cash - paid < owed) AS last_covered_on
    FROM owed LEFT JOIN cash USING (orderid)
    GROUP BY instalment_id, orderid, due_date, amount_due, owed
)
SELECT instalment_id, orderid, due_date, amount_due,
    (amount_due - open_amt)::DECIMAL(18, 2) AS paid_amt, open_amt,
    if(open_amt = 0, last_covered_on, NULL) AS settled_date,
    (settled_date - due_date)::INT AS days_late
FROM applied
"""


def client_participation_load(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    start_date: date = date(2022, 1, 1),
) -> DataFrame:
    """Load monthly participation for closed months, then refresh the last two months twice."""
    employees_df = read_table(spark, folder, "eligible_employees")
    snapshot_day = get_snapshot_day(run_date)
    table = Warehouse.scratch(spark).table("participation")
    prev_month_end = snapshot_day.replace(day=1) - timedelta(days=1)
    for start, end in (
        (start_date, prev_month_end),
        (prev_month_end, snapshot_day),
        (prev_month_end, snapshot_day),
    ):
        merges.load_participation(employees_df, table, start, end)
    return table.read()


CLIENT_PARTICIPATION_LOAD_SQL = """
WITH months AS (
    SELECT range::DATE AS metric_month, last_day(range) AS month_end
    FROM range(DATE '2022-01-01', DATE '2024-02-01', INTERVAL 1 MONTH)
)
SELECT contracthostid, metric_month, count(*) AS eligible_count,
    count(*) FILTER (first_order_date <= month_end) AS participant_count,
    count(*) FILTER (first_order_date BETWEEN metric_month AND month_end) AS first_time_buyers,
    count(*) FILTER (eligible_from >= metric_month) AS joiners,
    count(*) FILTER (eligible_to <= month_end) AS leavers,
    participant_count / eligible_count AS participation_rate
FROM eligible_employees JOIN months
    ON eligible_from <= month_end AND coalesce(eligible_to, month_end) >= metric_month
WHERE eligible_to IS NULL OR eligible_from <= eligible_to
GROUP BY contracthostid, metric_month
"""
