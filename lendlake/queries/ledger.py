"""Fact tables, accounting reports and audits of the loan ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendlake.jobs import reloads
from lendlake.plans import accounting, ledger, ledger_audit
from lendlake.queries.defaults import RUN_DATE
from lendlake.queries.sql_parts import (
    CASH_CTE,
    DEDUPLICATED_TAPE_CTE,
    OFFSETS_CTE,
    PAYMENTS_CTE,
    PRELOADS_CTE,
    SHIPPED_AT_EXPR,
    month,
    total,
)
from lendlake.sources.folders import read_table, read_tables
from lendlake.sources.upstream import Upstream
from lendlake.warehouse import Warehouse

_ITEM_LINES_CTE = """
items AS (
    SELECT c.*, loan_number, collateral_id::VARCHAR AS item_key
    FROM loan_collateral c JOIN loan_accounts USING (acctrefno)
),
lines AS (
    SELECT * EXCLUDE (acctrefno, userdef04), userdef04 AS item_key
    FROM loan_txns JOIN txn_codes USING (transaction_code)
    WHERE transaction_description <> 'Operational Charge-Off' AND name <> 'NA'
),
item_lines AS (FROM items JOIN lines USING (item_key))"""


def item_transaction_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table of revenue lines per financed item."""
    target_path = Warehouse.scratch(spark).path("item_fact")
    return reloads.reload_item_fact(Upstream(spark, folder), target_path)


ITEM_TRANSACTION_FACT_SQL = f"""
WITH {_ITEM_LINES_CTE}
SELECT loan_number AS purchase_order, transaction_reference_no AS trx_number,
    transaction_code AS cust_trx_type_id, set_of_books_id, transaction_date AS trx_date,
    account_class, acctrefno AS customer_trx_id, transrefno AS customer_trx_line_id,
    name AS trans_type, code_description AS tran_desc, trans_type AS tran_type_code,
    userdef14 AS reason_code, action, userdef04 AS inventory_item_id, userdef03 AS line_id,
    userdef19 AS oe_line_id, userdef06 AS description, transaction_date AS posted,
    gl_date AS revenue_gl_date, transaction_amount AS revenue, userdef04 AS warrenty_item,
    userdef08 AS display_price, 'LINE' AS line_type, transaction_code, base_classification, type,
    userdef11, userdef18
FROM item_lines
"""


def cash_transaction_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table of payments with GL postings, deposit batch and open preload amount."""
    target_path = Warehouse.scratch(spark).path("cash_fact")
    return reloads.reload_cash_fact(Upstream(spark, folder), target_path)


CASH_TRANSACTION_FACT_SQL = f"""
WITH {CASH_CTE}, {OFFSETS_CTE},
matches AS (
    SELECT acctrefno, payment_method_reference AS transaction_reference_no, true AS is_offset
    FROM offsets
),
joined AS (
    SELECT * EXCLUDE (batch_no), b.batch_no, g.transrefno AS gl_transrefno,
        if(is_offset, 0, transaction_amount)::DECIMAL(18, 2) AS preload_amount,
        tc_balance_affected1 AS loan_balance_1_affected
    FROM cash JOIN loan_accounts USING (acctrefno)
    LEFT JOIN matches USING (acctrefno, transaction_reference_no)
    LEFT JOIN txn_codes USING (transaction_code)
    LEFT JOIN gl_postings g USING (transrefno)
    LEFT JOIN payment_batches b USING (batch_no)
)
SELECT {", ".join(ledger.CASH_FACT_COLUMNS)} FROM joined
"""


def collateral_text_parsing(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the free-text price, ship date and description of financed items into typed columns."""
    return ledger.parse_collateral_items(read_table(spark, folder, "loan_collateral"))


COLLATERAL_TEXT_PARSING_SQL = rf"""
SELECT DISTINCT collateral_id, acctrefno,
    regexp_replace(userdef08, '[^0-9.]', '', 'g') AS price_digits,
    if(price_digits SIMILAR TO '\d{{1,16}}(\.\d\d?)?', price_digits, NULL)::DECIMAL(18, 2) AS price,
    {SHIPPED_AT_EXPR} AS shipped_at, strftime(shipped_at, '%Y%m%d') AS ship_day,
    left(userdef06, 100) AS description_preview
FROM loan_collateral
"""


def account_running_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ledger account's running balance after every transaction."""
    return accounting.account_statements(
        *read_tables(spark, folder, "loan_txns", "txn_codes")
    )


ACCOUNT_RUNNING_BALANCE_SQL = """
WITH entries AS (
    SELECT *, coalesce(transaction_amount * CASE action WHEN 'Charge' THEN 1 WHEN 'Credit' THEN -1
        END, 0)::DECIMAL(18, 2) AS effect
    FROM loan_txns LEFT JOIN txn_codes USING (transaction_code)
)
SELECT transrefno, acctrefno, transaction_date, row_number() OVER account AS line_no, effect,
    (sum(effect) OVER account)::DECIMAL(28, 2) AS running_balance
FROM entries
WINDOW account AS (PARTITION BY acctrefno ORDER BY transaction_date NULLS LAST, transrefno)
"""


def gl_trial_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly debits, credits and running balance for each general ledger account."""
    return accounting.trial_balance(
        *read_tables(spark, folder, "gl_postings", "loan_txns")
    )


GL_TRIAL_BALANCE_SQL = f"""
WITH posted AS (
    FROM (SELECT DISTINCT * FROM gl_postings) JOIN loan_txns USING (transrefno)
    WHERE gl_date IS NOT NULL
),
entries AS (
    SELECT gl_debit_string AS gl_account, gl_date, transaction_amount AS debit, 0 AS credit
    FROM posted
    UNION ALL SELECT gl_credit_string, gl_date, 0, transaction_amount FROM posted
),
months AS (
    SELECT gl_account, {month("gl_date")} AS gl_month, {total("debit")} AS debit_amt,
        {total("credit")} AS credit_amt
    FROM entries GROUP BY ALL
)
SELECT *, sum(debit_amt - credit_amt) OVER (PARTITION BY gl_account ORDER BY gl_month)
    ::DECIMAL(28, 2) AS closing_balance
FROM months
"""


def batch_deposit_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum cash per deposit batch for bank reconciliation, counting each payment once."""
    table_names = ("loan_txns", "txn_codes", "payment_batches")
    return accounting.deposit_totals(*read_tables(spark, folder, *table_names))


BATCH_DEPOSIT_TOTALS_SQL = f"""
WITH {PAYMENTS_CTE}
SELECT coalesce(b.batch_no, p.batch_no) AS batch_no, b.batch_no IS NOT NULL AS is_known,
    batch_reference, deposit_date, count(transrefno) AS payment_count,
    count(DISTINCT acctrefno) AS account_count, {total("transaction_amount")} AS amount
FROM payments p FULL JOIN payment_batches b ON b.batch_no = p.batch_no GROUP BY ALL
"""


def monthly_item_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue and returns by month and product category."""
    table_names = ("loan_accounts", "loan_collateral", "loan_txns", "txn_codes")
    return accounting.monthly_item_revenue(*read_tables(spark, folder, *table_names))


MONTHLY_ITEM_REVENUE_SQL = f"""
WITH {_ITEM_LINES_CTE},
once AS (
    SELECT transrefno, item_key, gl_date, transaction_amount AS amount, max(userdef11) AS category
    FROM item_lines GROUP BY ALL
)
SELECT {month("gl_date")} AS gl_month, category, count(*) AS txn_count,
    count(DISTINCT item_key) AS item_count, {total("amount", "amount > 0")} AS gross_revenue,
    {total("-amount", "amount < 0")} AS returned_amt, {total("amount")} AS net_revenue
FROM once GROUP BY ALL
"""


def open_preload_aging(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate preloads not yet offset by cash, by client and aging bucket."""
    table_names = ("loan_txns", "loan_accounts", "contract_master")
    return accounting.open_preload_aging(
        *read_tables(spark, folder, *table_names), run_date
    )


OPEN_PRELOAD_AGING_SQL = f"""
WITH {PRELOADS_CTE}, {OFFSETS_CTE}
SELECT contracthostid,
    CASE WHEN transaction_date IS NULL THEN 'unknown'
        WHEN DATE '2024-01-31' - transaction_date <= 30 THEN 'up_to_30'
        WHEN DATE '2024-01-31' - transaction_date <= 150 THEN '31_to_150'
        ELSE 'over_150' END AS age_band,
    count(*) AS preload_count, {total("transaction_amount")} AS open_amt,
    min(transaction_date) AS oldest_date
FROM preloads p LEFT JOIN loan_accounts USING (acctrefno)
LEFT JOIN contract_master ON orderid = loan_number
WHERE NOT EXISTS (FROM offsets o
    WHERE o.acctrefno = p.acctrefno AND o.payment_method_reference = p.transaction_reference_no)
GROUP BY ALL
"""


def pool_cash_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Sum monthly cash by the buyer and pool that held each order as of the payment date."""
    table_names = ("loan_txns", "txn_codes", "loan_accounts", "tape_daily")
    return accounting.pool_cash_attribution(*read_tables(spark, folder, *table_names))


POOL_CASH_ATTRIBUTION_SQL = f"""
WITH {DEDUPLICATED_TAPE_CTE}, {PAYMENTS_CTE},
attributed AS (
    SELECT transaction_date, transaction_amount, as_of_date, soldto, soldpool
    FROM payments LEFT JOIN loan_accounts USING (acctrefno)
    LEFT JOIN merged ON orderid = loan_number AND as_of_date <= transaction_date
    WHERE transaction_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transrefno ORDER BY as_of_date DESC) = 1
)
SELECT {month("transaction_date")} AS payment_month, as_of_date IS NOT NULL AS on_tape, soldto,
    soldpool, count(*) AS payment_count, {total("transaction_amount")} AS amount
FROM attributed GROUP BY ALL
"""


def ledger_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check the ledger's referential integrity by counting orphaned foreign keys."""
    table_names = (
        "loan_accounts",
        "loan_collateral",
        "loan_txns",
        "txn_codes",
        "gl_postings",
        "payment_batches",
    )
    return ledger_audit.count_orphan_keys(*read_tables(spark, folder, *table_names))


_REVERSED_BY_EXPR = "nullif(reversal_transrefno, 0)"

LEDGER_INTEGRITY_CHECK_SQL = "UNION ALL".join(
    f"""
    SELECT '{check_name}' AS check_name, count(sought) AS checked_rows,
        count(sought) FILTER (orphan) AS orphan_rows,
        count(DISTINCT sought) FILTER (orphan) AS orphan_values
    FROM (SELECT {foreign_key} AS sought, sought NOT IN (SELECT {parent_keys}) AS orphan FROM {table})
    """
    for check_name, table, foreign_key, parent_keys in [
        ("txn_account", "loan_txns", "acctrefno", "acctrefno FROM loan_accounts"),
        (
            "txn_code",
            "loan_txns",
            "transaction_code",
            "transaction_code FROM txn_codes",
        ),
        ("txn_batch", "loan_txns", "batch_no", "batch_no FROM payment_batches"),
        (
            "txn_item",
            "loan_txns",
            "userdef04",
            "collateral_id::VARCHAR FROM loan_collateral",
        ),
        ("txn_reversal", "loan_txns", _REVERSED_BY_EXPR, "transrefno FROM loan_txns"),
        ("posting_txn", "gl_postings", "transrefno", "transrefno FROM loan_txns"),
        (
            "link_account",
            "loan_collateral",
            "acctrefno",
            "acctrefno FROM loan_accounts",
        ),
    ]
)


def reversal_chain_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve reversal chains to determine whether each reversed transaction is in effect."""
    return ledger_audit.resolve_reversal_chains(read_table(spark, folder, "loan_txns"))


REVERSAL_CHAIN_RESOLUTION_SQL = """
WITH RECURSIVE reversed AS (FROM loan_txns WHERE reversal_transrefno <> 0),
resolved AS (
    SELECT transrefno, reversal_transrefno AS last, 1::BIGINT AS hops,
        reversal_transrefno IN (SELECT transrefno FROM loan_txns) AS known
    FROM reversed WHERE reversal_transrefno NOT IN (SELECT transrefno FROM reversed)
    UNION ALL
    SELECT r.transrefno, last, hops + 1, known
    FROM reversed r JOIN resolved s ON r.reversal_transrefno = s.transrefno
)
SELECT transrefno,
    CASE WHEN known THEN 'ended' WHEN NOT known THEN 'broken' ELSE 'cycle' END AS outcome,
    if(known, last, NULL) AS final_transrefno, if(known, hops, NULL) AS hops,
    if(known, hops % 2 = 0, NULL) AS in_effect
FROM reversed LEFT JOIN resolved USING (transrefno)
"""


def linked_account_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of ledger accounts linked by shared financed items."""
    inputs = read_tables(spark, folder, "loan_accounts", "loan_collateral")
    return ledger_audit.group_linked_accounts(*inputs)


LINKED_ACCOUNT_GROUPS_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT collateral_id, acctrefno
    FROM loan_collateral JOIN loan_accounts USING (acctrefno)
),
reach AS (
    SELECT acctrefno, acctrefno AS other FROM loan_accounts
    UNION
    SELECT r.acctrefno, b.acctrefno
    FROM reach r JOIN links a ON a.acctrefno = r.other JOIN links b USING (collateral_id)
)
SELECT r.acctrefno, min(other) AS group_id, count(DISTINCT other) AS group_accounts,
    count(DISTINCT collateral_id) AS group_items
FROM reach r LEFT JOIN links ON links.acctrefno = r.other GROUP BY r.acctrefno
"""
