"""Drill-down queries on the fact tables' intermediate steps, for tracing ledger rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.money import total
from lendlake.functions.text import digits_only, parse_moment, preview
from lendlake.jobs import reloads
from lendlake.plans import accounting, ledger
from lendlake.queries import sql_parts
from lendlake.sources.folders import read_table, read_tables

_TXN_COLUMNS = (
    "transrefno",
    "acctrefno",
    "transaction_code",
    "transaction_date",
    "transaction_amount",
)
_TXN_COLUMN_LIST = ", ".join(_TXN_COLUMNS)


def portfolio_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accounts that a reload of the account table would retain."""
    return reloads.filter_portfolio_accounts(read_table(spark, folder, "loan_accounts"))


PORTFOLIO_ACCOUNTS_SQL = (
    "FROM loan_accounts WHERE launch_type NOT IN ('X', 'U', 'V', 'T')"
)


def cash_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments and preloads before the cash fact drops rows with no matching account."""
    return ledger.filter_cash_txns(
        *read_tables(spark, folder, "loan_txns", "txn_codes")
    ).select(*_TXN_COLUMNS)


CASH_CANDIDATES_SQL = f"WITH {sql_parts.CASH_CTE} SELECT {_TXN_COLUMN_LIST} FROM cash"


def deposited_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return account-level transactions that reference a deposit batch, regardless of code."""
    account_txns = ledger.filter_account_level_txns(
        read_table(spark, folder, "loan_txns")
    )
    return account_txns.filter(F.col("batch_no").isNotNull()).select(
        *_TXN_COLUMNS, "batch_no"
    )


DEPOSITED_TRANSACTIONS_SQL = f"""
SELECT {_TXN_COLUMN_LIST}, batch_no FROM loan_txns WHERE userdef04 IS NULL AND batch_no IS NOT NULL
"""


def standing_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Return unreversed offsets with the reference number of the transaction each applies to."""
    offsets = ledger.offsets(read_table(spark, folder, "loan_txns"))
    return offsets.select(*_TXN_COLUMNS, "payment_method_reference")


STANDING_OFFSETS_SQL = f"""
WITH {sql_parts.OFFSETS_CTE} SELECT {_TXN_COLUMN_LIST}, payment_method_reference FROM offsets
"""


def preload_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each preload with its offset count and open amount."""
    txns = read_table(spark, folder, "loan_txns")
    positions = ledger.with_offset_counts(ledger.preloads(txns), txns)
    return positions.select(*_TXN_COLUMNS, "offset_count", "preload_amount")


PRELOAD_POSITIONS_SQL = f"""
WITH {sql_parts.PRELOADS_CTE}, {sql_parts.OFFSETS_CTE}
SELECT {", ".join(f"p.{name}" for name in _TXN_COLUMNS)}, count(o.transrefno) AS offset_count,
    max(if(o.transrefno IS NULL, p.transaction_amount, 0))::DECIMAL(18, 2) AS preload_amount
FROM preloads p LEFT JOIN offsets o
    ON o.acctrefno = p.acctrefno AND o.payment_method_reference = p.transaction_reference_no
GROUP BY ALL
"""


def order_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return account-level transactions that match an account, with their order IDs."""
    accounts, txns = read_tables(spark, folder, "loan_accounts", "loan_txns")
    matched_txns = ledger.filter_account_level_txns(txns).join(
        accounting.account_orders(accounts), "acctrefno"
    )
    return matched_txns.select("orderid", *_TXN_COLUMNS)


ORDER_TRANSACTIONS_SQL = f"""
SELECT loan_number AS orderid, {_TXN_COLUMN_LIST}
FROM loan_txns JOIN loan_accounts USING (acctrefno) WHERE userdef04 IS NULL
"""


def posting_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each GL posting to its transaction, transaction code and deposit batch."""
    table_names = ("gl_postings", "loan_txns", "txn_codes", "payment_batches")
    postings, txns, codes, batches = read_tables(spark, folder, *table_names)
    enriched_txns = ledger.with_code_attributes(txns, codes).join(
        batches, "batch_no", "left"
    )
    return postings.join(enriched_txns, "transrefno", "left").select(
        *_TXN_COLUMNS, "name", "deposit_date", "gl_debit_string", "gl_credit_string"
    )


POSTING_JOURNAL_SQL = f"""
SELECT {_TXN_COLUMN_LIST}, name, deposit_date, gl_debit_string, gl_credit_string
FROM gl_postings LEFT JOIN loan_txns USING (transrefno)
LEFT JOIN txn_codes USING (transaction_code) LEFT JOIN payment_batches USING (batch_no)
"""


def account_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the links between financed items and existing accounts."""
    links = ledger.join_items_to_accounts(
        *read_tables(spark, folder, "loan_accounts", "loan_collateral")
    )
    return links.select("loan_number", "acctrefno", "collateral_id")


ACCOUNT_ITEMS_SQL = """
SELECT loan_number, acctrefno, collateral_id
FROM loan_collateral JOIN loan_accounts USING (acctrefno)
"""


def item_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transaction count and total per item; both are null for unbilled items."""
    collateral, txns = read_tables(spark, folder, "loan_collateral", "loan_txns")
    item_totals = txns.groupBy("userdef04").agg(
        F.count("*").alias("txn_count"), total("transaction_amount").alias("amount")
    )
    items = collateral.select("collateral_id").distinct()
    join_condition = F.col("collateral_id").cast("string") == F.col("userdef04")
    return items.join(item_totals, join_condition, "left").drop("userdef04")


ITEM_ACTIVITY_SQL = f"""
WITH billed AS (
    SELECT userdef04, count(*) AS txn_count, {sql_parts.total("transaction_amount")} AS amount
    FROM loan_txns GROUP BY ALL
)
SELECT DISTINCT collateral_id, txn_count, amount
FROM loan_collateral LEFT JOIN billed ON billed.userdef04 = collateral_id::VARCHAR
"""


def transaction_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Return clerks' transaction notes, truncated to a list preview and a longer excerpt."""
    txns_with_notes = read_table(spark, folder, "loan_txns").dropna(
        subset="user_reference"
    )
    return txns_with_notes.select(
        "transrefno",
        F.length("user_reference").alias("note_length"),
        preview("user_reference", 100).alias("line"),
        preview("user_reference", 1000).alias("excerpt"),
    )


TRANSACTION_NOTES_SQL = """
SELECT transrefno, length(user_reference)::INT AS note_length, left(user_reference, 100) AS line,
    left(user_reference, 1000) AS excerpt
FROM loan_txns WHERE user_reference IS NOT NULL
"""


def price_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw display price with its row count and the cleaned string used for parsing."""
    return (
        read_table(spark, folder, "loan_collateral")
        .groupBy("userdef08")
        .agg(
            digits_only("userdef08").alias("price_digits"),
            F.count("*").alias("link_count"),
        )
    )


PRICE_SPELLINGS_SQL = """
SELECT userdef08, regexp_replace(userdef08, '[^0-9.]', '', 'g') AS price_digits,
    count(*) AS link_count
FROM loan_collateral GROUP BY ALL
"""


def shipments_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct items shipped per day, grouping unparseable ship dates under null."""
    shipped_on = parse_moment(F.col("userdef18")).cast("date").alias("shipped_on")
    return (
        read_table(spark, folder, "loan_collateral")
        .groupBy(shipped_on)
        .agg(F.count_distinct("collateral_id").alias("item_count"))
    )


SHIPMENTS_PER_DAY_SQL = f"""
SELECT ({sql_parts.SHIPPED_AT_EXPR})::DATE AS shipped_on, count(DISTINCT collateral_id) AS item_count
FROM loan_collateral GROUP BY ALL
"""
