"""Classify loan ledger transactions and build the item and cash fact tables.

On a transaction, ``userdef04`` is the financed item's ID as free text, and is null for
account-level rows. On an item, the column of the same name holds the product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.dates import compact_date
from lendlake.functions.text import digits_only, parse_moment, parse_price, preview
from lendlake.operators.joins import lookup_join, repeat_rows, repartition_for_skew_join
from lendlake.rules import LedgerRules
from lendlake.schemas import AMOUNT

# Join key between an offset and the transaction it offsets.
OFFSET_KEY = ("acctrefno", "transaction_reference_no")

# Item fact columns in table order, mapped to their source expressions.
_ITEM_FACT_COLUMN_MAP = {
    "purchase_order": "item.loan_number",
    "trx_number": "txn.transaction_reference_no",
    "cust_trx_type_id": "txn.transaction_code",
    "set_of_books_id": "txn.set_of_books_id",
    "trx_date": "txn.transaction_date",
    "account_class": "txn.account_class",
    "customer_trx_id": "item.acctrefno",
    "customer_trx_line_id": "txn.transrefno",
    "trans_type": "txn.name",
    "tran_desc": "txn.code_description",
    "tran_type_code": "txn.trans_type",
    "reason_code": "item.userdef14",
    "action": "txn.action",
    "inventory_item_id": "item.userdef04",
    "line_id": "item.userdef03",
    "oe_line_id": "item.userdef19",
    "description": "item.userdef06",
    "posted": "txn.transaction_date",
    "revenue_gl_date": "txn.gl_date",
    "revenue": "txn.transaction_amount",
    "warrenty_item": "item.userdef04",
    "display_price": "item.userdef08",
    "line_type": "'LINE'",
    "transaction_code": "txn.transaction_code",
    "base_classification": "txn.base_classification",
    "type": "txn.type",
    "userdef11": "item.userdef11",
    "userdef18": "item.userdef18",
}

# Cash fact columns in table order.
CASH_FACT_COLUMNS = (
    "loan_number",
    "acctrefno",
    "transrefno",
    "transaction_reference_no",
    "reversal_transrefno",
    "transaction_code",
    "transaction_date",
    "transaction_amount",
    "preload_amount",
    "loan_balance_1_affected",
    "user_reference",
    "transaction_type",
    "gl_date",
    "payment_method_no",
    "payment_method_reference",
    "date_due",
    "cust_trx_type_id",
    "code_description",
    "tc_transaction_description",
    "trans_type",
    "base_classification",
    "financial_classification",
    "default_status",
    "name",
    "transcode",
    "gl_transrefno",
    "batch_no",
    "batch_reference",
    "deposit_date",
    "gl_credit_string",
    "gl_debit_string",
)


def with_code_attributes(txns: DataFrame, codes: DataFrame) -> DataFrame:
    """Add transaction code attributes, which are null for unmatched codes."""
    # Safe to broadcast: the lookup table has a few dozen rows and does not grow with the ledger.
    return txns.join(F.broadcast(codes), "transaction_code", "left")


def filter_account_level_txns(txns: DataFrame) -> DataFrame:
    """Return transactions that apply to a whole account rather than a single item."""
    return txns.filter(F.col("userdef04").isNull())


def is_payment(rules: LedgerRules = LedgerRules()) -> Column:
    """Check whether the code attributes indicate a payment that is known to affect the balance."""
    return (F.col("financial_classification") == rules.payment_classification) & (
        F.col("tc_balance_affected1") != rules.balance_not_affected
    )


def is_preload(rules: LedgerRules = LedgerRules()) -> Column:
    """Check whether the code indicates a payroll deduction credited before the cash is received."""
    return F.col("transaction_code") == rules.preload_code


def payments(
    txns: DataFrame, codes: DataFrame, rules: LedgerRules = LedgerRules()
) -> DataFrame:
    """Return signed account-level payments, including reversed payments and their reversals."""
    return with_code_attributes(filter_account_level_txns(txns), codes).filter(
        is_payment(rules)
    )


def preloads(txns: DataFrame, rules: LedgerRules = LedgerRules()) -> DataFrame:
    """Return account-level preloads."""
    return filter_account_level_txns(txns).filter(is_preload(rules))


def filter_cash_txns(
    txns: DataFrame, codes: DataFrame, rules: LedgerRules = LedgerRules()
) -> DataFrame:
    """Return account-level payments and preloads."""
    return with_code_attributes(filter_account_level_txns(txns), codes).filter(
        is_payment(rules) | is_preload(rules)
    )


def offsets(txns: DataFrame, rules: LedgerRules = LedgerRules()) -> DataFrame:
    """Return unreversed offsets, each with its target's ``transaction_reference_no``."""
    unreversed = txns.filter(
        F.col("transaction_code").isin(*rules.offset_codes)
        & (F.col("reversal_transrefno") == 0)
    )
    return unreversed.withColumn(
        "transaction_reference_no", F.col("payment_method_reference")
    )


def filter_revenue_lines(
    txns: DataFrame, codes: DataFrame, rules: LedgerRules = LedgerRules()
) -> DataFrame:
    """Return candidate item revenue transactions, with the item ID as ``item_key``.

    Rows with a null description or code name are also dropped, as the comparison yields null.
    """
    lines = with_code_attributes(txns, codes).withColumnRenamed("userdef04", "item_key")
    return lines.filter(
        F.col("item_key").isNotNull()
        & (F.col("transaction_description") != rules.charge_off_description)
        & (F.col("name") != rules.unclassified_code_name)
    )


def join_items_to_accounts(accounts: DataFrame, collateral: DataFrame) -> DataFrame:
    """Inner join collateral items to accounts, adding the loan number and an ``item_key``.

    The item ID is cast to string because the transactions' free-text IDs are not all numeric.
    """
    joined = collateral.join(accounts.select("acctrefno", "loan_number"), "acctrefno")
    return joined.withColumn("item_key", F.col("collateral_id").cast("string"))


def item_fact(
    accounts: DataFrame,
    collateral: DataFrame,
    txns: DataFrame,
    codes: DataFrame,
    rules: LedgerRules = LedgerRules(),
) -> DataFrame:
    """Return revenue lines per financed item, repeated for each of the item's account links."""
    items = join_items_to_accounts(accounts, collateral).alias("item")
    lines = filter_revenue_lines(txns, codes, rules).alias("txn")
    return items.join(lines, "item_key").select(
        *(F.expr(source).alias(name) for name, source in _ITEM_FACT_COLUMN_MAP.items())
    )


def with_offset_counts(
    df: DataFrame, txns: DataFrame, rules: LedgerRules = LedgerRules()
) -> DataFrame:
    """Add ``offset_count`` and ``preload_amount``. An offset of any amount sets the latter to 0."""
    return _with_preload_amount(
        lookup_join(df, _count_offsets(txns, rules), OFFSET_KEY)
    )


def _count_offsets(txns: DataFrame, rules: LedgerRules) -> DataFrame:
    return (
        offsets(txns, rules)
        .groupBy(*OFFSET_KEY)
        .agg(F.count("*").alias("offset_count"))
    )


def _with_preload_amount(df: DataFrame) -> DataFrame:
    open_amount = F.when(
        F.col("offset_count").isNull(), F.col("transaction_amount")
    ).otherwise(0)
    return df.withColumns(
        {
            "preload_amount": open_amount.cast(AMOUNT),
            "offset_count": F.coalesce("offset_count", F.lit(0)),
        }
    )


def cash_fact(
    accounts: DataFrame,
    txns: DataFrame,
    codes: DataFrame,
    postings: DataFrame,
    batches: DataFrame,
    rules: LedgerRules = LedgerRules(),
) -> DataFrame:
    """Return payments and preloads for known accounts, with their GL postings and deposit batch.

    A transaction has one row per combination of its postings and offsets, so summing its amount
    here overcounts. Offsets and duplicate postings are aggregated to counts before the joins and
    expanded afterwards, which keeps that fan-out out of the join tasks. Offsets are matched using
    only the key columns, so full rows are shuffled three times: by account, batch and transaction.
    """
    distinct_postings = (
        postings.groupBy(
            "transrefno", "transcode", "gl_credit_string", "gl_debit_string"
        )
        .agg(F.count("*").alias("posting_copies"))
        .withColumn("gl_transrefno", F.col("transrefno"))
    )
    known_batches = batches.withColumn("known_batch_no", F.col("batch_no"))
    cash_txns = filter_cash_txns(txns, codes, rules).select(*txns.columns)
    txns_with_offsets = cash_txns.join(
        repartition_for_skew_join(_count_offsets(txns, rules)), list(OFFSET_KEY)
    )
    facts = _with_preload_amount(
        cash_txns.join(accounts.select("acctrefno", "loan_number"), "acctrefno")
        .join(known_batches, "batch_no", "left")
        .drop("batch_no")
        .join(
            txns_with_offsets.select("transrefno", "offset_count"), "transrefno", "left"
        )
        .join(distinct_postings, "transrefno", "left")
    )
    repeat_count = F.greatest("offset_count", F.lit(1)) * F.coalesce(
        "posting_copies", F.lit(1)
    )
    # Join the code attributes last to avoid shuffling their string columns.
    return (
        with_code_attributes(repeat_rows(facts, repeat_count), codes)
        .withColumnsRenamed(
            {
                "known_batch_no": "batch_no",
                "tc_balance_affected1": "loan_balance_1_affected",
            }
        )
        .select(*CASH_FACT_COLUMNS)
    )


def parse_collateral_items(
    collateral: DataFrame, preview_length: int = 100
) -> DataFrame:
    """Parse each collateral link's free-text price and ship date, and add a description preview."""
    link_key = ["collateral_id", "acctrefno"]
    description = preview("userdef06", preview_length).alias("description_preview")
    links = collateral.select(
        *link_key, "userdef08", "userdef18", description
    ).distinct()
    parsed = links.withColumns(
        {
            "price_digits": digits_only("userdef08"),
            "shipped_at": parse_moment(F.col("userdef18")),
        }
    )
    return parsed.select(
        *link_key,
        "price_digits",
        parse_price(F.col("price_digits")).alias("price"),
        "shipped_at",
        compact_date(F.col("shipped_at").cast("date")).alias("ship_day"),
        "description_preview",
    )
