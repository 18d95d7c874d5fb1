"""Accounting reports over the loan ledger, counting each transaction exactly once."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.dates import month_of
from lendlake.functions.money import cents_or_zero, total
from lendlake.operators.running import running_totals
from lendlake.operators.sets import combine_summaries, union_all
from lendlake.plans import ledger
from lendlake.plans.tape import deduplicate_orders
from lendlake.rules import LedgerRules
from lendlake.schemas import AMOUNT, MONEY


def balance_effect() -> Column:
    """Return a transaction's signed change to the balance owed, based on its code's ``action``."""
    amount = F.col("transaction_amount")
    signed = F.when(F.col("action") == "Charge", amount).when(
        F.col("action") == "Credit", -amount
    )
    return F.coalesce(signed, F.lit(0)).cast(AMOUNT)


def account_statements(txns: DataFrame, codes: DataFrame) -> DataFrame:
    """Compute each account's running balance, ordering late postings by transaction date.

    A suspense account can hold a large part of the ledger, so this avoids sorting an entire
    account in a single task.
    """
    entry_cols = ["transrefno", "acctrefno", "transaction_date"]
    entries = ledger.with_code_attributes(txns, codes).select(
        *entry_cols, balance_effect().alias("effect")
    )
    statements = running_totals(
        entries,
        ["acctrefno"],
        [F.asc_nulls_last("transaction_date"), F.asc("transrefno")],
        {"line_no": F.lit(1), "running_balance": F.col("effect")},
    )
    return statements.select(
        *entry_cols, "line_no", "effect", F.col("running_balance").cast(MONEY)
    )


def trial_balance(postings: DataFrame, txns: DataFrame) -> DataFrame:
    """Compute monthly debits, credits and closing balance per GL account from distinct postings."""
    posted_txns = txns.filter(F.col("gl_date").isNotNull()).select(
        "transrefno", month_of("gl_date").alias("gl_month"), "transaction_amount"
    )
    transfers = (
        postings.distinct()
        .join(posted_txns, "transrefno")
        .groupBy("gl_month", "gl_debit_string", "gl_credit_string")
        .agg(total("transaction_amount").alias("amount"))
    )
    entries = transfers.unpivot(
        ["gl_month", "amount"],
        ["gl_debit_string", "gl_credit_string"],
        "side",
        "gl_account",
    )
    is_debit = F.col("side") == "gl_debit_string"
    monthly_totals = entries.groupBy("gl_account", "gl_month").agg(
        total("amount", where=is_debit).alias("debit_amt"),
        total("amount", where=~is_debit).alias("credit_amt"),
    )
    running_window = Window.partitionBy("gl_account").orderBy("gl_month")
    closing_balance = F.sum(F.col("debit_amt") - F.col("credit_amt")).over(
        running_window
    )
    return monthly_totals.withColumn("closing_balance", closing_balance.cast(MONEY))


def deposit_totals(
    txns: DataFrame,
    codes: DataFrame,
    batches: DataFrame,
    rules: LedgerRules = LedgerRules(),
) -> DataFrame:
    """Sum cash per deposit batch for bank reconciliation, including empty and unknown batches."""
    batch_totals = (
        ledger.payments(txns, codes, rules)
        .groupBy("batch_no")
        .agg(
            F.count("*").alias("payment_count"),
            F.count_distinct("acctrefno").alias("account_count"),
            total("transaction_amount").alias("amount"),
        )
    )
    return combine_summaries(
        [batch_totals, batches.withColumn("is_known", F.lit(True))], ["batch_no"]
    ).select(
        "batch_no",
        F.col("is_known").isNotNull().alias("is_known"),
        "batch_reference",
        "deposit_date",
        F.zeroifnull("payment_count").alias("payment_count"),
        F.zeroifnull("account_count").alias("account_count"),
        cents_or_zero("amount").alias("amount"),
    )


def monthly_item_revenue(
    accounts: DataFrame,
    collateral: DataFrame,
    txns: DataFrame,
    codes: DataFrame,
    rules: LedgerRules = LedgerRules(),
) -> DataFrame:
    """Sum revenue and returns by month and category, avoiding the item fact's per-link fan-out."""
    amount = F.col("transaction_amount")
    item_totals = (
        ledger.filter_revenue_lines(txns, codes, rules)
        .groupBy("item_key", month_of("gl_date").alias("gl_month"))
        .agg(
            F.count("*").alias("txn_count"),
            total(amount, where=amount > 0).alias("gross_revenue"),
            total(-amount, where=amount < 0).alias("returned_amt"),
        )
    )
    categories = (
        ledger.join_items_to_accounts(accounts, collateral)
        .groupBy("item_key")
        .agg(F.max("userdef11").alias("category"))
    )
    return (
        item_totals.join(categories, "item_key")
        .groupBy("gl_month", "category")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            F.count("*").alias("item_count"),
            total("gross_revenue").alias("gross_revenue"),
            total("returned_amt").alias("returned_amt"),
            total(F.col("gross_revenue") - F.col("returned_amt")).alias("net_revenue"),
        )
    )


def open_preload_aging(
    txns: DataFrame,
    accounts: DataFrame,
    contracts: DataFrame,
    run_date: date,
    rules: LedgerRules = LedgerRules(),
) -> DataFrame:
    """Summarize preloads with no offset (employer remittances still due) by client and age band."""
    age_days = F.datediff(F.lit(run_date), "transaction_date")
    age_band = (
        F.when(age_days <= 30, "up_to_30")
        .when(age_days <= 150, "31_to_150")
        .when(age_days > 150, "over_150")
        .otherwise("unknown")
    )
    preload_totals = (
        ledger.preloads(txns, rules)
        .groupBy(*ledger.OFFSET_KEY, age_band.alias("age_band"))
        .agg(
            F.count("*").alias("preload_count"),
            total("transaction_amount").alias("open_amt"),
            F.min("transaction_date").alias("oldest_date"),
        )
    )
    offset_keys = ledger.offsets(txns, rules).select(*ledger.OFFSET_KEY).distinct()
    return (
        preload_totals.join(offset_keys, list(ledger.OFFSET_KEY), "left_anti")
        .join(account_orders(accounts), "acctrefno", "left")
        .join(contracts.select("orderid", "contracthostid"), "orderid", "left")
        .groupBy("contracthostid", "age_band")
        .agg(
            F.sum("preload_count").alias("preload_count"),
            total("open_amt").alias("open_amt"),
            F.min("oldest_date").alias("oldest_date"),
        )
    )


def account_orders(accounts: DataFrame) -> DataFrame:
    """Map each ledger account to its order ID, which is stored as the loan number."""
    return accounts.select("acctrefno", F.col("loan_number").alias("orderid"))


def pool_cash_attribution(
    txns: DataFrame,
    codes: DataFrame,
    accounts: DataFrame,
    tape: DataFrame,
    rules: LedgerRules = LedgerRules(),
) -> DataFrame:
    """Sum monthly cash for remittance by the buyer and pool that owned the order at payment time.

    This is an as-of join. Snapshots and payments are each reduced to one row per order and day,
    then unioned, and the last known owner is forward-filled in date order.
    """
    agg_exprs = [
        F.sum("payment_count").alias("payment_count"),
        total("amount").alias("amount"),
    ]
    daily_payments = (
        ledger.payments(txns, codes, rules)
        .filter(F.col("transaction_date").isNotNull())
        .groupBy("acctrefno", F.col("transaction_date").alias("day"))
        .agg(
            F.count("*").alias("payment_count"),
            total("transaction_amount").alias("amount"),
        )
        .join(account_orders(accounts), "acctrefno", "left")
        .groupBy("orderid", "day")
        .agg(*agg_exprs)
    )
    daily_owners = deduplicate_orders(tape, "soldto", "soldpool").select(
        "orderid",
        F.col("as_of_date").alias("day"),
        F.struct("soldto", "soldpool").alias("owner"),
    )
    is_payment = F.col("payment_count").isNotNull()
    order_window = Window.partitionBy("orderid").orderBy("day", is_payment)
    fill_window = order_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        union_all([daily_owners, daily_payments])
        .withColumn("owner", F.last("owner", ignorenulls=True).over(fill_window))
        .filter(is_payment)
        .groupBy(
            month_of("day").alias("payment_month"),
            F.col("owner").isNotNull().alias("on_tape"),
            F.col("owner.soldto").alias("soldto"),
            F.col("owner.soldpool").alias("soldpool"),
        )
        .agg(*agg_exprs)
    )
