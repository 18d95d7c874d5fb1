"""Post-sale servicing fact tables: product returns and instalment settlement."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.money import cents_or_zero, total, zero
from lendlake.operators.joins import repartition_for_skew_join
from lendlake.operators.running import running_totals
from lendlake.plans.accounting import account_orders
from lendlake.plans.ledger import payments
from lendlake.rules import LedgerRules
from lendlake.schemas import AMOUNT, INSTALMENTS

_ACCOUNT_ITEM_KEY = ["acctrefno", "item_key"]


def returns_fact(
    txns: DataFrame,
    collateral: DataFrame,
    accounts: DataFrame,
    contracts: DataFrame,
    rules: LedgerRules = LedgerRules(),
) -> DataFrame:
    """Enrich each return with its order, client, item and latest invoice as of the return date.

    Unmatched lookups yield nulls and never drop or duplicate a return. Invoices are first
    deduplicated to one per item and day, which bounds the array searched for each return.
    """
    code = F.col("transaction_code")
    item_txns = txns.withColumnRenamed("userdef04", "item_key")
    invoice = F.struct("transaction_date", "transrefno", "transaction_amount")
    invoices = (
        item_txns.filter(code == rules.invoice_code)
        .groupBy(*_ACCOUNT_ITEM_KEY, "transaction_date")
        .agg(F.max(invoice).alias("invoice"))
        .groupBy(*_ACCOUNT_ITEM_KEY)
        .agg(F.collect_list("invoice").alias("invoices"))
    )
    items = collateral.select(
        "acctrefno",
        "collateral_id",
        F.col("collateral_id").cast("string").alias("item_key"),
        F.col("userdef04").alias("product"),
        F.col("userdef11").alias("category"),
        F.col("userdef14").alias("reason_code"),
    )
    return_date = F.col("transaction_date")
    latest = F.array_max(
        F.filter("invoices", lambda inv: inv["transaction_date"] <= return_date)
    )
    enriched_returns = (
        item_txns.filter(code == rules.return_code)
        .join(repartition_for_skew_join(invoices), _ACCOUNT_ITEM_KEY, "left")
        .withColumn("invoice", latest)
        .join(account_orders(accounts), "acctrefno", "left")
        .join(items.distinct(), _ACCOUNT_ITEM_KEY, "left")
        .join(contracts.select("orderid", "contracthostid"), "orderid", "left")
    )
    return enriched_returns.select(
        "transrefno",
        return_date.alias("return_date"),
        (-F.col("transaction_amount")).alias("returned_amt"),
        *(
            "orderid",
            "contracthostid",
            "collateral_id",
            "product",
            "category",
            "reason_code",
        ),
        F.col("invoice.transrefno").alias("invoice_transrefno"),
        F.col("invoice.transaction_amount").alias("invoiced_amt"),
        F.datediff(return_date, "invoice.transaction_date").alias("days_to_return"),
    )


def settlement_fact(
    schedule: DataFrame,
    txns: DataFrame,
    accounts: DataFrame,
    codes: DataFrame,
    day: date,
    rules: LedgerRules = LedgerRules(),
) -> DataFrame:
    """Allocate each order's payments up to ``day`` to its dated, positive instalments (FIFO).

    An instalment is settled on the date from which cumulative payments have continuously covered
    it, so a payment reversal reopens it.
    """
    instalments = schedule.filter(
        F.col("due_date").isNotNull() & (F.col("amount_due") > 0)
    )
    fifo_order = [F.asc("due_date"), F.asc("instalment_id")]
    owed = running_totals(
        instalments, ["orderid"], fifo_order, {"owed": F.col("amount_due")}
    )
    cash_txns = payments(txns.filter(F.col("transaction_date") <= day), codes, rules)
    cash_floors = _compute_cumulative_cash_floor(
        cash_txns.join(account_orders(accounts), "acctrefno")
    )

    total_paid = cents_or_zero(F.array_max("levels.cash"))
    open_amount = F.least(F.greatest(F.col("owed") - total_paid, zero()), "amount_due")
    covering_floors = F.filter(
        "levels", lambda cash_floor: cash_floor["cash"] >= F.col("owed")
    )
    settled_date = F.array_min(covering_floors["transaction_date"])
    return owed.join(repartition_for_skew_join(cash_floors), "orderid", "left").select(
        *INSTALMENTS.names,
        (F.col("amount_due") - open_amount).cast(AMOUNT).alias("paid_amt"),
        open_amount.cast(AMOUNT).alias("open_amt"),
        settled_date.alias("settled_date"),
        F.datediff(settled_date, "due_date").alias("days_late"),
    )


def _compute_cumulative_cash_floor(cash_txns: DataFrame) -> DataFrame:
    """Collect, per order, the minimum cumulative cash from each payment date onward."""
    amount = total("transaction_amount").alias("paid")
    daily_totals = cash_txns.groupBy("orderid", "transaction_date").agg(amount)
    window = Window.partitionBy("orderid")
    return (
        daily_totals.withColumn(
            "so_far", F.sum("paid").over(window.orderBy("transaction_date"))
        )
        .withColumn(
            "cash", F.min("so_far").over(window.orderBy(F.desc("transaction_date")))
        )
        .groupBy("orderid")
        .agg(F.collect_list(F.struct("transaction_date", "cash")).alias("levels"))
    )
