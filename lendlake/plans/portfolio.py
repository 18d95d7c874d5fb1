"""Buyer holdings and client portfolio reports, deduplicated to one row per order and day."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.logic import is_true
from lendlake.functions.money import cents, cents_or_zero, share, total
from lendlake.operators.columns import create_literal_df
from lendlake.operators.dedupe import top_n_per_key
from lendlake.operators.running import exact_median
from lendlake.operators.sets import combine_summaries
from lendlake.plans.contracts import first_deductions
from lendlake.plans.eligibility import CLIENT_DAY_KEY
from lendlake.plans.tape import deduplicate_orders, list_snapshot_days
from lendlake.schemas import DATE, declare
from lendlake.session import checkpoint


def client_concentration(tape: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top clients by balance per buyer and day, with their share of the buyer total."""
    buyer_day_key = ["as_of_date", "soldto"]
    holdings = (
        deduplicate_orders(tape, "soldto", "contracthostid", "spv")
        .filter(F.col("soldto").isNotNull())
        .groupBy(*buyer_day_key, "contracthostid")
        .agg(total("spv").alias("client_spv"))
    )
    buyer_totals = holdings.groupBy(*buyer_day_key).agg(
        total("client_spv").alias("buyer_spv")
    )
    top_clients = top_n_per_key(
        holdings.filter(F.col("contracthostid").isNotNull()),
        buyer_day_key,
        [F.desc("client_spv"), F.asc("contracthostid")],
        limit,
    )
    running_spv = F.sum("client_spv").over(
        Window.partitionBy(*buyer_day_key).orderBy("position")
    )
    return top_clients.join(buyer_totals, buyer_day_key).select(
        *buyer_day_key,
        "position",
        "contracthostid",
        "client_spv",
        "buyer_spv",
        share("client_spv", "buyer_spv").alias("share"),
        share(running_spv, "buyer_spv").alias("cumulative_share"),
    )


def build_client_scorecard(tape: DataFrame) -> DataFrame:
    """Summarize size, borrowers, delinquency, salary, terminations and sales per client and day."""
    orders = deduplicate_orders(
        tape,
        "contracthostid",
        "accountid",
        "spv",
        "pcpddays",
        "salary",
        "termdate",
        "soldto",
    )
    weight = F.when(F.col("pcpddays").isNotNull() & (F.col("spv") > 0), F.col("spv"))
    client_metrics = orders.groupBy(*CLIENT_DAY_KEY).agg(
        F.count("*").alias("order_count"),
        F.count_distinct("accountid").alias("borrower_count"),
        total("spv").alias("spv_total"),
        share(F.sum(weight * F.col("pcpddays")), F.sum(weight)).alias(
            "weighted_days_past_due"
        ),
        F.count("termdate").alias("terminated_orders"),
        F.count("soldto").alias("sold_orders"),
    )
    median_salaries = exact_median(orders, CLIENT_DAY_KEY, "salary", "median_salary")
    return combine_summaries([client_metrics, median_salaries], CLIENT_DAY_KEY).select(
        *CLIENT_DAY_KEY,
        "order_count",
        "borrower_count",
        "spv_total",
        "weighted_days_past_due",
        "median_salary",
        "terminated_orders",
        "sold_orders",
    )


def compute_pool_rollforward(tape: DataFrame) -> DataFrame:
    """Break down each pool's balance change between snapshots into entries, exits and movement.

    Only retained orders need to be identified. Entries are the remainder of the closing balance,
    and exits are the remainder of the opening balance.
    """
    # Safe to broadcast: there is only one row per snapshot day.
    date_pairs = F.broadcast(
        create_literal_df(
            tape.sparkSession,
            pairwise([None, *list_snapshot_days(tape)]),
            declare(previous_date=DATE, as_of_date=DATE),
        )
    )
    order_state = F.struct("as_of_date", "soldpool", "spv")
    orders = deduplicate_orders(tape, "soldpool", "spv").withColumn(
        "last",
        F.lag(order_state).over(Window.partitionBy("orderid").orderBy("as_of_date")),
    )
    retained = (F.col("last.as_of_date") == F.col("previous_date")) & F.col(
        "soldpool"
    ).eqNullSafe(F.col("last.soldpool"))
    pool_period_key = ["as_of_date", "soldpool", "previous_date"]
    closing_balances = checkpoint(
        orders.join(date_pairs, "as_of_date")
        .groupBy(*pool_period_key)
        .agg(
            total("spv").alias("closing"),
            total("spv", where=retained).alias("stayed_now"),
            total("last.spv", where=retained).alias("stayed_before"),
        )
    )
    opening_balances = closing_balances.select(
        F.col("as_of_date").alias("previous_date"),
        "soldpool",
        F.col("closing").alias("opening"),
    ).join(date_pairs, "previous_date")

    opening, closing, retained_opening, retained_closing = map(
        cents_or_zero, ("opening", "closing", "stayed_before", "stayed_now")
    )
    pools = combine_summaries([opening_balances, closing_balances], pool_period_key)
    return pools.filter(F.col("previous_date").isNotNull()).select(
        *pool_period_key,
        opening.alias("opening_spv"),
        cents(closing - retained_closing).alias("entered_spv"),
        cents(opening - retained_opening).alias("exited_spv"),
        cents(retained_closing - retained_opening).alias("movement_spv"),
        closing.alias("closing_spv"),
    )


def never_pay_orders(
    tape: DataFrame, activity: DataFrame, grace_days: int = 30
) -> DataFrame:
    """Return orders that still had no payment over ``grace_days`` days after their first due date.

    The first deduction date distinguishes borrowers who never paid from those never billed.
    """
    detail_columns = ["contracthostid", "firstduedate", "original"]
    has_paid = is_true(F.col("cash_applied_total") > 0)
    is_never_pay = (F.datediff("as_of_date", "firstduedate") > grace_days) & ~has_paid
    orders = (
        deduplicate_orders(tape, *detail_columns, "cash_applied_total")
        .groupBy("orderid")
        .agg(
            F.min(F.when(is_never_pay, F.struct("as_of_date", *detail_columns))).alias(
                "first"
            ),
            F.max(F.when(has_paid, F.col("as_of_date"))).alias("last_paid"),
        )
    )
    flagged = orders.filter(F.col("first").isNotNull()).select(
        "orderid",
        F.col("first.as_of_date").alias("first_flagged"),
        *(f"first.{name}" for name in detail_columns),
        is_true(F.col("last_paid") > F.col("first.as_of_date")).alias("paid_later"),
    )
    return flagged.join(first_deductions(activity), "orderid", "left")
