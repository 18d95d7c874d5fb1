"""Delinquency reports: aging, roll rates, default probabilities and vintage loss curves."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.credit import (
    DEFAULT_BUCKET,
    OFF_TAPE_BUCKET,
    UNKNOWN_BUCKET,
    aging_bucket,
)
from lendlake.functions.dates import month_of, calendar_months_between
from lendlake.functions.money import share, total
from lendlake.plans.tape import list_month_end_days, deduplicate_orders, filter_by_days


def aging(tape: DataFrame) -> DataFrame:
    """Compute daily order count and funded balance by aging bucket, per buyer and overall."""
    buyer_totals = (
        deduplicate_orders(tape, "soldto", "pcpddays", "spv")
        .groupBy(
            "as_of_date", "soldto", aging_bucket(F.col("pcpddays")).alias("bucket")
        )
        .agg(F.count("*").alias("orders"), total("spv").alias("spv"))
    )
    scopes = F.create_map(
        F.lit("buyer"), F.col("soldto"), F.lit("portfolio"), F.lit(None)
    )
    group_cols = ["scope", "as_of_date", "soldto"]
    bucket_totals = (
        buyer_totals.select(
            F.explode(scopes).alias("scope", "soldto"),
            "as_of_date",
            "bucket",
            "orders",
            "spv",
        )
        .groupBy(*group_cols, "bucket")
        .agg(F.sum("orders").alias("order_count"), total("spv").alias("spv_total"))
    )
    total_balance = F.sum("spv_total").over(Window.partitionBy(*group_cols))
    return bucket_totals.withColumn("spv_share", share("spv_total", total_balance))


def compute_monthly_transitions(
    tape: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return each order's aging bucket transitions between consecutive month-end snapshots.

    A month is included only if the following month has a snapshot. ``passthrough_cols`` are taken
    from the earlier snapshot.
    """
    month_ends = list_month_end_days(tape)
    start_dates = [
        earlier
        for earlier, later in pairwise(month_ends)
        if (later.year - earlier.year) * 12 + later.month - earlier.month == 1
    ]
    orders = deduplicate_orders(
        filter_by_days(tape, month_ends), "pcpddays", *passthrough_cols
    ).withColumns(
        {
            "from_month": month_of("as_of_date"),
            "from_bucket": aging_bucket(F.col("pcpddays")),
        }
    )
    window = Window.partitionBy("orderid").orderBy("as_of_date")
    has_next_month = F.lead("from_month").over(window) == F.add_months("from_month", 1)
    to_bucket = F.when(has_next_month, F.lead("from_bucket").over(window)).otherwise(
        OFF_TAPE_BUCKET
    )
    transitions = filter_by_days(orders.withColumn("to_bucket", to_bucket), start_dates)
    return transitions.select(
        "from_month", "from_bucket", "to_bucket", *passthrough_cols
    )


def compute_roll_rates(tape: DataFrame) -> DataFrame:
    """Compute the fraction of orders that roll to each bucket, by month and starting bucket."""
    group_cols = ["from_month", "from_bucket"]
    transitions = (
        compute_monthly_transitions(tape, ["spv"])
        .groupBy(*group_cols, "to_bucket")
        .agg(F.count("*").alias("order_count"), total("spv").alias("from_spv"))
    )
    starting_count = F.sum("order_count").over(Window.partitionBy(*group_cols))
    return transitions.withColumn("roll_rate", share("order_count", starting_count))


def project_default_probability(tape: DataFrame, months: int = 12) -> DataFrame:
    """Project the probability of default within ``months`` for each client and bucket.

    Each client's pooled roll rates form a Markov chain with default and off-tape as absorbing
    states. The transition matrix is at most 6 x 8, so it is evaluated within one row per client.
    """
    transitions = compute_monthly_transitions(tape, ["contracthostid"]).filter(
        F.col("contracthostid").isNotNull()
        & F.col("from_bucket").between(0, DEFAULT_BUCKET - 1)
        & (F.col("to_bucket") != UNKNOWN_BUCKET)
    )
    count_exprs = (
        F.count_if(F.col("to_bucket") == bucket) for bucket in range(DEFAULT_BUCKET + 1)
    )
    transition_counts = transitions.groupBy(
        "contracthostid", F.col("from_bucket").alias("bucket")
    ).agg(F.count("*").alias("move_count"), F.array(*count_exprs).alias("arrivals"))
    chains = transition_counts.groupBy("contracthostid").agg(
        F.sort_array(
            F.collect_list(F.struct("bucket", "move_count", "arrivals"))
        ).alias("chain")
    )

    def advance_one_month(default_probs: Column, _: Column) -> Column:
        def compute_bucket_probability(src: Column) -> Column:
            indirect_defaults = F.zip_with(
                "chain",
                default_probs,
                lambda dst, p: src["arrivals"][dst["bucket"]] * p,
            )
            direct_defaults = src["arrivals"][DEFAULT_BUCKET].cast("double")
            return (
                F.aggregate(indirect_defaults, direct_defaults, lambda acc, x: acc + x)
                / src.move_count
            )

        return F.transform("chain", compute_bucket_probability)

    initial_probs = F.transform("chain", lambda _: F.lit(0.0))
    default_probs = F.aggregate(
        F.array_repeat(F.lit(0), months), initial_probs, advance_one_month
    )
    projected = chains.select(
        "contracthostid", "chain", default_probs.alias("default_probability")
    )
    return projected.select(
        "contracthostid", F.inline(F.arrays_zip("chain", "default_probability"))
    ).select(
        "contracthostid", "chain.bucket", "chain.move_count", "default_probability"
    )


def vintage_loss_curves(tape: DataFrame, through: date) -> DataFrame:
    """Compute cumulative charge-offs by origination month and months on book, up to ``through``."""
    orders = tape.groupBy("orderid").agg(
        month_of(F.min("originationdate")).alias("vintage"),
        F.min("contractual_co_date").alias("charged_off_on"),
        F.max("original").alias("original"),
        F.max("contractual_co_bal").alias("loss"),
    )
    age_months = calendar_months_between("vintage", F.lit(through))
    cohorts = (
        orders.filter(age_months >= 0)
        .groupBy(
            "vintage",
            calendar_months_between("vintage", "charged_off_on").alias("lost_in"),
        )
        .agg(
            F.count("*").alias("orders"),
            total("original").alias("original"),
            total("loss").alias("loss"),
        )
    )
    is_charged_off = F.col("lost_in") <= F.col("months_on_book")
    curves = (
        cohorts.withColumn(
            "months_on_book", F.explode(F.sequence(F.lit(0), age_months))
        )
        .groupBy("vintage", "months_on_book")
        .agg(
            F.sum("orders").alias("order_count"),
            total("original").alias("original_total"),
            F.sum(F.when(is_charged_off, F.col("orders")).otherwise(0)).alias(
                "charged_off_orders"
            ),
            total("loss", where=is_charged_off).alias("loss_total"),
        )
    )
    return curves.withColumn("loss_rate", share("loss_total", "original_total"))
