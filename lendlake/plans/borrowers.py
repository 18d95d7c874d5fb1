"""Client order metrics and borrower recency, frequency and monetary (RFM) scores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.money import cents, total
from lendlake.operators.running import running_totals
from lendlake.operators.sets import combine_summaries
from lendlake.session import checkpoint

SCORE_LEVELS = 5


def daily_client_metrics(contracts: DataFrame) -> DataFrame:
    """Compute daily order count, value, first-time buyers and trailing 7-day value per client."""
    dated_contracts = contracts.filter(F.col("creationdate").isNotNull())
    group_cols = [
        F.col("contracthostid"),
        F.col("creationdate").cast("date").alias("order_date"),
    ]
    daily_orders = dated_contracts.groupBy(*group_cols).agg(
        F.count("*").alias("order_count"), total("order_total").alias("order_amt")
    )
    first_orders = (
        dated_contracts.filter(F.col("accountid").isNotNull())
        .groupBy("accountid")
        .agg(
            F.min(F.struct("creationdate", "orderid", "contracthostid")).alias("first")
        )
        .select("first.*")
        .groupBy(*group_cols)
        .agg(F.count("*").alias("first_time_orders"))
    )
    client_window = Window.partitionBy("contracthostid").orderBy(
        F.unix_date("order_date")
    )
    return combine_summaries(
        [daily_orders, first_orders], ["contracthostid", "order_date"]
    ).withColumns(
        {
            "first_time_orders": F.zeroifnull("first_time_orders"),
            "trailing_7_day_amt": cents(
                F.sum("order_amt").over(client_window.rangeBetween(-6, 0))
            ),
        }
    )


def borrower_profiles(contracts: DataFrame, run_date: date) -> DataFrame:
    """Compute days since the last order, order count and total order value per borrower."""
    last_order_date = F.max("creationdate").cast("date")
    return (
        contracts.dropna(subset=["accountid", "creationdate"])
        .groupBy("accountid")
        .agg(
            F.datediff(F.lit(run_date), last_order_date).alias("recency_days"),
            F.count("*").alias("frequency"),
            total("order_total").alias("monetary"),
        )
    )


def rfm_scores(contracts: DataFrame, run_date: date) -> DataFrame:
    """Assign RFM scores from 1 to 5 based on the fraction of borrowers who rank strictly lower.

    To avoid ranking every borrower, exact score thresholds are derived from cumulative counts of
    the distinct values. Each borrower is then compared with those thresholds.
    """
    profiles = checkpoint(borrower_profiles(contracts, run_date))
    metrics = {
        "r_score": cents(-F.col("recency_days")),
        "f_score": cents("frequency"),
        "m_score": cents("monetary"),
    }
    value_counts = (
        profiles.select(*(expr.alias(name) for name, expr in metrics.items()))
        .unpivot([], list(metrics), "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    cumulative_counts = running_totals(
        value_counts,
        ["measure"],
        [F.asc("merit")],
        {"up_to": F.col("count")},
        {"size": F.col("count")},
    )
    level = 1 + F.expr(f"{SCORE_LEVELS} * (up_to - count) div size")
    # Safe to collect: at most five levels for each of the three metrics.
    thresholds = (
        cumulative_counts.groupBy("measure", level.alias("level"))
        .agg(F.min("merit"))
        .collect()
    )

    def build_score_column(name: str) -> Column:
        qualifying_levels = (
            F.when(metrics[name] >= threshold, level)
            for metric, level, threshold in thresholds
            if metric == name
        )
        return F.array_max(F.array(F.lit(1), *qualifying_levels)).alias(name)

    return profiles.select("*", *map(build_score_column, metrics))
