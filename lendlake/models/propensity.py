"""Estimate first-purchase propensity for employees who have never ordered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.dates import month_of, calendar_months_between
from lendlake.functions.logic import is_true
from lendlake.operators.joins import lookup_join
from lendlake.session import checkpoint

# Weight of the overall rate when smoothing each group's rate, in person-months of exposure.
PRIOR_MONTHS = 1000


def score_prospects(
    employees_df: DataFrame, orders_df: DataFrame, lookback_months: int = 12
) -> DataFrame:
    """Score monthly and yearly propensity for employees with no orders at the start of each month.

    ``employees_df`` has ``employee_id``, ``segment`` and ``spending_power``; ``orders_df`` has
    ``employee_id`` and ``ordered_on``. ``score_month`` runs from the month after the first order to
    the month after the latest, which holds the current prospects. Each month's scores use only
    earlier orders, so past months serve as a backtest.

    This is a discrete-time survival model. A group's monthly hazard rate is its first orders
    divided by its person-months of exposure, shrunk toward the overall rate where data is sparse.
    """
    month_range = orders_df.agg(
        month_of(F.min("ordered_on")), month_of(F.max("ordered_on"))
    ).first()
    min_month, max_month = (F.lit(month).cast("date") for month in month_range)
    one_month = F.expr("INTERVAL 1 MONTH")
    score_months = F.sequence(min_month + one_month, max_month + one_month, one_month)
    first_orders_df = orders_df.groupBy("employee_id").agg(
        month_of(F.min("ordered_on")).alias("first_month")
    )
    population_df = checkpoint(
        employees_df.join(first_orders_df, "employee_id", "left").withColumn(
            "group", _group()
        )
    )

    months_ago = calendar_months_between("first_month", "score_month")
    has_ordered = is_true(months_ago > 0)
    observed_months = F.least(
        calendar_months_between(min_month, "score_month"), F.lit(lookback_months)
    )
    exposure_months = F.when(has_ordered, observed_months + 1 - months_ago).otherwise(
        observed_months
    )
    group_stats_df = (
        population_df.groupBy("group", "first_month")
        .count()
        .withColumn("score_month", F.explode(score_months))
        .filter(exposure_months > 0)
        .groupBy("group", "score_month")
        .agg(
            F.sum(F.col("count") * has_ordered.cast("int")).alias("first_orders"),
            F.sum(F.col("count") * exposure_months).alias("months_waited"),
        )
    )
    month_window = Window.partitionBy("score_month")
    overall_rate = F.sum("first_orders").over(month_window) / F.sum(
        "months_waited"
    ).over(month_window)
    smoothed_orders = F.col("first_orders") + PRIOR_MONTHS * overall_rate
    hazard_rate = smoothed_orders / (F.col("months_waited") + PRIOR_MONTHS)
    rates_df = group_stats_df.select(
        "group", "score_month", hazard_rate.alias("monthly_propensity")
    )

    prospects_df = population_df.withColumn(
        "score_month", F.explode(score_months)
    ).filter(~has_ordered)
    return lookup_join(prospects_df, rates_df, ["group", "score_month"]).select(
        "score_month",
        "employee_id",
        "segment",
        "monthly_propensity",
        (1 - F.pow(1 - F.col("monthly_propensity"), 12)).alias("yearly_propensity"),
    )


def _group() -> Column:
    """Build a null-safe group key from the segment and the spending power's order of magnitude."""
    spending_power = F.col("spending_power")
    magnitude = F.signum(spending_power) * F.floor(F.log10(1 + F.abs(spending_power)))
    return F.to_json(F.struct("segment", magnitude.cast("int").alias("magnitude")))
