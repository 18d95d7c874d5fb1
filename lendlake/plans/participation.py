"""Participation metrics: the share of eligible employees who have placed an order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.dates import month_of
from lendlake.functions.logic import is_true


def compute_monthly_participation(
    employees: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Count eligible employees and participants per client and month.

    ``months`` holds month start dates. An employee counts if eligible on any day of the month, and
    is excluded if ``eligible_from`` is null or later than ``eligible_to``. An employee is a
    participant from the month of their first order onwards, even if it predates their eligibility.
    """
    month = F.col("metric_month")
    start_month, end_month, first_order_month = map(
        month_of, ("eligible_from", "eligible_to", "first_order_date")
    )
    counts = (
        employees.filter(~is_true(F.col("eligible_from") > F.col("eligible_to")))
        .withColumn("metric_month", F.explode(F.lit(list(months)).cast("array<date>")))
        .filter((start_month <= month) & ~is_true(end_month < month))
        .groupBy("contracthostid", "metric_month")
        .agg(
            F.count("*").alias("eligible_count"),
            F.count_if(first_order_month <= month).alias("participant_count"),
            F.count_if(first_order_month == month).alias("first_time_buyers"),
            F.count_if(start_month == month).alias("joiners"),
            F.count_if(end_month == month).alias("leavers"),
        )
    )
    return counts.withColumn(
        "participation_rate", counts.participant_count / counts.eligible_count
    )
