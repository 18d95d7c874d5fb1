"""Forecast the monthly units financed in each product category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.dates import month_of, calendar_months_between
from lendlake.session import checkpoint

# Number of trailing months averaged to estimate a category's demand level.
LEVEL_MONTHS = 6

# Unit volume at which a category's own seasonality and the overall seasonality have equal weight.
SEASONALITY_PRIOR_UNITS = 2000


def monthly_units(
    collateral_df: DataFrame, accounts_df: DataFrame, start_date: date
) -> DataFrame:
    """Count distinct collateral-account links by category and account opening month."""
    open_dates_df = accounts_df.select(
        "acctrefno", F.col("creationdate").cast("date").alias("opened")
    )
    units_df = collateral_df.select(
        "collateral_id", "acctrefno", F.col("userdef11").alias("category")
    )
    return (
        units_df.dropna()
        .distinct()
        .join(open_dates_df.filter(F.col("opened") >= start_date), "acctrefno")
        .groupBy("category", month_of("opened").alias("month"))
        .agg(F.count("*").alias("units"))
    )


def forecast_demand(
    units_df: DataFrame, first_month: date, horizon_months: int = 3
) -> DataFrame:
    """Forecast up to twelve months from ``first_month``, using only the months before it.

    Each forecast is the category's recent level times a seasonal factor: the ratio of the same
    month last year to the level at that time. The factor is shrunk toward the overall factor,
    more strongly for low-volume categories. With less than a year of history it is 1.
    """
    if not 1 <= horizon_months <= 12:
        raise ValueError("a forecast covers 1 to 12 months")
    month_offset = calendar_months_between(F.lit(first_month), "month")

    def sum_units(start: int, end: int) -> Column:
        return F.sum(
            F.when(month_offset.between(start, end), F.col("units")).otherwise(0)
        )

    category_stats_df = checkpoint(
        units_df.filter(month_offset < 0)
        .groupBy("category")
        .agg(
            F.max(-month_offset).alias("history"),
            sum_units(-LEVEL_MONTHS, -1).alias("recent"),
            sum_units(-LEVEL_MONTHS - 12, -13).alias("base"),
            F.array(
                *(sum_units(step - 12, step - 12) for step in range(horizon_months))
            ).alias("year_ago"),
        )
    )
    overall_stats = category_stats_df.agg(
        F.coalesce(F.max("history"), F.lit(1)).alias("history"),
        F.sum("base").alias("base"),
        F.array(
            *(F.sum(F.col("year_ago")[step]) for step in range(horizon_months))
        ).alias("year_ago"),
    ).first()

    step = F.col("step")
    seasonal_factor = F.lit(1.0)
    if overall_stats.base:
        overall_ratio = F.lit(
            [units / overall_stats.base for units in overall_stats.year_ago]
        )[step]
        smoothed_ratio = (
            F.col("year_ago")[step] + SEASONALITY_PRIOR_UNITS * overall_ratio
        ) / (F.col("base") + SEASONALITY_PRIOR_UNITS)
        seasonal_factor = smoothed_ratio * min(LEVEL_MONTHS, overall_stats.history - 12)
    level = F.col("recent") / min(LEVEL_MONTHS, overall_stats.history)
    return category_stats_df.withColumn(
        "step", F.explode(F.lit(list(range(horizon_months))))
    ).select(
        "category",
        F.add_months(F.lit(first_month), step).alias("forecast_month"),
        (level * seasonal_factor).alias("forecast_units"),
    )


def backtest_demand(
    units_df: DataFrame, first_month: date, horizon_months: int = 3
) -> DataFrame:
    """Return the forecast from ``first_month`` joined with the actual units financed."""
    units_df = checkpoint(units_df)
    actuals_df = units_df.withColumnRenamed("month", "forecast_month")
    return (
        forecast_demand(units_df, first_month, horizon_months)
        .join(actuals_df, ["category", "forecast_month"], "left")
        .withColumn("actual_units", F.zeroifnull("units"))
        .drop("units")
    )
