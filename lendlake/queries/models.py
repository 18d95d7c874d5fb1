"""Model queries. Each model is trained up to a cutoff so it can be backtested on later data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendlake.models import default_risk, demand, recommendations, segments
from lendlake.queries.defaults import RUN_DATE
from lendlake.rules import get_snapshot_day
from lendlake.sources.folders import read_table, read_tables


def default_risk_model(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    cutoff: date = date(2023, 7, 31),
) -> DataFrame:
    """Score each performing order's default risk as of ``cutoff`` and flag later defaults."""
    tape = read_table(spark, folder, "tape_daily")
    scores, _ = default_risk.backtest_default_risk(
        tape, cutoff, get_snapshot_day(run_date)
    )
    return scores


def borrower_segments(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Group borrowers into five segments by order recency, frequency and monetary value (RFM)."""
    return segments.borrower_segments(
        read_table(spark, folder, "contract_master"), run_date
    )


def demand_forecast(
    spark: SparkSession,
    folder: str,
    forecast_start: date = date(2023, 11, 1),
    history_start: date = date(2022, 1, 1),
) -> DataFrame:
    """Return forecast and actual units per product category over a three-month horizon."""
    inputs = read_tables(spark, folder, "loan_collateral", "loan_accounts")
    return demand.backtest_demand(
        demand.monthly_units(*inputs, history_start), forecast_start
    )


def product_recommendation(
    spark: SparkSession, folder: str, cutoff: date = date(2023, 10, 1)
) -> DataFrame:
    """Recommend ten new products per borrower from their own and similar borrowers' purchases."""
    inputs = read_tables(spark, folder, "loan_collateral", "loan_accounts")
    return recommendations.recommend_products(
        recommendations.get_purchases(*inputs), cutoff
    )
