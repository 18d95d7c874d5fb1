"""Evaluate each model on held-out data and check for leakage of future data."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lendlake import schemas
from lendlake.models import default_risk, demand, propensity, recommendations, segments
from lendlake.operators.columns import create_literal_df
from lendlake.queries import models
from lendlake.schemas import DATE, DOUBLE, LONG, TEXT, declare
from lendlake.sources.folders import read_table, read_tables
from tests.support import (
    collect_multiset,
    collect_dict,
    get_sample_data_path,
    make_df,
    sql_engine,
)

CUTOFF = date(2023, 7, 31)
LAST_DAY = date(2024, 1, 30)


@pytest.fixture(scope="module")
def large():
    return get_sample_data_path("sf0.1")


def test_default_risk_backtest_meets_auc_and_calibration_thresholds(spark, large):
    tape = read_table(spark, large, "tape_daily")
    backtest_df, reported_auc = default_risk.backtest_default_risk(
        tape, CUTOFF, LAST_DAY
    )
    scores = backtest_df.toPandas()
    n_positive = scores.defaulted_later.sum()
    n_negative = (~scores.defaulted_later).sum()
    ranks = scores.default_score.rank()[scores.defaulted_later]
    auc = (ranks.sum() - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative)
    assert auc > 0.88 and reported_auc == pytest.approx(auc, abs=0.005)
    assert scores.default_score.sum() == pytest.approx(n_positive, rel=0.25)


def test_default_scores_cover_non_defaulted_orders_and_ignore_future_rows(spark, rough):
    tape = read_table(spark, rough, "tape_daily")
    is_after_cutoff = F.col("as_of_date") > CUTOFF
    modified_tape = tape.withColumn(
        "pcpddays", F.when(is_after_cutoff, 999).otherwise(F.col("pcpddays"))
    )
    scores, modified_scores = (
        collect_dict(
            default_risk.score_default_risk(df, CUTOFF), "orderid", "default_score"
        )
        for df in (tape, modified_tape.repartition(5))
    )
    assert scores == modified_scores and all(
        0 <= score <= 1 for score in scores.values()
    )
    non_defaulted_orders = sql_engine(rough).sql(f"""
        SELECT orderid FROM tape_daily WHERE as_of_date = DATE '{CUTOFF}' GROUP BY orderid
        HAVING 0 = count(*) FILTER (
            pcpddays > 150 OR upper(empstatus) = 'DECEASED' OR bankrupttype IS NOT NULL)
        """)
    assert set(scores) == {orderid for (orderid,) in non_defaulted_orders.fetchall()}


def test_default_scores_without_history(spark):
    tape = make_df(spark, schemas.TAPE, {"as_of_date": CUTOFF, "orderid": "a"})
    assert collect_multiset(default_risk.score_default_risk(tape, CUTOFF)) == {
        ("a", 0.5): 1
    }


def test_segments_have_low_inertia_and_are_numbered_by_descending_value(spark, sample):
    borrowers = models.borrower_segments(spark, sample).toPandas()
    log_monetary = np.log1p(borrowers.monetary.astype(float).clip(lower=0))
    features = pd.concat(
        [borrowers.recency_days, np.log1p(borrowers.frequency), log_monetary], axis=1
    )
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(borrowers.segment).transform("mean")
    assert (residuals**2).to_numpy().sum() < 0.33 * (scaled**2).to_numpy().sum()
    assert list(log_monetary.groupby(borrowers.segment).mean().sort_values().index) == [
        4,
        3,
        2,
        1,
        0,
    ]


def test_identical_borrowers_share_a_segment(spark):
    borrowers = ({"accountid": name} for name in "abc")
    contracts = make_df(
        spark, schemas.CONTRACTS, *borrowers, creationdate=datetime(2024, 1, 1)
    )
    assert collect_multiset(
        segments.borrower_segments(contracts, LAST_DAY), "segment"
    ) == {(0,): 3}


def test_demand_forecast_has_low_error_on_held_out_months(spark, large):
    forecast = models.demand_forecast(spark, large).toPandas()
    error = (forecast.forecast_units - forecast.actual_units).abs().sum()
    assert error < 0.15 * forecast.actual_units.sum()


UNITS_SCHEMA = declare(category=TEXT, month=DATE, units=LONG)


def test_forecast_captures_growth_and_seasonality_and_ignores_future_months(spark):
    def get_units(year, month):
        level = 200 if (year, month) >= (2023, 5) else 100
        return level * (3 if month == 12 else 1)

    months = [(year, month) for year in (2022, 2023) for month in range(1, 13)][:-2]
    history = [("toys", date(*month, 1), get_units(*month)) for month in months]
    future_rows = [("toys", date(2023, 11, 1), 9999), ("new", date(2023, 12, 1), 5)]
    units_df = create_literal_df(spark, history + future_rows, UNITS_SCHEMA)
    forecast = demand.forecast_demand(units_df, date(2023, 11, 1))
    expected = {date(2023, 11, 1): 200, date(2023, 12, 1): 600, date(2024, 1, 1): 200}
    assert collect_dict(forecast, "forecast_month", "forecast_units") == pytest.approx(
        expected
    )


def test_short_history_produces_flat_forecast(spark):
    history = [("toys", date(2023, 9, 1), 10), ("toys", date(2023, 10, 1), 20)]
    forecast = demand.forecast_demand(
        create_literal_df(spark, history, UNITS_SCHEMA), date(2023, 11, 1)
    )
    assert collect_multiset(forecast, "forecast_units") == {(15,): 3}


def test_recommendations_outperform_popularity_baseline_on_held_out_purchases(
    spark, large
):
    cutoff = date(2023, 10, 1)
    inputs = read_tables(spark, large, "loan_collateral", "loan_accounts")
    purchases = recommendations.get_purchases(*inputs)
    owned = defaultdict(set)
    held_out = defaultdict(set)
    recommended = defaultdict(set)
    for row in purchases.collect():
        (owned if row.bought_on < cutoff else held_out)[row.accountid].add(row.product)
    for row in recommendations.recommend_products(purchases, cutoff).collect():
        recommended[row.accountid].add(row.product)

    sales = Counter(product for products in owned.values() for product in products)
    best_sellers = sorted(sales, key=lambda product: (-sales[product], product))
    hits = baseline_hits = 0
    for borrower, products in owned.items():
        assert len(recommended[borrower] - products) == 10
        baseline = [product for product in best_sellers if product not in products][:10]
        hits += not held_out[borrower].isdisjoint(recommended[borrower])
        baseline_hits += not held_out[borrower].isdisjoint(baseline)
    assert hits > 1.8 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(11)
    category_by_item = {
        f"p{n:02}": ["a", "b", "all", "", None][n % 5] for n in range(30)
    }
    owned = {
        f"b{n}": set(rng.sample(sorted(category_by_item), 1 + n % 7)) for n in range(60)
    }
    owned |= {
        "has nearly all": set(sorted(category_by_item)[2:]),
        "has all": set(category_by_item),
    }
    rows = [
        (borrower, item, category_by_item[item], CUTOFF)
        for borrower, items in owned.items()
        for item in items
    ]
    rows += [rows[0], ("too late", "unseen", "a", LAST_DAY)]

    sales = Counter(item for items in owned.values() for item in items)
    category_sales = Counter(category_by_item[item] for item in sales.elements())
    expected = {}
    for borrower, items in owned.items():
        category_affinity = Counter(category_by_item[item] for item in items)
        weights = (
            (category_affinity[category] / category_sales[category] + 1 / sales.total())
            * sales[item]
            for item, category in category_by_item.items()
            if item not in items
        )
        top_weights = enumerate(sorted(weights, reverse=True)[:3], start=1)
        expected.update(
            {
                (borrower, rank): weight / (len(items) + 1)
                for rank, weight in top_weights
            }
        )

    schema = declare(accountid=TEXT, product=TEXT, category=TEXT, bought_on=DATE)
    actual = recommendations.recommend_products(
        create_literal_df(spark, rows, schema), LAST_DAY, count=3
    )
    assert {row[:2]: row.score for row in actual.collect()} == pytest.approx(expected)


def test_propensities_match_conversion_rates_in_held_out_months(spark):
    rng = random.Random(13)
    rates = {"keen": 0.06, None: 0.01}
    employees = [
        (employee_id, rng.choice(list(rates)), 500.0) for employee_id in range(8000)
    ]
    orders = [
        (employee_id, date(2022 + month // 12, month % 12 + 1, 15))
        for employee_id, segment, _ in employees
        for month in range(24)
        if rng.random() < rates[segment]
    ]
    history = propensity.score_prospects(
        create_literal_df(
            spark,
            employees,
            declare(employee_id=LONG, segment=TEXT, spending_power=DOUBLE),
        ),
        create_literal_df(spark, orders, declare(employee_id=LONG, ordered_on=DATE)),
    )
    scores = history.filter(history.score_month == date(2023, 1, 1)).collect()
    current_scores = history.filter(history.score_month >= date(2024, 1, 1))
    assert collect_multiset(current_scores, "employee_id") == {
        (n,): 1 for n in set(range(8000)) - dict(orders).keys()
    }

    buyers = {
        year: {employee_id for employee_id, day in orders if day.year == year}
        for year in (2022, 2023)
    }
    assert {row.employee_id for row in scores} == set(range(8000)) - buyers[2022]
    for segment in rates:
        segment_rows = [row for row in scores if row.segment == segment]
        conversions = sum(row.employee_id in buyers[2023] for row in segment_rows)
        assert sum(row.yearly_propensity for row in segment_rows) == pytest.approx(
            conversions, rel=0.15
        )


FEEDBACK_SCHEMA = declare(feedback_id=LONG, text=TEXT, rating=LONG)
