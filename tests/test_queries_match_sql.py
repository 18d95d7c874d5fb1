"""Compare each catalogued query with its reference SQL on the sample data and a dirtier copy."""

import inspect

import pytest

from lendlake.queries.catalogue import all_queries
from tests.support import assert_matches_sql

SQL_STATEMENTS = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in all_queries().items()
}


@pytest.mark.parametrize("data", ["sample", "rough"])
@pytest.mark.parametrize("name", [name for name, sql in SQL_STATEMENTS.items() if sql])
def test_query_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(
        all_queries()[name](spark, data_dir), SQL_STATEMENTS[name], data_dir
    )


def test_only_estimates_models_and_derived_tape_lack_reference_sql():
    assert {name for name, sql in SQL_STATEMENTS.items() if not sql} == {
        "approx_balance_quantiles",
        "approx_distinct_orders",
        "approx_hot_feed_keys",
        "borrower_segments",
        "daily_tape_derivation",
        "default_risk_model",
        "demand_forecast",
        "product_recommendation",
    }
