"""Test approximate aggregations against exact results."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lendlake.plans import sketches
from lendlake.sources.folders import read_table
from tests.support import collect_multiset, collect_dict, sql_engine


def test_distinct_counts_are_exact_at_low_cardinality(spark, rough):
    expected = sql_engine(rough).sql("""
        WITH dated AS (SELECT *, date_trunc('month', as_of_date)::DATE AS month FROM tape_daily)
        SELECT ['day', 'month', NULL, 'all'][grouping(month, as_of_date) + 1],
            coalesce(as_of_date, month), count(*), count(DISTINCT orderid),
            count(DISTINCT accountid)
        FROM dated GROUP BY ROLLUP (month, as_of_date)
        """)
    counts_df = sketches.estimate_distinct_counts(
        read_table(spark, rough, "tape_daily")
    )
    assert collect_multiset(counts_df) == Counter(expected.fetchall())


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    tape_df = spark.range(200_000, numPartitions=1).selectExpr(
        "date_add(DATE '2024-01-31', int(id % 2)) AS as_of_date",
        "string(id) AS orderid",
        "string(id div 8) AS accountid",
    )
    columns = ("grain", "period", "approx_orders", "approx_borrowers")
    baseline = collect_multiset(sketches.estimate_distinct_counts(tape_df), *columns)
    for grain, _, orders, borrowers in baseline:
        assert orders == pytest.approx(200_000 if grain == "all" else 100_000, rel=0.03)
        assert borrowers == pytest.approx(25_000, rel=0.03)
    assert (
        collect_multiset(
            sketches.estimate_distinct_counts(tape_df.union(tape_df).repartition(7)),
            *columns,
        )
        == baseline
    )


def test_distinct_counts_return_grand_total_row_for_empty_tape(spark, empty):
    counts_df = sketches.estimate_distinct_counts(
        read_table(spark, empty, "tape_daily")
    )
    assert collect_multiset(counts_df) == {("all", None, 0, 0, 0): 1}


def test_quantiles_are_input_values_within_rank_tolerance(spark):
    size = 100_000
    tape_df = spark.range(size + 1, numPartitions=16).selectExpr(
        "DATE '2024-01-30' AS as_of_date",
        "string(NULL) AS soldto",
        f"double(if(id < {size}, id * 7919 % {size} + 1, NULL)) AS spv",
    )
    (row,) = sketches.estimate_balance_quantiles(tape_df).collect()
    assert (row.value_count, row.spv_min, row.spv_max) == (size, 1, size)
    for rank, quantile in ((row.spv_p50, 0.5), (row.spv_p90, 0.9), (row.spv_p99, 0.99)):
        assert (
            rank == math.floor(rank) == pytest.approx(quantile * size, abs=0.002 * size)
        )


def test_find_hot_keys_in_high_cardinality_column(spark):
    key_expr = F.expr(
        "CASE WHEN id % 1000 < 300 THEN 'flood' WHEN id % 1000 < 310 THEN ''"
        " WHEN id % 1000 < 314 THEN 'warm' WHEN id % 1000 < 400 THEN NULL ELSE string(id) END"
    )
    hot_keys_df = sketches.find_hot_keys(
        spark.range(200_000, numPartitions=6).select(key_expr.alias("k")), "k"
    )
    expected = {"flood": 60_000, "": 2000}
    assert collect_dict(hot_keys_df, "k", "approx_count") == pytest.approx(
        expected, abs=0.0025 * 182_800
    )
    assert set(collect_multiset(hot_keys_df, "total_rows")) == {(182_800,)}


def test_find_hot_keys_returns_empty_when_all_keys_are_null(spark):
    assert sketches.find_hot_keys(
        spark.range(5).selectExpr("string(NULL) AS k"), "k"
    ).isEmpty()
