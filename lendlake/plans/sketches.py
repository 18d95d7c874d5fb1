"""Approximate profiling with mergeable sketches: one scan, shuffling only fixed-size summaries."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.dates import month_of
from lendlake.operators.columns import create_literal_df
from lendlake.operators.sets import union_all
from lendlake.schemas import LONG, TEXT, declare

# A theta sketch with 2 ** 14 entries is exact up to that cardinality, then has about 0.8% error.
_THETA_LG_NOM_ENTRIES = 14

_NUM_MERGE_BUCKETS = 256


def _get_merge_bucket() -> Column:
    """Bucket the input partitions so that no single task has to merge every partition's sketch."""
    return (F.spark_partition_id() % _NUM_MERGE_BUCKETS).alias("lane")


def estimate_distinct_counts(tape: DataFrame) -> DataFrame:
    """Count rows and estimate distinct orders and borrowers per day, per month and overall.

    Daily sketches are built once and rolled up. A merged theta sketch depends only on the set of
    values, so duplicate loads and repartitioning do not affect the estimates.
    """

    def build_sketch(name: str) -> Column:
        # Hash first, because the sketch ignores empty strings.
        return F.theta_sketch_agg(
            F.when(F.col(name).isNotNull(), F.xxhash64(name)), _THETA_LG_NOM_ENTRIES
        )

    def merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.theta_union_agg(name, _THETA_LG_NOM_ENTRIES).alias(name)
                for name in ("orders", "borrowers")
            ),
        )

    partials = tape.groupBy("as_of_date", _get_merge_bucket()).agg(
        F.count("*").alias("row_count"),
        build_sketch("orderid").alias("orders"),
        build_sketch("accountid").alias("borrowers"),
    )
    periods = F.create_map(
        F.lit("day"),
        F.col("as_of_date"),
        F.lit("month"),
        month_of("as_of_date"),
        F.lit("all"),
        F.lit(None).cast("date"),
    )
    by_period = merge_sketches(partials, "as_of_date").select(
        "*", F.explode(periods).alias("grain", "period")
    )
    # Emit the overall row even when the tape is empty.
    default_row = create_literal_df(
        tape.sparkSession, [("all", 0)], declare(grain=TEXT, row_count=LONG)
    )
    return merge_sketches(
        union_all([by_period, default_row]), "grain", "period"
    ).select(
        "grain",
        "period",
        "row_count",
        F.theta_sketch_estimate("orders").alias("approx_orders"),
        F.theta_sketch_estimate("borrowers").alias("approx_borrowers"),
    )


def estimate_balance_quantiles(tape: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate funded balance quantiles per day and buyer. Each quantile is an observed balance."""
    quantiles = {"spv_p50": 0.5, "spv_p90": 0.9, "spv_p99": 0.99}
    estimates = F.percentile_approx(
        "spv", list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return (
        tape.filter(F.col("spv").isNotNull())
        .groupBy("as_of_date", "soldto")
        .agg(
            F.count("*").alias("value_count"),
            F.min("spv").alias("spv_min"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
            F.max("spv").alias("spv_max"),
        )
    )


def find_hot_keys(df: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Find non-null hot keys: all with at least ``share`` of the rows, none below half of that."""
    # The error is at most 3.5 / max_items of the row count, well within a quarter of ``share``.
    max_items = F.lit(math.ceil(20 / share))
    partials = (
        df.filter(F.col(key).isNotNull())
        .groupBy(_get_merge_bucket())
        .agg(
            F.count("*").alias("rows"),
            F.call_function("approx_top_k_accumulate", F.col(key), max_items).alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so that empty input yields no rows instead of an unusable sketch.
    merged = partials.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("total_rows"),
        F.call_function("approx_top_k_combine", F.col("sketch"), max_items).alias(
            "sketch"
        ),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / share))
    )
    estimates = merged.select(F.inline(top_k), "total_rows").toDF(
        key, "approx_count", "total_rows"
    )
    return estimates.filter(F.col("approx_count") >= 0.75 * share * F.col("total_rows"))
