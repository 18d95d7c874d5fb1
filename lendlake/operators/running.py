"""Order-dependent aggregations for groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.session import checkpoint


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    totals: Mapping[str, Column],
    group_totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add cumulative sums (``totals``) and whole-group sums (``group_totals``) per key.

    ``order`` must be unique within a key, and the summed values must not be null.

    A plain window would sort all rows of a key in one task. Instead, rows are range-partitioned
    evenly by (key, order) and summed within each partition. For keys that span partitions, the
    subtotals from the other partitions are added as offsets.
    """
    group_totals = group_totals or {}
    # Range boundaries are sampled, so checkpoint to keep them consistent across both reads.
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    offsets = _compute_slice_offsets(partitioned, keys, totals, group_totals)
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_of_{name}")) for name in (*keys, "_slice")
    ]

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_exprs = [
        (F.sum(expr).over(window) + F.coalesce(f"_carried_{name}", F.lit(0))).alias(
            name
        )
        for exprs, window in ((totals, running_window), (group_totals, full_window))
        for name, expr in exprs.items()
    ]
    # Safe to broadcast: only a partition's first and last keys can span partitions, so there are
    # at most two offset rows per partition.
    return partitioned.join(F.broadcast(offsets), join_condition, "left").select(
        *df.columns, *sum_exprs
    )


def _compute_slice_offsets(
    partitioned: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, Column],
    group_totals: Mapping[str, Column],
) -> DataFrame:
    subtotals = partitioned.groupBy(*keys, "_slice").agg(
        *(F.sum(expr).alias(name) for name, expr in {**totals, **group_totals}.items())
    )
    key_window = Window.partitionBy(*keys)
    offset_exprs = [
        (F.sum(name).over(window) - F.col(name)).alias(f"_carried_{name}")
        for names, window in (
            (totals, key_window.orderBy("_slice")),
            (group_totals, key_window),
        )
        for name in names
    ]
    return subtotals.select(
        *(F.col(name).alias(f"_of_{name}") for name in (*keys, "_slice")),
        *offset_exprs,
        F.count("*").over(key_window).alias("_slices"),
    ).filter(F.col("_slices") > 1)


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the median of each key's non-null values, averaging the middle two for even counts.

    Spark's built-in ``median`` holds all of a key's distinct values in one task's memory. This
    function locates the median from cumulative value counts instead. Keys with only null values
    are omitted.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    cumulative_counts = running_totals(
        value_counts,
        keys,
        [F.asc(value_col)],
        {"up_to": F.col("count")},
        {"size": F.col("count")},
    )
    preceding_count = F.col("up_to") - F.col("count")
    median_rows = cumulative_counts.filter(
        F.col("size").between(2 * preceding_count, 2 * F.col("up_to"))
    )
    return median_rows.groupBy(*keys).agg(
        F.avg(F.col(value_col).cast("double")).alias(output_col)
    )
