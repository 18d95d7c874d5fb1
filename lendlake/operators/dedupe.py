"""Deduplication and top-N-per-key operators.

All of them reduce each input partition before the shuffle, so each task shuffles only a few rows
even for a heavily skewed key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.operators.joins import split_by_bloom_filter
from lendlake.session import checkpoint_as_table


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``rank_col``.

    Spark applies a limit of up to 1,000 on the map side too, as a window group limit.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(F.col(rank_col) <= limit)


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per key, ordered by ``order_cols`` descending with nulls last.

    The remaining columns break ties, so the result is deterministic across task retries and reruns.
    """
    tiebreak_cols = [name for name in df.columns if name not in {*keys, *order_cols}]
    order = [F.desc_nulls_last(name) for name in (*order_cols, *tiebreak_cols, *keys)]
    return top_n_per_key(df, keys, order, 1, "_position").drop("_position")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row counts in ``_copies``. Evaluated eagerly."""
    counts_df = df.groupBy(*keys).agg(F.count("*").alias("_copies"))
    return checkpoint_as_table(counts_df.filter("_copies > 1"))


def distinct_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``df.distinct()`` for a wide, materialized DataFrame with mostly unique ``keys``.

    Duplicate rows share their keys, so only rows whose keys may be duplicated are shuffled and
    compared in full. This step runs eagerly, so reading the result needs no shuffle.
    """
    candidates_df, unique_df = split_by_bloom_filter(
        df, find_duplicate_keys(df, keys), keys
    )
    return unique_df.unionByName(checkpoint_as_table(candidates_df.distinct()))


def merge_duplicates(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per key with the maximum non-null value of each of ``columns``."""
    return df.groupBy(*keys).agg(*(F.max(name).alias(name) for name in columns))
