"""Operators for combining DataFrames by column name."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_summaries(dfs: Iterable[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Merge summaries that each have at most one row per key and share no non-key columns.

    Equivalent to a null-safe full outer join, but also works without join keys.
    """
    unioned = union_all(dfs)
    return unioned.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in keys)
    )
