"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendlake.operators.columns import create_literal_df

# Names of the operators' internal columns, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "text_hash found cut row node key tail weight start words shift component content anchor gram "
    "home block count own_hash others dotted.name"
).split()


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows, coalesced to three partitions."""
    return create_literal_df(spark, rows, StructType.fromDDL(schema)).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs and add the conflicting columns."""
    return with_conflicting_columns(table(spark, "doc_id long, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal column names, each with its own name as the value."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows: list) -> None:
    """Assert that the columns added by :func:`with_conflicting_columns` are unchanged."""
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def generate_words(seed: int, length: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words deterministically from ``seed``."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing A-Z."""
    data = (text or "").encode()
    return [word.decode() for word in (data.lower() if lower else data).split()]


def groups(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components
