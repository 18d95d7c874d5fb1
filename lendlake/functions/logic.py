"""Helpers for combining boolean columns, with explicit null handling."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with SQL ``OR``."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with SQL ``AND``."""
    return reduce(operator.and_, conditions, F.lit(True))


def is_true(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return condition.eqNullSafe(True)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    labels = (F.when(condition, name) for name, condition in conditions.items())
    return F.array_remove(F.array(*(label.otherwise("") for label in labels)), "")
