"""Exact arithmetic on monetary amounts.

Amounts are summed in whole cents, never as doubles, so totals are deterministic regardless of
how Spark partitions the rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlake.schemas import MONEY


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def zero() -> Column:
    """Return a zero literal of type ``MONEY``."""
    return F.lit(0).cast(MONEY)


def cents(amount: Column | str) -> Column:
    """Round ``amount`` half up to cents, preserving nulls."""
    return _to_column(amount).cast(MONEY)


def cents_or_zero(amount: Column | str) -> Column:
    """Round ``amount`` half up to cents, replacing null with 0."""
    return F.coalesce(cents(amount), zero())


def sum_or_null(amount: Column | str) -> Column:
    """Return the exact sum of amounts rounded to cents, or null if all are missing."""
    return F.sum(cents(amount)).cast(MONEY)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Return the exact sum of amounts rounded to cents for rows matching ``where``; 0 if none."""
    filtered_amount = amount if where is None else F.when(where, _to_column(amount))
    return F.coalesce(sum_or_null(filtered_amount), zero())


def count_of_cents(amount: Column | str) -> Column:
    """Convert a double to integer cents for large aggregations, rounding like :func:`cents`.

    Integer sums are about ten times faster than decimal sums and exact up to 9e16 currency units.
    Only very large amounts and those near a half-cent boundary use the slower decimal conversion.
    """
    scaled = _to_column(amount) * 100
    use_fast_path = (F.abs(scaled) < 1e13) & (F.abs(scaled - F.rint(scaled)) < 0.49)
    exact_cents = (cents(amount) * 100).cast("long")
    return F.when(use_fast_path, F.rint(scaled).cast("long")).otherwise(exact_cents)


def from_cents(amount_cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return cents(amount_cents * F.lit(Decimal("0.01")))


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def is_undefined_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return whether the numerator is nonzero and the denominator is zero.

    This can happen when credits net a portfolio's balance to zero.
    """
    return (_to_column(numerator) != 0) & (_to_column(denominator) == 0)


def guarded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 whenever ``numerator`` is 0. An undefined ratio fails the job."""
    return (
        F.when(_to_column(numerator) == 0, 0.0)
        .when(
            is_undefined_ratio(numerator, denominator),
            F.raise_error("division by zero in a ratio"),
        )
        .otherwise(share(numerator, denominator))
    )


def ratio_exceeds(
    numerator: Column | str, denominator: Column | str, limit: Decimal
) -> Column:
    """Return whether the ratio exceeds ``limit``, cross-multiplying so ties compare exactly."""
    numerator = _to_column(numerator)
    denominator = _to_column(denominator)
    threshold = denominator * F.lit(Decimal(str(limit)))
    return F.when(denominator < 0, numerator < threshold).otherwise(
        numerator > threshold
    )
