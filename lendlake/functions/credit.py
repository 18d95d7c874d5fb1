"""Column expressions that classify the credit status of a tape row.

A null status or days-past-due value can make a predicate null rather than false. Such a row may be
neither performing nor defaulted, so never derive one class from another by subtraction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlake.rules import CreditRules

# Aging buckets: 0 is current, 1 to 5 are 30-day past-due bands, and 6 is over 150 days past due.
BUCKET_DAYS = 30
UNKNOWN_BUCKET = -1
DEFAULT_BUCKET = 6
OFF_TAPE_BUCKET = 7


def is_performing(rules: CreditRules = CreditRules()) -> Column:
    """Return whether the loan is known to meet none of the default criteria."""
    return ~is_defaulted(rules)


def is_delinquent(rules: CreditRules = CreditRules()) -> Column:
    """Return whether the loan is performing but past the delinquency threshold."""
    return is_performing(rules) & (F.col("pcpddays") > rules.delinquent_after_days)


def is_defaulted(rules: CreditRules = CreditRules()) -> Column:
    """Return whether the loan is in default due to days past due, death or bankruptcy.

    Any non-null bankruptcy type counts, including an empty string.
    """
    return (
        (F.col("pcpddays") > rules.default_after_days)
        | (F.upper("empstatus") == rules.deceased_status)
        | F.col("bankrupttype").isNotNull()
    )


def is_blocked(rules: CreditRules) -> Column:
    """Return whether the client is blocked from funding regardless of its ratios."""
    return F.col("contracthostid").isin(list(rules.blocked_clients))


def aging_bucket(days_past_due: Column) -> Column:
    """Map days past due to an aging bucket."""
    return (
        F.when(days_past_due.isNull(), UNKNOWN_BUCKET)
        .when(days_past_due <= 0, 0)
        .when(days_past_due > (DEFAULT_BUCKET - 1) * BUCKET_DAYS, DEFAULT_BUCKET)
        .otherwise(F.ceil(days_past_due / BUCKET_DAYS))
        .cast("int")
    )
