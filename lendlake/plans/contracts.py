"""Contracts on their way from the system of record, over the change feed, into the stage."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.dates import timestamp_literal
from lendlake.functions.logic import any_of
from lendlake.operators.columns import cast_columns, narrow_decimals
from lendlake.operators.joins import lookup_join
from lendlake.schemas import CONTRACT_AMOUNTS, CONTRACT_CHANGE
from lendlake.sources.documents import parse_documents

# What a missing creation or update time counts as.
UNKNOWN_CHANGE_TIME = datetime(2001, 1, 1)

CHANGE_STAMPS = ("nightlyupdate", "creationdate")

# The activity types of a deduction that went to the employer, and of a change of terms.
DEDUCTION_SENT = "DEDUCTION_SENT"
MODIFICATION = "MODIFICATION"


def or_unknown_time(stamp: str) -> Column:
    """A contract's time stamp, or the stand-in for a missing one."""
    return F.coalesce(stamp, timestamp_literal(UNKNOWN_CHANGE_TIME))


def change_timestamp() -> Column:
    """When a contract last changed. The stand-in for a missing stamp beats an older stamp."""
    return F.greatest(*map(or_unknown_time, CHANGE_STAMPS))


def filter_changed_between(
    contracts: DataFrame, after: datetime | None, until: datetime
) -> DataFrame:
    """Contracts with their ``cdc_field``, if it is after ``after`` and not after ``until``."""
    changed = contracts.withColumn("cdc_field", change_timestamp())
    changed = changed.filter(F.col("cdc_field") <= timestamp_literal(until))
    if after is None:
        return changed
    mark = timestamp_literal(after)
    if after < UNKNOWN_CHANGE_TIME:
        return changed.filter(F.col("cdc_field") > mark)
    # The same test on the plain columns, which a database or a Parquet reader can apply itself.
    return changed.filter(any_of(F.col(stamp) > mark for stamp in CHANGE_STAMPS))


def filter_by_keys(
    rows: DataFrame, keys: DataFrame | Collection[str], key: str = "orderid"
) -> DataFrame:
    """The rows with one of ``keys``: a one-column table of any size, or a hand-written list.

    A list becomes a filter that runs at the source.
    """
    if isinstance(keys, DataFrame):
        return lookup_join(rows, keys.toDF(key).distinct(), [key], "left_semi").select(
            *rows.columns
        )
    return rows.filter(F.col(key).isin(list(keys)))


def first_deductions(activity: DataFrame) -> DataFrame:
    """When each order's first deduction was sent, for the orders that have had one."""
    sent = activity.filter(F.col("activity_type") == DEDUCTION_SENT)
    return sent.groupBy("orderid").agg(F.min("activity_date").alias("first_ded_date"))


def cast_amounts_to_double(contracts: DataFrame) -> DataFrame:
    """Contracts with every amount as a double, as the change feed carries them."""
    return cast_columns(contracts, dict.fromkeys(CONTRACT_AMOUNTS, "double"))


def build_change_records(contracts: DataFrame, activity: DataFrame) -> DataFrame:
    """Each contract in feed types, with its change time, first deduction and modified flag."""
    kind = F.col("activity_type")
    history = activity.groupBy("orderid").agg(
        F.min(F.when(kind == DEDUCTION_SENT, F.col("activity_date"))).alias(
            "first_ded_date"
        ),
        F.bool_or(kind == MODIFICATION).alias("modified"),
    )
    records = narrow_decimals(cast_amounts_to_double(contracts))
    return records.join(history, "orderid", "left").select(
        *contracts.columns,
        change_timestamp().alias("cdc_field"),
        "first_ded_date",
        F.when(F.col("modified"), "1").otherwise("0").alias("modification_flg"),
    )


def parse_changes(messages: DataFrame) -> DataFrame:
    """Add the contract fields of each ``payload``, and ``error`` if it is not a valid change."""
    return parse_documents(
        messages, "payload", CONTRACT_CHANGE, ("orderid", "cdc_field")
    )


def first_deduction_delay(contracts: DataFrame, activity: DataFrame) -> DataFrame:
    """How many days each client's orders wait for a first deduction, and how many got none."""
    waits = (
        contracts.join(first_deductions(activity), "orderid", "left")
        .groupBy(
            "contracthostid",
            F.datediff("first_ded_date", F.col("creationdate").cast("date")).alias(
                "days"
            ),
        )
        .agg(
            F.count("*").alias("contracts"),
            F.count_if(F.col("first_ded_date").isNull()).alias("without"),
        )
    )
    # Counted by length first, so the calendar bounds what a client's percentile has to hold.
    return waits.groupBy("contracthostid").agg(
        F.sum("contracts").alias("contract_count"),
        F.sum("without").alias("without_deduction"),
        F.percentile("days", 0.5, F.col("contracts")).alias("median_delay_days"),
        F.max("days").alias("max_delay_days"),
    )
