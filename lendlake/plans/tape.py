"""Snapshot selection, deduplication, change history and validation for the daily loan tape."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.logic import all_of, any_of, true_condition_names
from lendlake.functions.money import cents_or_zero, total
from lendlake.operators.dedupe import (
    keep_latest,
    merge_duplicates,
    find_duplicate_keys,
    top_n_per_key,
)
from lendlake.operators.joins import split_by_bloom_filter
from lendlake.operators.spells import build_spells
from lendlake.rules import SALE_FIELDS, TAPE_KEY

COMPARED_COLUMNS = ("contractstate", "soldamt", "soldpool", "soldto", "spv")
ELIGIBILITY_INPUTS = ("contracthostid", "pcpddays", "empstatus", "spv")
VALIDATION_RULES = ("repeated_key", "missing_input", "partial_sale", "balance_break")


def filter_by_day(tape: DataFrame, day: date) -> DataFrame:
    """Return the snapshot for ``day``. Partition pruning applies if partitioned by day."""
    return tape.filter(F.col("as_of_date") == day)


def filter_by_days(tape: DataFrame, days: Iterable[date]) -> DataFrame:
    """Return the snapshots for the given days."""
    return tape.filter(F.col("as_of_date").isin(list(days)))


def list_snapshot_days(tape: DataFrame) -> list[date]:
    """Return the sorted snapshot dates. Collects only one row per day, regardless of tape size."""
    return sorted(
        row.as_of_date for row in tape.select("as_of_date").distinct().collect()
    )


def list_month_end_days(tape: DataFrame) -> list[date]:
    """Return the latest snapshot date of each calendar month, in ascending order."""
    return list(
        {(day.year, day.month): day for day in list_snapshot_days(tape)}.values()
    )


def deduplicate_orders(tape: DataFrame, *columns: str) -> DataFrame:
    """Return one row per day and order, so that reports do not double-count duplicate loads."""
    return merge_duplicates(tape, TAPE_KEY, columns)


def latest_rows(tape: DataFrame) -> DataFrame:
    """Return the latest full record for each order, including closed contracts."""
    return keep_latest(tape, ["orderid"], ["as_of_date"])


def compute_daily_totals(tape: DataFrame) -> DataFrame:
    """Compute the daily row count, distinct orders and funded balance, without deduplicating."""
    return tape.groupBy("as_of_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("orderid").alias("order_count"),
        total("spv").alias("spv_total"),
    )


def get_most_delinquent_orders(tape: DataFrame, limit: int = 20) -> DataFrame:
    """Return each day's top orders by days past due, with deterministic tie-breaking."""
    cols = ["orderid", "contracthostid", "pcpddays", "spv"]
    candidates = (
        tape.filter(F.col("pcpddays").isNotNull())
        .select("as_of_date", *cols)
        .distinct()
    )
    sort_order = [
        F.desc("pcpddays"),
        F.desc_nulls_first("spv"),
        F.asc("orderid"),
        F.asc_nulls_last("contracthostid"),
    ]
    ranked = top_n_per_key(candidates, ["as_of_date"], sort_order, limit)
    return ranked.select("as_of_date", "position", *cols)


def diff_snapshots(
    tape: DataFrame,
    old_day: date,
    new_day: date,
    columns: Sequence[str] = COMPARED_COLUMNS,
) -> DataFrame:
    """Return orders added, removed or changed between two days, using one shuffle and no join."""
    day_filters = {
        "old": F.col("as_of_date") == old_day,
        "new": F.col("as_of_date") == new_day,
    }
    pivoted = (
        filter_by_days(tape, [old_day, new_day])
        .groupBy("orderid")
        .agg(
            *(
                F.bool_or(in_snapshot).alias(f"is_{side}")
                for side, in_snapshot in day_filters.items()
            ),
            *(
                F.max(F.when(in_snapshot, F.col(name))).alias(f"{name}_{side}")
                for side, in_snapshot in day_filters.items()
                for name in dict.fromkeys([*columns, "spv"])
            ),
        )
    )
    changed_columns = true_condition_names(
        {
            name: ~F.col(f"{name}_old").eqNullSafe(F.col(f"{name}_new"))
            for name in columns
        }
    )
    change = (
        F.when(~F.col("is_old"), "added")
        .when(~F.col("is_new"), "removed")
        .when(F.size(changed_columns) > 0, "changed")
    )
    return pivoted.filter(change.isNotNull()).select(
        "orderid",
        change.alias("change"),
        F.when(change == "changed", F.array_join(changed_columns, ",")).alias(
            "changed_columns"
        ),
        "spv_old",
        "spv_new",
    )


def ownership_history(tape: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each order's buyer and pool, including unsold periods."""
    owner = ["soldto", "soldpool"]
    history = build_spells(
        deduplicate_orders(tape, *owner), "orderid", "as_of_date", owner
    )
    return history.select(
        "orderid", "valid_from", *owner, "last_seen", "valid_to", "snapshots"
    )


def with_failed_rules(tape: DataFrame) -> DataFrame:
    """Add a ``failed_rules`` column listing the validation rules that each row fails.

    Full rows are shuffled only if the Bloom filter marks their key as a possible duplicate.
    """
    duplicate_keys = find_duplicate_keys(tape, TAPE_KEY)
    sale_null_checks = [F.col(name).isNull() for name in SALE_FIELDS]
    failures = {
        "repeated_key": F.col("_copies").isNotNull(),
        "missing_input": any_of(F.col(name).isNull() for name in ELIGIBILITY_INPUTS),
        "partial_sale": any_of(sale_null_checks) & ~all_of(sale_null_checks),
        "balance_break": cents_or_zero("balance") != _compute_expected_balance(),
    }
    possible_duplicates, unique_rows = split_by_bloom_filter(
        tape, duplicate_keys, TAPE_KEY
    )
    # Avoid an automatic broadcast: the keys are small on disk but many times larger in memory.
    joined = possible_duplicates.join(
        duplicate_keys.hint("merge"), list(TAPE_KEY), "left"
    )
    combined = unique_rows.unionByName(joined, allowMissingColumns=True)
    return combined.select(
        *tape.columns, true_condition_names(failures).alias("failed_rules")
    )


def _compute_expected_balance() -> Column:
    return (
        cents_or_zero("original")
        + cents_or_zero("adjusted_total")
        - cents_or_zero("credited_total")
        - cents_or_zero("applied_total")
    )


def count_failures_per_day(validated: DataFrame) -> DataFrame:
    """Count the output of :func:`with_failed_rules` by day and rule."""
    has_failures = F.size("failed_rules") > 0
    return validated.groupBy("as_of_date").agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(F.array_contains("failed_rules", rule)).alias(rule)
            for rule in VALIDATION_RULES
        ),
        F.count_if(has_failures).alias("quarantined_rows"),
        F.count_if(~has_failures).alias("clean_rows"),
    )
