"""Funding eligibility of clients (employers), based on how their employees' contracts perform.

Each day, a client's funded balance (``spv``) is split by credit status. The client is
ineligible if it is blocked, or if either of two ratios exceeds its limit:

* delinquency: delinquent balance divided by *performing* balance;
* default: defaulted balance divided by *total* balance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions import credit
from lendlake.functions.logic import is_true
from lendlake.functions.money import (
    cents,
    count_of_cents,
    from_cents,
    guarded_ratio,
    is_undefined_ratio,
    ratio_exceeds,
    total,
)
from lendlake.operators.joins import repartition_for_skew_join, summary_fits_broadcast
from lendlake.operators.spells import build_spells
from lendlake.rules import CreditRules

CLIENT_DAY_KEY = ("as_of_date", "contracthostid")
EXPOSURE_AMOUNT_COLUMNS = (
    "spv_dq_amt",
    "spv_default_amt",
    "spv_dq_total_amt",
    "spv_default_total_amt",
)

_DELINQUENCY_RATIO_COLUMNS = ("spv_dq_amt", "spv_dq_total_amt")
_DEFAULT_RATIO_COLUMNS = ("spv_default_amt", "spv_default_total_amt")

# Number of hash buckets for each day's ineligible clients, to keep each list quick to search.
_LISTS_PER_DAY = 256
# Rough size of the lists as a fraction of the tape's file size; small, as a client has many orders.
_LISTS_SHARE = 0.001


def compute_exposure(
    tape: DataFrame,
    rules: CreditRules = CreditRules(),
    per: Sequence[str] = CLIENT_DAY_KEY,
) -> DataFrame:
    """Aggregate the row count and exact balances by credit status, per day and client by default.

    Rows in other statuses contribute 0, so a sum is null only if every row has that status and a
    null balance. Supports streaming DataFrames.
    """

    def sum_balance_where(condition: Column) -> Column:
        return from_cents(F.sum(F.when(condition, F.col("spv")).otherwise(0)))

    return (
        tape.withColumn("spv", count_of_cents("spv"))
        .groupBy(*per)
        .agg(
            F.count("*").alias("row_count"),
            sum_balance_where(credit.is_delinquent(rules)).alias("spv_dq_amt"),
            sum_balance_where(credit.is_defaulted(rules)).alias("spv_default_amt"),
            sum_balance_where(credit.is_performing(rules)).alias("spv_dq_total_amt"),
            from_cents(F.sum("spv")).alias("spv_default_total_amt"),
        )
    )


def build_eligibility_flag(rules: CreditRules) -> Column:
    """Flag a :func:`compute_exposure` row ``'Yes'`` or ``'No'``; null if a ratio is undefined."""
    exceeds_limit = ratio_exceeds(
        *_DELINQUENCY_RATIO_COLUMNS, rules.delinquency_limit
    ) | ratio_exceeds(*_DEFAULT_RATIO_COLUMNS, rules.default_limit)
    has_undefined_ratio = is_undefined_ratio(
        *_DELINQUENCY_RATIO_COLUMNS
    ) | is_undefined_ratio(*_DEFAULT_RATIO_COLUMNS)
    flag = F.when(credit.is_blocked(rules) | exceeds_limit, "No").otherwise("Yes")
    return F.when(~is_true(has_undefined_ratio), flag)


def require_non_null_flag(flag: Column) -> Column:
    """Fail the job on a null flag (undefined ratio) to avoid funding an unassessed client."""
    message = F.format_string(
        "division by zero: the balances of client %s cancel out on %s",
        "contracthostid",
        F.col("as_of_date").cast("string"),
    )
    return F.coalesce(flag, F.raise_error(message))


def client_eligibility(
    tape: DataFrame, rules: CreditRules = CreditRules()
) -> DataFrame:
    """Return both ratios and the eligibility flag per day and client, including the null client."""
    return compute_exposure(tape, rules).select(
        *CLIENT_DAY_KEY,
        guarded_ratio(*_DELINQUENCY_RATIO_COLUMNS).alias("spv_dq"),
        guarded_ratio(*_DEFAULT_RATIO_COLUMNS).alias("spv_default"),
        require_non_null_flag(build_eligibility_flag(rules)).alias("spv_eligible"),
    )


def client_flags(tape: DataFrame, rules: CreditRules = CreditRules()) -> DataFrame:
    """Return only the eligibility flag per day and client, excluding null client IDs."""
    rows_with_client = tape.filter(F.col("contracthostid").isNotNull())
    return client_eligibility(rows_with_client, rules).select(
        *CLIENT_DAY_KEY, "spv_eligible"
    )


def tape_with_eligibility(
    tape: DataFrame, rules: CreditRules = CreditRules()
) -> DataFrame:
    """Add the client's daily eligibility flag to each tape row; null for rows without a client.

    Evaluation is lazy, so flags and rows always come from the same tape, and a date filter prunes
    both scans. Computing the flags reads only six columns. If the tape's file size is within 1,000
    times the session's broadcast threshold, the flags are broadcast as lists of ineligible clients
    to avoid shuffling the tape. Otherwise a regular join is used, in which Spark splits skewed
    client partitions.
    """
    flags = client_flags(tape, rules)
    if summary_fits_broadcast(tape, _LISTS_SHARE):
        flagged = _broadcast_join_flags(tape, flags)
    else:
        flagged = tape.join(
            repartition_for_skew_join(flags), list(CLIENT_DAY_KEY), "left"
        )
    return flagged.select(*tape.columns, "spv_eligible")


def _broadcast_join_flags(tape: DataFrame, flags: DataFrame) -> DataFrame:
    """Broadcast join the flags. They cover the whole tape, so an unlisted client is eligible."""
    client_id = F.col("contracthostid")
    bucket_id = F.pmod(F.xxhash64(client_id), _LISTS_PER_DAY).alias("_list_no")
    buckets = flags.groupBy("as_of_date", bucket_id).agg(
        F.collect_list(F.when(F.col("spv_eligible") == "No", client_id)).alias(
            "_ineligible"
        )
    )
    joined = tape.select("*", bucket_id).join(
        F.broadcast(buckets), ["as_of_date", "_list_no"], "left"
    )
    is_ineligible = F.array_contains("_ineligible", client_id)
    return joined.withColumn(
        "spv_eligible", F.when(~is_ineligible, "Yes").when(is_ineligible, "No")
    )


def pool_eligible_balance(
    tape: DataFrame, rules: CreditRules = CreditRules()
) -> DataFrame:
    """Return each pool's daily funded balance, split by client eligibility."""
    pool_key = ["as_of_date", "soldto", "soldpool"]
    holdings = compute_exposure(tape, rules, per=[*pool_key, "contracthostid"])
    # Roll up to client level without a second scan. Each window partition has one row per pool.
    client_window = Window.partitionBy(*CLIENT_DAY_KEY)
    with_client_totals = holdings.withColumn(
        "spv", F.col("spv_default_total_amt")
    ).withColumns(
        {
            name: cents(F.sum(name).over(client_window))
            for name in EXPOSURE_AMOUNT_COLUMNS
        }
    )
    flag = F.when(
        F.col("contracthostid").isNotNull(),
        require_non_null_flag(build_eligibility_flag(rules)),
    )
    return with_client_totals.groupBy(*pool_key).agg(
        F.sum("row_count").alias("row_count"),
        total("spv", where=flag == "Yes").alias("eligible_spv"),
        total("spv", where=flag == "No").alias("ineligible_spv"),
        total("spv", where=flag.isNull()).alias("unrated_spv"),
        total("spv").alias("total_spv"),
    )


def eligibility_spells(
    tape: DataFrame, rules: CreditRules = CreditRules()
) -> DataFrame:
    """Return each client's periods of unchanged eligibility, with dates and snapshot counts."""
    history = build_spells(
        client_flags(tape, rules), "contracthostid", "as_of_date", ["spv_eligible"]
    )
    return history.select(
        "contracthostid",
        F.col("valid_from").alias("first_date"),
        F.col("last_seen").alias("last_date"),
        "spv_eligible",
        "snapshots",
        F.col("valid_to").isNull().alias("is_latest"),
    )
