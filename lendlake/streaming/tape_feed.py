"""Streaming consumers for tape rows. A day's rows may span batches and arrive in any order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendlake.functions.logic import is_true
from lendlake.functions.money import cents_or_zero
from lendlake.operators.columns import create_literal_df
from lendlake.operators.joins import split_by_bloom_filter
from lendlake.plans.eligibility import (
    CLIENT_DAY_KEY,
    compute_exposure,
    build_eligibility_flag,
    require_non_null_flag,
)
from lendlake.rules import TAPE_KEY, CreditRules
from lendlake.session import MAX_WRITERS_PER_TASK, checkpoint_as_table
from lendlake.sources.keyed import upsert_by_key
from lendlake.sources.parquet import WRITE_GROUP_COLUMN, ParquetTable
from lendlake.streaming.batches import earlier_rows, write_batch
from lendlake.streaming.runtime import StreamRun


def ingest_tape(
    tape: DataFrame, history: ParquetTable, rejects: ParquetTable, run: StreamRun
) -> StreamingQuery:
    """Write the first row per day and order to ``history``, and duplicates to ``rejects``.

    Each batch is deduplicated against the keys in only the affected ``history`` partitions, so
    there is no unbounded state and no watermark to drop late rows. Full rows are shuffled only if
    their key may be duplicated. Each batch is materialized in buckets of adjacent dates, so that
    writing a few days does not rescan all the others.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Exact duplicates need a row ID to distinguish them, and that ID must remain stable.
        with_row_ids = batch_df.withColumn("row_id", F.monotonically_increasing_id())
        staged = checkpoint_as_table(
            _with_date_bucket(with_row_ids), partition_by=WRITE_GROUP_COLUMN
        )
        dates = history.partitions_of(staged)
        duplicate_keys = _find_duplicate_keys(
            staged, earlier_rows(history, staged, batch_id, partitions=dates)
        )
        candidates, unique_rows = split_by_bloom_filter(
            staged, duplicate_keys, TAPE_KEY
        )
        join_key = F.struct(*TAPE_KEY).alias("key")
        # Force a sort-merge join: keys compress so well that Spark's file-size estimate would broadcast millions.
        first_ids = duplicate_keys.select(join_key, "first_id").hint("merge")
        joined = checkpoint_as_table(
            candidates.select("*", join_key).join(first_ids, "key", "left")
        )
        is_duplicate = is_true(F.col("row_id") > F.col("first_id"))
        accepted = unique_rows.unionByName(
            joined.filter(~is_duplicate).select(*staged.columns)
        )
        date_buckets = _get_date_buckets(dates, staged)
        history.fill_partitions(
            dates, accepted.withColumn("batch_id", F.lit(batch_id)), date_buckets
        )
        write_batch(rejects, joined.filter(is_duplicate), batch_id)

    return run.each_batch(tape, process_batch)


def _with_date_bucket(df: DataFrame) -> DataFrame:
    """Assign date ranges round-robin to as many buckets as a task may have open files."""
    range_index = F.floor(F.unix_date("as_of_date") / MAX_WRITERS_PER_TASK)
    return df.withColumn(
        WRITE_GROUP_COLUMN, F.zeroifnull(F.pmod(range_index, MAX_WRITERS_PER_TASK))
    )


def _get_date_buckets(
    dates: Sequence[date | None], df: DataFrame
) -> dict[date | None, int]:
    """Map each of ``dates`` to its bucket without scanning ``df``."""
    dates_df = create_literal_df(
        df.sparkSession, zip(dates), df.select("as_of_date").schema
    )
    return dict(_with_date_bucket(dates_df).collect())


def _find_duplicate_keys(df: DataFrame, published: DataFrame) -> DataFrame:
    """Return the keys of duplicate rows in ``df`` with ``first_id`` (-1 if already published)."""
    published_keys = (
        published.select(*TAPE_KEY).dropna().withColumn("row_id", F.lit(-1))
    )
    all_keys = df.select(*TAPE_KEY, "row_id").unionByName(published_keys)
    id_ranges = all_keys.groupBy(*TAPE_KEY).agg(
        F.min("row_id").alias("first_id"), F.max("row_id").alias("last_id")
    )
    return checkpoint_as_table(id_ranges.filter("first_id < last_id").drop("last_id"))


def track_eligibility(
    tape: DataFrame,
    flags: ParquetTable,
    run: StreamRun,
    rules: CreditRules = CreditRules(),
) -> StreamingQuery:
    """Upsert each client's daily eligibility flag into ``flags``. State holds four sums per flag.

    A ratio can be undefined while a day is incomplete. The stored flag is then null, and
    :func:`get_finalized_flags` fails only if it remains null.
    """
    updates = compute_exposure(
        tape.filter(F.col("contracthostid").isNotNull()), rules
    ).select(
        *CLIENT_DAY_KEY,
        "row_count",
        cents_or_zero("spv_default_total_amt").alias("spv_total"),
        build_eligibility_flag(rules).alias("spv_eligible"),
    )
    return run.each_batch(
        updates,
        lambda batch_df, _: flags.merge(batch_df, upsert_by_key(CLIENT_DAY_KEY)),
        "update",
    )


def get_finalized_flags(flags: ParquetTable) -> DataFrame:
    """Read the stored flags, failing on nulls. Use only once their days are complete."""
    return flags.read().withColumn(
        "spv_eligible", require_non_null_flag(F.col("spv_eligible"))
    )
