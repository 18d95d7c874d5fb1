"""Streaming jobs that aggregate imported preloads and join ledger preloads to their offsets."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendlake.plans import ledger
from lendlake.plans.monitoring import preload_totals
from lendlake.rules import LedgerRules
from lendlake.sources import storage
from lendlake.sources.parquet import ParquetTable
from lendlake.streaming.runtime import StreamRun


def track_preload_totals(
    preloads: DataFrame, totals: ParquetTable, run: StreamRun
) -> StreamingQuery:
    """Maintain control totals in ``totals``. Both the state and table hold one row per import."""
    return run.each_batch(
        preload_totals(preloads),
        lambda batch_df, _: totals.overwrite(batch_df),
        "complete",
    )


def join_preloads_to_offsets(
    transactions: DataFrame,
    hot_accounts: Sequence[int] = (),
    spread: int = 1,
    rules: LedgerRules = LedgerRules(),
) -> DataFrame:
    """Join preloads to offsets on account and reference number.

    A stream-stream join cannot split skewed keys at runtime, so keys of ``hot_accounts`` are salted
    over a ``spread`` by ``spread`` grid. Each preload is replicated across one row and each offset
    across one column, so every pair matches in exactly one salt bucket. Other keys use one bucket.
    """
    salt_factor = F.when(F.col("acctrefno").isin(list(hot_accounts)), spread).otherwise(
        1
    )

    def salt_join_side(
        df: DataFrame, prefix: str, hashed_col: str, exploded_col: str
    ) -> DataFrame:
        return df.select(
            *ledger.OFFSET_KEY,
            F.pmod(F.xxhash64("transrefno"), salt_factor).cast("int").alias(hashed_col),
            F.explode(F.sequence(F.lit(0), salt_factor - 1)).alias(exploded_col),
            F.col("transrefno").alias(f"{prefix}_transrefno"),
            F.col("transaction_amount").alias(f"{prefix}_amt"),
            F.col("transaction_date").alias(f"{prefix}_date"),
        )

    preloads = salt_join_side(
        ledger.preloads(transactions, rules), "preload", "row", "column"
    )
    offsets = salt_join_side(
        ledger.offsets(transactions, rules), "offset", "column", "row"
    )
    return preloads.join(offsets, [*ledger.OFFSET_KEY, "row", "column"]).select(
        "preload_transrefno",
        "offset_transrefno",
        "acctrefno",
        "preload_amt",
        "offset_amt",
        F.datediff("offset_date", "preload_date").alias("days_to_offset"),
    )


def match_offsets(
    transactions: DataFrame,
    pairs: ParquetTable,
    run: StreamRun,
    hot_accounts: Sequence[int] = (),
    rules: LedgerRules = LedgerRules(),
) -> StreamingQuery:
    """Append each preload-offset pair to ``pairs`` exactly once, regardless of arrival order.

    The delay between the two is unbounded, so both are retained in the join state, once each. Rows
    of ``hot_accounts`` are salted into roughly as many buckets as there are state partitions. The
    state depends on this salting, so the first run saves it with the checkpoint for later runs.
    """
    spark = transactions.sparkSession
    config_path = storage.join(run.checkpoint, "hot-accounts.json")
    if not storage.read_text_file(spark, config_path):
        num_partitions = run.partitions or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        salt_config = {
            "hot_accounts": sorted(hot_accounts),
            "spread": math.ceil(num_partitions**0.5),
        }
        storage.write_text_file(spark, config_path, json.dumps(salt_config))
    salt_config = json.loads(storage.read_text_file(spark, config_path))
    return run.append_to(
        join_preloads_to_offsets(transactions, **salt_config, rules=rules), pairs.path
    )
