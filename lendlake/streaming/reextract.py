"""Repair the contract staging table by republishing records through the regular change feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.jobs.errors import CheckFailed
from lendlake.jobs.sale_check import check_sales
from lendlake.plans.contracts import change_timestamp, filter_by_keys
from lendlake.schemas import CONTRACT_CHANGE, CONTRACT_FEED
from lendlake.sources.keyed import VersionedTable
from lendlake.sources.parquet import ParquetTable
from lendlake.sources.topics import FeedTopic
from lendlake.streaming.contract_feed import upsert_stage
from lendlake.streaming.runtime import StreamRun, read_parquet_stream


def reextract_to_stage(
    tape: DataFrame,
    contracts: DataFrame,
    run_date: date,
    topic: FeedTopic,
    stage: VersionedTable,
    errors: ParquetTable,
    runner: StreamRun,
) -> DataFrame:
    """Republish contracts that differ from the run's snapshot and upsert them into ``stage``.

    The feed is drained before and after publishing, so ``runner`` must have no trigger interval.
    Returns the resulting staged sale fields of each republished order. ``applied`` is false where
    ``stage`` holds a version with a later change timestamp. Publishing is idempotent per run date.
    """

    def drain_feed() -> None:
        feed = read_parquet_stream(topic.spark, topic.name, CONTRACT_FEED)
        upsert_stage(feed, stage, errors, runner).awaitTermination()

    drain_feed()
    keys = (
        check_sales(tape, contracts, run_date)
        .mismatches.rows.select("orderid")
        .distinct()
    )
    records = (
        filter_by_keys(contracts, keys)
        .withColumn("cdc_field", change_timestamp())
        .to(CONTRACT_CHANGE)
    )
    messages = topic.publish(records, "orderid", int(f"{run_date:%Y%m%d}"))
    expected_count = keys.count()
    actual_count = messages.count()
    if actual_count != expected_count:
        raise CheckFailed(
            f"{expected_count} orders differ, but {actual_count} messages arrived"
        )
    drain_feed()

    sent_offsets = messages.select("msg_key", "msg_offset").toDF(
        "orderid", "sent_offset"
    )
    is_applied = F.col("msg_offset").eqNullSafe(F.col("sent_offset")).alias("applied")
    sale_columns = ("soldto", "soldamt", "solddate", "soldpool", "cdc_field")
    return (
        stage.read()
        .join(sent_offsets, "orderid")
        .select("orderid", *sale_columns, is_applied)
    )
