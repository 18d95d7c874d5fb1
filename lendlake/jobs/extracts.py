"""Full, incremental and key-based contract extracts from the system of record."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.jobs.errors import CheckFailed
from lendlake.plans.contracts import (
    build_change_records,
    filter_changed_between,
    filter_by_keys,
)
from lendlake.schemas import DATE, DOUBLE, INT, TEXT, declare
from lendlake.session import checkpoint
from lendlake.sources.parquet import ParquetTable
from lendlake.sources.topics import FeedTopic, Topic, decode

log = logging.getLogger(__name__)

CHANGE_TOPIC = "contract-changes"

# Schema of the per-contract message published by a full poll.
POLL_MESSAGE_SCHEMA = declare(
    orderid=TEXT,
    poll_no=INT,
    soldto=TEXT,
    soldamt=DOUBLE,
    solddate=DATE,
    soldpool=TEXT,
    balance=DOUBLE,
)


def publish_changes(
    contracts_df: DataFrame,
    activity_df: DataFrame,
    topic: Topic | FeedTopic,
    batch_id: int = 1,
) -> DataFrame:
    """Publish one change message per contract and return the records decoded from the topic."""
    changes_df = build_change_records(contracts_df, activity_df)
    return decode(topic.publish(changes_df, "orderid", batch_id), changes_df.schema)


def republish_contracts(
    contracts_df: DataFrame,
    activity_df: DataFrame,
    keys: DataFrame | Collection[str],
    topic: Topic | FeedTopic,
    batch_id: int = 1,
) -> DataFrame:
    """Republish the given contracts and verify the message count equals the distinct key count."""
    if isinstance(keys, DataFrame):
        keys = checkpoint(keys.distinct())
        expected_count = keys.count()
    else:
        expected_count = len(set(keys))
    published_df = publish_changes(
        filter_by_keys(contracts_df, keys),
        filter_by_keys(activity_df, keys),
        topic,
        batch_id,
    )
    published_count = published_df.count()
    if published_count != expected_count:
        raise CheckFailed(
            f"{expected_count} contracts were listed, but {published_count} messages arrived"
        )
    log.info("republished %d contracts on %s", published_count, topic.name)
    return published_df


def publish_full_poll(contracts_df: DataFrame, topic: Topic, poll_no: int) -> None:
    """Append every contract to ``topic``, even if unchanged; consumers must handle duplicates."""
    messages_df = contracts_df.withColumn("poll_no", F.lit(poll_no)).to(
        POLL_MESSAGE_SCHEMA
    )
    topic.publish(messages_df, "orderid", poll_no)


def poll_changes(
    contracts_df: DataFrame,
    target: ParquetTable,
    watermark_table: ParquetTable,
    until: datetime,
) -> int | None:
    """Append contracts changed after the stored watermark and up to ``until``, the new watermark.

    Returns the poll number, or None if the watermark has already reached ``until``. The watermark
    is committed last, so an interrupted poll reruns with the same number and overwrites its own
    partition.
    """
    last_poll = watermark_table.read().orderBy(F.desc("poll_no")).first()
    if last_poll and until <= last_poll.mark:
        return None
    poll_no, watermark = (
        (last_poll.poll_no + 1, last_poll.mark) if last_poll else (1, None)
    )
    target.replace_partition(
        poll_no, filter_changed_between(contracts_df, watermark, until)
    )
    watermark_table.append_values([(poll_no, until)])
    log.info("poll %d moved the mark from %s to %s", poll_no, watermark, until)
    return poll_no
