"""Keyed JSON message serialization and topics backed by a shared directory.

Messages use the columns of Spark's Kafka connector (``topic``, ``key``, ``value``), so
:func:`encode` and :func:`decode` also work with a Kafka broker.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendlake.functions.dates import timestamp_literal
from lendlake.operators.sets import union_all
from lendlake.schemas import CONTRACT_FEED, LONG, TEXT, TIMESTAMP, declare, extend
from lendlake.sources import storage
from lendlake.sources.parquet import METADATA_DIR, ParquetTable

# Spark's default format has millisecond precision, which would truncate change timestamps.
JSON_OPTIONS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

_MESSAGE_SCHEMA = declare(topic=TEXT, key=TEXT, value=TEXT, publication=LONG)


def encode(df: DataFrame, topic: str, key_col: str) -> DataFrame:
    """Serialize each row as a JSON message, with uppercase field names to match the feed."""
    record = F.struct(*(F.col(name).alias(name.upper()) for name in df.columns))
    return df.select(
        F.lit(topic).alias("topic"),
        F.col(key_col).cast(TEXT).alias("key"),
        F.to_json(record, JSON_OPTIONS).alias("value"),
    )


def decode(messages_df: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize messages from :func:`encode`. A malformed or mistyped message fails the job."""
    json_schema = declare(**{field.name.upper(): field.dataType for field in schema})
    record = F.from_json(
        F.col("value").cast(TEXT), json_schema, {**JSON_OPTIONS, "mode": "FAILFAST"}
    )
    return messages_df.select(F.inline(F.array(record))).toDF(*schema.names)


def to_change_feed(kafka_df: DataFrame, max_partitions: int = 10_000) -> DataFrame:
    """Convert batch or streaming records from Spark's Kafka source to the change feed schema.

    Kafka offsets are only unique within a partition, so the partition ID is encoded in the offset.
    This preserves per-key ordering, because all messages for a key share a partition.
    """
    local_time = F.col("timestamp").cast(TIMESTAMP)
    return kafka_df.select(
        (F.col("offset") * max_partitions + F.col("partition")).alias("msg_offset"),
        F.convert_timezone(None, F.lit("UTC"), local_time).alias("arrived_at"),
        F.col("key").cast(TEXT).alias("msg_key"),
        F.col("value").cast(TEXT).alias("payload"),
    )


@dataclass(frozen=True)
class Topic:
    """An append-only message log under ``folder/name``, partitioned by publication number."""

    spark: SparkSession
    folder: str
    name: str

    def publish(self, df: DataFrame, key_col: str, publication: int) -> DataFrame:
        """Append one message per row and return the stored messages.

        Completed publications are not written again, so retries are idempotent.
        """
        self._log.write_partition_once(publication, encode(df, self.name, key_col))
        return self._log.read_partition(publication)

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return self._log.read()

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of all existing and future messages."""
        return self.spark.readStream.schema(_MESSAGE_SCHEMA).parquet(self._log.path)

    @property
    def _log(self) -> ParquetTable:
        path = storage.join(self.folder, self.name)
        return ParquetTable(self.spark, path, _MESSAGE_SCHEMA, ("publication",))


@dataclass(frozen=True)
class FeedTopic:
    """A topic that publishes to ``name``, the change feed directory read by the streaming jobs.

    Messages use ``now`` as their arrival time and get offsets above the current maximum, so, as
    with tables, concurrent writes are not supported.
    """

    spark: SparkSession
    name: str
    now: datetime

    def publish(self, df: DataFrame, key_col: str, publication: int) -> DataFrame:
        """Append one message per row and return the stored messages, with the payload as ``value``.

        Offsets are assigned once and persisted in an outbox, so retries send only missing messages.
        """
        feed = ParquetTable(self.spark, self.name, CONTRACT_FEED)
        outbox_path = storage.join(self.name, METADATA_DIR, "outbox")
        outbox_schema = extend(CONTRACT_FEED, publication=LONG)
        outbox = ParquetTable(self.spark, outbox_path, outbox_schema, ("publication",))

        max_offset = (
            union_all([feed.read(), outbox.read()]).agg(F.max("msg_offset")).first()[0]
            or 0
        )
        messages_df = encode(df, self.name, key_col).select(
            (F.monotonically_increasing_id() + max_offset + 1).alias("msg_offset"),
            timestamp_literal(self.now).alias("arrived_at"),
            F.col("key").alias("msg_key"),
            F.col("value").alias("payload"),
        )
        outbox.write_partition_once(publication, messages_df)
        outbox_df = outbox.read_partition(publication)
        feed.append(outbox_df.join(feed.read(), "msg_offset", "left_anti"))
        published_df = feed.read().join(outbox_df, "msg_offset", "left_semi")
        return published_df.withColumnRenamed("payload", "value")
