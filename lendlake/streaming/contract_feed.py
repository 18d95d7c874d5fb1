"""Streaming consumers for the contract change feed (at-least-once, unordered delivery)."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendlake.functions.dates import timestamp_literal
from lendlake.jobs.extracts import POLL_MESSAGE_SCHEMA
from lendlake.operators.sets import union_all
from lendlake.plans.contracts import parse_changes
from lendlake.plans.reconciliation import differs_from_bounds, compute_sale_field_bounds
from lendlake.rules import SALE_FIELDS, VERSION_ORDER
from lendlake.session import checkpoint, checkpoint_as_table
from lendlake.sources.keyed import KeyedTable, VersionedTable, upsert_by_key
from lendlake.sources.parquet import ParquetTable
from lendlake.sources.topics import decode
from lendlake.streaming.batches import earlier_rows, write_batch
from lendlake.streaming.runtime import StreamRun

_SLOT_MINUTES = 15


def upsert_stage(
    feed: DataFrame, stage: VersionedTable, errors: ParquetTable, run: StreamRun
) -> StreamingQuery:
    """Upsert each order's latest version into ``stage`` and write invalid messages to ``errors``.

    Versions are totally ordered and the table stores the latest version's ordering columns, so
    replayed or stale messages have no effect and the query can be stateless.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        messages = checkpoint(parse_changes(batch_df))
        write_batch(errors, messages.filter(F.col("error").isNotNull()), batch_id)
        changes = messages.filter(F.col("error").isNull())
        stage.add_versions(changes.withColumnRenamed("arrived_at", "loaded_at"))

    return run.each_batch(feed, process_batch)


def route_messages(
    feed: DataFrame, good: ParquetTable, errors: ParquetTable, run: StreamRun
) -> StreamingQuery:
    """Deduplicate messages and route them to ``good`` (parsed) or ``errors`` (with raw payload).

    A replayed message keeps its original arrival time, so deduplication only scans the matching
    15-minute slots of the output tables. This avoids unbounded streaming state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        messages = checkpoint(_with_arrival_slot(batch_df.distinct(), "arrived_at"))
        seen_offsets = union_all(
            earlier_rows(table, messages, batch_id, "arrival_slot").select("msg_offset")
            for table in (good, errors)
        )
        new_messages = checkpoint(
            parse_changes(messages.join(seen_offsets, "msg_offset", "left_anti"))
        )
        write_batch(good, new_messages.filter(F.col("error").isNull()), batch_id)
        write_batch(errors, new_messages.filter(F.col("error").isNotNull()), batch_id)

    return run.each_batch(feed, process_batch)


def count_arrivals(
    feed: DataFrame,
    arrivals: ParquetTable,
    windows: ParquetTable,
    run: StreamRun,
    length: timedelta = timedelta(minutes=15),
) -> StreamingQuery:
    """Upsert per-window counts of deliveries, distinct messages and distinct keys into ``windows``.

    Replays can be arbitrarily late, so exact distinct counts require every offset. Offsets are
    stored in ``arrivals`` instead of streaming state, and each batch recomputes only affected windows.
    """
    window = F.window("arrived_at", f"{length // timedelta(seconds=1)} seconds")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deliveries = (
            batch_df.groupBy(window, "msg_offset", "msg_key")
            .agg(F.count("*").alias("deliveries"))
            .withColumn("window_start", F.col("window.start"))
        )
        new_arrivals = checkpoint(
            _with_arrival_slot(deliveries.drop("window"), "window_start")
        )
        write_batch(arrivals, new_arrivals, batch_id)
        window_counts = (
            union_all(
                [
                    earlier_rows(arrivals, new_arrivals, batch_id, "arrival_slot"),
                    new_arrivals,
                ]
            )
            .groupBy("arrival_date", "window_start")
            .agg(
                F.sum("deliveries").alias("deliveries"),
                F.count_distinct("msg_offset").alias("messages"),
                F.count_distinct("msg_key").alias("key_count"),
            )
            .withColumn("window_end", F.col("window_start") + length)
        )
        windows.merge(window_counts, upsert_by_key(["window_start"]))

    return run.each_batch(feed, process_batch)


def alert_on_sale_mismatches(
    feed: DataFrame, tape_day: DataFrame, alerts: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Maintain ``alerts`` for orders whose latest message does not match their ``tape_day`` rows.

    Streaming state holds the latest message per order, so late-arriving older messages have no
    effect. An order is only compared when a message for it arrives, so a different tape day
    requires a new checkpoint. Only raised, changed or cleared alerts are written.
    """
    bounds = checkpoint_as_table(compute_sale_field_bounds(tape_day))
    latest_messages = (
        parse_changes(feed)
        .filter(F.col("error").isNull())
        .groupBy("orderid")
        .agg(F.max(F.struct(*VERSION_ORDER, *SALE_FIELDS)).alias("message"))
        .select("orderid", "message.*")
    )

    def apply_alert_changes(active_alerts: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = active_alerts.join(changes, "orderid", "left_anti")
        return unchanged.unionByName(changes.filter("raised").drop("raised"))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        updated_orders = checkpoint(batch_df)
        active_alerts = alerts.read_keys(updated_orders)
        mismatches = updated_orders.join(bounds, "orderid").filter(
            differs_from_bounds()
        )
        expected_alerts = mismatches.select(*active_alerts.columns)
        raised = expected_alerts.subtract(active_alerts).withColumn(
            "raised", F.lit(True)
        )
        cleared = active_alerts.join(
            expected_alerts, "orderid", "left_anti"
        ).withColumn("raised", F.lit(False))
        alerts.merge(raised.unionByName(cleared), apply_alert_changes)

    # Active alerts are read before each merge, so any interrupted merge must be completed first.
    alerts.recover()
    return run.each_batch(latest_messages, process_batch, "update")


def consume_full_polls(
    messages: DataFrame, latest_table: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Upsert each contract's latest version and delivery count from a feed of full polls."""
    contracts = (
        decode(messages, POLL_MESSAGE_SCHEMA)
        .groupBy("orderid")
        .agg(
            F.max(F.struct(*POLL_MESSAGE_SCHEMA.names[1:])).alias("last"),
            F.count("*").alias("deliveries"),
        )
        .select("orderid", "last.*", "deliveries")
        .withColumnRenamed("poll_no", "last_poll")
    )
    return run.each_batch(
        contracts, lambda batch_df, _: latest_table.upsert(batch_df), "update"
    )


def _with_arrival_slot(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Add the arrival date and slot number, as Parquet filter pushdown excludes TIMESTAMP_NTZ."""
    epoch_minutes = F.timestamp_diff(
        "MINUTE", timestamp_literal(datetime(1970, 1, 1)), timestamp_col
    )
    day = F.col(timestamp_col).cast("date")
    slot = F.floor(epoch_minutes / _SLOT_MINUTES)
    return df.withColumns({"arrival_date": day, "arrival_slot": slot})
