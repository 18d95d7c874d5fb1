"""Streaming tests with out-of-order input, restarts after each delivery and forced batch replays."""

import json
import re
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from lendlake import schemas
from lendlake.jobs.extracts import publish_full_poll
from lendlake.jobs.reloads import reload_stage
from lendlake.streaming import contract_feed, preload_feed, tape_feed
from lendlake.streaming.batches import compact_days, earlier_rows
from lendlake.streaming.runtime import StreamRun, read_parquet_stream
from tests.support import (
    SimulatedCrash,
    collect_multiset,
    collect_dict,
    get_final_plan,
    make_df,
    written_plans,
)

DAY = date(2024, 1, 30)


class CrashBeforeCommitRunner(StreamRun):
    """Runner that fails after writing a batch but before committing it, forcing a replay."""

    def each_batch(self, rows, write, output_mode="append"):
        def write_then_crash(batch_df, batch_id):
            write(batch_df, batch_id)
            raise SimulatedCrash("the stream was stopped")

        return super().each_batch(rows, write_then_crash, output_mode)


def run_with_replay(warehouse, start_query):
    checkpoint = warehouse.folder("checkpoint")
    with pytest.raises(StreamingQueryException, match="was stopped"):
        start_query(
            CrashBeforeCommitRunner(checkpoint, partitions=2)
        ).awaitTermination()
    start_query(StreamRun(checkpoint, partitions=2)).awaitTermination()


@pytest.fixture
def feeder(spark, warehouse):
    def make_feeder(schema, job, *tables):
        def feed_batch(*rows):
            input_dir = warehouse.folder("inbox")
            make_df(spark, schema, *rows).coalesce(1).write.mode("append").parquet(
                input_dir
            )
            stream_df = read_parquet_stream(spark, input_dir, schema)
            run_with_replay(warehouse, lambda runner: job(stream_df, *tables, runner))

        return feed_batch

    return make_feeder


def message(offset, orderid="a", change_day=1, arrived=datetime(2024, 1, 30), **fields):
    """Build a synthetic CDC message. A `change_day` of None makes it invalid."""
    cdc_timestamp = change_day and datetime(2024, 1, change_day).isoformat()
    payload = json.dumps({"ORDERID": orderid, "CDC_FIELD": cdc_timestamp, **fields})
    return {
        "msg_offset": offset,
        "arrived_at": arrived,
        "msg_key": orderid,
        "payload": payload,
    }


def make_malformed_messages(orderid):
    """Build malformed messages that would be the order's latest version if they were valid."""
    latest = message(90, orderid, 28, SOLDTO="broken")
    valid_payload = latest["payload"]
    payloads = [valid_payload + ',"SOLDTO":"x"', valid_payload + ',"closed":true} junk']
    payloads.append(valid_payload[:-1] + ',"SOLDAMT":1e999}')
    return [
        {**latest, "msg_offset": n, "payload": text}
        for n, text in enumerate(payloads, 90)
    ]


def test_stage_upsert_keeps_latest_version(spark, warehouse, feeder):
    stage = warehouse.stage()
    errors = warehouse.table("contract_stage_errors")
    cdc_timestamps = {
        "newer": datetime(2024, 1, 9),
        "tied": datetime(2024, 1, 5),
        "undated": None,
    }
    rows = (
        {"orderid": orderid, "cdc_field": ts} for orderid, ts in cdc_timestamps.items()
    )
    reload_stage(
        make_df(spark, schemas.CONTRACT_STAGE, *rows, soldto="stage", soldpool="p"),
        stage,
    )

    feed_batch = feeder(
        schemas.CONTRACT_FEED, contract_feed.upsert_stage, stage, errors
    )
    feed_batch(
        *(
            message(n, orderid, 5, SOLDTO="feed")
            for n, orderid in enumerate(cdc_timestamps)
        ),
        message(20, "new", 5, SOLDTO="highest offset"),
        message(21, "new", None, SOLDTO="invalid"),
        *make_malformed_messages("newer"),
    )
    feed_batch(
        message(19, "new", 5, SOLDTO="lower offset"),
        message(22, "new", 4, SOLDTO="older"),
    )
    assert collect_multiset(stage.read(), "orderid", "soldto", "soldpool") == Counter(
        [
            ("newer", "stage", "p"),
            ("tied", "feed", None),
            ("undated", "feed", None),
            ("new", "highest offset", None),
        ]
    )
    assert collect_multiset(errors.read(), "msg_offset") == {
        (21,): 1,
        (90,): 1,
        (91,): 1,
        (92,): 1,
    }


def test_each_message_is_routed_once(warehouse, feeder):
    changes = warehouse.table("contract_changes")
    errors = warehouse.table("contract_change_errors")
    feed_batch = feeder(
        schemas.CONTRACT_FEED, contract_feed.route_messages, changes, errors
    )
    invalid_message = {**message(2), "payload": None}
    feed_batch(message(1), message(1), invalid_message)
    feed_batch(message(1), invalid_message, message(3, arrived=datetime(2020, 1, 1)))
    assert collect_multiset(changes.read(), "msg_offset") == Counter([(1,), (3,)])
    assert collect_multiset(errors.read(), "msg_offset", "payload") == {(2, None): 1}


def test_late_and_replayed_messages_are_counted_in_their_arrival_window(
    warehouse, feeder
):
    def at(minute, second=0):
        return datetime(2024, 1, 30, 12, minute, second)

    tables = warehouse.table("feed_arrivals"), warehouse.table("feed_windows")
    feed_batch = feeder(schemas.CONTRACT_FEED, contract_feed.count_arrivals, *tables)
    feed_batch(message(1, "a", arrived=at(14, 59)), message(2, None, arrived=at(15)))
    feed_batch(message(1, "a", arrived=at(14, 59)), message(3, "a", arrived=at(0)))
    expected = Counter([(at(0), at(15), 3, 2, 1, DAY), (at(15), at(30), 1, 1, 0, DAY)])
    assert collect_multiset(tables[-1].read()) == expected


@pytest.mark.parametrize(
    ("job", "names"),
    [
        (contract_feed.count_arrivals, ("feed_arrivals", "feed_windows")),
        (contract_feed.route_messages, ("contract_changes", "contract_change_errors")),
    ],
)
def test_small_batch_reads_only_affected_windows(spark, warehouse, feeder, job, names):
    offsets_read, plans = Counter(), []

    def spy_earlier_rows(*args):
        df = earlier_rows(*args)
        offsets_read.update(row.msg_offset for row in df.collect())
        plans.append(get_final_plan(df))
        return df

    feed_batch = feeder(schemas.CONTRACT_FEED, job, *map(warehouse.table, names))
    feed_batch(
        *(message(hour, arrived=datetime(2024, 1, 30, hour)) for hour in range(24))
    )
    with patch.object(contract_feed, "earlier_rows", spy_earlier_rows):
        feed_batch(message(99, arrived=datetime(2024, 1, 30, 7, 5)))
    assert set(offsets_read) == {7}
    assert "EqualTo(arrival_slot" in plans[0]


def test_compaction_before_replay_preserves_counts(spark, warehouse):
    arrivals = warehouse.table("feed_arrivals")
    windows = warehouse.table("feed_windows")
    input_dir = warehouse.folder("inbox")
    checkpoint = warehouse.folder("checkpoint")

    def run_count_arrivals(runner_cls, *offsets):
        for offset in offsets:
            make_df(spark, schemas.CONTRACT_FEED, message(offset)).write.mode(
                "append"
            ).parquet(input_dir)
        stream_df = read_parquet_stream(
            spark, input_dir, schemas.CONTRACT_FEED, files_per_batch=1
        )
        contract_feed.count_arrivals(
            stream_df, arrivals, windows, runner_cls(checkpoint)
        ).awaitTermination()

    run_count_arrivals(StreamRun, 1, 2)
    with pytest.raises(StreamingQueryException, match="was stopped"):
        run_count_arrivals(CrashBeforeCommitRunner, 1)
    compact_days(arrivals, [DAY])
    run_count_arrivals(StreamRun)
    assert len(list(Path(arrivals.path).glob("*/batch_id=*"))) == 2
    assert collect_multiset(windows.read(), "deliveries", "messages") == {(3, 2): 1}


def test_batch_without_alert_changes_writes_nothing(spark, warehouse, feeder):
    tape_df = make_df(
        spark, schemas.TAPE, {"orderid": "a"}, {"orderid": "b"}, soldto="x"
    )
    alerts = warehouse.keyed("sale_alerts")
    feed_batch = feeder(
        schemas.CONTRACT_FEED, contract_feed.alert_on_sale_mismatches, tape_df, alerts
    )
    feed_batch(message(1, "a", 2, SOLDTO="other"))
    files_before = sorted(Path(alerts.path).rglob("*"))
    feed_batch(
        message(2, "a", 1, SOLDTO="x"),
        message(3, "b", SOLDTO="x"),
        *make_malformed_messages("b"),
    )
    assert sorted(Path(alerts.path).rglob("*")) == files_before
    assert collect_dict(alerts.read(), "orderid", "msg_offset") == {"a": 1}


def test_newer_message_clears_alert_and_stale_message_does_not_reopen_it(
    spark, warehouse, feeder
):
    sales = [("a", "x"), ("b", "x"), ("b", "y")]
    tape_df = make_df(
        spark,
        schemas.TAPE,
        *({"orderid": orderid, "soldto": buyer} for orderid, buyer in sales),
    )
    alerts = warehouse.keyed("sale_alerts")
    feed_batch = feeder(
        schemas.CONTRACT_FEED, contract_feed.alert_on_sale_mismatches, tape_df, alerts
    )

    feed_batch(
        message(1, "a", 2, SOLDTO="other"), message(2, "unlisted", SOLDTO="other")
    )
    assert collect_dict(alerts.read(), "orderid", "msg_offset") == {"a": 1}
    feed_batch(message(3, "a", 3, SOLDTO="x"))
    assert alerts.read().isEmpty()
    feed_batch(message(4, "a", 1, SOLDTO="other"), message(5, "b", SOLDTO="x"))
    assert collect_dict(alerts.read(), "orderid", "msg_offset") == {"b": 5}


def test_full_polls_are_each_counted_once(spark, warehouse):
    topic = warehouse.topic("polls")
    polled_contracts = warehouse.keyed("polled_contracts")
    for poll_no, buyer in enumerate(["z", None], start=1):
        contracts_df = make_df(
            spark, schemas.CONTRACTS, {"orderid": "a", "soldto": buyer}
        )
        publish_full_poll(contracts_df, topic, poll_no)
        run_with_replay(
            warehouse,
            lambda runner: contract_feed.consume_full_polls(
                topic.stream(), polled_contracts, runner
            ),
        )
    assert collect_multiset(
        polled_contracts.read(), "soldto", "deliveries", "last_poll"
    ) == {(None, 2, 2): 1}


def test_tape_ingest_rejects_duplicate_rows(warehouse, feeder):
    history = warehouse.table("tape_streamed")
    rejects = warehouse.table("tape_rejects")
    feed_batch = feeder(schemas.TAPE, tape_feed.ingest_tape, history, rejects)
    first_row = {"as_of_date": DAY, "orderid": "a", "reason": "first"}
    feed_batch(first_row, first_row, first_row)
    late_row = {**first_row, "as_of_date": date(2020, 1, 1), "reason": "old"}
    feed_batch({**first_row, "reason": "second"}, late_row)
    assert collect_multiset(history.read(), "reason") == Counter([("first",), ("old",)])
    assert collect_multiset(rejects.read(), "reason") == {("first",): 2, ("second",): 1}


def test_tape_ingest_does_not_broadcast_keys_or_rebalance(spark, warehouse):
    history = warehouse.table("tape_streamed")
    rejects = warehouse.table("tape_rejects")
    input_dir = warehouse.folder("inbox")
    runner = StreamRun(warehouse.folder("checkpoint"))
    with written_plans(spark) as plans:
        for order_ids in ("aab", "bc"):
            tape_df = make_df(
                spark,
                schemas.TAPE,
                *({"orderid": o} for o in order_ids),
                as_of_date=DAY,
            )
            tape_df.write.mode("append").parquet(input_dir)
            stream_df = read_parquet_stream(spark, input_dir, schemas.TAPE)
            tape_feed.ingest_tape(
                stream_df, history, rejects, runner
            ).awaitTermination()
    assert collect_multiset(history.read(), "orderid") == Counter(zip("abc"))
    assert collect_multiset(rejects.read(), "orderid") == Counter(zip("ab"))
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", "".join(plans))) == {"_block"}
    assert "REBALANCE" not in "".join(plans)


def test_tape_ingest_publishes_multi_day_batch_in_single_pass(spark, warehouse):
    history = warehouse.table("tape_streamed")
    rejects = warehouse.table("tape_rejects")
    input_dir = warehouse.folder("inbox")
    runner = StreamRun(warehouse.folder("checkpoint"))
    daily_rows = (
        {"as_of_date": DAY - timedelta(days=days_ago)} for days_ago in range(20)
    )
    tape_df = make_df(spark, schemas.TAPE, *daily_rows, orderid="a")
    tape_df.coalesce(1).write.parquet(input_dir)
    with written_plans(spark) as plans:
        stream_df = read_parquet_stream(spark, input_dir, schemas.TAPE)
        tape_feed.ingest_tape(stream_df, history, rejects, runner).awaitTermination()
    assert collect_multiset(history.read().drop("batch_id")) == collect_multiset(
        tape_df
    )
    (publish_plan,) = [
        plan for plan in plans if "BroadcastHashJoin" in plan and "Union" in plan
    ]
    scans = re.findall(
        r"PartitionFilters: \[[^]]*_lot#\w+ (?:=|IN) \(?([\d,]+)", publish_plan
    )
    scanned_partitions = ",".join(scans).split(",")
    assert len(scans) == publish_plan.count("BroadcastHashJoin") > 1
    assert len(scanned_partitions) == len(set(scanned_partitions))


def test_tape_ingest_preserves_rows_with_null_keys_edge_dates_and_empty_batch(
    warehouse, feeder
):
    history = warehouse.table("tape_streamed")
    rejects = warehouse.table("tape_rejects")
    feed_batch = feeder(schemas.TAPE, tape_feed.ingest_tape, history, rejects)
    # Dates 64 days apart share a `_lot` partition; use enough to exceed a task's open file limit.
    days = [date(1969, 12, 31), *(DAY - timedelta(days=64 * i) for i in range(9))]
    complete_keys = [(day, "a") for day in days]
    null_keys = [(None, "a"), (DAY, None), (None, None)]
    rows = [
        {"as_of_date": day, "orderid": orderid}
        for day, orderid in complete_keys + null_keys
    ]
    feed_batch(*rows, *rows)
    feed_batch()
    feed_batch(*rows)
    # Keys containing a null are deduplicated only within a batch, not across batches.
    assert collect_multiset(history.read(), "as_of_date", "orderid") == Counter(
        complete_keys + null_keys * 2
    )
    assert collect_multiset(rejects.read(), "as_of_date", "orderid") == Counter(
        complete_keys * 2 + null_keys
    )


def test_undefined_ratio_is_allowed_only_before_day_is_finalized(warehouse, feeder):
    def make_order(days_past_due, spv):
        client_fields = {
            "as_of_date": DAY,
            "contracthostid": "c",
            "empstatus": "Active",
        }
        return {**client_fields, "pcpddays": days_past_due, "spv": spv}

    flags = warehouse.table("client_flags")
    feed_batch = feeder(schemas.TAPE, tape_feed.track_eligibility, flags)
    feed_batch(make_order(60, 50), make_order(0, -50))
    with pytest.raises(PySparkException, match="division by zero"):
        tape_feed.get_finalized_flags(flags).collect()
    feed_batch(make_order(0, 200))
    assert collect_multiset(tape_feed.get_finalized_flags(flags)) == {
        (DAY, "c", 3, 200, "Yes"): 1
    }


def test_preload_totals_count_duplicates_but_not_replays(warehouse, feeder):
    totals = warehouse.table("preload_totals")
    feed_batch = feeder(schemas.PRELOADS, preload_feed.track_preload_totals, totals)
    row = {"imp_date": DAY, "preloads": Decimal("1.10")}
    feed_batch(row, {})
    feed_batch(row)
    expected = Counter([(DAY, 2, Decimal("2.20")), (None, 1, None)])
    assert collect_multiset(totals.read(), "imp_date", "cnt", "preload_amt") == expected


@pytest.mark.parametrize(("hot_accounts", "copies"), [([7], 1), ([1], 2)])
def test_offsets_match_preloads_in_any_arrival_order(
    spark, warehouse, hot_accounts, copies
):
    def make_preload(transrefno, join_key="r"):
        return {
            "transrefno": transrefno,
            "transaction_code": 510,
            "transaction_reference_no": join_key,
        }

    def make_offset(transrefno, join_key="r"):
        return {
            "transrefno": transrefno,
            "transaction_code": 520,
            "payment_method_reference": join_key,
        }

    input_dir = warehouse.folder("inbox")
    matches = warehouse.table("preload_offsets")
    runner = StreamRun(warehouse.folder("checkpoint"), partitions=2)
    batches = [
        [make_offset(1), make_offset(2, None)],
        [make_preload(3), make_preload(4, None)],
        [make_offset(5), make_preload(6)],
    ]
    for rows in batches:
        txns_df = make_df(
            spark, schemas.TRANSACTIONS, *rows, acctrefno=1, reversal_transrefno=0
        )
        txns_df.write.mode("append").parquet(input_dir)
        stream_df = read_parquet_stream(spark, input_dir, schemas.TRANSACTIONS)
        query = preload_feed.match_offsets(stream_df, matches, runner, hot_accounts)
        query.awaitTermination()
        hot_accounts = []
    assert query.lastProgress.stateOperators[0].numRowsTotal == 4 * copies
    expected = Counter([(3, 1), (3, 5), (6, 1), (6, 5)])
    assert (
        collect_multiset(matches.read(), "preload_transrefno", "offset_transrefno")
        == expected
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
