"""Tests for the output, idempotency and failure recovery of loads, polls and merges."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendlake import schemas
from lendlake.jobs import extracts, merges, tape_loads
from lendlake.session import checkpoint_as_table
from lendlake.sources.parquet import ParquetTable
from tests.support import (
    collect_multiset,
    collect_dict,
    make_df,
    stopped_at,
    written_plans,
)


def january(day):
    return date(2024, 1, day)


def make_tape(spark, *days):
    return make_df(
        spark, schemas.TAPE, *({"as_of_date": day} for day in days), orderid="1"
    )


def make_preload_imports(spark, *days):
    rows = ({"imp_date": day} for day in days)
    return make_df(spark, schemas.PRELOADS, *rows, preloads=Decimal("2.50"))


def count_rows_per_day(table):
    return {
        day.day: count
        for (day,), count in collect_multiset(table.read(), "as_of_date").items()
    }


@pytest.fixture
def daily_tables(spark, warehouse):
    tables = [
        warehouse.table(name)
        for name in ("preload_stage", "preload_imports", "tape_daily")
    ]
    tables[-1].overwrite(make_tape(spark, january(29)))
    return tables


def run_daily_load(
    spark, tables, run_time=datetime(2024, 1, 31, 13), imported=(31, 31, 30)
):
    view = make_tape(
        spark, january(29), january(29), january(30), january(30), january(31)
    )
    preloads = make_preload_imports(spark, *map(january, imported))
    return tape_loads.load_daily_tape(run_time, preloads, view, *tables)


def test_daily_load_is_idempotent_when_retried_after_failure(spark, daily_tables):
    with stopped_at(ParquetTable, "replace_partition"):
        run_daily_load(spark, daily_tables)
    for _ in range(2):
        report = run_daily_load(spark, daily_tables)
        assert collect_multiset(report) == {
            (january(31), "loaded", 2, 5, 2, 3, january(30), True): 1
        }
    tape_loads.require_fresh(report)
    assert count_rows_per_day(daily_tables[-1]) == {29: 1, 30: 2}


@pytest.mark.parametrize(
    "run_time", [datetime(2024, 1, 31, 22, 31), datetime(2024, 1, 27, 13)]
)
def test_daily_load_is_skipped_outside_working_hours(spark, daily_tables, run_time):
    report = run_daily_load(spark, daily_tables, run_time, imported=[27, 31])
    assert collect_multiset(report, "status", "preload_rows", "history_rows") == {
        ("skipped", 0, 1): 1
    }


def test_staged_load_recovers_from_failure_before_publishing(spark, warehouse):
    stage = warehouse.table("preload_stage")
    target = warehouse.table("preload_loads")
    tape_loads.append_via_stage(
        make_preload_imports(spark, january(1)), stage, target, 1
    )
    second_batch = make_preload_imports(spark, None, None)
    with stopped_at(ParquetTable, "write_partition_once"):
        tape_loads.append_via_stage(second_batch, stage, target, 2)
    assert [
        tape_loads.append_via_stage(second_batch, stage, target, 2) for _ in range(2)
    ] == [2, 2]
    assert collect_multiset(target.read(), "load_no", "staged_count") == {
        (1, 1): 1,
        (2, 2): 2,
    }
    assert collect_multiset(stage.read()) == collect_multiset(second_batch)


def test_fill_partitions_overwrites_only_requested_partitions(spark, warehouse):
    history = warehouse.table("tape_daily")
    days = [None, *map(january, range(1, 12))]
    history.overwrite(make_tape(spark, january(1), january(1), january(31)))
    history.fill_partitions(days, make_tape(spark, *days))
    assert collect_multiset(history.read(), "as_of_date") == Counter(
        zip([*days, january(31)])
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_fill_partitions_batches_writes_without_duplicating_rows(spark, warehouse):
    schema = schemas.declare(orderid=schemas.TEXT, as_of_date=schemas.DATE)
    table = ParquetTable(spark, warehouse.path("orders"), schema, ("as_of_date",))
    days = [january(1) + timedelta(days=offset) for offset in range(70)]
    with written_plans(spark) as plans:
        table.fill_partitions(days * 3, make_tape(spark, *days))
    assert collect_multiset(table.read(), "as_of_date") == Counter(zip(days))
    assert len(plans) == 2


def test_restarted_backfill_skips_completed_days(spark, warehouse):
    history = warehouse.table("tape_daily")
    args = (
        make_tape(spark, *map(january, (1, 1, 2, 3))),
        make_preload_imports(spark, january(2), january(4)),
        history,
        warehouse.table("tape_backfilled_days"),
    )
    with stopped_at(ParquetTable, "append_values", call=2):
        tape_loads.backfill_tape(*args, days_per_step=1)
    original_files = history.read_partition(january(1)).inputFiles()
    report = tape_loads.backfill_tape(*args)
    assert history.read_partition(january(1)).inputFiles() == original_files
    assert collect_multiset(report) == Counter(
        [
            (january(1), 1, 2, "loaded", 1),
            (january(2), 0, 1, "no_preloads", 0),
            (january(3), 1, 1, "loaded", 1),
        ]
    )


def test_backfill_report_scans_only_history_table(spark, warehouse):
    history = warehouse.table("tape_daily")
    completed_days = warehouse.table("tape_backfilled_days")
    tape = checkpoint_as_table(make_tape(spark, january(1), january(1)))
    preloads = checkpoint_as_table(make_preload_imports(spark, january(2)))
    report = tape_loads.backfill_tape(tape, preloads, history, completed_days)
    assert set(report.inputFiles()) == set(history.read().inputFiles())
    assert collect_multiset(report) == {(january(1), 1, 2, "loaded", 1): 1}


def test_backfill_reports_null_dates_and_does_not_mark_pending_days_complete(
    spark, warehouse
):
    history = warehouse.table("tape_daily")
    completed_days = warehouse.table("tape_backfilled_days")
    tape = make_tape(spark, None, None, january(1))
    preloads = make_preload_imports(spark, None, january(2), january(2), january(9))
    assert not collect_multiset(
        tape_loads.backfill_tape(make_tape(spark), preloads, history, completed_days)
    )
    null_date_row = (None, 0, 2, "no_preloads", 0)
    report = tape_loads.backfill_tape(
        tape, make_preload_imports(spark), history, completed_days
    )
    assert collect_multiset(report) == Counter(
        [null_date_row, (january(1), 0, 1, "no_preloads", 0)]
    )
    report = tape_loads.backfill_tape(tape, preloads, history, completed_days)
    assert collect_multiset(report) == Counter(
        [null_date_row, (january(1), 2, 1, "loaded", 1)]
    )
    assert collect_multiset(completed_days.read()) == {(january(1),): 1}


def test_backfill_shuffles_only_rows_with_potential_duplicate_keys(spark, warehouse):
    orders = [
        ("once", None),
        ("same", None),
        ("same", None),
        ("other", None),
        ("other", ""),
    ]
    orders += [(None, None), (None, None)]
    days = [january(day) for day in range(1, 11)]
    rows = (
        {"as_of_date": d, "orderid": order, "reason": r}
        for d in days
        for order, r in orders
    )
    tape = make_df(spark, schemas.TAPE, *rows)
    history = warehouse.table("tape_daily")
    preloads = make_preload_imports(spark, *map(january, range(2, 12)))
    with written_plans(spark) as plans:
        tape_loads.backfill_tape(
            tape, preloads, history, warehouse.table("tape_backfilled_days")
        )
    assert collect_multiset(history.read()) == Counter(set(collect_multiset(tape)))
    shuffle_plans = [
        plan
        for plan in plans
        if "soldto" in plan and "Exchange hashpartitioning" in plan
    ]
    assert (
        len(shuffle_plans) == 1
        and "_block" in shuffle_plans[0].partition("Exchange hashpartitioning")[2]
    )


def test_monthly_reload_overwrites_only_that_month(spark, warehouse):
    monthly_table = warehouse.table("tape_monthly")
    december = date(2023, 12, 31)
    tape_loads.load_monthly_tape(
        make_tape(spark, december, january(2), january(3)), monthly_table
    )
    tape_loads.load_monthly_tape(
        make_tape(spark, january(3), january(9), january(9)), monthly_table
    )
    assert monthly_table.read().columns == ["tape_month", *schemas.TAPE.names]
    expected = Counter([(date(2023, 12, 1), december), (january(1), january(9))])
    assert (
        collect_multiset(monthly_table.read(), "tape_month", "as_of_date") == expected
    )


def test_validation_writes_clean_and_quarantine_partitions(spark, warehouse):
    required_fields = {"contracthostid": "c", "pcpddays": 0, "empstatus": "", "spv": 0}
    tape = make_df(
        spark,
        schemas.TAPE,
        {
            "orderid": "clean",
            "original": 0.3,
            "applied_total": 0.1,
            "balance": 0.2,
            **required_fields,
        },
        {"orderid": "bad", "soldto": "buyer", "balance": 1},
        as_of_date=january(1),
    )
    target = warehouse.table("tape_validated")
    tape_loads.validate_tape(tape, target)
    assert collect_multiset(
        spark.read.parquet(f"{target.path}/verdict=clean"), "orderid"
    ) == {("clean",): 1}
    quarantine_df = spark.read.parquet(f"{target.path}/verdict=quarantined")
    assert collect_multiset(quarantine_df, *schemas.TAPE.names) == collect_multiset(
        tape.filter("orderid = 'bad'")
    )
    assert quarantine_df.first().failed_rules == [
        "missing_input",
        "partial_sale",
        "balance_break",
    ]

    with pytest.raises(ValueError, match="spv is string.*reason is missing"):
        tape_loads.validate_tape(
            tape.withColumn("spv", F.lit("0")).drop("reason"), target
        )


def test_retry_overwrites_output_of_interrupted_poll(spark, warehouse):
    changes = (
        {"orderid": str(day), "nightlyupdate": datetime(2024, 1, day)}
        for day in (1, 2, 3)
    )
    contracts = make_df(spark, schemas.CONTRACTS, *changes)
    output = warehouse.table("contract_polls")
    watermarks = warehouse.table("contract_poll_marks")

    def poll(day):
        return extracts.poll_changes(
            contracts, output, watermarks, until=datetime(2024, 1, day)
        )

    assert poll(1) == 1
    with stopped_at(ParquetTable, "append_values"):
        poll(3)
    assert [poll(2), poll(2), poll(1), poll(9), poll(10)] == [2, None, None, 3, 4]
    assert collect_dict(output.read(), "orderid", "poll_no") == {"1": 1, "2": 2, "3": 3}


def test_client_dimension_scd2_merge_is_idempotent(spark, warehouse):
    dimension = warehouse.keyed("client_dimension")

    def merge(*grades):
        rows = (
            {"as_of_date": january(day), "client_grade": grade} for day, grade in grades
        )
        tape = make_df(spark, schemas.TAPE, *rows, contracthostid="c")
        return merges.merge_client_dimension(tape, dimension)

    first_batch = [(1, "A"), (2, "A"), (3, None)]
    second_batch = [(5, None), (6, "A")]
    assert [
        merge(*batch)
        for batch in (first_batch, second_batch, second_batch, first_batch)
    ] == [0, 0, 2, 3]
    assert collect_multiset(
        dimension.read(), "client_grade", "valid_from", "valid_to", "is_current"
    ) == Counter(
        [
            ("A", january(1), january(3), False),
            (None, january(3), january(6), False),
            ("A", january(6), None, True),
        ]
    )


def test_late_arriving_posting_updates_daily_total_exactly_once(spark, warehouse):
    postings = ({"gl_date": january(day)} for day in (1, 5))
    txns = make_df(
        spark,
        schemas.TRANSACTIONS,
        *postings,
        transaction_code=510,
        transaction_date=january(1),
        transaction_amount=Decimal(10),
    )
    totals = warehouse.table("daily_cash")

    def merge(df):
        codes = make_df(spark, schemas.TRANSACTION_CODES)
        merges.merge_daily_cash(
            df, codes, warehouse.keyed("daily_cash_by_posting_day"), totals
        )

    merge(txns.filter(F.col("gl_date") == january(1)))
    with stopped_at(ParquetTable, "_swap_in"):
        merge(txns.filter(F.col("gl_date") == january(5)))
    merge(txns)
    assert collect_multiset(totals.read()) == {(january(1), 510, 2, 20, 1): 1}
