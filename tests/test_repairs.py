from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lendlake import schemas
from lendlake.jobs import repairs
from lendlake.jobs.reloads import reload_stage
from lendlake.sources.parquet import ParquetTable
from tests.support import collect_multiset, collect_dict, make_df, stopped_at

EVE = date(2024, 1, 29)
DAY = date(2024, 1, 30)
NOW = datetime(2024, 1, 31, 13)


@pytest.fixture
def tape(spark):
    rows = [
        {"orderid": "stale", "soldto": "old", "spv": 1, "reason": "z"},
        {"orderid": "stale", "soldto": "new", "spv": 2, "reason": "y"},
        {"orderid": "unstaged", "soldto": "old", "soldpool": "pool"},
        {"orderid": "staged", "soldto": "old"},
        {"orderid": "fine", "soldto": "new"},
        {"orderid": "fine", "soldto": "new"},
    ]
    snapshot_rows = ({**row, "as_of_date": day} for day in (EVE, DAY) for row in rows)
    return make_df(spark, schemas.TAPE, *snapshot_rows)


@pytest.fixture
def history(warehouse, tape):
    table = warehouse.table("tape_daily")
    table.overwrite(tape)
    previous_day_files = table.read_partition(EVE).inputFiles()
    yield table
    assert table.read_partition(EVE).inputFiles() == previous_day_files


@pytest.fixture
def backup(warehouse):
    return warehouse.tape_backup()


@pytest.fixture
def source(spark):
    orders = (
        {"orderid": orderid} for orderid in ("stale", "unstaged", "staged", "fine")
    )
    return make_df(spark, schemas.CONTRACTS, *orders, soldto="new")


@pytest.fixture
def stage(spark, warehouse):
    stage_df = make_df(
        spark,
        schemas.CONTRACT_STAGE,
        {"orderid": "stale", "soldto": "old", "cdc_field": datetime(2030, 1, 1)},
        {"orderid": "staged", "soldto": "new"},
        {"orderid": "fine", "soldto": "left alone"},
    )
    table = warehouse.stage()
    reload_stage(stage_df, table)
    return table


def collect_rows_for_day(tape):
    return collect_multiset(tape.filter(F.col("as_of_date") == DAY))


def keys(tape, *order_ids):
    return tape.filter(F.col("orderid").isin(*order_ids)).select("orderid")


def test_repair_duplicates_preserves_whole_rows_and_original_backup(
    tape, history, backup
):
    with stopped_at(ParquetTable, "_swap_in"):
        repairs.repair_duplicates(history, backup, DAY)
    assert repairs.repair_duplicates(history, backup, DAY).after == 4
    deduplicated_rows = collect_rows_for_day(history.read())
    assert len(deduplicated_rows) == 4 and deduplicated_rows <= collect_rows_for_day(
        tape
    )
    assert repairs.repair_duplicates(history, backup, DAY) == repairs.RowCounts(4, 4)
    assert collect_rows_for_day(history.read()) == deduplicated_rows
    assert collect_multiset(backup.read()) == collect_rows_for_day(tape)


def test_move_day_to_backup_is_idempotent(tape, history, backup):
    with stopped_at(ParquetTable, "clear_partition"):
        repairs.move_day_to_backup(history, backup, DAY)
    for _ in range(2):
        repairs.move_day_to_backup(history, backup, DAY)
        assert not collect_rows_for_day(history.read())
        assert collect_multiset(backup.read()) == collect_rows_for_day(tape)


def test_moving_missing_day_does_not_block_later_backup(tape, history, backup):
    history.clear_partition(DAY)
    repairs.move_day_to_backup(history, backup, DAY)
    history.replace_partition(DAY, tape.filter(F.col("as_of_date") == DAY))
    repairs.move_day_to_backup(history, backup, DAY)
    assert collect_multiset(backup.read()) == collect_rows_for_day(tape)


def test_deleting_all_orders_empties_partition(tape, history):
    assert repairs.delete_orders(history, DAY, tape) == repairs.RowCounts(6, 0)


def test_insert_orders_adds_only_requested_orders_and_is_idempotent(tape, history):
    repairs.delete_orders(history, DAY, keys(tape, "stale", "fine"))
    for _ in range(2):
        assert (
            repairs.insert_orders(
                history, DAY, keys(tape, "stale", "staged"), tape
            ).after
            == 4
        )


def test_repair_mismatches_updates_all_sale_fields_and_preserves_other_columns(
    history, source
):
    with stopped_at(ParquetTable, "_swap_in"):
        repairs.repair_mismatches(history, source, DAY)
    assert repairs.repair_mismatches(history, source, DAY) == repairs.RowCounts(6, 6)
    assert collect_multiset(
        history.read_partition(DAY), "orderid", "soldto", "soldpool", "reason"
    ) == {
        ("stale", "new", None, "z"): 1,
        ("stale", "new", None, "y"): 1,
        ("unstaged", "new", None, None): 1,
        ("staged", "new", None, None): 1,
        ("fine", "new", None, None): 2,
    }


def test_repair_mismatches_preserves_requested_orders_missing_from_source(
    tape, history, source
):
    repairs.repair_mismatches(history, source.limit(0), DAY, keys(tape, "stale"))
    assert collect_rows_for_day(history.read()) == collect_rows_for_day(tape)


@pytest.mark.parametrize(
    "swap", [1, 2], ids=["stopped in the stage", "stopped in the tape"]
)
def test_reconcile_and_repair_resumes_after_interruption(
    warehouse, history, stage, source, swap
):
    args = history, stage, source, NOW, warehouse.folder("plan")
    with stopped_at(ParquetTable, "_swap_in", swap):
        repairs.reconcile_and_repair(*args)
    assert collect_multiset(repairs.reconcile_and_repair(*args)) == Counter(
        [
            ("stale", 2, 1, "updated", "new", None, None, False),
            ("unstaged", 1, 1, "inserted", "new", None, None, False),
            ("staged", 1, 1, "confirmed", "new", None, None, False),
        ]
    )
    refreshed = dict.fromkeys(["stale", "unstaged", "staged"], "new")
    assert collect_dict(stage.read(), "orderid", "soldto") == {
        **refreshed,
        "fine": "left alone",
    }
    assert collect_rows_for_day(history.read()).total() == 5
