from datetime import date, datetime
from decimal import Decimal

from lendlake.plans import monitoring, reconciliation
from lendlake.plans.contracts import build_change_records, filter_changed_between
from lendlake.plans.tape import diff_snapshots
from lendlake.rules import SALE_FIELDS
from lendlake.schemas import (
    CONTRACT_ACTIVITY,
    CONTRACT_STAGE,
    CONTRACTS,
    PRELOADS,
    TAPE,
)
from tests.support import collect_multiset, collect_dict, make_df

DAY = date(2024, 1, 30)
RUN_DATE = date(2024, 1, 31)


def layer(spark, schema, **orders):
    amount = Decimal("10.10") if schema is CONTRACTS else 10.1
    rows = ({"orderid": orderid, **overrides} for orderid, overrides in orders.items())
    return make_df(
        spark, schema, *rows, soldto="buyer", soldamt=amount, soldpool="pool"
    )


def collect_order_ids(df):
    return sorted(orderid for (orderid,) in collect_multiset(df, "orderid").elements())


def test_mismatch_check_compares_exactly_but_ignores_nulls_and_missing_orders(spark):
    tape_df = layer(
        spark,
        TAPE,
        same={},
        case={"soldto": "BUYER"},
        cent={"soldamt": 10.11},
        unsold={"soldto": None},
        extra={},
    )
    source_df = layer(spark, CONTRACTS, same={}, case={}, cent={}, unsold={}, absent={})
    assert collect_order_ids(
        reconciliation.mismatched_orders(tape_df.union(tape_df), source_df)
    ) == ["case", "cent"]
    mismatches_df = reconciliation.sale_mismatches(tape_df.union(tape_df), source_df)
    assert collect_order_ids(mismatches_df) == ["case", "case", "cent", "cent"]


def test_full_reconciliation_reports_nulls_and_missing_orders_with_one_cent_tolerance(
    spark,
):
    tape_df = layer(
        spark,
        TAPE,
        cent={"soldamt": 10.11},
        cents={"soldamt": 10.12},
        unsold={"soldto": None},
        extra={},
    )
    active = {"contractstate": "ACTIVE"}
    source_df = layer(
        spark,
        CONTRACTS,
        cent={},
        cents={},
        unsold={},
        absent=active,
        closed={},
        new={**active, "creationdate": datetime(2024, 1, 31)},
    )
    stage_df = layer(
        spark, CONTRACT_STAGE, cents={}, unsold={"soldpool": None}, extra={}
    )
    findings_df = reconciliation.reconcile_tape_with_source(
        tape_df, source_df, stage_df, RUN_DATE
    )
    assert set(collect_multiset(findings_df, "orderid", "finding", "stage_state")) == {
        ("cents", "differs", "current"),
        ("unsold", "differs", "stale"),
        ("extra", "not_in_source", "stale"),
        ("absent", "not_on_tape", "missing"),
    }


def test_mismatch_scope_applies_only_to_pool_field_by_default(spark):
    pool_change = {"soldpool": "other"}
    buyer_change = {"soldto": "other"}
    stage_df = layer(
        spark,
        CONTRACT_STAGE,
        listed=pool_change,
        unlisted=pool_change,
        resold=buyer_change,
    )
    inputs = stage_df, layer(spark, CONTRACTS, listed={}, unlisted={}, resold={})
    tape_df = layer(spark, TAPE, listed={})
    assert collect_order_ids(
        reconciliation.find_scoped_mismatches(*inputs, tape_df)
    ) == ["listed", "resold"]
    assert collect_order_ids(
        reconciliation.find_scoped_mismatches(*inputs, tape_df, SALE_FIELDS)
    ) == ["listed"]


def test_diff_snapshots_with_reversed_dates_swaps_added_and_removed(spark):
    tape_df = make_df(
        spark,
        TAPE,
        {"as_of_date": DAY, "orderid": "a"},
        {"as_of_date": RUN_DATE, "orderid": "b"},
    )
    forward = collect_dict(diff_snapshots(tape_df, DAY, RUN_DATE), "orderid", "change")
    backward = collect_dict(diff_snapshots(tape_df, RUN_DATE, DAY), "orderid", "change")
    assert (forward, backward) == (
        {"a": "removed", "b": "added"},
        {"a": "added", "b": "removed"},
    )


def test_null_timestamps_default_to_2001_and_earlier_timestamps_are_preserved(spark):
    old_ts = datetime(1998, 5, 1)
    default_ts = datetime(2001, 1, 1)
    contracts_df = layer(
        spark,
        CONTRACTS,
        none={},
        one={"creationdate": old_ts},
        both={"creationdate": old_ts, "nightlyupdate": old_ts},
    )
    changes_df = build_change_records(contracts_df, make_df(spark, CONTRACT_ACTIVITY))
    expected = {"none": default_ts, "one": default_ts, "both": old_ts}
    assert collect_dict(changes_df, "orderid", "cdc_field") == expected
    assert collect_order_ids(
        filter_changed_between(contracts_df, old_ts, default_ts)
    ) == ["none", "one"]
    assert (
        collect_order_ids(
            filter_changed_between(contracts_df, default_ts, datetime(2024, 1, 1))
        )
        == []
    )


def test_freshness_requires_snapshot_exactly_one_day_old(spark):
    run_dates = [DAY, RUN_DATE, date(2024, 2, 1)]
    tape_df = make_df(spark, TAPE, {"as_of_date": DAY})
    actual = collect_dict(
        monitoring.check_freshness(tape_df, run_dates), "run_date", "is_fresh"
    )
    assert actual == dict(zip(run_dates, [False, True, False]))
    empty_tape_result_df = monitoring.check_freshness(tape_df.limit(0), run_dates)
    assert collect_multiset(empty_tape_result_df, "days_behind", "is_fresh") == {
        (None, False): 3
    }


def test_missing_snapshots_follow_month_end_then_daily_load_schedule_until_last_due_date(
    spark,
):
    first, last = date(2023, 11, 15), date(2024, 1, 3)
    tape_df = make_df(spark, TAPE, {"as_of_date": first}, {"as_of_date": last})
    preloads_df = make_df(spark, PRELOADS, {"imp_date": date(2024, 1, 8)})
    gaps_df = monitoring.find_missing_snapshots(
        tape_df, preloads_df, date(2024, 1, 7), daily_from=date(2024, 1, 2)
    )
    assert sorted(collect_multiset(gaps_df)) == [
        (date(2023, 11, 30), first, last, 0),
        (date(2023, 12, 31), first, last, 0),
        (date(2024, 1, 2), first, last, 0),
        (date(2024, 1, 4), last, None, 0),
        (date(2024, 1, 7), last, None, 1),
    ]


def test_duplicates_conflict_when_same_value_is_in_different_columns(spark):
    tape_df = make_df(
        spark,
        TAPE,
        {"orderid": "moved", "soldto": "x"},
        {"orderid": "moved", "soldpool": "x"},
        {"orderid": "emptied", "reason": ""},
        {"orderid": "emptied"},
        {"orderid": "same", "spv": 0.0},
        {"orderid": "same", "spv": -0.0},
        as_of_date=DAY,
    )
    assert collect_multiset(monitoring.detect_duplicate_loads(tape_df, max_rows=5)) == {
        (DAY, 6, 3, 3, 2, True, True): 1
    }
