from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lendlake.jobs.views import create_eligibility_view
from lendlake.plans import eligibility
from lendlake.queries.eligibility import ELIGIBILITY_VIEW, tape_with_eligibility
from lendlake.rules import CreditRules
from lendlake.schemas import TAPE
from lendlake.session import checkpoint_as_table
from lendlake.sources.folders import read_table
from tests.support import (
    collect_multiset,
    collect_dict,
    get_final_plan,
    make_df,
    settings,
)

DAY = date(2024, 1, 30)
FLAG_COLUMNS = ("contracthostid", "spv_eligible")


def order(days_past_due, spv, **overrides):
    return {"pcpddays": days_past_due, "spv": spv, **overrides}


def make_tape(spark, clients):
    rows = [
        {**row, "contracthostid": name}
        for name, orders in clients.items()
        for row in orders
    ]
    return make_df(spark, TAPE, *rows, as_of_date=DAY, orderid="1", empstatus="Active")


# Each client's orders and the expected delinquency ratio, default ratio and eligibility flag.
CASES = {
    "thirty days is not late": ([order(30, 100)], (0, 0, "Yes")),
    "at the delinquency limit": ([order(31, 25), order(0, 75)], (0.25, 0, "Yes")),
    "150 days is only delinquent": ([order(150, 26), order(0, 74)], (0.26, 0, "No")),
    "at the default limit": ([order(151, 20), order(0, 80)], (0, 0.2, "Yes")),
    "a tie that doubles would miss": (
        [order(151, 0.07), order(0, 0.28)],
        (0, 0.2, "Yes"),
    ),
    "one cent over the limit": (
        [order(151, 20.01), order(0, 79.99)],
        (0, 0.2001, "No"),
    ),
    "defaults leave the delinquency base": (
        [order(60, 22), order(200, 15), order(0, 63)],
        (22 / 85, 0.15, "No"),
    ),
    "deceased in any case": ([order(0, 100, empstatus="deceased")], (0, 1, "No")),
    "padding is not trimmed": ([order(0, 100, empstatus="Deceased ")], (0, 0, "Yes")),
    "an empty bankruptcy counts": ([order(0, 100, bankrupttype="")], (0, 1, "No")),
    "null status is in no class": ([order(60, 100, empstatus=None)], (0, 0, "Yes")),
    "null status can still default": ([order(200, 100, empstatus=None)], (0, 1, "No")),
    "null balance gives a null ratio": ([order(60, None)], (None, 0, "Yes")),
    "a negative book": ([order(60, -30), order(0, -70)], (0.3, 0, "No")),
    "half a cent goes up": ([order(60, 1.005), order(0, 3.0)], (1.01 / 4.01, 0, "No")),
    "nothing over nothing": ([order(0, 50), order(0, -50)], (0, 0, "Yes")),
}


@pytest.fixture(scope="module")
def judged(spark):
    tape = make_tape(spark, {name: orders for name, (orders, _) in CASES.items()})
    return {row[1]: row[2:] for row in eligibility.client_eligibility(tape).collect()}


@pytest.mark.parametrize("case", CASES)
def test_ratios_and_flag(judged, case):
    assert judged[case] == pytest.approx(CASES[case][1])


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "report",
    [
        eligibility.client_eligibility,
        eligibility.eligibility_spells,
        eligibility.pool_eligible_balance,
        eligibility.tape_with_eligibility,
    ],
)
def test_undefined_ratio_raises_division_by_zero(spark, report, ansi):
    tape = make_tape(spark, {"a": [order(60, 50), order(0, -50)]})
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(PySparkException, match="division by zero"):
            report(tape).collect()


def test_limits_and_blocklist_are_configurable(spark):
    tape = make_tape(
        spark, {"late": [order(60, 11), order(0, 89)], "barred": [order(0, 1)]}
    )
    strict_rules = CreditRules(
        delinquency_limit=Decimal("0.1"), blocked_clients=("barred",)
    )
    assert set(collect_multiset(eligibility.client_flags(tape), "spv_eligible")) == {
        ("Yes",)
    }
    assert set(
        collect_multiset(eligibility.client_flags(tape, strict_rules), "spv_eligible")
    ) == {("No",)}


def test_row_with_null_client_is_kept_with_null_flag(spark):
    flagged_df = eligibility.tape_with_eligibility(
        make_tape(spark, {None: [order(200, 1)], "a": [{}]})
    )
    assert collect_dict(flagged_df, "contracthostid", "spv_eligible") == {
        None: None,
        "a": "Yes",
    }


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_view_preserves_all_tape_rows_and_columns(spark, rough, threshold):
    tape = read_table(spark, rough, "tape_daily")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        tape_with_eligibility(spark, rough)
        view = spark.sql(f"SELECT * FROM {ELIGIBILITY_VIEW}")
        assert view.columns == [*TAPE.names, "spv_eligible"]
        assert collect_multiset(view, *TAPE.names) == collect_multiset(tape)


def test_uses_broadcast_join_when_flags_exceed_broadcast_threshold(spark):
    clients = {f"c{i}": [order(200 if i % 7 == 0 else 0, 1)] for i in range(1000)}
    clients |= {None: [order(200, 1)], "": [order(200, 1)]}
    tape = checkpoint_as_table(make_tape(spark, clients).coalesce(1))
    expected = {
        None: None,
        **collect_dict(eligibility.client_flags(tape), *FLAG_COLUMNS),
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "500"}):
        flagged_df = eligibility.tape_with_eligibility(tape)
        assert "BroadcastHashJoin" in get_final_plan(flagged_df)
        assert collect_dict(flagged_df, *FLAG_COLUMNS) == expected


def test_undefined_ratio_raises_for_materialized_tape(spark):
    tape = checkpoint_as_table(make_tape(spark, {"a": [order(60, 50), order(0, -50)]}))
    with pytest.raises(PySparkException, match="division by zero"):
        eligibility.tape_with_eligibility(tape).collect()


def test_report_is_lazily_evaluated(spark, sample):
    tape = read_table(spark, sample, "tape_daily")
    failing_df = tape.withColumn("spv", F.raise_error("a row was read").cast("double"))
    assert "spv_eligible" in eligibility.tape_with_eligibility(failing_df).columns


def test_report_flags_dates_inserted_after_its_definition(spark, tmp_path):
    make_tape(spark, {"a": [order(0, 1)]}).write.saveAsTable(
        "grown_tape", path=str(tmp_path / "t")
    )
    report = eligibility.tape_with_eligibility(spark.table("grown_tape"))
    report.createOrReplaceTempView("grown_funding")
    next_day = date(2024, 1, 31)
    make_tape(spark, {"a": [order(200, 1, as_of_date=next_day)]}).write.insertInto(
        "grown_tape"
    )
    flags = collect_dict(spark.table("grown_funding"), "as_of_date", "spv_eligible")
    assert flags == {DAY: "Yes", next_day: "No"}


def test_catalog_view_reflects_each_load_across_sessions(spark, warehouse, rough):
    rules = CreditRules(
        delinquency_limit=Decimal("0.1"), blocked_clients=("5", "it's\\")
    )
    history = warehouse.table("tape_daily")
    reader_session = spark.newSession()
    create_eligibility_view(history, "funding", rules)
    assert reader_session.table("funding").isEmpty()

    edge_cases = {
        "it's\\": [order(0, 1)],
        "at the limit": [order(60, 10), order(0, 90)],
        "in credit": [order(60, -11), order(0, -89)],
    }
    for batch_df in (
        read_table(spark, rough, "tape_daily"),
        make_tape(spark, edge_cases),
    ):
        history.append(batch_df)
        expected = eligibility.tape_with_eligibility(history.read(), rules)
        assert collect_multiset(reader_session.table("funding")) == collect_multiset(
            expected
        )

    history.append(make_tape(spark, {"cancelled": [order(60, 5), order(0, -5)]}))
    with pytest.raises(PySparkException, match="division by zero"):
        reader_session.table("funding").collect()


def test_catalog_view_preserves_duplicates_and_rows_with_null_keys(spark, warehouse):
    history = warehouse.table("tape_daily")
    create_eligibility_view(history, "odd_funding")
    clients = {
        "twice": [order(200, 1), order(200, 1)],
        "blank": [{}],
        "undated": [order(0, 1, as_of_date=None)],
        None: [order(0, 1)],
    }
    history.append(make_tape(spark, clients))
    expected = {
        ("twice", "No"): 2,
        ("blank", "Yes"): 1,
        ("undated", None): 1,
        (None, None): 1,
    }
    assert (
        collect_multiset(spark.newSession().table("odd_funding"), *FLAG_COLUMNS)
        == expected
    )
