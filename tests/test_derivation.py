from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendlake import schemas
from lendlake.jobs.tape_loads import require_credit_standing
from lendlake.operators.dedupe import keep_latest
from lendlake.plans.derivation import derive_tape_day
from lendlake.plans.eligibility import client_flags
from lendlake.plans.tape import count_failures_per_day, with_failed_rules
from lendlake.queries.reconciliation import read_snapshot
from lendlake.queries.tape import daily_tape_derivation
from lendlake.session import checkpoint
from lendlake.sources.folders import read_table
from tests.support import collect_multiset, get_sample_data_path, make_df


@pytest.fixture
def derive(spark, sample):
    """Return a tape builder for one contract: 12 instalments of 100, a return, a fee and two payments."""
    amounts = {"original": 1300, "ordernetamt": 1200, "minpcamt": 100, "numpmts": 26}
    contract = {name: Decimal(amount) for name, amount in amounts.items()}
    entries = [
        (100, 1300, date(2023, 9, 1), None),
        (120, -100, date(2023, 9, 5), None),
        (200, 100, date(2023, 10, 1), date(2023, 10, 1)),
        (300, 15, date(2023, 12, 5), None),
        (200, 100, date(2024, 1, 10), date(2023, 10, 31)),
    ]
    columns = ("transaction_code", "transaction_amount", "transaction_date", "date_due")
    preload = {"orderid": "o", "imp_date": date(2024, 1, 31), "preloads": Decimal(100)}
    inputs = (
        make_df(
            spark,
            schemas.CONTRACTS,
            contract,
            orderid="o",
            creationdate=datetime(2023, 9, 1),
        ),
        make_df(spark, schemas.CONTRACT_STAGE, {"orderid": "o", "soldto": "staged"}),
        make_df(spark, schemas.ACCOUNTS, {"acctrefno": 1, "loan_number": "o"}),
        make_df(
            spark,
            schemas.TRANSACTIONS,
            *(dict(zip(columns, e)) for e in entries),
            acctrefno=1
        ),
        read_table(spark, sample, "txn_codes"),
        make_df(spark, schemas.PRELOADS, preload, preload),
    )
    return lambda *args: derive_tape_day(*inputs, *args)


def test_derives_expected_values_for_single_contract(spark, derive):
    previous_tape = make_df(
        spark,
        schemas.TAPE,
        {"as_of_date": date(2024, 1, 29), "orderid": "o", "industry": "Retail"},
    )
    expected = {
        "soldto": "staged",
        "cash_applied_total": 200,
        "cash_applied_inmonth": 100,
        "preloads": 100,
        "applied_total": 300,
        "adjusted_total": 15,
        "credited_total": 100,
        "cashbalance": 1015,
        "balance": 915,
        "spv": 1015,
        "duration": 12,
        "payfreq": "BiWeekly",
        "nextduedate": date(2023, 12, 30),
        "pcpddays": 31,
        "status": "Open",
        "industry": "Retail",
    }
    assert (
        derive(date(2024, 1, 30), previous_tape).select(*expected).first().asDict()
        == expected
    )


def test_historical_snapshot_excludes_later_transactions(derive):
    snapshot = derive(date(2024, 1, 5))
    assert collect_multiset(snapshot, "cash_applied_total", "pcpddays", "reason") == {
        (100, 66, "Arrears"): 1
    }
    assert derive(date(2023, 8, 31)).isEmpty()


def test_derived_snapshot_has_tape_schema_unique_orders_and_valid_balances(
    spark, rough
):
    derived = daily_tape_derivation(spark, rough)
    assert derived.dtypes == read_snapshot(spark, rough).dtypes
    failures = count_failures_per_day(with_failed_rules(derived))
    assert collect_multiset(failures, "repeated_key", "balance_break") == {(0, 0): 1}


def test_derived_snapshot_closely_matches_published_snapshot(spark, sample):
    derived, published = (
        df.toPandas().set_index("orderid")
        for df in (
            daily_tape_derivation(spark, sample),
            keep_latest(read_snapshot(spark, sample), ["orderid"]),
        )
    )
    common_ids = derived.index.intersection(published.index)
    assert len(common_ids) > 0.95 * max(len(derived), len(published))
    for column in (
        "balance",
        "cash_applied_total",
        "preloads",
        "spv",
        "status",
        "eligible",
    ):
        assert (
            derived[column][common_ids] == published[column][common_ids]
        ).mean() > 0.9, column


def test_derived_snapshot_populates_all_columns_and_matches_ineligible_clients(spark):
    data_dir = get_sample_data_path("sf0.1")
    derived = checkpoint(daily_tape_derivation(spark, data_dir))
    assert all(derived.agg(*map(F.count, derived.columns)).first())
    actual, expected = (
        set(
            collect_multiset(
                client_flags(df).filter("spv_eligible = 'No'"), "contracthostid"
            )
        )
        for df in (derived, read_snapshot(spark, data_dir))
    )
    # A few clients exist only on the published tape and cannot be derived from the source tables.
    expected &= set(
        collect_multiset(
            read_table(spark, data_dir, "contract_master"), "contracthostid"
        )
    )
    assert len(actual & expected) > 0.85 * max(len(expected), len(actual))


def test_effective_party_record_overrides_carried_forward_values(spark, derive):
    previous_row = {
        "as_of_date": date(2023, 9, 30),
        "bankrupttype": "old",
        "salary_range": "carried",
    }
    versions = [
        (1, 2, "draft"),
        (2, 2, "corrected"),
        (3, 1, "older"),
        (4, 31, "future"),
    ]
    parties = (
        {"record_id": record_id, "valid_from": date(2024, 1, day), "empstatus": status}
        for record_id, day, status in versions
    )
    buybacks = (
        {"buyback_date": day} for day in (date(2023, 12, 31), *[date(2024, 1, 1)] * 2)
    )
    derived = derive(
        date(2024, 1, 30),
        make_df(spark, schemas.TAPE, previous_row, orderid="o"),
        make_df(
            spark, schemas.PARTY_RECORDS, *parties, party_type="BORROWER", party_id="o"
        ),
        make_df(
            spark, schemas.BUYBACKS, *buybacks, orderid="o", buyback_amount=Decimal(5)
        ),
    )
    actual = collect_multiset(
        derived, "empstatus", "bankrupttype", "salary_range", "repurchased_in_month"
    )
    assert actual == {("corrected", None, "carried", 10): 1}
