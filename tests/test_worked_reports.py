"""Test reports against hand-calculated results, independently of the reference SQL."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from lendlake import schemas
from lendlake.plans import accounting, borrowers, delinquency, portfolio, servicing
from lendlake.plans.participation import compute_monthly_participation
from lendlake.queries.reconciliation import buyer_sale_totals
from lendlake.sources.folders import read_table, get_table_path
from tests.support import collect_multiset, collect_dict, make_df

NOVEMBER = date(2023, 11, 1)
DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)


def january(day):
    return JANUARY.replace(day=day)


@pytest.fixture
def rows(spark):
    def build_df(schema, columns, *values, **common_fields):
        records = (dict(zip(columns.split(), row, strict=True)) for row in values)
        return make_df(spark, schema, *records, **common_fields)

    return build_df


def test_buyer_totals_deduplicate_orders_and_group_by_each_sources_buyer(
    spark, rows, tmp_path
):
    sale_columns = "orderid soldto soldamt"
    tape_rows = [
        ("a", "x", 100.0),
        ("a", "x", 100.0),
        ("b", "x", 50.0),
        ("tape only", "x", 7.0),
    ]
    contract_rows = [("a", "x", 100), ("b", "y", 60), ("not on the tape", "y", 999)]
    tape_df = rows(schemas.TAPE, sale_columns, *tape_rows, as_of_date=january(30))
    tape_df.write.parquet(get_table_path(tmp_path, "tape_daily"))
    rows(schemas.CONTRACTS, sale_columns, *contract_rows).write.parquet(
        get_table_path(tmp_path, "contract_master")
    )
    totals_df = buyer_sale_totals(spark, str(tmp_path))
    assert collect_multiset(totals_df) == Counter(
        [("x", 3, 157, 1, 100), ("y", 0, None, 1, 60)]
    )


def test_pool_rollforward_tracks_entries_exits_and_balance_changes(rows):
    tape_df = rows(
        schemas.TAPE,
        "as_of_date orderid soldpool spv",
        (january(1), "stays", "p", 100.0),
        (january(1), "moves", "p", 50.0),
        (january(1), "leaves", "p", 20.0),
        (january(4), "stays", "p", 90.0),
        (january(4), "stays", "p", 80.0),
        (january(4), "moves", None, 45.0),
        (january(4), "joins", "p", 30.0),
    )
    assert collect_multiset(portfolio.compute_pool_rollforward(tape_df)) == Counter(
        [
            (january(4), "p", january(1), 170, 30, 70, -10, 120),
            (january(4), None, january(1), 0, 45, 0, 0, 45),
        ]
    )


def test_default_probability_is_projected_over_twelve_transitions(rows):
    # Half of the current orders roll to bucket 1; of those in bucket 1, half default and half exit.
    december_orders = [("a", 0.0), ("b", 0.0), ("c", 10.0), ("d", 10.0)]
    january_orders = [("a", 0.0), ("b", 10.0), ("c", 200.0)]
    tape_df = rows(
        schemas.TAPE,
        "as_of_date orderid pcpddays",
        *((date(2023, 12, 31), *order) for order in december_orders),
        *((january(30), *order) for order in january_orders),
        (january(15), "a", 200.0),
        contracthostid="c",
    )
    probabilities = collect_dict(
        delinquency.project_default_probability(tape_df),
        "bucket",
        "default_probability",
    )
    assert probabilities == pytest.approx({0: (1 - 0.5**11) / 2, 1: 0.5})


def test_vintage_losses_accumulate_from_charge_off_month(rows):
    tape_df = rows(
        schemas.TAPE,
        "orderid originationdate original contractual_co_date contractual_co_bal",
        ("sound", date(2023, 11, 30), 300.0, None, None),
        ("lost", NOVEMBER, 100.0, None, None),
        ("lost", NOVEMBER, 100.0, date(2023, 12, 31), 80.0),
        ("undated", None, 999.0, None, None),
    )
    assert collect_multiset(
        delinquency.vintage_loss_curves(tape_df, through=january(30))
    ) == Counter(
        [
            (NOVEMBER, 0, 2, 400, 0, 0, 0.0),
            (NOVEMBER, 1, 2, 400, 1, 80, 0.2),
            (NOVEMBER, 2, 2, 400, 1, 80, 0.2),
        ]
    )


def test_trial_balance_posts_each_distinct_entry_as_debit_and_credit(rows):
    postings_df = rows(
        schemas.GL_POSTINGS,
        "transrefno gl_debit_string gl_credit_string",
        *[(1, "cash", "loans")] * 2,
        (2, None, "cash"),
        (3, "cash", "loans"),
    )
    entries = [(1, date(2023, 12, 31), 100), (2, january(2), 30), (3, None, 999)]
    txns_df = rows(
        schemas.TRANSACTIONS, "transrefno gl_date transaction_amount", *entries
    )
    assert collect_multiset(accounting.trial_balance(postings_df, txns_df)) == Counter(
        [
            ("cash", DECEMBER, 100, 0, 100),
            ("cash", JANUARY, 0, 30, 70),
            ("loans", DECEMBER, 0, 100, -100),
            (None, JANUARY, 30, 0, 30),
        ]
    )


def test_rfm_scores_depend_on_count_of_strictly_lower_ranked_borrowers(rows):
    orders = [
        ("a", 30, 10),
        ("a", 1, 10),
        ("b", 21, 500),
        ("c", 21, None),
        ("d", 1, 20),
    ]
    contracts_df = rows(
        schemas.CONTRACTS,
        "accountid creationdate order_total",
        *(
            (accountid, datetime(2024, 1, day), amount)
            for accountid, day, amount in orders
        ),
    )
    assert collect_multiset(borrowers.rfm_scores(contracts_df, january(31))) == Counter(
        [
            ("a", 1, 2, 20, 4, 4, 2),
            ("b", 10, 1, 500, 2, 1, 4),
            ("c", 10, 1, 0, 2, 1, 1),
            ("d", 30, 1, 20, 1, 1, 2),
        ]
    )


def test_concentration_ranks_clients_by_share_of_total_buyer_portfolio(rows):
    tape_df = rows(
        schemas.TAPE,
        "orderid contracthostid spv",
        *[("1", "large", 50.0)] * 2,
        ("2", "b", 12.5),
        ("3", "a", 12.5),
        ("4", None, 25.0),
        as_of_date=JANUARY,
        soldto="x",
    )
    assert collect_multiset(
        portfolio.client_concentration(tape_df).drop("as_of_date", "soldto")
    ) == Counter(
        [
            (1, "large", 50, 100, 0.5, 0.5),
            (2, "a", Decimal("12.5"), 100, 0.125, 0.625),
            (3, "b", Decimal("12.5"), 100, 0.125, 0.75),
        ]
    )


def test_reversed_payment_delays_settlement_date(spark, rows, sample):
    instalments = [(2, january(5)), (1, january(20)), (3, None)]
    payments = [
        (january(4), 100),
        (january(6), -100),
        (january(8), 130),
        (january(31), 70),
    ]
    input_dfs = (
        rows(
            schemas.INSTALMENTS,
            "instalment_id due_date",
            *instalments,
            orderid="o",
            amount_due=100,
        ),
        rows(
            schemas.TRANSACTIONS,
            "transaction_date transaction_amount",
            *payments,
            acctrefno=1,
            transaction_code=200,
        ),
        rows(schemas.ACCOUNTS, "acctrefno loan_number", (1, "o")),
        read_table(spark, sample, "txn_codes"),
    )
    fact_df = servicing.settlement_fact(*input_dfs, january(30)).drop(
        "orderid", "due_date", "amount_due"
    )
    assert collect_multiset(fact_df) == Counter(
        [(2, 100, 0, january(8), 3), (1, 30, 70, None, None)]
    )


def test_return_is_matched_to_latest_prior_invoice(rows):
    txns_df = rows(
        schemas.TRANSACTIONS,
        "transrefno transaction_code transaction_date transaction_amount",
        (1, 100, january(2), 10),
        (2, 100, january(2), 20),
        (3, 100, january(9), 30),
        (4, 120, january(5), -20),
        (5, 120, january(1), -5),
        acctrefno=1,
        userdef04="7",
    )
    collateral_df = rows(
        schemas.COLLATERAL, "collateral_id acctrefno userdef04", *[(7, 1, "tv")] * 2
    )
    accounts_df = rows(schemas.ACCOUNTS, "acctrefno loan_number", (1, "o"))
    fact_df = servicing.returns_fact(
        txns_df, collateral_df, accounts_df, rows(schemas.CONTRACTS, "")
    )
    actual = collect_multiset(
        fact_df, "returned_amt", "product", "invoice_transrefno", "days_to_return"
    )
    assert actual == Counter([(20, "tv", 2, 3), (5, "tv", None, None)])


def test_participation_counts_employees_eligible_on_any_day_of_month(rows):
    employees_df = rows(
        schemas.EMPLOYEES,
        "eligible_from eligible_to first_order_date",
        (NOVEMBER, DECEMBER, None),
        (date(2023, 12, 31), None, january(3)),
        (january(9), None, NOVEMBER),
        (january(9), january(8), None),
        (None, None, NOVEMBER),
    )
    assert collect_multiset(
        compute_monthly_participation(employees_df, [DECEMBER, JANUARY])
    ) == Counter(
        [(None, DECEMBER, 2, 0, 0, 1, 1, 0.0), (None, JANUARY, 2, 2, 1, 1, 0, 1.0)]
    )
