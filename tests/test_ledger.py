from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from lendlake import schemas
from lendlake.plans import accounting, ledger, ledger_audit
from tests.support import collect_multiset, collect_dict, make_df

TEN = Decimal(10)


@pytest.fixture
def codes(spark):
    def make_code(code, name, classification, affects_balance):
        return {
            "transaction_code": code,
            "name": name,
            "financial_classification": classification,
            "tc_balance_affected1": affects_balance,
        }

    return make_df(
        spark,
        schemas.TRANSACTION_CODES,
        make_code(100, "Invoice", "Sales", "Y"),
        make_code(104, "na", "Sales", "N"),
        make_code(200, "Payment", "Payments", "Y"),
        make_code(204, "Memo", "Payments", "N"),
        make_code(208, "Cheque", "Payments", None),
        make_code(900, "NA", "Other", "N"),
    )


@pytest.fixture
def accounts(spark):
    rows = (
        {"acctrefno": account_id, "loan_number": f"o{account_id}"}
        for account_id in (1, 2)
    )
    return make_df(spark, schemas.ACCOUNTS, *rows)


def make_transactions(spark, *rows, **common_fields):
    numbered_rows = (
        {"transrefno": txn_id, **row} for txn_id, row in enumerate(rows, start=1)
    )
    defaults = {"acctrefno": 1, "reversal_transrefno": 0, "transaction_amount": TEN}
    return make_df(
        spark, schemas.TRANSACTIONS, *numbered_rows, **{**defaults, **common_fields}
    )


def links(spark, *pairs):
    rows = ({"collateral_id": item, "acctrefno": account} for item, account in pairs)
    return make_df(spark, schemas.COLLATERAL, *rows)


def test_item_fact_fans_out_per_link_and_requires_description_and_named_code(
    spark, accounts, codes
):
    txns = make_transactions(
        spark,
        {"acctrefno": 99},
        {"transaction_code": 104},
        {"transaction_description": None},
        {"transaction_description": "Operational Charge-Off"},
        {"transaction_code": 900},
        {"transaction_code": 999},
        {"userdef04": "07"},
        {"userdef04": "see note"},
        transaction_code=100,
        transaction_description="Sale",
        userdef04="7",
    )
    fact = ledger.item_fact(
        accounts, links(spark, (7, 1), (7, 2), (7, 99)), txns, codes
    )
    expected = Counter([("o1", 1), ("o2", 1), ("o1", 2), ("o2", 2)])
    assert collect_multiset(fact, "purchase_order", "customer_trx_line_id") == expected


def test_cash_fact_fans_out_by_postings_and_offsets(spark, accounts, codes):
    def make_offset(reference, **overrides):
        return {
            "transaction_code": 520,
            "payment_method_reference": reference,
            **overrides,
        }

    txns = make_transactions(
        spark,
        {"transaction_code": 510, "transaction_reference_no": "twice", "batch_no": 5},
        {
            "transaction_code": 510,
            "transaction_reference_no": "reversed",
            "batch_no": 6,
        },
        {"transaction_code": 200},
        make_offset("twice", transaction_amount=Decimal(1)),
        make_offset("twice", transaction_code=522),
        make_offset("reversed", reversal_transrefno=77),
        make_offset("reversed", acctrefno=2),
        make_offset(None),
        {"transaction_code": 204},
        {"transaction_code": 208},
        {"transaction_code": 200, "userdef04": ""},
        {"transaction_code": 200, "acctrefno": 99},
    )
    postings = make_df(
        spark, schemas.GL_POSTINGS, {}, {}, {"transcode": 1}, transrefno=1
    )
    batches = make_df(spark, schemas.PAYMENT_BATCHES, {"batch_no": 5})
    fact = ledger.cash_fact(accounts, txns, codes, postings, batches)
    assert collect_multiset(
        fact, "transrefno", "preload_amount", "gl_transrefno", "batch_no", "name"
    ) == {
        (1, 0, 1, 5, None): 6,
        (2, TEN, None, None, None): 1,
        (3, TEN, None, None, "Payment"): 1,
    }


def test_payment_is_attributed_to_owner_as_of_payment_date(spark, accounts, codes):
    def mid_month(month):
        return date(2024, month, 15)

    tape = make_df(
        spark,
        schemas.TAPE,
        {"as_of_date": mid_month(2), "soldto": "first"},
        {"as_of_date": mid_month(4), "soldto": None},
        orderid="o1",
    )
    txns = make_transactions(
        spark,
        *({"transaction_date": mid_month(month)} for month in (1, 2, 3, 4)),
        {"transaction_date": mid_month(5), "acctrefno": 99},
        transaction_code=200,
    )
    attributed_df = accounting.pool_cash_attribution(txns, codes, accounts, tape)
    actual = {
        row.payment_month.month: (row.on_tape, row.soldto)
        for row in attributed_df.collect()
    }
    assert actual == {
        1: (False, None),
        2: (True, "first"),
        3: (True, "first"),
        4: (True, None),
        5: (False, None),
    }


def test_reversal_chain_outcomes(spark):
    reversed_by = [2, 3, None, 99, 4, 6, 6]
    txns = make_transactions(
        spark, *({"reversal_transrefno": txn_id} for txn_id in reversed_by)
    )
    assert collect_multiset(ledger_audit.resolve_reversal_chains(txns)) == Counter(
        [
            (1, "ended", 3, 2, True),
            (2, "ended", 3, 1, False),
            (4, "broken", None, None, None),
            (5, "broken", None, None, None),
            (6, "cycle", None, None, None),
            (7, "cycle", None, None, None),
        ]
    )


def test_skewed_item_forms_one_group_without_pairwise_join(spark):
    accounts = spark.range(90_000).toDF("acctrefno")
    unique_links = accounts.selectExpr("acctrefno AS collateral_id", "acctrefno")
    shared_links = accounts.filter("acctrefno >= 60000").selectExpr("-1L", "acctrefno")
    groups = ledger_audit.group_linked_accounts(
        accounts, unique_links.union(shared_links)
    )
    assert collect_multiset(groups.filter("group_accounts > 1").drop("acctrefno")) == {
        (60_000, 30_000, 30_001): 30_000
    }


def test_unknown_account_does_not_connect_groups(spark, accounts):
    collateral = links(spark, (7, 1), (7, 99), (8, 99), (8, 2), (8, 2))
    groups = ledger_audit.group_linked_accounts(accounts, collateral)
    assert collect_dict(groups, "acctrefno", "group_id") == {1: 1, 2: 2}
    assert collect_multiset(groups, "group_accounts", "group_items") == {(1, 1): 2}
