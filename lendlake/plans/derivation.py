"""Derive a daily tape snapshot from the contracts, the loan ledger and the day's preloads.

Amounts are computed from the ledger as of the snapshot date, so any past day can be backfilled.
Sale fields come from the staging table, so stale staging data shows up as a tape mismatch.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.logic import is_true
from lendlake.functions.money import cents, cents_or_zero, total, zero
from lendlake.operators.dedupe import keep_latest
from lendlake.operators.joins import repartition_for_skew_join
from lendlake.plans.accounting import account_orders, balance_effect
from lendlake.plans.contracts import change_timestamp
from lendlake.plans.ledger import with_code_attributes
from lendlake.rules import SALE_FIELDS
from lendlake.schemas import TAPE

# Required source tables, in ``derive_tape_day`` argument order.
SOURCES = (
    "contract_master",
    "contract_stage",
    "loan_accounts",
    "loan_txns",
    "txn_codes",
    "preload_imports",
)

# Optional enrichment tables, in argument order after the snapshot date.
DESCRIPTIVE_SOURCES = ("tape_daily", "party_records", "contract_buybacks")

# Maps each party type to its join key on the tape and the columns its record provides.
_PARTY_COLUMNS_BY_TYPE = {
    "CLIENT": (
        "contracthostid",
        (
            "account_name",
            "client_grade",
            "industry",
            "backup_payment_client",
            "gracedays",
        ),
    ),
    "BORROWER": (
        "orderid",
        (
            "channel",
            "pmttype",
            "order_type",
            "salary",
            "hiredate",
            "empstatus",
            "termstatus",
            "termdate",
            "bankrupttype",
        ),
    ),
}

# Attributes not available in the contracts or the ledger, such as employer, employment and channel.
DESCRIPTIVE_COLUMNS = (
    *(name for _, names in _PARTY_COLUMNS_BY_TYPE.values() for name in names),
    "salary_range",
    "tenure",
    "modification_flg",
    "exclusionreason",
)

# Pay cycle names keyed by paydays per year.
_PAY_CYCLES = {
    4: "Quarterly",
    12: "Monthly",
    24: "SemiMonthly",
    26: "BiWeekly",
    52: "Weekly",
}

# Maps each ledger total to the contract column used as a fallback when an order has no account.
_TOTAL_COLUMN_MAP = dict(
    cash_applied_total="applied", adjusted_total="adjusted", credited_total="credited"
)
_MONTH_TO_DATE_COLUMNS = (
    "cash_applied_inmonth",
    "adjusted_inmonth",
    "credited_inmonth",
)


@dataclass(frozen=True)
class TapeRules:
    """Loan servicing rules used to compute the tape's derived columns."""

    instalment_days: int = 30
    days_kept_after_closing: int = 49
    collections_after_days: int = 75
    arrears_after_days: int = 60
    large_order_amount: int = 2500
    fundable_amount: int = 5000
    cash_classification: str = "Cash"
    fee_classification: str = "Fees"
    sale_classification: str = "Sales"
    loss_classification: str = "Losses"


def derive_tape_day(
    contracts: DataFrame,
    stage: DataFrame,
    accounts: DataFrame,
    txns: DataFrame,
    codes: DataFrame,
    preloads: DataFrame,
    as_of_date: date,
    tape_history: DataFrame | None = None,
    parties: DataFrame | None = None,
    buybacks: DataFrame | None = None,
    rules: TapeRules = TapeRules(),
) -> DataFrame:
    """Return one tape row per contract that is open or recently closed on ``as_of_date``.

    :data:`DESCRIPTIVE_COLUMNS` come from the client and borrower records in ``parties`` that were
    valid on that date. Columns that no record provides are carried forward from the order's
    latest earlier row in ``tape_history``, regardless of age. ``repurchased_in_month`` requires
    ``buybacks``. Every input is reduced to one row per order before it is joined.
    """
    existing_contracts = contracts.filter(
        ~is_true(F.col("creationdate").cast("date") > as_of_date)
    )
    day_preloads = preloads.filter(F.col("imp_date") == as_of_date + timedelta(days=1))
    # Deduplicate so that a repeated import does not credit an order twice.
    preload_totals = (
        day_preloads.distinct().groupBy("orderid").agg(total("preloads").alias("ahead"))
    )
    staged = stage.select("orderid", F.struct(*SALE_FIELDS).alias("staged"))
    df = (
        existing_contracts.join(staged, "orderid", "left")
        .join(
            _aggregate_ledger_by_order(accounts, txns, codes, as_of_date, rules),
            "orderid",
            "left",
        )
        .join(preload_totals, "orderid", "left")
        .withColumns(
            {
                name: cents_or_zero(F.coalesce(name, fallback))
                for name, fallback in _TOTAL_COLUMN_MAP.items()
            }
        )
        .withColumns({name: cents_or_zero(name) for name in _MONTH_TO_DATE_COLUMNS})
        .withColumns(
            {
                "as_of_date": F.lit(as_of_date),
                **_build_sale_columns(),
                **_build_balance_columns(),
            }
        )
        .withColumns({**_build_state_columns(as_of_date), **_build_term_columns()})
        .withColumns(_build_delinquency_columns(rules))
        .withColumns(_build_funding_columns(rules))
        .filter(_is_on_tape(rules))
    )
    if tape_history is not None:
        prior_snapshots = tape_history.filter(F.col("as_of_date") < as_of_date)
        prior_attributes = prior_snapshots.select(
            "orderid", "as_of_date", *DESCRIPTIVE_COLUMNS
        )
        latest = keep_latest(prior_attributes, ["orderid"], ["as_of_date"]).drop(
            "as_of_date"
        )
        df = df.join(latest, "orderid", "left")
    if buybacks is not None:
        mtd_buybacks = buybacks.filter(
            F.col("buyback_date").between(as_of_date.replace(day=1), as_of_date)
        )
        buyback_totals = mtd_buybacks.groupBy("orderid").agg(
            total("buyback_amount").alias("bought_back")
        )
        df = df.join(buyback_totals, "orderid", "left")
        df = df.withColumn("repurchased_in_month", cents_or_zero("bought_back"))
    df = df.withColumns(
        {name: F.lit(None) for name in TAPE.names if name not in df.columns}
    )
    if parties is not None:
        df = _with_party_records(df, parties, as_of_date)
    return df.select(*(F.col(field.name).cast(field.dataType) for field in TAPE))


def _with_party_records(
    df: DataFrame, parties: DataFrame, as_of_date: date
) -> DataFrame:
    """Overwrite all of a party's columns with its latest record as of ``as_of_date``, if any."""
    for party_type, (join_key, columns) in _PARTY_COLUMNS_BY_TYPE.items():
        versions = parties.filter(
            (F.col("party_type") == party_type) & (F.col("valid_from") <= as_of_date)
        )
        latest = F.max_by(
            F.struct(*columns), F.struct("valid_from", "record_id")
        ).alias("record")
        records = versions.groupBy(F.col("party_id").alias(join_key)).agg(latest)
        attributes = F.coalesce("record", F.struct(*columns))
        joined = df.join(repartition_for_skew_join(records), join_key, "left")
        df = joined.withColumns({name: attributes[name] for name in columns}).drop(
            "record"
        )
    return df


def _aggregate_ledger_by_order(
    accounts: DataFrame,
    txns: DataFrame,
    codes: DataFrame,
    as_of_date: date,
    rules: TapeRules,
) -> DataFrame:
    """Return cumulative and month-to-date cash, fees and returns, plus key dates, per order."""
    classification = F.col("financial_classification")
    txn_date = F.col("transaction_date")
    is_cash = F.col("base_classification") == rules.cash_classification
    is_return = (classification == rules.sale_classification) & (balance_effect() < 0)
    movements = {
        "cash_applied": F.when(is_cash, -balance_effect()),
        "adjusted": F.when(
            classification == rules.fee_classification, balance_effect()
        ),
        "credited": F.when(is_return, -balance_effect()),
    }
    account_totals = (
        with_code_attributes(txns.filter(txn_date <= as_of_date), codes)
        .groupBy("acctrefno")
        .agg(
            *(
                total(amount).alias(f"{name}_total")
                for name, amount in movements.items()
            ),
            *(
                total(amount, where=txn_date >= as_of_date.replace(day=1)).alias(
                    f"{name}_inmonth"
                )
                for name, amount in movements.items()
            ),
            F.max(F.when(is_cash & (balance_effect() < 0), txn_date)).alias(
                "lastapplydate"
            ),
            F.min("date_due").alias("first_billed"),
            F.min(F.when(classification == rules.loss_classification, txn_date)).alias(
                "written_off_on"
            ),
        )
    )
    return (
        account_totals.join(account_orders(accounts), "acctrefno")
        .groupBy("orderid")
        .agg(
            *(
                total(name).alias(name)
                for name in (*_TOTAL_COLUMN_MAP, *_MONTH_TO_DATE_COLUMNS)
            ),
            F.max("lastapplydate").alias("lastapplydate"),
            F.min("first_billed").alias("first_billed"),
            F.min("written_off_on").alias("written_off_on"),
        )
    )


def _build_sale_columns() -> dict[str, Column]:
    """Take sale fields from staging, or from the system of record for unstaged contracts."""
    staged = F.col("staged")
    return {
        name: F.when(staged.isNotNull(), staged[name]).otherwise(F.col(name))
        for name in SALE_FIELDS
    }


def _build_balance_columns() -> dict[str, Column]:
    """Build balance columns. ``balance`` counts preloads as paid; ``cashbalance`` does not."""
    preload_amount = cents_or_zero("ahead")
    net_charges = (
        cents_or_zero("original") + F.col("adjusted_total") - F.col("credited_total")
    )
    return {
        "preloads": preload_amount,
        "applied_total": cents(F.col("cash_applied_total") + preload_amount),
        "applied_inmonth": cents(F.col("cash_applied_inmonth") + preload_amount),
        "cashbalance": cents(net_charges - F.col("cash_applied_total")),
        "balance": cents(net_charges - F.col("cash_applied_total") - preload_amount),
        "invamt": cents(F.col("original") - F.col("credited_total")),
        "returns_in_month": F.col("credited_inmonth"),
    }


def _build_state_columns(as_of_date: date) -> dict[str, Column]:
    """Derive the contract state as of ``as_of_date``, which may differ from its current state."""
    last_changed = change_timestamp().cast("date")
    known_state = F.when(last_changed <= as_of_date, F.col("contractstate"))
    charge_off_date = F.when(
        F.col("contractstate") == "CHARGED_OFF",
        F.coalesce("written_off_on", last_changed),
    )
    is_charged_off = charge_off_date <= as_of_date
    is_settled = (F.col("cashbalance") <= 0) & (F.col("cash_applied_total") > 0)
    is_paid = is_settled | (known_state == "PAID")
    charge_off_balance = F.when(
        is_charged_off, F.coalesce(cents("contractual_co_bal"), F.col("cashbalance"))
    )
    mtd_charge_off = F.when(
        charge_off_date >= as_of_date.replace(day=1), charge_off_balance
    )
    return {
        "contractstate": F.when(is_charged_off, "CHARGED_OFF")
        .when(is_paid, "PAID")
        .otherwise("ACTIVE"),
        "status": F.when(is_charged_off, "Written Off")
        .when(is_paid, "Closed")
        .otherwise("Open"),
        "contractual_co": F.when(is_charged_off, "Y").otherwise("N"),
        "contractual_co_date": F.when(is_charged_off, charge_off_date),
        "contractual_co_bal": charge_off_balance,
        "default_in_month": F.coalesce(mtd_charge_off, zero()),
        "spv": F.col("cashbalance"),
    }


def _build_term_columns() -> dict[str, Column]:
    """Derive the term in months and pay cycle from the monthly instalment and payment count."""
    term_months = F.round(F.try_divide("ordernetamt", "minpcamt")).try_cast("int")
    pay_cycle_map = F.create_map(
        *(F.lit(item) for entry in _PAY_CYCLES.items() for item in entry)
    )
    paydays_per_year = F.round(F.try_divide(F.col("numpmts") * 12, term_months)).cast(
        "int"
    )
    return {
        "originationdate": F.col("creationdate").cast("date"),
        "duration": term_months,
        "payfreq": F.try_element_at(pay_cycle_map, paydays_per_year),
        "lessfrequentthanmonthly": _to_yes_no(paydays_per_year < 12),
    }


def _build_delinquency_columns(rules: TapeRules) -> dict[str, Column]:
    """Compute days past due from the oldest instalment not covered by the applied amount."""
    interval_days = rules.instalment_days
    first_due = F.coalesce("first_billed", F.date_add("originationdate", interval_days))
    instalments_covered = F.floor(F.try_divide("applied_total", "minpcamt"))
    instalments_paid = F.greatest(
        F.least(instalments_covered, F.col("duration") - 1), F.lit(0)
    ).cast("int")
    is_paid = F.col("contractstate") == "PAID"
    next_due = F.when(~is_paid, F.date_add(first_due, instalments_paid * interval_days))
    days_since_due = F.datediff("as_of_date", next_due)
    days_past_due = F.when(
        is_paid | (F.col("balance") <= 0) | (days_since_due < 0), 0
    ).otherwise(days_since_due)
    payments_made = F.floor(
        F.try_divide(F.col("numpmts") * instalments_paid, "duration")
    )
    return {
        "firstduedate": first_due,
        "nextduedate": next_due,
        "pcpddays": days_past_due,
        "remainingpayments": F.when(is_paid, 0).otherwise(
            F.col("numpmts") - payments_made
        ),
    }


def _build_funding_columns(rules: TapeRules) -> dict[str, Column]:
    """Build contract-level funding eligibility columns, independent of client eligibility."""
    ineligibility_reason = (
        F.when(F.col("pcpddays") > rules.arrears_after_days, "Arrears")
        .when(F.col("lessfrequentthanmonthly") == "Yes", "Pay cycle")
        .when(F.col("original") > rules.fundable_amount, "Order size")
    )
    in_collections = F.col("pcpddays") > rules.collections_after_days
    return {
        "reason": ineligibility_reason,
        "eligible": _to_yes_no(ineligibility_reason.isNull()),
        "over2500": _to_yes_no(F.col("original") > rules.large_order_amount),
        "accountstate": F.when(in_collections, "COLLECTIONS").otherwise("OPEN"),
        "facilitystatus": F.when(F.col("soldto").isNull(), "Unpledged").otherwise(
            "Pledged"
        ),
    }


def _is_on_tape(rules: TapeRules) -> Column:
    close_date = F.coalesce(
        "contractual_co_date", "lastapplydate", change_timestamp().cast("date")
    )
    days_since_close = F.datediff("as_of_date", close_date)
    return (F.col("contractstate") == "ACTIVE") | (
        days_since_close <= rules.days_kept_after_closing
    )


def _to_yes_no(condition: Column) -> Column:
    return F.when(condition, "Yes").when(~condition, "No")
