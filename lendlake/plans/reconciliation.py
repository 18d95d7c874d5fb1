"""Comparing the layers that a contract passes through: system of record, stage and tape.

The routine comparison is narrow on purpose. A field differs only if both sides have a value, and
an order on one side only is not reported. :func:`full_reconciliation` finds the rest.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, time
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.dates import timestamp_literal
from lendlake.functions.logic import all_of, any_of, is_true
from lendlake.functions.money import cents, cents_or_zero, total
from lendlake.operators.joins import flag_presence, lookup_join
from lendlake.operators.sets import union_all
from lendlake.plans import ledger
from lendlake.plans.accounting import account_orders
from lendlake.plans.tape import filter_by_day
from lendlake.rules import SALE_FIELDS, LedgerRules


def select_sale_fields(
    layer: DataFrame, fields: Sequence[str] = SALE_FIELDS
) -> DataFrame:
    """A layer's order id and sale fields, with the amount as the double that the tape holds."""
    return layer.withColumn("soldamt", F.col("soldamt").cast("double")).select(
        "orderid", *fields
    )


def _select_suffixed_fields(
    layer: DataFrame, side: str, fields: Sequence[str] = SALE_FIELDS
) -> DataFrame:
    return select_sale_fields(layer, fields).toDF(
        "orderid", *(f"{name}_{side}" for name in fields)
    )


def _get_paired_column_names(left: str, right: str) -> list[str]:
    return [f"{name}_{side}" for name in SALE_FIELDS for side in (left, right)]


def _any_field_differs(
    left: str, right: str, fields: Sequence[str] = SALE_FIELDS
) -> Column:
    return any_of(
        F.col(f"{name}_{left}") != F.col(f"{name}_{right}") for name in fields
    )


def _all_fields_equal(left: str, right: str, fields: Sequence[str]) -> Column:
    return all_of(
        F.col(f"{name}_{left}").eqNullSafe(F.col(f"{name}_{right}")) for name in fields
    )


def sale_mismatches(
    left: DataFrame, right: DataFrame, names: tuple[str, str] = ("tape", "source")
) -> DataFrame:
    """Each row of ``left`` whose buyer, amount or pool differs from its order's in ``right``."""
    pairs = _select_suffixed_fields(left, names[0]).join(
        _select_suffixed_fields(right, names[1]), "orderid"
    )
    return pairs.filter(_any_field_differs(*names)).select(
        "orderid", *_get_paired_column_names(*names)
    )


def compute_sale_field_bounds(layer: DataFrame) -> DataFrame:
    """One row per order with the least and greatest value of each sale field.

    A value differs from some row of the order exactly if it differs from one of those two.
    """
    return (
        select_sale_fields(layer)
        .groupBy("orderid")
        .agg(
            *(F.min(name).alias(f"{name}_least") for name in SALE_FIELDS),
            *(F.max(name).alias(f"{name}_greatest") for name in SALE_FIELDS),
        )
    )


def differs_from_bounds() -> Column:
    """Whether a row's sale fields differ from the :func:`sale_field_bounds` joined to it."""
    return any_of(
        F.col(name) != F.col(f"{name}_{bound}")
        for name in SALE_FIELDS
        for bound in ("least", "greatest")
    )


def mismatched_orders(tape_day: DataFrame, source: DataFrame) -> DataFrame:
    """The distinct ids of the orders that differ from the system of record: the repair list."""
    compared = compute_sale_field_bounds(tape_day).join(
        select_sale_fields(source), "orderid"
    )
    return compared.filter(differs_from_bounds()).select("orderid")


def compare_stage_to_adjacent_layers(
    stage: DataFrame, tape_day: DataFrame, source: DataFrame
) -> DataFrame:
    """Compare the stage with the layers on either side of it, to show which hop is stale."""
    hops = {"stage_tape": tape_day, "stage_source": source}
    return union_all(
        sale_mismatches(stage, other, ("stage", "other")).select(
            F.lit(hop).alias("hop"), "*"
        )
        for hop, other in hops.items()
    )


def find_scoped_mismatches(
    stage: DataFrame,
    source: DataFrame,
    tape_day: DataFrame,
    scoped_fields: Sequence[str] = ("soldpool",),
) -> DataFrame:
    """Stage against source, where ``scoped_fields`` count only for orders on the tape."""
    always = [name for name in SALE_FIELDS if name not in scoped_fields]
    suspects = sale_mismatches(stage, source, ("stage", "source"))
    flagged = flag_presence(suspects, tape_day, ["orderid"], "on_tape")
    return flagged.filter(
        F.col("on_tape") | _any_field_differs("stage", "source", always)
    )


def look_up_staged_sales(
    stage: DataFrame, source: DataFrame, keys: DataFrame
) -> DataFrame:
    """Find the listed orders in the stage by contract id, and say if it agrees with the source."""
    fields = ("soldto", "soldamt", "solddate", "soldpool")
    listed = _select_suffixed_fields(
        source.join(keys, "orderid", "left_semi"), "source", fields
    )
    by_contract = listed.withColumnRenamed("orderid", "contractid")
    found = lookup_join(stage, by_contract, ["contractid"], "inner")
    matches = all_of(F.col(name).eqNullSafe(F.col(f"{name}_source")) for name in fields)
    return found.select(
        "orderid", "contractid", *fields, matches.alias("matches_source")
    )


def classify_stage_upserts(stage: DataFrame, contracts: DataFrame) -> DataFrame:
    """What writing each of ``contracts`` to the stage would do to its sale fields."""
    staged = _select_suffixed_fields(stage, "stage").withColumn("in_stage", F.lit(True))
    action = (
        F.when(F.col("in_stage").isNull(), "inserted")
        .when(_all_fields_equal("stage", "source", SALE_FIELDS), "confirmed")
        .otherwise("updated")
    )
    pairs = _select_suffixed_fields(contracts, "source").join(staged, "orderid", "left")
    return pairs.select("orderid", action.alias("stage_action"))


def reconcile_tape_with_source(
    tape_day: DataFrame,
    source: DataFrame,
    stage: DataFrame,
    run_date: date,
    tolerance: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Tape against source, also finding null against a value and orders on one side only.

    Amounts may differ by ``tolerance``. Only an active contract from before ``run_date`` is
    expected on the tape. Each finding says whether the stage is current, stale or missing.
    """

    def agrees_with_source(side: str) -> Column:
        amount = cents(f"soldamt_{side}")
        expected = cents("soldamt_source")
        close = amount.eqNullSafe(expected) | is_true(
            F.abs(amount - expected) <= tolerance
        )
        return close & _all_fields_equal(side, "source", ("soldto", "soldpool"))

    too_new = F.col("creationdate") >= timestamp_literal(
        datetime.combine(run_date, time.min)
    )
    is_due = is_true(F.col("contractstate") == "ACTIVE") & ~is_true(too_new)
    recorded = _select_suffixed_fields(
        source.withColumn("due", is_due), "source", (*SALE_FIELDS, "due")
    )
    taped = (
        _select_suffixed_fields(tape_day, "tape")
        .distinct()
        .withColumn("on_tape", F.lit(True))
    )
    staged = _select_suffixed_fields(stage, "stage").withColumn("in_stage", F.lit(True))

    in_source = F.col("due_source").isNotNull()
    finding = F.when(~in_source, "not_in_source").when(
        ~agrees_with_source("tape"), "differs"
    )
    # A left join and an anti join, because a hot order in a full outer join cannot be split.
    wrong = taped.join(recorded, "orderid", "left").withColumn("finding", finding)
    absent = (
        recorded.filter("due_source")
        .join(tape_day.select("orderid").distinct(), "orderid", "left_anti")
        .withColumn("finding", F.lit("not_on_tape"))
    )
    stage_state = (
        F.when(F.col("in_stage").isNull(), "missing")
        .when(in_source & agrees_with_source("stage"), "current")
        .otherwise("stale")
    )
    findings = union_all([wrong.filter(F.col("finding").isNotNull()), absent])
    return findings.join(staged, "orderid", "left").select(
        "orderid",
        "finding",
        *_get_paired_column_names("tape", "source"),
        stage_state.alias("stage_state"),
    )


def count_parity(
    layers: Mapping[str, DataFrame], source_name: str = "source"
) -> DataFrame:
    """Row and order counts of each layer side by side, from one shuffle of all their order ids."""
    rows = union_all(
        layer.select(
            "orderid",
            F.col("soldto").isNotNull().alias("sold"),
            F.lit(name).alias("of"),
        )
        for name, layer in layers.items()
    )
    orders = rows.groupBy("orderid").agg(
        *(F.count_if(F.col("of") == name).alias(f"{name}_rows") for name in layers),
        *(
            F.bool_or((F.col("of") == name) & F.col("sold")).alias(f"{name}_sold")
            for name in layers
        ),
    )

    def summary(name: str) -> Column:
        present = F.col(f"{name}_rows") > 0
        return F.struct(
            F.lit(name).alias("layer"),
            F.zeroifnull(F.sum(f"{name}_rows")).alias("row_count"),
            F.count_if(present).alias("order_count"),
            F.count_if(f"{name}_sold").alias("sold_orders"),
            F.count_if(present & (F.col(f"{source_name}_rows") == 0)).alias(
                "not_in_source"
            ),
        )

    return orders.agg(F.array(*map(summary, layers)).alias("layers")).select(
        F.inline("layers")
    )


def find_cash_mismatches(
    tape: DataFrame,
    accounts: DataFrame,
    txns: DataFrame,
    codes: DataFrame,
    day: date,
    rules: LedgerRules = LedgerRules(),
) -> DataFrame:
    """Orders whose cash on a tape day is not the ledger's, or that lack a single account."""
    on_tape = (
        filter_by_day(tape, day)
        .groupBy("orderid")
        .agg(cents_or_zero(F.max("cash_applied_total")).alias("tape_cash"))
    )
    paid = (
        ledger.payments(txns.filter(F.col("transaction_date") <= day), codes, rules)
        .groupBy("acctrefno")
        .agg(total("transaction_amount").alias("paid"))
    )
    in_ledger = (
        account_orders(accounts)
        .join(paid, "acctrefno", "left")
        .groupBy("orderid")
        .agg(F.count("*").alias("account_count"), total("paid").alias("paid"))
    )
    compared = on_tape.join(in_ledger, "orderid", "left").select(
        "orderid",
        F.zeroifnull("account_count").alias("account_count"),
        "tape_cash",
        cents_or_zero("paid").alias("ledger_cash"),
        cents(F.col("tape_cash") - cents_or_zero("paid")).alias("difference"),
    )
    return compared.filter((F.col("difference") != 0) | (F.col("account_count") != 1))
