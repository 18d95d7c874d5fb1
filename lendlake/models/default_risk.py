"""Each order's risk of defaulting within the coming months, learned from the tape's history."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.credit import DEFAULT_BUCKET, aging_bucket, is_defaulted
from lendlake.functions.logic import is_true
from lendlake.models.logistic import area_under_roc, fit_logistic
from lendlake.operators.joins import flag_presence
from lendlake.plans.tape import (
    list_month_end_days,
    deduplicate_orders,
    filter_by_day,
    filter_by_days,
)
from lendlake.rules import CreditRules
from lendlake.session import checkpoint

log = logging.getLogger(__name__)

_INPUT_COLUMNS = (
    "defaulted",
    "pcpddays",
    "contractstate",
    "termdate",
    "client_grade",
    "pmttype",
    "salary",
    "tenure",
    "balance",
    "original",
)

# Client grades from best to worst.
_GRADES = ("A", "B", "C", "D", "E")


def _build_features(months_ahead: Column) -> dict[str, Column]:
    """Banded features of an order on one day. A missing input takes a typical value."""

    def band(value: Column, width: float, top: int, typical: int) -> Column:
        index = F.coalesce(F.floor(value / width), F.lit(typical))
        return F.least(F.greatest(index, F.lit(0)), F.lit(top))

    bucket = F.greatest(aging_bucket(F.col("pcpddays")), F.lit(0))
    grade = F.array_position(F.lit(list(_GRADES)), F.col("client_grade"))
    signs = {
        "is_late": bucket >= 1,
        "is_delinquent": bucket >= 2,
        "can_age_into_default": bucket + months_ahead >= DEFAULT_BUCKET,
        "is_paid_off": F.col("contractstate") == "PAID",
        "left_employer": F.col("termdate").isNotNull(),
        "pays_outside_payroll": F.col("pmttype") != "Payroll",
    }
    return {
        **{name: is_true(sign).cast("int") for name, sign in signs.items()},
        "bucket": bucket,
        "months_ahead": months_ahead,
        "grade": F.coalesce(F.nullif(grade, F.lit(0)), F.lit(2)),
        "salary_band": band(F.col("salary"), 25_000, top=4, typical=2),
        "tenure_band": band(F.col("tenure"), 3, top=3, typical=1),
        "owed_band": band(F.try_divide("balance", "original"), 0.25, top=3, typical=2),
    }


def score_default_risk(
    tape: DataFrame, cutoff: date, months: int = 6, rules: CreditRules = CreditRules()
) -> DataFrame:
    """The chance that each order in good standing on ``cutoff`` defaults within ``months``.

    Nothing after the cutoff is read. Each earlier month's closing snapshot gives examples. One
    that is less than ``months`` old is labelled by what happened up to the cutoff, and how far
    ahead a label looks is itself a feature.
    """
    known = tape.filter(F.col("as_of_date") <= cutoff).withColumn(
        "defaulted", is_true(is_defaulted(rules))
    )
    sound = deduplicate_orders(
        filter_by_days(known, list_month_end_days(known)), *_INPUT_COLUMNS
    ).filter(~F.col("defaulted"))

    # At most one entry per snapshot day, so the calendar bounds the set.
    defaults = (
        known.filter("defaulted")
        .groupBy("orderid")
        .agg(F.collect_set("as_of_date").alias("default_days"))
    )
    start = F.col("as_of_date")
    label = F.exists(
        "default_days", lambda day: (day > start) & (day <= _horizon_end(start, months))
    )
    observed = F.least(F.round(F.months_between(F.lit(cutoff), start)), F.lit(months))
    features = _build_features(observed)
    examples = (
        sound.filter(start < cutoff)
        .join(defaults, "orderid", "left")
        .withColumns({**features, "defaults": is_true(label)})
    )
    model = fit_logistic(examples, list(features), "defaults")
    current = filter_by_day(sound, cutoff).withColumns(_build_features(F.lit(months)))
    return current.select("orderid", model.probability().alias("default_score"))


def _horizon_end(start: Column, months: int) -> Column:
    return F.last_day(F.add_months(start, months))


def backtest_default_risk(
    tape: DataFrame, cutoff: date, through: date, rules: CreditRules = CreditRules()
) -> tuple[DataFrame, float]:
    """The scores of ``cutoff`` beside what happened up to ``through``, and their ROC area."""
    months = max(1, round((through - cutoff).days / 30.4))
    later = tape.filter(
        (F.col("as_of_date") > cutoff) & (F.col("as_of_date") <= through)
    )
    scores = score_default_risk(tape, cutoff, months, rules)
    judged = checkpoint(
        flag_presence(
            scores, later.filter(is_defaulted(rules)), ["orderid"], "defaulted_later"
        )
    )
    quality = area_under_roc(judged, "default_score", "defaulted_later")
    log.info("default scores of %s have a ROC area of %.3f", cutoff, quality)
    return judged, quality
