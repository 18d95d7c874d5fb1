import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from lendlake.functions import credit, dates, money, text
from lendlake.operators.columns import create_literal_df
from lendlake.rules import LoadSchedule
from lendlake.schemas import DOUBLE, TEXT, TIMESTAMP, declare
from tests.support import settings


def evaluate(spark, column_fn, data_type, values):
    df = create_literal_df(
        spark, [(value,) for value in values], declare(value=data_type)
    )
    results = df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()
    return dict(zip(values, results, strict=True))


def test_cents_conversion_matches_decimal_half_up_rounding(spark):
    rng = random.Random(1)
    amounts = [
        1.005,
        -1.005,
        2.675,
        0.125,
        0.004999,
        -0.0,
        99_999_999_999.995,
        1234567890123.456,
    ]
    for digits in range(1, 15):
        amounts += [rng.randint(-(10**digits), 10**digits) / 1000 for _ in range(300)]
    expected = {None: None} | {
        amount: int((Decimal(str(amount)) * 100).quantize(1, ROUND_HALF_UP))
        for amount in amounts
    }
    assert evaluate(spark, money.count_of_cents, DOUBLE, expected) == expected


def test_parses_prices(spark):
    expected = {
        "$1,299.99": Decimal("1299.99"),
        " 450 USD": Decimal(450),
        "7.5": Decimal("7.5"),
        "9" * 16: Decimal("9" * 16),
        **dict.fromkeys(
            ["9" * 17, "approx. 12.50", "1.234", "12.", "see invoice", "٤٢", "", None]
        ),
    }
    actual = evaluate(
        spark, lambda raw: text.parse_price(text.digits_only(raw)), TEXT, expected
    )
    assert actual == expected


@pytest.mark.parametrize("policy", ["CORRECTED", "EXCEPTION", "LEGACY"])
def test_parses_timestamps(spark, policy):
    invalid_values = [
        "31-feb-2023",
        "29-feb-2023",
        "5-mar-2023",
        "05-march-2023",
        "05-xyz-2023",
        " 05-mar-2023",
        "05-mar-2023\n",
        "2023-03-05",
        "2023-03-05 24:00:00",
        "2023-03-05T13:05:00",
        "soon",
        None,
    ]
    expected = {
        "05-mar-2023": datetime(2023, 3, 5),
        "29-FeB-2024": datetime(2024, 2, 29),
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
        **dict.fromkeys(invalid_values),
    }
    with settings(spark, {"spark.sql.legacy.timeParserPolicy": policy}):
        assert evaluate(spark, text.parse_moment, TEXT, expected) == expected


def test_preview_truncates_by_code_points(spark):
    expected = {"a\U0001f600bc": "a\U0001f600b", "a": "a", None: None}
    assert evaluate(spark, lambda raw: text.preview(raw, 3), TEXT, expected) == expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_elapsed_seconds_truncates_toward_zero_in_any_time_zone(spark, zone):
    now = datetime(2023, 3, 12, 4)
    expected = {
        datetime(2023, 3, 12, 1): 3 * 3600,
        datetime(2023, 3, 12, 3, 59, 58, 1): 1,
        datetime(2023, 3, 12, 4, 0, 1, 999_999): -1,
        None: None,
    }
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        actual = evaluate(
            spark, lambda ts: dates.elapsed_seconds(ts, now), TIMESTAMP, expected
        )
    assert actual == expected


def test_working_hours_match_in_python_and_spark(spark):
    expected = {
        datetime(2024, 1, 26, 22, 30, 59, 999_999): False,
        datetime(2024, 1, 26, 22, 31): True,
        datetime(2024, 1, 27, 9): True,
        datetime(2024, 1, 28, 9): True,
        datetime(2024, 1, 29, 0): False,
    }
    assert evaluate(spark, dates.outside_hours, TIMESTAMP, expected) == expected
    assert {ts: not LoadSchedule().is_open(ts) for ts in expected} == expected


def test_aging_buckets(spark):
    expected = {
        None: -1,
        -4.0: 0,
        0.0: 0,
        0.5: 1,
        30.0: 1,
        30.1: 2,
        150.0: 5,
        150.5: 6,
        1e300: 6,
    }
    assert evaluate(spark, credit.aging_bucket, DOUBLE, expected) == expected
