"""Parse typed values from free-text fields. Malformed input returns null and never fails a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlake.schemas import AMOUNT, TIMESTAMP

# English month abbreviations, as in 05-mar-2023.
_MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

_PRICE_PATTERN = r"\A[0-9]{1,16}(\.[0-9]{1,2})?\z"
_DAY_MONTH_YEAR_PATTERN = r"\A[0-9]{2}-[A-Za-z]{3}-(?!0000)[0-9]{4}\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def preview(text: Column | str, length: int) -> Column:
    """Truncate ``text`` to ``length`` Unicode code points for display."""
    return F.substring(text, 1, length)


def digits_only(text: Column | str) -> Column:
    """Remove all characters except ASCII digits and dots."""
    return F.regexp_replace(text, "[^0-9.]", "")


def parse_price(digits: Column) -> Column:
    """Parse the output of :func:`digits_only` as an amount, returning null if invalid."""
    return F.when(digits.rlike(_PRICE_PATTERN), digits.try_cast(AMOUNT))


def parse_moment(text: Column) -> Column:
    """Parse a timestamp formatted exactly as ``05-mar-2023`` or ``2023-03-05 13:05:00``.

    Month names are case-insensitive, and invalid timestamps return null. Both formats are parsed
    with a cast, so the session's time parser policy has no effect.
    """
    month = F.array_position(F.lit(list(_MONTHS)), F.lower(text.substr(4, 3)))
    year_month_day = F.concat_ws(
        "-", text.substr(8, 4), month.cast("string"), text.substr(1, 2)
    )
    iso_text = F.when(text.rlike(_TIMESTAMP_PATTERN), text).when(
        text.rlike(_DAY_MONTH_YEAR_PATTERN), year_month_day
    )
    return iso_text.try_cast(TIMESTAMP)
