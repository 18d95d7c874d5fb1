"""Business rules: thresholds, ledger codes and the load schedule, with the lender's defaults."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from decimal import Decimal

# A contract's buyer, sale amount and pool.
SALE_FIELDS = ("soldto", "soldamt", "soldpool")

# Logical primary key of the tape. Duplicate loads mean it is not always unique.
TAPE_KEY = ("as_of_date", "orderid")

# Ordering columns for a contract's CDC messages; the highest values mark the latest version.
VERSION_ORDER = ("cdc_field", "msg_offset")


def get_snapshot_day(run_date: date) -> date:
    """Return the snapshot date that a run publishes and validates: the day before ``run_date``."""
    return run_date - timedelta(days=1)


@dataclass(frozen=True)
class CreditRules:
    """Criteria for contract delinquency and default, and for client funding eligibility."""

    delinquent_after_days: int = 30
    default_after_days: int = 150
    deceased_status: str = "DECEASED"
    delinquency_limit: Decimal = Decimal("0.25")
    default_limit: Decimal = Decimal("0.2")
    blocked_clients: tuple[str, ...] = ()


@dataclass(frozen=True)
class LedgerRules:
    """Codes and labels that identify transaction types in the loan ledger."""

    invoice_code: int = 100
    return_code: int = 120
    preload_code: int = 510
    offset_codes: tuple[int, ...] = (520, 522)
    payment_classification: str = "Payments"
    balance_not_affected: str = "N"
    charge_off_description: str = "Operational Charge-Off"
    unclassified_code_name: str = "NA"


@dataclass(frozen=True)
class LoadSchedule:
    """Schedule for the daily load. Weekdays are numbered from Monday = 0."""

    weekdays: tuple[int, ...] = (0, 1, 2, 3, 4)
    closed_from: time = time(22, 31)
    preloads_due: time = time(12, 0)

    def is_open(self, start_time: datetime) -> bool:
        """Return whether ``start_time`` falls within the load window."""
        return (
            start_time.weekday() in self.weekdays
            and start_time.time() < self.closed_from
        )
