"""Default parameters for the ready-to-run queries.

The library never reads the system clock, so every run is reproducible.
"""

from datetime import datetime

from lendlake.rules import CreditRules
from lendlake.schemas import TAPE

NOW = datetime(2024, 1, 31, 13)
RUN_DATE = NOW.date()

CREDIT_RULES = CreditRules(blocked_clients=("0", "5"))

# Tape columns included in reports. Stored tables and views always keep the full schema.
REPORT_COLUMNS = tuple(TAPE.names[: TAPE.names.index("empstatus") + 1])
