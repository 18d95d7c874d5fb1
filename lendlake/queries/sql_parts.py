"""Common table expressions and SQL fragments shared across queries."""

from lendlake.queries.defaults import REPORT_COLUMNS

REPORT_COLUMN_LIST = ", ".join(REPORT_COLUMNS)


def cents(amount: str) -> str:
    """Build SQL that rounds ``amount`` half up to two decimal places, treating null as 0."""
    return f"coalesce(({amount})::VARCHAR::DECIMAL(28, 2), 0)"


def total(amount: str, where: str = "true") -> str:
    """Build SQL for the exact two-decimal sum over rows matching ``where``, or 0 if none match."""
    return f"coalesce(sum({cents(amount)}) FILTER ({where}), 0)::DECIMAL(28, 2)"


def month(date_expr: str) -> str:
    """Build SQL that truncates ``date_expr`` to the first day of the month."""
    return f"date_trunc('month', {date_expr})::DATE"


TAPE_DAY_CTE = (
    "tape_day AS (SELECT * FROM tape_daily WHERE as_of_date = DATE '2024-01-30')"
)

DEDUPLICATED_TAPE_CTE = """
merged AS (
    SELECT as_of_date, orderid, max(COLUMNS(* EXCLUDE (as_of_date, orderid)))
    FROM tape_daily GROUP BY as_of_date, orderid
)"""

SOURCE_CTE = """
source AS (SELECT * REPLACE (soldamt::VARCHAR::DOUBLE AS soldamt) FROM contract_master)"""

MISMATCHED_CTE = f"""{TAPE_DAY_CTE}, {SOURCE_CTE},
mismatched AS (
    SELECT DISTINCT orderid FROM tape_day t JOIN source s USING (orderid)
    WHERE t.soldto <> s.soldto OR t.soldamt <> s.soldamt OR t.soldpool <> s.soldpool
)"""

CREDIT_CLASS_CTE = """
classed AS (
    SELECT *,
        pcpddays > 150 OR upper(empstatus) = 'DECEASED' OR bankrupttype IS NOT NULL AS defaulted,
        NOT defaulted AS performing,
        performing AND pcpddays > 30 AS delinquent
    FROM tape_daily
)"""

ELIGIBILITY_FLAGS_CTE = f"""{CREDIT_CLASS_CTE},
sums AS (
    SELECT as_of_date, contracthostid, count(*) AS row_count,
        {total("spv", "delinquent")} AS late, {total("spv", "performing")} AS sound,
        {total("spv", "defaulted")} AS lost, {total("spv")} AS book,
        bool_and(delinquent IS TRUE AND spv IS NULL) AS late_unknown,
        bool_and(performing IS TRUE AND spv IS NULL) AS sound_unknown,
        bool_and(defaulted IS TRUE AND spv IS NULL) AS lost_unknown,
        bool_and(spv IS NULL) AS book_unknown
    FROM classed GROUP BY ALL
),
flags AS (
    SELECT *, if(
        contracthostid IN ('0', '5')
            OR 4 * late * sign(sound) > abs(sound) OR 5 * lost * sign(book) > abs(book),
        'No', 'Yes') AS spv_eligible
    FROM sums
)"""

PAYMENTS_CTE = """
payments AS (
    SELECT * FROM loan_txns
    WHERE userdef04 IS NULL AND transaction_code IN (
        SELECT transaction_code FROM txn_codes
        WHERE financial_classification = 'Payments' AND tc_balance_affected1 <> 'N')
)"""

PRELOADS_CTE = """
preloads AS (SELECT * FROM loan_txns WHERE transaction_code = 510 AND userdef04 IS NULL)"""

CASH_CTE = (
    f"{PAYMENTS_CTE}, {PRELOADS_CTE}, cash AS (FROM payments UNION FROM preloads)"
)

OFFSETS_CTE = """
offsets AS (
    SELECT * FROM loan_txns WHERE transaction_code IN (520, 522) AND reversal_transrefno = 0
)"""

DEDUCTIONS_CTE = """
deductions AS (
    SELECT orderid, min(activity_date) AS first_ded_date
    FROM contract_activity WHERE activity_type = 'DEDUCTION_SENT' GROUP BY orderid
)"""

CHANGE_TIME_EXPR = """greatest(
    coalesce(nightlyupdate, TIMESTAMP '2001-01-01'), coalesce(creationdate, TIMESTAMP '2001-01-01')
)"""

MODIFICATION_FLAG_EXPR = """if(
    orderid IN (SELECT orderid FROM contract_activity WHERE activity_type = 'MODIFICATION'),
    '1', '0'
)"""

SHIPPED_AT_EXPR = r"""CASE
    WHEN userdef18 SIMILAR TO '\d\d-[A-Za-z]{3}-\d{4}' THEN try_strptime(userdef18, '%d-%b-%Y')
    WHEN userdef18 SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
    THEN try_strptime(userdef18, '%Y-%m-%d %H:%M:%S')
END"""
