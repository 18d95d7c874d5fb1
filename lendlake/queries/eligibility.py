"""Client funding eligibility."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.money import cents_or_zero
from lendlake.operators.columns import cast_columns
from lendlake.plans import eligibility
from lendlake.queries.defaults import CREDIT_RULES, REPORT_COLUMNS
from lendlake.queries.sql_parts import CREDIT_CLASS_CTE, ELIGIBILITY_FLAGS_CTE, total
from lendlake.rules import CreditRules
from lendlake.sources.folders import read_table

ELIGIBILITY_VIEW = "tape_with_eligibility"


def tape_with_eligibility(
    spark: SparkSession, folder: str, rules: CreditRules = CREDIT_RULES
) -> DataFrame:
    """Add client eligibility to each tape row. The SQL view of the same name keeps all columns."""
    flagged = eligibility.tape_with_eligibility(
        read_table(spark, folder, "tape_daily"), rules
    )
    flagged.createOrReplaceTempView(ELIGIBILITY_VIEW)
    return spark.table(ELIGIBILITY_VIEW).select(*REPORT_COLUMNS, "spv_eligible")


TAPE_WITH_ELIGIBILITY_SQL = f"""
WITH {ELIGIBILITY_FLAGS_CTE}
SELECT {", ".join(f"t.{name}" for name in REPORT_COLUMNS)}, spv_eligible
FROM tape_daily t LEFT JOIN flags USING (as_of_date, contracthostid)
"""


def client_exposure(
    spark: SparkSession, folder: str, rules: CreditRules = CREDIT_RULES
) -> DataFrame:
    """Return the delinquent, defaulted, performing and total funded balance per client and day."""
    exposure = eligibility.compute_exposure(
        read_table(spark, folder, "tape_daily"), rules
    )
    column_types = dict.fromkeys(eligibility.EXPOSURE_AMOUNT_COLUMNS, "double")
    return cast_columns(exposure.drop("row_count"), column_types)


CLIENT_EXPOSURE_SQL = f"""
WITH {ELIGIBILITY_FLAGS_CTE}
SELECT as_of_date, contracthostid,
    if(late_unknown, NULL, late)::DOUBLE AS spv_dq_amt,
    if(lost_unknown, NULL, lost)::DOUBLE AS spv_default_amt,
    if(sound_unknown, NULL, sound)::DOUBLE AS spv_dq_total_amt,
    if(book_unknown, NULL, book)::DOUBLE AS spv_default_total_amt
FROM sums
"""


def client_eligibility(
    spark: SparkSession, folder: str, rules: CreditRules = CREDIT_RULES
) -> DataFrame:
    """Return the delinquency ratio, default ratio and funding eligibility per client and day."""
    return eligibility.client_eligibility(
        read_table(spark, folder, "tape_daily"), rules
    )


CLIENT_ELIGIBILITY_SQL = f"""
WITH {ELIGIBILITY_FLAGS_CTE}
SELECT as_of_date, contracthostid,
    if(late_unknown, NULL, if(late = 0, 0, late::DOUBLE / sound::DOUBLE)) AS spv_dq,
    if(lost_unknown, NULL, if(lost = 0, 0, lost::DOUBLE / book::DOUBLE)) AS spv_default,
    spv_eligible
FROM flags
"""


def client_ratios(
    spark: SparkSession, folder: str, rules: CreditRules = CREDIT_RULES
) -> DataFrame:
    """Return each client's daily delinquency and default ratios with the headroom to each limit."""
    ratios = client_eligibility(spark, folder, rules).drop("spv_eligible")
    return ratios.withColumns(
        {
            "dq_headroom": float(rules.delinquency_limit) - ratios.spv_dq,
            "default_headroom": float(rules.default_limit) - ratios.spv_default,
        }
    )


CLIENT_RATIOS_SQL = f"""
SELECT * EXCLUDE (spv_eligible), 0.25 - spv_dq AS dq_headroom, 0.2 - spv_default AS default_headroom
FROM ({CLIENT_ELIGIBILITY_SQL})
"""


def buyer_exposure(
    spark: SparkSession, folder: str, rules: CreditRules = CREDIT_RULES
) -> DataFrame:
    """Return the :func:`client_exposure` balances aggregated per buyer and day."""
    tape = read_table(spark, folder, "tape_daily")
    exposure = eligibility.compute_exposure(tape, rules, per=("as_of_date", "soldto"))
    amount_columns = eligibility.EXPOSURE_AMOUNT_COLUMNS
    return exposure.withColumns({name: cents_or_zero(name) for name in amount_columns})


BUYER_EXPOSURE_SQL = f"""
WITH {CREDIT_CLASS_CTE}
SELECT as_of_date, soldto, count(*) AS row_count, {total("spv", "delinquent")} AS spv_dq_amt,
    {total("spv", "defaulted")} AS spv_default_amt,
    {total("spv", "performing")} AS spv_dq_total_amt, {total("spv")} AS spv_default_total_amt
FROM classed GROUP BY ALL
"""


def pool_eligible_balance(
    spark: SparkSession, folder: str, rules: CreditRules = CREDIT_RULES
) -> DataFrame:
    """Return each pool's daily funded balance, split by client eligibility."""
    return eligibility.pool_eligible_balance(
        read_table(spark, folder, "tape_daily"), rules
    )


POOL_ELIGIBLE_BALANCE_SQL = f"""
WITH {ELIGIBILITY_FLAGS_CTE}
SELECT as_of_date, soldto, soldpool, count(*) AS row_count,
    {total("spv", "spv_eligible = 'Yes'")} AS eligible_spv,
    {total("spv", "spv_eligible = 'No'")} AS ineligible_spv,
    {total("spv", "contracthostid IS NULL")} AS unrated_spv,
    {total("spv")} AS total_spv
FROM tape_daily LEFT JOIN flags USING (as_of_date, contracthostid)
GROUP BY ALL
"""


def client_eligibility_spells(
    spark: SparkSession, folder: str, rules: CreditRules = CREDIT_RULES
) -> DataFrame:
    """Return each client's consecutive eligible and ineligible periods, with their lengths."""
    return eligibility.eligibility_spells(
        read_table(spark, folder, "tape_daily"), rules
    )


CLIENT_ELIGIBILITY_SPELLS_SQL = f"""
WITH {ELIGIBILITY_FLAGS_CTE},
numbered AS (
    SELECT *, max(as_of_date) OVER (PARTITION BY contracthostid) AS final_day,
        row_number() OVER (PARTITION BY contracthostid ORDER BY as_of_date)
        - row_number() OVER (PARTITION BY contracthostid, spv_eligible ORDER BY as_of_date) AS run
    FROM flags WHERE contracthostid IS NOT NULL
)
SELECT contracthostid, min(as_of_date) AS first_date, max(as_of_date) AS last_date, spv_eligible,
    count(*) AS snapshots, bool_or(as_of_date = final_day) AS is_latest
FROM numbered GROUP BY contracthostid, spv_eligible, run
"""
