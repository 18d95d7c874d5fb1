"""Row-level tape drill-downs for investigating a client's eligibility flag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions import credit
from lendlake.functions.dates import compact_date
from lendlake.functions.money import guarded_ratio, share, total
from lendlake.operators.joins import lookup_join
from lendlake.plans.eligibility import CLIENT_DAY_KEY
from lendlake.plans.tape import compute_daily_totals
from lendlake.queries import sql_parts
from lendlake.queries.defaults import CREDIT_RULES
from lendlake.rules import TAPE_KEY, CreditRules
from lendlake.sources.folders import read_table

_ORDER_COLUMNS = (*TAPE_KEY, "contracthostid", "pcpddays", "spv")
_ORDER_COLUMN_LIST = ", ".join(_ORDER_COLUMNS)


def credit_standings(
    spark: SparkSession, folder: str, rules: CreditRules = CREDIT_RULES
) -> DataFrame:
    """Label each tape row with the credit class used in its client's ratios."""
    standing = (
        F.when(credit.is_defaulted(rules), "defaulted")
        .when(credit.is_delinquent(rules), "delinquent")
        .when(credit.is_performing(rules), "current")
        .otherwise("unknown")
    )
    return read_table(spark, folder, "tape_daily").select(
        *_ORDER_COLUMNS, standing.alias("standing")
    )


CREDIT_STANDINGS_SQL = f"""
WITH {sql_parts.CREDIT_CLASS_CTE}
SELECT {_ORDER_COLUMN_LIST}, CASE WHEN defaulted THEN 'defaulted' WHEN delinquent THEN 'delinquent'
    WHEN performing THEN 'current' ELSE 'unknown' END AS standing
FROM classed
"""


def delinquent_rows(
    spark: SparkSession, folder: str, rules: CreditRules = CREDIT_RULES
) -> DataFrame:
    """Return rows counted as delinquent in the ratios: over 30 and up to 150 days past due."""
    tape_df = read_table(spark, folder, "tape_daily")
    return tape_df.filter(credit.is_delinquent(rules)).select(*_ORDER_COLUMNS)


DELINQUENT_ROWS_SQL = f"""
SELECT {_ORDER_COLUMN_LIST} FROM tape_daily
WHERE pcpddays > 30 AND pcpddays <= 150 AND upper(empstatus) <> 'DECEASED' AND bankrupttype IS NULL
"""


def blocked_client_rows(
    spark: SparkSession, folder: str, rules: CreditRules = CREDIT_RULES
) -> DataFrame:
    """Return rows excluded from funding by the client blocklist."""
    tape_df = read_table(spark, folder, "tape_daily")
    return tape_df.filter(credit.is_blocked(rules)).select(*_ORDER_COLUMNS)


BLOCKED_CLIENT_ROWS_SQL = f"""
SELECT {_ORDER_COLUMN_LIST} FROM tape_daily WHERE contracthostid IN ('0', '5')
"""


def order_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each row's weight in the ratios as its share of the client's daily balance."""
    orders_df = read_table(spark, folder, "tape_daily").select(*_ORDER_COLUMNS)
    client_totals_df = orders_df.groupBy(*CLIENT_DAY_KEY).agg(
        total("spv").alias("client_spv")
    )
    return lookup_join(orders_df, client_totals_df, CLIENT_DAY_KEY).select(
        *_ORDER_COLUMNS, "client_spv", share("spv", "client_spv").alias("weight")
    )


ORDER_WEIGHTS_SQL = f"""
WITH books AS (
    SELECT as_of_date, contracthostid, {sql_parts.total("spv")} AS client_spv
    FROM tape_daily GROUP BY ALL
)
SELECT {_ORDER_COLUMN_LIST}, client_spv, spv / nullif(client_spv, 0)::DOUBLE AS weight
FROM tape_daily LEFT JOIN books USING (as_of_date, contracthostid)
"""


def status_spellings(
    spark: SparkSession, folder: str, rules: CreditRules = CREDIT_RULES
) -> DataFrame:
    """Count rows per raw employment status value and flag the values treated as deceased.

    Matching ignores case but does not trim whitespace, so this reveals rows that the loan
    default check misses.
    """
    by_status = read_table(spark, folder, "tape_daily").groupBy("empstatus")
    return by_status.agg(
        F.upper("empstatus").alias("compared_as"),
        (F.upper("empstatus") == rules.deceased_status).alias("is_deceased"),
        F.count("*").alias("row_count"),
    )


STATUS_SPELLINGS_SQL = """
SELECT empstatus, upper(replace(empstatus, 'ß', 'ss')) AS compared_as,
    compared_as = 'DECEASED' AS is_deceased, count(*) AS row_count
FROM tape_daily GROUP BY empstatus
"""


def unrated_shares(
    spark: SparkSession, folder: str, rules: CreditRules = CREDIT_RULES
) -> DataFrame:
    """Compute the share of rows per client and day left unclassified by missing inputs."""
    unrated_count = F.count_if(credit.is_defaulted(rules).isNull())
    return (
        read_table(spark, folder, "tape_daily")
        .groupBy(*CLIENT_DAY_KEY)
        .agg(
            unrated_count.alias("unrated_rows"),
            guarded_ratio(unrated_count, F.count("*")).alias("unrated_share"),
        )
    )


UNRATED_SHARES_SQL = f"""
WITH {sql_parts.CREDIT_CLASS_CTE}
SELECT as_of_date, contracthostid, count(*) - count(defaulted) AS unrated_rows,
    unrated_rows / count(*) AS unrated_share
FROM classed GROUP BY as_of_date, contracthostid
"""


def snapshot_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """List each snapshot with its totals and the ``yyyyMMdd`` stamp used in its notification."""
    daily_totals_df = compute_daily_totals(read_table(spark, folder, "tape_daily"))
    return daily_totals_df.withColumn("stamp", compact_date("as_of_date"))


SNAPSHOT_CATALOGUE_SQL = f"""
SELECT as_of_date, count(*) AS row_count, count(DISTINCT orderid) AS order_count,
    {sql_parts.total("spv")} AS spv_total, strftime(as_of_date, '%Y%m%d') AS stamp
FROM tape_daily GROUP BY as_of_date
"""


def pool_memberships(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct buyer and pool combinations per order across all snapshots."""
    tape_df = read_table(spark, folder, "tape_daily")
    return tape_df.select("orderid", "soldto", "soldpool").distinct()


POOL_MEMBERSHIPS_SQL = "SELECT DISTINCT orderid, soldto, soldpool FROM tape_daily"
