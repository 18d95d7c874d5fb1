"""Portfolio reports for buyers, risk and account management."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendlake.jobs.reloads import reload_table
from lendlake.plans import borrowers, delinquency, portfolio
from lendlake.queries.defaults import RUN_DATE
from lendlake.queries.sql_parts import (
    DEDUCTIONS_CTE,
    DEDUPLICATED_TAPE_CTE,
    cents,
    month,
    total,
)
from lendlake.rules import get_snapshot_day
from lendlake.sources.folders import read_table, read_tables
from lendlake.warehouse import Warehouse

_BUCKETED_CTE = f"""{DEDUPLICATED_TAPE_CTE},
bucketed AS (
    SELECT *, if(pcpddays IS NULL, -1, least(6, greatest(0, ceil(pcpddays / 30))))::INT AS bucket
    FROM merged
)"""

_TRANSITIONS_CTE = f"""{_BUCKETED_CTE},
closes AS (SELECT {month("as_of_date")} AS month, max(as_of_date) AS day FROM merged GROUP BY ALL),
moves AS (
    SELECT a.month AS from_month, o.bucket AS from_bucket, coalesce(n.bucket, 7) AS to_bucket,
        o.spv, o.contracthostid
    FROM closes a JOIN closes b ON b.month = a.month + INTERVAL 1 MONTH
    JOIN bucketed o ON o.as_of_date = a.day
    LEFT JOIN bucketed n ON n.as_of_date = b.day AND n.orderid = o.orderid
)"""


def delinquency_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders and funded balance by aging bucket and day, per buyer and portfolio-wide."""
    return delinquency.aging(read_table(spark, folder, "tape_daily"))


DELINQUENCY_AGING_SQL = f"""
WITH {_BUCKETED_CTE},
cells AS (
    SELECT if(grouping(soldto) = 0, 'buyer', 'portfolio') AS scope, as_of_date, soldto, bucket,
        count(*) AS order_count, {total("spv")} AS spv_total
    FROM bucketed GROUP BY as_of_date, bucket, ROLLUP (soldto)
)
SELECT *, spv_total::DOUBLE
    / nullif(sum(spv_total) OVER (PARTITION BY scope, as_of_date, soldto), 0)::DOUBLE AS spv_share
FROM cells
"""


def delinquency_roll_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly roll rates between aging buckets, including exits from the tape."""
    return delinquency.compute_roll_rates(read_table(spark, folder, "tape_daily"))


DELINQUENCY_ROLL_RATES_SQL = f"""
WITH {_TRANSITIONS_CTE}
SELECT from_month, from_bucket, to_bucket, count(*) AS order_count, {total("spv")} AS from_spv,
    count(*) / sum(count(*)) OVER (PARTITION BY from_month, from_bucket) AS roll_rate
FROM moves GROUP BY from_month, from_bucket, to_bucket
"""


def roll_rate_default_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project the 12-month default probability per aging bucket from each client's roll rates."""
    return delinquency.project_default_probability(
        read_table(spark, folder, "tape_daily")
    )


ROLL_RATE_DEFAULT_PROJECTION_SQL = f"""
WITH RECURSIVE {_TRANSITIONS_CTE},
steps AS (
    SELECT contracthostid, from_bucket, to_bucket,
        sum(count(*)) OVER (PARTITION BY contracthostid, from_bucket)::BIGINT AS move_count,
        count(*) AS taken
    FROM moves WHERE contracthostid IS NOT NULL AND from_bucket BETWEEN 0 AND 5 AND to_bucket >= 0
    GROUP BY contracthostid, from_bucket, to_bucket
),
walks AS (
    SELECT DISTINCT contracthostid, from_bucket AS bucket, move_count, 0 AS months,
        from_bucket AS now_in, 1::DOUBLE AS chance
    FROM steps
    UNION ALL
    SELECT w.contracthostid, w.bucket, w.move_count, w.months + 1, s.to_bucket,
        sum(w.chance * s.taken / s.move_count)
    FROM walks w JOIN steps s ON s.contracthostid = w.contracthostid AND s.from_bucket = w.now_in
    WHERE w.months < 12 GROUP BY ALL
)
SELECT contracthostid, bucket, move_count, sum(if(now_in = 6, chance, 0)) AS default_probability
FROM walks GROUP BY ALL
"""


def vintage_loss_curves(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the cumulative charge-off rate by origination month and months on book."""
    tape = read_table(spark, folder, "tape_daily")
    return delinquency.vintage_loss_curves(tape, through=get_snapshot_day(run_date))


VINTAGE_LOSS_CURVES_SQL = f"""
WITH per_order AS (
    SELECT {month("min(originationdate)")} AS vintage, min(contractual_co_date) AS lost_on,
        max(original) AS original, max(contractual_co_bal) AS loss
    FROM tape_daily GROUP BY orderid
),
aged AS (
    SELECT *, unnest(range(datediff('month', vintage, DATE '2024-01-01') + 1))::INT AS age
    FROM per_order
),
marked AS (SELECT *, lost_on < vintage + to_months(age + 1) AS lost FROM aged)
SELECT vintage, age AS months_on_book, count(*) AS order_count,
    {total("original")} AS original_total, count(*) FILTER (lost) AS charged_off_orders,
    {total("loss", "lost")} AS loss_total,
    loss_total::DOUBLE / nullif(original_total, 0)::DOUBLE AS loss_rate
FROM marked GROUP BY vintage, age
"""


def client_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten clients by funded balance for each buyer and day."""
    return portfolio.client_concentration(read_table(spark, folder, "tape_daily"))


CLIENT_CONCENTRATION_SQL = f"""
WITH {DEDUPLICATED_TAPE_CTE},
holdings AS (
    SELECT as_of_date, soldto, contracthostid, {total("spv")} AS client_spv
    FROM merged WHERE soldto IS NOT NULL GROUP BY ALL
),
books AS (
    SELECT *, sum(client_spv) OVER (PARTITION BY as_of_date, soldto)::DECIMAL(28, 2) AS buyer_spv
    FROM holdings
)
SELECT as_of_date, soldto, (row_number() OVER by_size)::INT AS position, contracthostid,
    client_spv, buyer_spv, client_spv::DOUBLE / nullif(buyer_spv, 0)::DOUBLE AS share,
    (sum(client_spv) OVER by_size)::DOUBLE / nullif(buyer_spv, 0)::DOUBLE AS cumulative_share
FROM books WHERE contracthostid IS NOT NULL
WINDOW by_size AS (PARTITION BY as_of_date, soldto ORDER BY client_spv DESC, contracthostid)
QUALIFY position <= 10
"""


def client_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute portfolio summary metrics per client and day."""
    return portfolio.build_client_scorecard(read_table(spark, folder, "tape_daily"))


CLIENT_SCORECARD_SQL = f"""
WITH {DEDUPLICATED_TAPE_CTE}
SELECT as_of_date, contracthostid, count(*) AS order_count,
    count(DISTINCT accountid) AS borrower_count, {total("spv")} AS spv_total,
    sum(pcpddays * spv) FILTER (spv > 0)
        / sum(spv) FILTER (spv > 0 AND pcpddays IS NOT NULL) AS weighted_days_past_due,
    median(salary) AS median_salary, count(termdate) AS terminated_orders,
    count(soldto) AS sold_orders
FROM merged GROUP BY ALL
"""


def pool_balance_rollforward(spark: SparkSession, folder: str) -> DataFrame:
    """Split each pool's funded balance change between snapshots into entries, exits and movement."""
    return portfolio.compute_pool_rollforward(read_table(spark, folder, "tape_daily"))


POOL_BALANCE_ROLLFORWARD_SQL = f"""
WITH {DEDUPLICATED_TAPE_CTE},
steps AS (
    SELECT as_of_date AS later, lag(as_of_date) OVER (ORDER BY as_of_date) AS earlier
    FROM merged GROUP BY as_of_date QUALIFY earlier IS NOT NULL
),
holdings AS (
    SELECT later, earlier, soldpool, orderid,
        max({cents("spv")}) FILTER (as_of_date = earlier) AS was,
        max({cents("spv")}) FILTER (as_of_date = later) AS now
    FROM steps JOIN merged ON as_of_date IN (earlier, later) GROUP BY ALL
)
SELECT later AS as_of_date, soldpool, earlier AS previous_date, {total("was")} AS opening_spv,
    {total("now", "was IS NULL")} AS entered_spv, {total("was", "now IS NULL")} AS exited_spv,
    {total("now - was")} AS movement_spv, {total("now")} AS closing_spv
FROM holdings GROUP BY ALL
"""


def never_pay_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Build the table of orders with nothing paid more than 30 days past their first due date."""
    inputs = read_tables(spark, folder, "tape_daily", "contract_activity")
    target_path = Warehouse.scratch(spark).path("never_pay_orders")
    return reload_table(portfolio.never_pay_orders(*inputs), target_path)


NEVER_PAY_ORDERS_SQL = f"""
WITH {DEDUPLICATED_TAPE_CTE}, {DEDUCTIONS_CTE},
flagged AS (
    SELECT * FROM merged
    WHERE firstduedate < as_of_date - 30 AND coalesce(cash_applied_total, 0) <= 0
    QUALIFY as_of_date = min(as_of_date) OVER (PARTITION BY orderid)
)
SELECT orderid, as_of_date AS first_flagged, contracthostid, firstduedate, original,
    EXISTS (FROM merged m WHERE m.orderid = f.orderid AND m.as_of_date > f.as_of_date
        AND m.cash_applied_total > 0) AS paid_later,
    first_ded_date
FROM flagged f LEFT JOIN deductions USING (orderid)
"""


def daily_metrics_by_client(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate new orders, order value and first-time borrowers by client and day."""
    return borrowers.daily_client_metrics(read_table(spark, folder, "contract_master"))


DAILY_METRICS_BY_CLIENT_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY accountid ORDER BY creationdate, orderid) AS nth
    FROM contract_master WHERE creationdate IS NOT NULL
),
days AS (
    SELECT contracthostid, creationdate::DATE AS order_date, count(*) AS order_count,
        {total("order_total")} AS order_amt,
        count(accountid) FILTER (nth = 1) AS first_time_orders
    FROM numbered GROUP BY ALL
)
SELECT *, sum(order_amt) OVER (PARTITION BY contracthostid ORDER BY order_date
    RANGE INTERVAL 6 DAYS PRECEDING)::DECIMAL(28, 2) AS trailing_7_day_amt
FROM days
"""


def borrower_rfm_scores(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Score each borrower from 1 to 5 on order recency, frequency and monetary value (RFM)."""
    return borrowers.rfm_scores(read_table(spark, folder, "contract_master"), run_date)


BORROWER_RFM_SCORES_SQL = f"""
WITH profiles AS (
    SELECT accountid, (DATE '2024-01-31' - max(creationdate)::DATE)::INT AS recency_days,
        count(*) AS frequency, {total("order_total")} AS monetary
    FROM contract_master WHERE accountid IS NOT NULL AND creationdate IS NOT NULL GROUP BY ALL
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM profiles
"""
