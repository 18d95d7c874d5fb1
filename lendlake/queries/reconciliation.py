"""Queries that reconcile the tape snapshot with staging, the system of record and the ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.jobs.sale_check import SOURCE_VIEW, TAPE_VIEW, check_sales
from lendlake.operators.sets import union_all
from lendlake.plans import reconciliation
from lendlake.plans.contracts import filter_by_keys
from lendlake.plans.tape import filter_by_day
from lendlake.queries.defaults import RUN_DATE
from lendlake.queries.sql_parts import (
    MISMATCHED_CTE,
    PAYMENTS_CTE,
    SOURCE_CTE,
    TAPE_DAY_CTE,
    cents,
    total,
)
from lendlake.rules import SALE_FIELDS, get_snapshot_day
from lendlake.sources.folders import read_table, read_tables


def read_snapshot(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Read the tape snapshot for the day before ``run_date``."""
    return filter_by_day(
        read_table(spark, folder, "tape_daily"), get_snapshot_day(run_date)
    )


READ_SNAPSHOT_SQL = f"WITH {TAPE_DAY_CTE} FROM tape_day"


def _build_paired_columns_sql(left_suffix: str, right_suffix: str) -> str:
    return ", ".join(
        f"l.{name} AS {name}_{left_suffix}, r.{name} AS {name}_{right_suffix}"
        for name in SALE_FIELDS
    )


_MISMATCH_CONDITION = " OR ".join(f"l.{name} <> r.{name}" for name in SALE_FIELDS)


def sale_pool_validation(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return snapshot rows whose buyer, amount or pool differs from the system of record."""
    input_dfs = read_tables(spark, folder, "tape_daily", "contract_master")
    return check_sales(*input_dfs, run_date).mismatches.rows


SALE_POOL_VALIDATION_SQL = f"""
WITH {TAPE_DAY_CTE}, {SOURCE_CTE}
SELECT orderid, {_build_paired_columns_sql("tape", "source")}
FROM tape_day l JOIN source r USING (orderid) WHERE {_MISMATCH_CONDITION}
"""


def mismatched_orders(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the distinct IDs of snapshot orders with mismatched sale fields."""
    source_df = read_table(spark, folder, "contract_master")
    return reconciliation.mismatched_orders(
        read_snapshot(spark, folder, run_date), source_df
    )


MISMATCHED_ORDERS_SQL = f"WITH {MISMATCHED_CTE} FROM mismatched"


def mismatched_contracts(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the current system-of-record rows for the mismatched orders."""
    source_df = read_table(spark, folder, "contract_master")
    return filter_by_keys(source_df, mismatched_orders(spark, folder, run_date))


MISMATCHED_CONTRACTS_SQL = f"""
WITH {MISMATCHED_CTE} FROM contract_master SEMI JOIN mismatched USING (orderid)
"""


def sale_check_totals(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count rows and orders in the sale check's inputs and mismatches, reading each input once."""
    check = check_sales(
        *read_tables(spark, folder, "tape_daily", "contract_master"), run_date
    )
    return union_all(
        extract.rows.agg(
            F.lit(name).alias("extract_name"),
            F.lit(extract.count).cast("long").alias("row_count"),
            F.count_distinct("orderid").alias("order_count"),
        )
        for name, extract in vars(check).items()
    )


SALE_CHECK_TOTALS_SQL = "UNION ALL".join(
    f"""
    SELECT '{name}' AS extract_name, count(*) AS row_count, count(DISTINCT orderid) AS order_count
    FROM ({subquery})
    """
    for name, subquery in [
        ("tape", READ_SNAPSHOT_SQL),
        ("source", "FROM contract_master"),
        ("mismatches", SALE_POOL_VALIDATION_SQL),
    ]
)


def buyer_sale_totals(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Sum sale amounts per buyer for the snapshot's orders, on the tape and in the source.

    Each side counts an order once, under the buyer recorded on that side. Duplicate tape rows
    for an order are resolved by keeping the highest sale amount.
    """
    check_sales(*read_tables(spark, folder, "tape_daily", "contract_master"), run_date)
    return spark.sql(f"""
        WITH taped AS (
            SELECT max(struct(soldamt, soldto)) AS sale FROM {TAPE_VIEW} GROUP BY orderid
        ),
        sales AS (
            SELECT true AS on_tape, sale.soldto, cast(sale.soldamt AS DECIMAL(28, 2)) AS price
            FROM taped
            UNION ALL
            SELECT false, soldto, cast(soldamt AS DECIMAL(28, 2))
            FROM {SOURCE_VIEW} LEFT SEMI JOIN {TAPE_VIEW} USING (orderid)
        )
        SELECT soldto, count_if(on_tape) AS tape_orders,
            cast(sum(price) FILTER (WHERE on_tape) AS DECIMAL(28, 2)) AS tape_amt,
            count_if(NOT on_tape) AS source_orders,
            cast(sum(price) FILTER (WHERE NOT on_tape) AS DECIMAL(28, 2)) AS source_amt
        FROM sales GROUP BY soldto
        """)


BUYER_SALE_TOTALS_SQL = f"""
WITH {TAPE_DAY_CTE},
by_tape AS (
    SELECT soldto, count(*) AS orders, sum(soldamt::VARCHAR::DECIMAL(28, 2)) AS amount
    FROM (SELECT DISTINCT ON (orderid) * FROM tape_day
          ORDER BY orderid, soldamt DESC NULLS LAST, soldto DESC NULLS LAST)
    GROUP BY ALL
),
by_source AS (
    SELECT soldto, count(*) AS orders, sum(soldamt) AS amount
    FROM contract_master SEMI JOIN tape_day USING (orderid) GROUP BY ALL
)
SELECT coalesce(t.soldto, s.soldto) AS soldto,
    coalesce(t.orders, 0) AS tape_orders, t.amount::DECIMAL(28, 2) AS tape_amt,
    coalesce(s.orders, 0) AS source_orders, s.amount::DECIMAL(28, 2) AS source_amt
FROM by_tape t FULL JOIN by_source s ON t.soldto IS NOT DISTINCT FROM s.soldto
"""


def stale_stage_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged contracts whose buyer, amount or pool differs from the system of record."""
    stage_df, source_df = read_tables(
        spark, folder, "contract_stage", "contract_master"
    )
    return reconciliation.sale_mismatches(stage_df, source_df, ("stage", "source"))


STALE_STAGE_ROWS_SQL = f"""
WITH {SOURCE_CTE}
SELECT orderid, {_build_paired_columns_sql("stage", "source")}
FROM contract_stage l JOIN source r USING (orderid) WHERE {_MISMATCH_CONDITION}
"""


def sales_in_all_layers(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Union the source, staging and snapshot sale fields for tracing an order manually."""
    source_df, stage_df = read_tables(
        spark, folder, "contract_master", "contract_stage"
    )
    layers = {
        "source": source_df,
        "stage": stage_df,
        "tape": read_snapshot(spark, folder, run_date),
    }
    return union_all(
        reconciliation.select_sale_fields(df).withColumn("layer", F.lit(name))
        for name, df in layers.items()
    )


SALES_IN_ALL_LAYERS_SQL = f"""
WITH {TAPE_DAY_CTE}, {SOURCE_CTE}
SELECT orderid, soldto, soldamt, soldpool, 'source' AS layer FROM source
UNION ALL SELECT orderid, soldto, soldamt, soldpool, 'stage' FROM contract_stage
UNION ALL SELECT orderid, soldto, soldamt, soldpool, 'tape' FROM tape_day
"""


def reconcile_stage(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare staging with the snapshot and the system of record to find the stale layer."""
    stage_df, source_df = read_tables(
        spark, folder, "contract_stage", "contract_master"
    )
    return reconciliation.compare_stage_to_adjacent_layers(
        stage_df, read_snapshot(spark, folder, run_date), source_df
    )


RECONCILE_STAGE_SQL = f"""
WITH {TAPE_DAY_CTE}, {SOURCE_CTE},
others AS (
    SELECT 'stage_tape' AS hop, orderid, soldto, soldamt, soldpool FROM tape_day
    UNION ALL SELECT 'stage_source', orderid, soldto, soldamt, soldpool FROM source
)
SELECT hop, orderid, {_build_paired_columns_sql("stage", "other")}
FROM contract_stage l JOIN others r USING (orderid) WHERE {_MISMATCH_CONDITION}
"""


def reconcile_scoped(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare staging with the system of record, checking pools only for orders on the tape."""
    stage_df, source_df = read_tables(
        spark, folder, "contract_stage", "contract_master"
    )
    return reconciliation.find_scoped_mismatches(
        stage_df, source_df, read_snapshot(spark, folder, run_date)
    )


RECONCILE_SCOPED_SQL = f"""
WITH {TAPE_DAY_CTE}, {SOURCE_CTE},
pairs AS (
    SELECT orderid, {_build_paired_columns_sql("stage", "source")},
        orderid IN (SELECT orderid FROM tape_day) AS on_tape
    FROM contract_stage l JOIN source r USING (orderid)
)
FROM pairs
WHERE soldto_stage <> soldto_source OR soldamt_stage <> soldamt_source
    OR (on_tape AND soldpool_stage <> soldpool_source)
"""


def reconcile_null_safe(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run a null-safe comparison of snapshot and source, including orders missing from either."""
    snapshot_df = read_snapshot(spark, folder, run_date)
    source_df, stage_df = read_tables(
        spark, folder, "contract_master", "contract_stage"
    )
    return reconciliation.reconcile_tape_with_source(
        snapshot_df, source_df, stage_df, run_date
    )


def _build_match_condition_sql(alias: str) -> str:
    return f"""({alias}.soldto IS NOT DISTINCT FROM r.soldto
        AND {alias}.soldpool IS NOT DISTINCT FROM r.soldpool
        AND ({alias}.soldamt IS NULL) = (r.soldamt IS NULL)
        AND abs({cents(f"{alias}.soldamt")} - {cents("r.soldamt")}) <= 0.01)"""


RECONCILE_NULL_SAFE_SQL = f"""
WITH {TAPE_DAY_CTE}, {SOURCE_CTE},
compared AS (
    SELECT coalesce(l.orderid, r.orderid) AS orderid,
        CASE WHEN r.orderid IS NULL THEN 'not_in_source'
            WHEN l.orderid IS NOT NULL THEN if({_build_match_condition_sql("l")}, NULL, 'differs')
            WHEN r.contractstate = 'ACTIVE'
                AND (creationdate IS NULL OR creationdate < DATE '2024-01-31') THEN 'not_on_tape'
        END AS finding,
        {_build_paired_columns_sql("tape", "source")},
        CASE WHEN s.orderid IS NULL THEN 'missing'
            WHEN r.orderid IS NOT NULL AND {_build_match_condition_sql("s")} THEN 'current'
            ELSE 'stale' END AS stage_state
    FROM (SELECT DISTINCT orderid, soldto, soldamt, soldpool FROM tape_day) l
    FULL JOIN source r ON r.orderid = l.orderid
    LEFT JOIN contract_stage s ON s.orderid = coalesce(l.orderid, r.orderid)
)
FROM compared WHERE finding IS NOT NULL
"""


def stage_sale_lookup(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Look up staged sale fields for mismatched contracts to see if they are usable for repair."""
    stage_df, source_df = read_tables(
        spark, folder, "contract_stage", "contract_master"
    )
    return reconciliation.look_up_staged_sales(
        stage_df, source_df, mismatched_orders(spark, folder, run_date)
    )


STAGE_SALE_LOOKUP_SQL = f"""
WITH {MISMATCHED_CTE}
SELECT g.orderid, g.contractid, g.soldto, g.soldamt, g.solddate, g.soldpool,
    (g.soldto, g.soldamt, g.solddate, g.soldpool)
        IS NOT DISTINCT FROM (s.soldto, s.soldamt, s.solddate, s.soldpool) AS matches_source
FROM mismatched m JOIN source s USING (orderid) JOIN contract_stage g ON g.contractid = m.orderid
"""


def count_parity(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare row and order counts across the source, staging and snapshot layers."""
    source_df, stage_df = read_tables(
        spark, folder, "contract_master", "contract_stage"
    )
    snapshot_df = read_snapshot(spark, folder, run_date)
    return reconciliation.count_parity(
        {"source": source_df, "stage": stage_df, "tape": snapshot_df}
    )


COUNT_PARITY_SQL = f"WITH {TAPE_DAY_CTE}" + "UNION ALL".join(
    f"""
    SELECT '{layer}' AS layer, count(*) AS row_count, count(DISTINCT orderid) AS order_count,
        count(DISTINCT orderid) FILTER (soldto IS NOT NULL) AS sold_orders,
        count(DISTINCT orderid) FILTER (orderid NOT IN (SELECT orderid FROM contract_master))
            AS not_in_source
    FROM {table}
    """
    for layer, table in [
        ("source", "contract_master"),
        ("stage", "contract_stage"),
        ("tape", "tape_day"),
    ]
)


def tape_ledger_reconcile(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return snapshot orders whose applied cash differs from the ledger payments."""
    input_dfs = read_tables(
        spark, folder, "tape_daily", "loan_accounts", "loan_txns", "txn_codes"
    )
    return reconciliation.find_cash_mismatches(*input_dfs, get_snapshot_day(run_date))


TAPE_LEDGER_RECONCILE_SQL = f"""
WITH {TAPE_DAY_CTE}, {PAYMENTS_CTE},
on_tape AS (
    SELECT orderid, {cents("max(cash_applied_total)")} AS tape_cash FROM tape_day GROUP BY orderid
)
SELECT orderid, count(DISTINCT a.acctrefno) AS account_count, tape_cash,
    {total("transaction_amount")} AS ledger_cash,
    (tape_cash - ledger_cash)::DECIMAL(28, 2) AS difference
FROM on_tape LEFT JOIN loan_accounts a ON loan_number = orderid
LEFT JOIN payments p ON p.acctrefno = a.acctrefno AND transaction_date <= DATE '2024-01-30'
GROUP BY orderid, tape_cash HAVING difference <> 0 OR account_count <> 1
"""
