"""JDBC tests using the in-memory Derby database bundled with Spark; no server is required."""

import json
import uuid
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lendlake.jobs import reloads
from lendlake.jobs.sale_check import check_sales
from lendlake.operators.columns import create_literal_df
from lendlake.plans.contracts import filter_changed_between, filter_by_keys
from lendlake.queries.defaults import RUN_DATE
from lendlake.queries.ledger import CASH_TRANSACTION_FACT_SQL
from lendlake.queries.reconciliation import SALE_POOL_VALIDATION_SQL, read_snapshot
from lendlake.schemas import ACCOUNTS, DATE, INT, LONG, declare
from lendlake.sources.database import (
    CREATION_DATE_PARTITIONING,
    Database,
    JdbcPartitioning,
)
from lendlake.sources.folders import read_table
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    get_sample_data_path,
    get_final_plan,
    make_df,
)


@pytest.fixture
def database(spark):
    return Database(spark, {"url": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"})


def write_table(database, name, df):
    database.table(name).append(df.toDF(*map(str.upper, df.columns)))
    return df


@pytest.fixture
def accounts(spark, database):
    creation_dates = [None, datetime(1999, 1, 1), datetime(2005, 1, 1)]
    creation_dates += [datetime(2015, 7, 3), datetime(2099, 1, 1)]
    rows = (
        {
            "acctrefno": account_id,
            "creationdate": created_at,
            "launch_type": launch_type,
        }
        for account_id, (created_at, launch_type) in enumerate(
            zip(creation_dates, ["A", "x", "X", None, "B"])
        )
    )
    return write_table(database, "accounts", make_df(spark, ACCOUNTS, *rows))


@pytest.mark.parametrize("count", [1, 2, 50])
def test_partitioned_read_returns_all_rows_in_requested_partitions(
    database, accounts, count
):
    partitioning = JdbcPartitioning(
        "creationdate", datetime(2005, 1, 1), datetime(2026, 1, 1), count
    )
    df = database.read_table("accounts", partitioning)
    assert df.columns == ACCOUNTS.names
    assert df.rdd.getNumPartitions() == count
    assert collect_multiset(df) == collect_multiset(accounts)


def test_partition_count_can_exceed_numeric_or_date_range(spark, database):
    values = [(day, date(2024, 1, day)) for day in range(1, 10)]
    df = write_table(
        database, "days", create_literal_df(spark, values, declare(n=LONG, d=DATE))
    )
    for partitioning in (
        JdbcPartitioning("n", 3, 5, 8),
        JdbcPartitioning("d", values[2][1], values[4][1], 8),
    ):
        assert collect_multiset(
            database.read_table("days", partitioning)
        ) == collect_multiset(df)


def test_session_setup_runs_on_each_connection(spark, database, accounts):
    write_table(database, "visits", create_literal_df(spark, [], declare(n=INT)))
    counting_db = Database(
        spark, database.options, session_setup="INSERT INTO visits VALUES (1)"
    )
    counting_db.read_table("accounts", JdbcPartitioning("acctrefno", 0, 6, 3)).collect()
    assert database.read_table("visits").count() == 3


def test_key_filter_is_pushed_down(database, accounts):
    filtered_df = filter_by_keys(database.read_table("accounts"), [1, 3], "acctrefno")
    assert "*In(ACCTREFNO, [1,3])" in get_final_plan(filtered_df)
    assert filtered_df.count() == 2


def test_high_water_mark_filter_is_pushed_down(spark, database):
    contracts = write_table(
        database,
        "c",
        read_table(spark, get_sample_data_path("sf0.001"), "contract_master"),
    )
    window = datetime(2024, 1, 20), datetime(2024, 1, 30)
    changed_df = filter_changed_between(database.read_table("c"), *window)
    assert "Or(GreaterThan(NIGHTLYUPDATE" in get_final_plan(changed_df)
    assert collect_multiset(changed_df, "orderid") == collect_multiset(
        filter_changed_between(contracts, *window), "orderid"
    )


def test_reload_truncates_and_preserves_column_types(spark, database, accounts):
    write_table(
        database, "copy", accounts.withColumn("acctrefno", F.col("acctrefno").cast(INT))
    )
    # Cast to VARCHAR because Spark writes strings as CLOB, which Derby cannot compare.
    subquery = f"""(
        SELECT {", ".join(ACCOUNTS.names[:-1])}, CAST(launch_type AS VARCHAR(1)) AS launch_type
        FROM accounts) comparable"""
    source = database.table(subquery, CREATION_DATE_PARTITIONING)
    for _ in range(2):
        reloaded_df = reloads.reload_accounts(spark, source, database.table("copy"))
        assert sorted(collect_multiset(reloaded_df, "launch_type").elements()) == [
            ("A",),
            ("B",),
            ("x",),
        ]
    assert reloaded_df.schema["acctrefno"].dataType == INT


def test_source_failure_leaves_target_unchanged(spark, database, accounts, tmp_path):
    target = str(tmp_path / "copy")
    reloads.reload_contracts(spark, database.table("accounts"), target)
    failing_db = Database(spark, database.options, session_setup="SET SCHEMA missing")
    with pytest.raises(Exception, match="MISSING"):
        reloads.reload_contracts(spark, failing_db.table("accounts"), target)
    assert collect_multiset(spark.read.parquet(target)) == collect_multiset(accounts)


def test_sale_check_reads_source_query_once(spark, database):
    data_dir = get_sample_data_path("sf0.001")
    contracts = write_table(
        database, "contracts", read_table(spark, data_dir, "contract_master")
    )
    source = database.read_query(
        "SELECT orderid, soldto, soldamt, soldpool FROM contracts"
    )
    result = check_sales(read_table(spark, data_dir, "tape_daily"), source, RUN_DATE)

    database.table("contracts").overwrite(contracts.limit(0))
    assert (
        result.source.count == spark.table("source_sales").count() == contracts.count()
    )
    assert result.mismatches.count > 0
    assert_matches_sql(result.mismatches.rows, SALE_POOL_VALIDATION_SQL, data_dir)


def test_repr_omits_connection_options(spark):
    # Dummy password for testing.
    database = Database(
        spark, {"url": "jdbc:derby:memory:unused", "password": "not-a-secret"}
    )
    assert "not-a-secret" not in repr(database.table("accounts"))
