"""End-to-end tests that run the daily CLI workflows against a single warehouse."""

import json
import uuid
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lendlake.cli import CHECK_FAILED, main
from lendlake.commands import COMMANDS
from lendlake.jobs.extracts import CHANGE_TOPIC
from lendlake.jobs.reloads import reload_stage
from lendlake.jobs.sale_check import read_mismatched_ids
from lendlake.plans.contracts import change_timestamp
from lendlake.queries.catalogue import all_queries
from lendlake.queries.eligibility import CLIENT_ELIGIBILITY_SQL
from lendlake.queries.ledger import CASH_TRANSACTION_FACT_SQL
from lendlake.queries.reconciliation import read_snapshot
from lendlake.sources.database import Database
from lendlake.sources.folders import read_table
from tests.support import assert_matches_sql, collect_multiset, get_sample_data_path

DAY = date(2024, 1, 30)


@pytest.fixture
def source():
    return get_sample_data_path("sf0.001")


@pytest.fixture
def lendlake(spark, source, warehouse):
    def run_cli(*args, now="2024-01-31T13:00"):
        common_args = ["--source", source, "--warehouse", warehouse.root, "--now", now]
        return main(
            [*common_args, "--buckets", str(warehouse.buckets), *map(str, args)], spark
        )

    return run_cli


def stored(warehouse, table_name):
    return warehouse.spark.read.parquet(warehouse.path(table_name))


def test_load_check_and_repair(lendlake, warehouse):
    assert (
        lendlake("backfill", "--first-day", "2024-01-28", "--last-day", "2024-01-29")
        == 0
    )
    assert lendlake("daily-load") == 0
    assert lendlake("daily-load", now="2024-02-01T13:00") == CHECK_FAILED

    mismatches_path = warehouse.folder("exports", "mismatches")
    assert lendlake("check-sales") == CHECK_FAILED
    assert lendlake("publish-contracts", "--number", 1, "--keys", mismatches_path) == 0
    assert lendlake("repair-mismatches", "--day", DAY, "--keys", mismatches_path) == 0
    assert lendlake("check-sales") == 0

    assert lendlake("repair-duplicates", "--day", DAY) == 0
    assert lendlake("withdraw", "--day", "2024-01-28") == 0
    history = warehouse.table("tape_daily")
    assert set(collect_multiset(history.read(), "as_of_date")) == {
        (date(2024, 1, 29),),
        (DAY,),
    }
    assert set(collect_multiset(history.read_partition(DAY), "orderid").values()) == {1}


def test_republished_sale_updates_staging_table(spark, lendlake, warehouse, source):
    inbox = warehouse.folder("inbox")
    mismatches_path = warehouse.folder("exports", "mismatches")
    contracts_df = read_table(spark, source, "contract_master")
    columns = ("orderid", "soldto")
    stale_values = {
        "soldto": F.lit("stale"),
        "cdc_field": change_timestamp(),
        "loaded_at": change_timestamp(),
    }
    reload_stage(contracts_df.withColumns(stale_values), warehouse.stage())
    warehouse.table("tape_daily").replace_partition(DAY, read_snapshot(spark, source))

    assert lendlake("check-sales") == CHECK_FAILED
    publish_args = (
        "publish-contracts",
        "--number",
        1,
        "--keys",
        mismatches_path,
        "--inbox",
        inbox,
    )
    assert lendlake(*publish_args) == lendlake(*publish_args) == 0
    assert (
        lendlake(
            "stream-stage", "--inbox", inbox, "--checkpoint", warehouse.folder("at")
        )
        == 0
    )

    mismatched_df = read_mismatched_ids(spark, mismatches_path)
    assert spark.read.parquet(inbox).count() == mismatched_df.count() > 0
    for command in ("create-views", "compact"):
        assert lendlake(command) == 0
        corrected_df = spark.table("default.contract_stage").filter(
            "soldto IS DISTINCT FROM 'stale'"
        )
        assert collect_multiset(corrected_df, *columns) == collect_multiset(
            contracts_df.join(mismatched_df, "orderid"), *columns
        )


def test_order_missing_from_previous_day_keeps_its_attributes(
    spark, lendlake, warehouse, source
):
    snapshot_df = read_snapshot(spark, source)
    history = warehouse.table("tape_daily")
    history.replace_partition(
        date(2024, 1, 28), snapshot_df.withColumn("salary_range", F.lit("kept"))
    )
    history.replace_partition(
        date(2024, 1, 29), snapshot_df.withColumn("orderid", F.lit("another"))
    )
    assert lendlake("daily-load", "--derive") == 0
    derived_df = history.read_partition(DAY).join(snapshot_df, "orderid", "left_semi")
    assert set(collect_multiset(derived_df, "salary_range")) == {("kept",)}


def test_derived_daily_load_feeds_downstream_tables(lendlake, warehouse):
    assert lendlake("daily-load", now="2024-01-30T13:00") == 0
    assert lendlake("daily-load", "--derive") == 0
    commands = ("reload-stage", "reconcile-and-repair", "monthly-load", "merge-clients")
    for command in (*commands, "reload-never-pay", "publish-eligibility"):
        assert lendlake(command) == 0
    assert set(collect_multiset(stored(warehouse, "tape_monthly"), "as_of_date")) == {
        (DAY,)
    }
    eligibility = warehouse.table("tape_eligibility")
    history = warehouse.table("tape_daily")
    assert collect_multiset(
        eligibility.read().drop("spv_eligible")
    ) == collect_multiset(history.read_partition(DAY))
    assert (
        not stored(warehouse, "client_dimension")
        .dropna(subset="account_name")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("reload-contracts", "contract_master"),
        ("validate-tape", "tape_failures"),
        ("poll-contracts", "contract_polls"),
        ("merge-cash", "daily_cash"),
        ("reload-returns", "returns_fact"),
        ("reload-settlements", "settlement_fact"),
        ("load-participation", "participation"),
        ("load-preloads --number 1", "preload_loads"),
    ],
)
def test_command_populates_target_table(lendlake, warehouse, command, table):
    assert lendlake(*command.split()) == 0
    assert not stored(warehouse, table).isEmpty()


def test_published_contracts_round_trip_as_documents(
    spark, lendlake, warehouse, source
):
    assert lendlake("publish-contracts", "--number", 1) == 0
    staging_path = warehouse.folder("staged")
    warehouse.topic(CHANGE_TOPIC).read().select("value").write.text(staging_path)
    assert lendlake("load-documents", "--folder", staging_path) == 0
    contracts_df = read_table(spark, source, "contract_master")
    columns = ("orderid", "soldto", "solddate")
    assert collect_multiset(
        stored(warehouse, "contract_documents"), *columns
    ) == collect_multiset(contracts_df, *columns)


def test_reload_facts_is_idempotent(lendlake, warehouse, source):
    assert lendlake("reload-facts") == lendlake("reload-facts") == 0
    assert_matches_sql(
        stored(warehouse, "cash_fact"), CASH_TRANSACTION_FACT_SQL, source
    )


def test_reads_source_table_over_jdbc(spark, lendlake, warehouse, source, tmp_path):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    # Disable predicate pushdown: Spark stores strings in Derby as a type that Derby cannot compare.
    options = {"url": url, "pushDownPredicate": "false"}
    account_df = (
        read_table(spark, source, "loan_accounts").filter("launch_type < 'T'").limit(1)
    )
    Database(spark, options).table("a").append(
        account_df.toDF(*map(str.upper, account_df.columns))
    )
    config_path = tmp_path / "database.json"
    config_path.write_text(
        json.dumps({"options": options, "tables": {"loan_accounts": "a"}})
    )
    assert lendlake("--database", config_path, "reload-accounts") == 0
    assert stored(warehouse, "loan_accounts").count() == 1


def test_query_uses_rules_from_cli_options(spark, lendlake, source, tmp_path):
    block_args = ("--block-client", "0", "--block-client", "5")
    output_path = tmp_path / "flags"
    assert (
        lendlake(
            *block_args,
            "query",
            "--name",
            "client_eligibility",
            "--output",
            output_path,
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(output_path)), CLIENT_ELIGIBILITY_SQL, source
    )


@pytest.mark.parametrize(
    ("command", "feed", "table"),
    [
        ("stream-stage", "contract_feed", "contract_stage_errors"),
        ("stream-routing", "contract_feed", "contract_change_errors"),
        ("stream-arrivals", "contract_feed", "feed_windows"),
        ("stream-alerts", "contract_feed", "sale_alerts"),
        ("stream-tape", "tape_daily", "tape_rejects"),
        ("stream-eligibility", "tape_daily", "client_flags"),
        ("stream-preload-totals", "preload_imports", "preload_totals"),
        ("stream-offsets", "loan_txns", "preload_offsets"),
    ],
)
def test_streaming_command_processes_inbox(
    spark, lendlake, warehouse, source, command, feed, table
):
    inbox = warehouse.folder("inbox")
    checkpoint = warehouse.folder("checkpoint")
    read_table(spark, source, feed).write.parquet(inbox)
    warehouse.table("tape_daily").replace_partition(DAY, read_snapshot(spark, source))
    assert lendlake(command, "--inbox", inbox, "--checkpoint", checkpoint) == 0
    assert not stored(warehouse, table).isEmpty()


def test_catalogue_lists_every_command_and_query():
    text = (Path(__file__).parents[1] / "docs" / "catalogue.md").read_text()
    assert [
        name for name in (*COMMANDS, *all_queries()) if f"| `{name}` |" not in text
    ] == []
