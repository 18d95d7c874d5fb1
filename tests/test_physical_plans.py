"""Test physical plans for performance at scale: scan pruning, shuffle counts and skew handling."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from lendlake.jobs.views import create_eligibility_view
from lendlake.plans import eligibility, ledger, reconciliation, tape
from lendlake.plans.contracts import parse_changes
from lendlake.queries.catalogue import all_queries
from lendlake.session import checkpoint
from lendlake.sources.folders import read_table, read_tables
from tests.support import collect_multiset, get_final_plan, settings

# Simulate a large dataset: disable automatic broadcast joins and lower the AQE skew thresholds.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def get_query_plan(spark, data_dir, query_name):
    return get_final_plan(all_queries()[query_name](spark, data_dir))


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def count_shuffles(plan):
    return len(re.findall(r"[+:]- Exchange ", plan))


def with_hot_key(df, column, value):
    is_hot = F.pmod(F.xxhash64(*df.columns), 3) == 0
    return df.withColumn(
        column, F.when(is_hot, value).otherwise(F.col(column))
    ).repartition(8)


def test_eligibility_reads_six_columns_in_one_scan(spark, sample):
    expected = {
        "as_of_date",
        "contracthostid",
        "pcpddays",
        "empstatus",
        "bankrupttype",
        "spv",
    }
    assert get_scanned_columns(get_query_plan(spark, sample, "client_eligibility")) == [
        expected
    ]


@pytest.mark.parametrize(
    ("name", "scans", "shuffle_count"),
    [
        ("tape_with_eligibility", 2, 2),
        ("numeric_best_fit", 1, 0),
        ("client_eligibility", 1, 1),
        ("tape_snapshot_diff", 1, 1),
        ("latest_tape_row_per_order", 1, 1),
        ("sale_ownership_history", 1, 2),
        ("duplicate_load_check", 1, 2),
        ("pool_eligible_balance", 1, 3),
        ("vintage_loss_curves", 1, 3),
        ("delinquency_aging", 1, 4),
        ("client_concentration", 1, 5),
        ("count_parity", 3, 2),
    ],
)
def test_scan_and_shuffle_counts(spark, sample, name, scans, shuffle_count):
    plan = get_query_plan(spark, sample, name)
    assert len(get_scanned_columns(plan)) == scans
    assert count_shuffles(plan) == shuffle_count


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("mismatched_orders", "EqualTo(as_of_date,2024-01-30)"),
        ("delinquency_roll_rates", "In(as_of_date, [2023-01-31,"),
        ("recent_arrivals", "GreaterThan(arrived_at,2024-01-31T12:45)"),
        ("open_preload_aging", "In(transaction_code, [520,522])"),
        ("batch_deposit_totals", "IsNull(userdef04)"),
    ],
)
def test_predicate_pushdown(spark, sample, name, pushed):
    assert pushed in get_query_plan(spark, sample, name)


def test_filter_by_day_prunes_history_partitions(spark, warehouse, rough):
    history = warehouse.table("tape_daily")
    history.overwrite(read_table(spark, rough, "tape_daily"))
    plan = get_final_plan(tape.filter_by_day(history.read(), date(2024, 1, 30)))
    assert re.search(r"PartitionFilters: \[[^]]*= 2024-01-30", plan)


def test_order_histories_avoid_shuffle_on_bucketed_tape(spark, rough, tmp_path):
    writer = read_table(spark, rough, "tape_daily").write.bucketBy(4, "orderid")
    writer.saveAsTable("bucketed_tape", path=str(tmp_path / "tape"))
    for transform in (tape.ownership_history, tape.latest_rows):
        assert (
            count_shuffles(get_final_plan(transform(spark.table("bucketed_tape")))) == 0
        )


@pytest.mark.parametrize(
    "name", ["latest_tape_row_per_order", "most_delinquent_preview"]
)
def test_ranking_uses_partial_window_group_limit(spark, sample, name):
    assert re.search(r"WindowGroupLimit .*Partial", get_query_plan(spark, sample, name))


def test_payload_is_parsed_once_for_structure_and_once_for_fields(spark, sample):
    valid_df = parse_changes(read_table(spark, sample, "contract_feed")).filter(
        "error IS NULL"
    )
    assert get_final_plan(valid_df).count("from_json(") == 2


def test_day_filter_on_eligibility_views_prunes_both_scans(spark, warehouse, rough):
    history = warehouse.table("tape_daily")
    history.overwrite(read_table(spark, rough, "tape_daily"))
    create_eligibility_view(history, "pruned_funding")
    for view_df in (
        eligibility.tape_with_eligibility(history.read()),
        spark.table("pruned_funding"),
    ):
        plan = get_final_plan(tape.filter_by_day(view_df, date(2024, 1, 30)))
        assert len(re.findall(r"PartitionFilters: \[[^]]*= 2024-01-30", plan)) == 2


def test_catalog_view_lists_history_files_once(spark, warehouse, rough):
    history = warehouse.table("tape_daily")
    history.overwrite(read_table(spark, rough, "tape_daily"))
    create_eligibility_view(history, "listed_funding")
    files = history.read().inputFiles()
    metrics = spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics
    discovered_before = metrics.METRIC_FILES_DISCOVERED().getCount()
    flags = collect_multiset(spark.newSession().table("listed_funding"), "spv_eligible")
    assert metrics.METRIC_FILES_DISCOVERED().getCount() - discovered_before == len(
        files
    )
    assert flags.total() == history.read().count()


def test_eligibility_view_uses_skew_join_for_hot_client(spark, sample):
    snapshot_df = tape.filter_by_day(
        read_table(spark, sample, "tape_daily"), date(2024, 1, 30)
    )
    with settings(spark, LARGE_DATA_CONF):
        view_df = eligibility.tape_with_eligibility(
            with_hot_key(snapshot_df, "contracthostid", "7")
        )
        assert "skew=true" in get_final_plan(view_df)


def test_validation_avoids_shuffling_rows_with_unique_keys(spark, sample):
    snapshot_df = tape.filter_by_day(
        read_table(spark, sample, "tape_daily"), date(2024, 1, 18)
    )
    partitioned_df = checkpoint(
        snapshot_df.repartition(4).withColumn("origin", F.spark_partition_id())
    )
    with settings(spark, LARGE_DATA_CONF):
        validated_df = tape.with_failed_rules(partitioned_df)
        rows = validated_df.select(
            "failed_rules", "origin", F.spark_partition_id()
        ).collect()
    same_partition = [
        origin == partition_id
        for failed, origin, partition_id in rows
        if "repeated_key" not in failed
    ]
    assert len(rows) == snapshot_df.count() and sum(same_partition) > 0.95 * len(
        same_partition
    )


def test_cash_fact_shuffles_three_times_and_uses_skew_join_for_hot_account(
    spark, sample
):
    table_names = (
        "loan_accounts",
        "loan_txns",
        "txn_codes",
        "gl_postings",
        "payment_batches",
    )
    accounts_df, txns_df, *other_dfs = read_tables(spark, sample, *table_names)
    skewed_df = with_hot_key(txns_df, "acctrefno", accounts_df.first().acctrefno)
    expected = collect_multiset(ledger.cash_fact(accounts_df, skewed_df, *other_dfs))
    with settings(spark, LARGE_DATA_CONF):
        fact_df = ledger.cash_fact(accounts_df, skewed_df, *other_dfs)
        plan = get_final_plan(fact_df)
        assert collect_multiset(fact_df) == expected
    # Regular rows are processed by the plan's leftmost branch, which ends at the first scan.
    leftmost_branch = plan.partition("FileScan")[0]
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)", leftmost_branch)
    assert shuffle_keys == ["transrefno", "batch_no", "acctrefno"]
    assert re.search(r"skew=true\) \[acctrefno", leftmost_branch)


def test_sale_mismatches_uses_skew_join_for_hot_order(spark, sample):
    tape_df, source_df = read_tables(spark, sample, "tape_daily", "contract_master")
    skewed_df = with_hot_key(tape_df, "orderid", source_df.first().orderid)
    with settings(spark, LARGE_DATA_CONF):
        assert "skew=true" in get_final_plan(
            reconciliation.sale_mismatches(skewed_df, source_df)
        )


def test_item_fact_uses_skew_join_for_hot_item(spark, sample):
    table_names = ("loan_accounts", "loan_collateral", "loan_txns", "txn_codes")
    accounts_df, collateral_df, txns_df, codes_df = read_tables(
        spark, sample, *table_names
    )
    skewed_df = with_hot_key(
        txns_df, "userdef04", str(collateral_df.first().collateral_id)
    )
    with settings(spark, LARGE_DATA_CONF):
        assert "skew=true" in get_final_plan(
            ledger.item_fact(accounts_df, collateral_df, skewed_df, codes_df)
        )
