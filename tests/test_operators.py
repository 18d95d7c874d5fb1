"""Test generic operators against brute-force implementations, with keys spanning partitions."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lendlake.operators.columns import (
    conform_to_schema,
    create_literal_df,
    narrow_decimals,
)
from lendlake.operators.dedupe import keep_latest
from lendlake.operators.graphs import connected_components, find_terminal_nodes
from lendlake.operators.joins import (
    lookup_join,
    repeat_rows,
    salted_join,
    split_by_bloom_filter,
)
from lendlake.operators.running import exact_median, running_totals
from lendlake.operators.sets import combine_summaries
from lendlake.operators.spells import build_spells
from lendlake.schemas import DATE, LONG, TEXT, declare
from tests.support import collect_multiset, collect_dict, get_final_plan, settings

KEYED_SCHEMA = declare(key=TEXT, step=LONG, value=LONG)


@pytest.fixture
def many_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(7)
    keys = ["hot"] * 400 + [None] * 200 + [f"k{i}" for i in range(600)]
    return [(rng.choice(keys), step, rng.randint(-90, 90)) for step in range(2400)]


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


def test_running_totals_accumulate_across_partitions(spark, many_partitions, skewed):
    running_sums = Counter()
    key_counts = Counter(key for key, _, _ in skewed)
    expected = Counter()
    for key, step, value in skewed:
        running_sums[key] += value
        expected[key, step, value, running_sums[key], key_counts[key]] += 1
    df = create_literal_df(spark, skewed, KEYED_SCHEMA)
    result_df = running_totals(
        df, ["key"], [F.asc("step")], {"sum": F.col("value")}, {"size": F.lit(1)}
    )
    assert collect_multiset(result_df) == expected


def test_running_totals_distribute_single_key_across_partitions(spark, many_partitions):
    df = spark.range(8000).withColumn("key", F.lit("only"))
    numbered_df = running_totals(df, ["key"], [F.desc("id")], {"line": F.lit(1)})
    assert numbered_df.filter(F.col("line") != 8000 - F.col("id")).isEmpty()
    assert max(get_partition_sizes(numbered_df.filter("line > 0"))) < 4000


def test_exact_median(spark, many_partitions, skewed):
    values_by_key = defaultdict(list)
    for key, _, value in skewed:
        values_by_key[key].append(value)
    df = create_literal_df(
        spark, [*skewed, ("hot", -1, None), ("no values", -2, None)], KEYED_SCHEMA
    )
    actual = collect_dict(exact_median(df, ["key"], "value", "median"), "key", "median")
    assert actual == {
        key: statistics.median(values) for key, values in values_by_key.items()
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    df = create_literal_df(spark, skewed, KEYED_SCHEMA)
    labels = [("hot", "a"), ("hot", "b"), (None, "c"), ("k1", "d"), ("unused", "e")]
    labels_df = create_literal_df(spark, labels, declare(key=TEXT, label=TEXT))
    assert collect_multiset(
        salted_join(df, labels_df, ["key"], how)
    ) == collect_multiset(df.join(labels_df, "key", how))


def test_salted_join_distributes_duplicate_rows_across_partitions(
    spark, many_partitions
):
    duplicates_df = spark.range(8000, numPartitions=16).select(
        (F.col("id") * 0).alias("key")
    )
    joined_df = salted_join(duplicates_df, spark.range(3).toDF("key"), ["key"], "inner")
    sizes = get_partition_sizes(joined_df)
    assert sum(sizes) == 8000 and max(sizes) <= 4000


def test_salted_join_handles_empty_input(spark):
    assert salted_join(spark.range(0), spark.range(3), ["id"]).isEmpty()


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="salted copies"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize(("threshold", "broadcast"), [("1m", True), ("1k", False)])
def test_lookup_join_broadcasts_only_below_size_threshold(
    spark, skewed, threshold, broadcast
):
    df = create_literal_df(spark, skewed, KEYED_SCHEMA)
    counts_df = df.groupBy("key").count()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = lookup_join(df, counts_df, ["key"])
        assert ("BroadcastHashJoin" in get_final_plan(joined_df)) == broadcast
        assert collect_multiset(joined_df) == collect_multiset(
            df.join(counts_df, "key", "left")
        )


@pytest.mark.parametrize(("max_blocks", "most_strays"), [(100, 10), (1, 300)])
def test_bloom_filter_split_has_no_false_negatives(
    spark, skewed, max_blocks, most_strays
):
    keys = {("hot",), (None,), *((f"k{i}",) for i in range(300))}
    df = create_literal_df(spark, skewed, KEYED_SCHEMA)
    keys_df = create_literal_df(spark, keys, declare(key=TEXT))
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, keys_df, ["key"], max_blocks
    )
    assert collect_multiset(candidates_df) + collect_multiset(
        unmatched_df
    ) == collect_multiset(df)
    assert not keys & set(collect_multiset(unmatched_df, "key"))
    assert len(set(collect_multiset(candidates_df, "key")) - keys) <= most_strays


def test_repeat_rows_across_chunks(spark):
    repeat_counts = [1, 2, 3, 4, 6, 7, 100]
    df = create_literal_df(
        spark, [(count,) for count in repeat_counts], declare(times=LONG)
    )
    assert collect_multiset(repeat_rows(df, F.col("times"), chunk=3)) == {
        (count,): count for count in repeat_counts
    }


def test_repeat_rows_distributes_single_row_across_partitions(spark, many_partitions):
    sizes = get_partition_sizes(repeat_rows(spark.range(1), F.lit(100_000), chunk=1000))
    assert sum(sizes) == 100_000 and max(sizes) < 25_000


def test_keep_latest_returns_same_row_regardless_of_input_order(spark):
    versions = [
        ("a", 2, 1),
        ("a", 2, 5),
        ("a", None, 9),
        ("a", 2, 5),
        (None, None, None),
    ]
    for rows in (versions, versions[::-1]):
        latest_df = keep_latest(
            create_literal_df(spark, rows, KEYED_SCHEMA), ["key"], ["step"]
        )
        assert collect_multiset(latest_df) == {("a", 2, 5): 1, (None, None, None): 1}


def test_build_spells_treats_null_as_value_and_ignores_gaps(spark):
    def jan_date(day):
        return date(2024, 1, day)

    observations = [(1, None), (2, None), (3, "x"), (9, "x"), (10, None)]
    df = create_literal_df(
        spark,
        [("a", jan_date(day), value) for day, value in observations],
        declare(key=TEXT, at=DATE, value=TEXT),
    )
    history_df = build_spells(df, "key", "at", ["value"])
    assert collect_multiset(
        history_df, "value", "valid_from", "last_seen", "valid_to", "snapshots"
    ) == {
        (None, jan_date(1), jan_date(2), jan_date(3), 2): 1,
        ("x", jan_date(3), jan_date(9), jan_date(10), 2): 1,
        (None, jan_date(10), jan_date(10), None, 1): 1,
    }


def test_combine_summaries_matches_null_keys(spark):
    left_df = create_literal_df(
        spark, [(None, 1), ("a", 2)], declare(key=TEXT, left=LONG)
    )
    right_df = create_literal_df(
        spark, [(None, 3), ("b", 4)], declare(key=TEXT, right=LONG)
    )
    expected = Counter([(None, 1, 3), ("a", 2, None), ("b", None, 4)])
    assert collect_multiset(combine_summaries([left_df, right_df], ["key"])) == expected


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [
        *pairwise(range(700)),
        *((1000, leaf) for leaf in range(1001, 1300)),
        *((rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(220)),
    ]
    expected = {node: frozenset([node]) for a, b in edges if a != b for node in (a, b)}
    for a, b in edges:
        if a != b:
            merged = expected[a] | expected[b]
            expected.update(dict.fromkeys(merged, merged))

    components_df = connected_components(
        create_literal_df(spark, edges, declare(a=LONG, b=LONG))
    )
    actual = defaultdict(set)
    for node, component in collect_dict(components_df, "node", "component").items():
        actual[component].add(node)
    assert set(map(frozenset, actual.values())) == set(expected.values())
    assert all(component in members for component, members in actual.items())


def test_find_terminal_nodes_handles_long_chains_and_cycles(spark):
    rng = random.Random(5)
    successors = {
        **dict(pairwise(range(131))),
        **{
            200: 200,
            201: 202,
            202: 203,
            203: 201,
            **dict(pairwise(range(240, 202, -1))),
        },
        **{node: rng.randrange(300, 520) for node in range(300, 500)},
    }

    def traverse(node):
        for hops in range(1, len(successors) + 1):
            node = successors[node]
            if node not in successors:
                return node, hops
        return None, None

    result_df = find_terminal_nodes(
        create_literal_df(spark, successors.items(), declare(node=LONG, next=LONG))
    )
    assert collect_multiset(result_df) == Counter(
        (node, *traverse(node)) for node in successors
    )


def test_narrow_decimals_uses_declared_precision_and_scale(spark):
    expected = {
        (2, 0): "tinyint",
        (3, 0): "smallint",
        (4, 0): "smallint",
        (5, 0): "int",
        (9, 0): "int",
        (10, 0): "bigint",
        (18, 0): "bigint",
        (19, 0): "decimal(19,0)",
        (2, 1): "double",
        (18, 2): "double",
        (19, 2): "decimal(19,2)",
    }
    schema = declare(
        **{"d{}_{}".format(*spec): DecimalType(*spec) for spec in expected}
    )
    max_values = [
        Decimal(10 ** (precision - scale) - 1) for precision, scale in expected
    ]
    narrowed_df = narrow_decimals(create_literal_df(spark, [max_values], schema))
    assert [dtype for _, dtype in narrowed_df.dtypes] == list(expected.values())
    assert narrowed_df.first().d18_0 == 10**18 - 1
    assert narrow_decimals(narrowed_df).schema == narrowed_df.schema


def test_conform_to_schema_matches_by_name_and_rejects_missing_columns(spark):
    reordered_schema = declare(VALUE=LONG, step=LONG, key=TEXT, more=LONG)
    df = create_literal_df(spark, [(1, 2, "a", 3)], reordered_schema)
    assert collect_multiset(conform_to_schema(df, KEYED_SCHEMA)) == {("a", 2, 1): 1}
    with pytest.raises(ValueError, match="step"):
        conform_to_schema(df.drop("step"), KEYED_SCHEMA)
