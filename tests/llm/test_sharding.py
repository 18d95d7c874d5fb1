import random
from collections import Counter
from datetime import date
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from lendlake.llm.sharding import hilbert_index, shard_bounds, write_shards
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    points = [(list(point),) for point in product(range(1 << bits), repeat=dimensions)]
    index_col = hilbert_index(
        [F.col("point")[axis] for axis in range(dimensions)], bits
    )
    indexed_points = sorted(
        table(spark, "point array<int>", points).select(index_col, "point").collect()
    )
    assert [index for index, _ in indexed_points] == list(range(len(points)))
    for (_, previous), (index, current) in pairwise(indexed_points):
        assert sum(abs(a - b) for a, b in zip(previous, current)) == 1
        same_block = [a // 2 for a in previous] == [b // 2 for b in current]
        assert same_block == (index % 2**dimensions > 0)


def test_shards_are_balanced_and_ordered_despite_nulls_and_skew(spark, tmp_path):
    rng = random.Random(1)
    languages = ["en", "", "fr", None]
    days = [date(2024, 1, 1), date(2024, 2, 1), None]
    rows = [(n, rng.choice(languages), rng.choice(days), None, "t") for n in range(200)]
    rows += [(7, "en", None, None, None)] * 100 + [
        (None, None, None, None, "x" * 2_000_000)
    ]
    docs_df = table(
        spark, "doc_id long, lang string, day date, unset double, text string", rows
    )
    docs_df = with_conflicting_columns(docs_df).withColumns(
        {"Shard": F.lit("old"), "slot": F.lit("old")}
    )
    sharded_df = write_shards(
        docs_df, str(tmp_path / "out"), ["lang", "day", "unset"], 7, ["doc_id"]
    )

    sorted_rows = sharded_df.orderBy("shard", "slot").collect()
    assert Counter(
        (r.doc_id, r.lang, r.day, r.unset, r.text) for r in sorted_rows
    ) == Counter(rows)
    assert [(row.shard, row.slot) for row in sorted_rows] == list(
        product(range(7), range(43))
    )
    assert all(a.curve <= b.curve for a, b in pairwise(sorted_rows))
    assert_conflicting_columns_preserved(sorted_rows)


def test_rows_get_separate_shards_when_fewer_rows_than_shards(spark, tmp_path):
    rows = write_shards(spark.range(3), str(tmp_path / "out"), ["id"], 40).collect()
    assert len({row.shard for row in rows}) == 3 and {row.slot for row in rows} == {0}


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    points = [(x**4, f"{y:02}") for x in range(32) for y in range(32)]
    grid_df = table(spark, "x long, y string", points)
    sharded_df = write_shards(grid_df, str(tmp_path / "out"), ["x", "y"], 16)
    bounds = shard_bounds(sharded_df, ["x", "y"]).collect()
    for column, value in (("x", 5**4), ("y", "20")):
        assert (
            sum(row[column].least <= value <= row[column].greatest for row in bounds)
            == 4
        )
