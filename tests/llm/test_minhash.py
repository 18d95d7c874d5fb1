import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lendlake.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    groups,
    generate_words,
    split_words,
)
from tests.support import collect_multiset


def deduplicate_brute_force(rows, shingle_size):
    def get_shingles(text):
        words = split_words(text, lower=True)
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
        return {tuple(words[start : start + shingle_size]) for start in starts}

    shingles = dict(enumerate(get_shingles(text) for _, text in rows))
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    expected = Counter()
    for index, component in groups(shingles, edges).items():
        min_id = min({rows[member][0] for member in component} - {None}, default=None)
        expected[
            rows[index][0], len(shingles[index]), min_id, rows[index][0] == min_id
        ] += 1
    return expected


def make_near_duplicates():
    """Build a cluster straddling the Jaccard threshold, a chain, exact duplicates, borderline pairs and edge cases."""
    rng = random.Random(1)
    base_words = generate_words(1, 120)
    texts = []
    for variant in range(150):
        words = list(base_words)
        for position in rng.sample(range(len(base_words)), rng.randrange(1, 5)):
            words[position] = f"edit{variant}"
        texts.append(words)
    texts += [
        generate_words(2, 600)[start : start + 100] for start in range(0, 400, 10)
    ]
    texts += [generate_words(3, 50)] * 100
    texts += [
        generate_words(4, 103),
        generate_words(4, 83),
        generate_words(5, 103),
        generate_words(5, 82),
    ]
    texts += [
        generate_words(6, 40_000),
        generate_words(6, 39_000),
        generate_words(6, 2000) + generate_words(7, 2000),
    ]
    texts = [
        *map(" ".join, texts),
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (3, texts[3]),
        (4, "another text"),
        (None, "é"),
        (None, "no id"),
    ]


@pytest.mark.parametrize("block_shingles", [MinHashConfig.block_shingles, 8000])
def test_components_match_all_pairs_comparison(spark, block_shingles):
    rows = make_near_duplicates()
    config = MinHashConfig(shingle_words=4, block_shingles=block_shingles)
    result_df = find_near_duplicates(documents(spark, rows), config)
    assert collect_multiset(
        result_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == deduplicate_brute_force(rows, 4)


def test_keeps_one_row_per_component(spark):
    text = " ".join(generate_words(1, 100))
    rows = [
        (2, text),
        (2, text),
        (3, text + " more"),
        (None, text),
        (4, None),
        (5, None),
        (6, "x"),
    ]
    deduplicated = drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted(row.doc_id for row in deduplicated) == [2, 4, 5, 6]
    assert_conflicting_columns_preserved(deduplicated)


def test_dropping_duplicate_row_does_not_repartition_other_rows(spark):
    rows = [(doc_id, " ".join(generate_words(doc_id, 30))) for doc_id in range(30)]
    docs_df = documents(spark, [*rows, rows[0]]).withColumn(
        "before", F.spark_partition_id()
    )
    deduplicated = (
        drop_near_duplicates(docs_df)
        .withColumn("after", F.spark_partition_id())
        .collect()
    )
    assert sorted(row.doc_id for row in deduplicated) == list(range(30))
    assert len({row.before for row in deduplicated}) > 1
    assert all(row.before == row.after for row in deduplicated if row.doc_id != 0)


def test_min_matches_is_derived_from_miss_rate():
    assert MinHashConfig().min_matches == 79
    assert MinHashConfig(miss_rate=0.01).min_matches == 91
    with pytest.raises(ValueError):
        MinHashConfig(coordinates=4)
