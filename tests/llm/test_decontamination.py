import re
from collections import Counter

import pytest

from lendlake.llm import decontamination
from lendlake.llm.decontamination import ContaminationConfig
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_words,
    table,
)
from tests.support import collect_multiset, collect_dict

QUESTION = generate_words(1, 30)
BENCHMARK_ITEMS = [
    (1, " ".join(QUESTION)),
    (1, " ".join(QUESTION)),
    (10, " ".join(QUESTION[10:25])),
    (2, "Où est, la GARE?"),
    (None, "anonymous item"),
    (3, None),
    (4, "?!"),
]
DOCS = [
    (1, "; ".join(QUESTION).upper()),
    (2, " ".join(QUESTION[:12])),
    (3, " ".join(QUESTION[:13] + generate_words(2, 247))),
    (4, " ".join(QUESTION[:13] + generate_words(2, 248))),
    (5, "(Où est la gare) OÙ est la gare. Anonymous_item!"),
    (6, None),
    (7, ""),
    (8, " ".join(generate_words(3, 200_000) + QUESTION[11:24])),
    (9, "où est la gare"),
    (9, "où est la gare"),
    (9, "another text with that id"),
    (None, "anonymous item"),
]


def extract_normalized_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def compute_expected_overlap(doc_id, text):
    words = extract_normalized_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = extract_normalized_words(item)
        size = min(13, len(item))
        ngrams = {
            tuple(item[i : i + size]) for i in range(len(item) - size + 1) if size
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        tuple(sorted(matched_ids - {None})),
        contaminated,
    )


@pytest.fixture
def items(spark):
    return table(spark, "item_id long, text string", BENCHMARK_ITEMS)


@pytest.mark.parametrize(
    "rule", [ContaminationConfig(), ContaminationConfig(broadcast_hashes=8)]
)
def test_hits_match_brute_force_search(spark, items, rule):
    rows = decontamination.flag_contamination(
        documents(spark, DOCS), items, rule
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated) for r in rows
    ]
    assert Counter(actual) == Counter(compute_expected_overlap(*doc) for doc in DOCS)
    assert_conflicting_columns_preserved(rows)


def test_drops_only_contaminated_documents(spark, items):
    clean_df = decontamination.drop_contaminated(documents(spark, DOCS), items)
    assert collect_multiset(clean_df, "doc_id", "text") == Counter(
        doc for doc in DOCS if not compute_expected_overlap(*doc)[-1]
    )


def test_removes_only_contaminated_spans(spark, items):
    texts = collect_dict(
        decontamination.remove_contaminated_spans(documents(spark, DOCS[:7]), items),
        "doc_id",
        "text",
    )
    remaining_texts = {n: " ".join(generate_words(2, 244 + n)) for n in (3, 4)}
    assert texts == {**dict(DOCS[:7]), 1: "", **remaining_texts, 5: "(OÙ est la gare. "}


def test_empty_benchmark_flags_no_documents(spark, items):
    flagged = decontamination.flag_contamination(
        documents(spark, DOCS[:7]), items.limit(0)
    )
    assert collect_multiset(flagged, "n_hit", "contaminated") == {(0, False): 7}
