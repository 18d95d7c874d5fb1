import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lendlake.llm.substrings import (
    SubstringDedupConfig,
    find_duplicate_spans,
    remove_duplicate_spans,
)
from lendlake.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_words,
    table,
    split_words,
)
from tests.support import collect_multiset

PASSAGE = st.lists(st.integers(0, 2), max_size=20)


def longest_known_suffix(words, known_passages):
    text = "".join(map(str, words))
    passages = ["".join(map(str, passage)) for passage in known_passages]
    return max(
        n
        for n in range(len(text) + 1)
        if any(text[len(text) - n :] in p for p in passages)
    )


@given(st.lists(PASSAGE, max_size=4), PASSAGE)
def test_matching_statistics_agree_with_brute_force(passages, query):
    automaton = SuffixAutomaton()
    for index, passage in enumerate(passages):
        assert automaton.add(passage) == [
            longest_known_suffix(passage[: end + 1], [*passages[:index], passage[:end]])
            for end in range(len(passage))
        ]
    assert automaton.matching_statistics(query) == [
        longest_known_suffix(query[: end + 1], [[], *passages])
        for end in range(len(query))
    ]


def compute_expected_retained_words(rows, window_size):
    seen, retained_words = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(ngram)
        retained_words[doc_id] = tuple(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
    return Counter((doc_id, retained_words[doc_id]) for doc_id, _ in rows)


def make_overlapping_documents():
    """Build documents from shared passages, repeating patterns and a small vocabulary, plus edge cases."""
    rng = random.Random(1)
    sources = [
        generate_words(1, 300),
        generate_words(2, 300, vocabulary=3),
        ["a"] * 300,
        ["a", "b", "É"] * 100,
    ]
    texts = []
    for doc_index in range(120):
        words = []
        for _ in range(rng.randrange(1, 5)):
            start = rng.randrange(250)
            words += rng.choice(sources)[start : start + rng.randrange(70)]
            words += generate_words(
                rng.randrange(10**9), rng.randrange(8), vocabulary=20
            )
        texts.append("".join(word + rng.choice([" ", "\n", " \t"]) for word in words))
    texts += [" ".join(sources[0])] * 60 + [
        None,
        "",
        " \n ",
        " ".join(generate_words(3, 30_000) * 2),
    ]
    rng.shuffle(texts)
    duplicated_row = (-5, " ".join(generate_words(4, 60)))
    return [
        *enumerate(texts),
        duplicated_row,
        duplicated_row,
        (7, texts[7]),
        (None, duplicated_row[1] + " more"),
    ]


@pytest.mark.parametrize(
    "rule",
    [
        SubstringDedupConfig(),
        SubstringDedupConfig(
            window=7, shard_windows=16, broadcast_words=100, task_readers=10
        ),
        SubstringDedupConfig(window=2, broadcast_words=0),
    ],
)
def test_retained_words_match_brute_force(spark, rule):
    rows = make_overlapping_documents()
    result = remove_duplicate_spans(documents(spark, rows), rule).collect()
    actual = Counter((row.doc_id, tuple(split_words(row.text))) for row in result)
    assert actual == compute_expected_retained_words(rows, rule.window)
    assert_conflicting_columns_preserved(result)


def test_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    rows = [
        (1, "a b c d e f", 11),
        (2, " x\na b c  d e f\ny\t😀 b c d", 0),
        (3, "c d e", 5),
        (4, "A b c", None),
        (5, None, None),
        (6, "", 0),
    ]
    docs_df = table(spark, "doc_id long, text string, n_chars int", rows)
    config = SubstringDedupConfig(window=3)
    spans = (
        find_duplicate_spans(docs_df, config)
        .drop("text_hash")
        .orderBy("doc_id")
        .collect()
    )
    assert [*map(tuple, spans)] == [(2, 12, 9, [1, 9], [7, 12]), (3, 3, 3, [0], [3])]
    expected = [rows[0], (2, " x\ny\t😀 ", 7), *rows[3:]]
    assert collect_multiset(
        remove_duplicate_spans(docs_df, config, drop_emptied=True)
    ) == Counter(expected)
