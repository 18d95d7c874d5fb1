import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendlake.llm.lattice import Lattice, SubwordModel
from lendlake.llm.likelihood import score_documents
from tests.llm.corpus import documents, split_words

MODEL = SubwordModel.from_scores(
    {
        b" ": -2,
        b"a": -1,
        b"b": -2,
        b" a": -1,
        b"ab": -3,
        b"aba": -2,
        b" bb": -4,
        "é".encode(): -3,
    }
)


def enumerate_segmentations(model, text):
    """Yield ``(probability, piece IDs)`` for every segmentation of ``text``."""
    if not text:
        yield 1.0, []
    for piece_id, piece in enumerate(model.pieces):
        if text.startswith(piece):
            for prob, suffix_ids in enumerate_segmentations(model, text[len(piece) :]):
                yield prob * math.exp(model.log_probabilities[piece_id]), [
                    piece_id,
                    *suffix_ids,
                ]


def expected_counts(model, words):
    counts = np.zeros(len(model.pieces))
    for word in words:
        segmentations = list(enumerate_segmentations(model, f" {word}".encode()))
        for prob, piece_ids in segmentations:
            np.add.at(counts, piece_ids, prob / sum(prob for prob, _ in segmentations))
    return counts


@settings(deadline=None, max_examples=50)
@given(st.lists(st.text("abéz", min_size=1, max_size=6), min_size=1, max_size=4))
def test_lattice_sums_over_all_segmentations(words):
    lattice = Lattice(MODEL, pa.array(words))
    word_probs = [
        sum(p for p, _ in enumerate_segmentations(MODEL, f" {word}".encode()))
        for word in words
    ]
    assert lattice.log_probabilities() == pytest.approx(np.log(word_probs))
    counts = lattice.expected_counts(np.ones(len(words)))
    assert counts == pytest.approx(expected_counts(MODEL, words))


def test_long_word_probability_is_product_of_segment_probabilities():
    lattice = Lattice(MODEL, pa.array(["zabab" * 200_000]))
    space_prob, segment_prob = (
        sum(p for p, _ in enumerate_segmentations(MODEL, text))
        for text in (b" ", b"zabab")
    )
    expected = math.log(space_prob) + 200_000 * math.log(segment_prob)
    assert lattice.log_probabilities() == pytest.approx([expected])
    total_bytes = lattice.expected_counts(np.array([3])) @ [*map(len, MODEL.pieces)]
    assert total_bytes == pytest.approx(3 * 1_000_001)


def test_document_scores_match_brute_force_enumeration(spark):
    rows = [
        (1, "Aba ab\n bb"),
        *[(2, "ab é ab")] * 2,
        (3, None),
        (None, "b"),
        (8, "ab zÉ"),
    ]
    train_docs = [split_words(text, lower=True) for doc_id, text in rows if doc_id != 8]
    counts = Counter(token for words in train_docs for token in [*words, " end"])
    model = MODEL.reweighted(
        expected_counts(MODEL, sum(train_docs, [])), len(train_docs)
    )
    assert np.exp([*model.log_probabilities, model.log_end]).sum() == pytest.approx(1)

    scored_df = score_documents(
        documents(spark, rows), MODEL, F.col("doc_id") > 5, 1, hot_words=2
    )
    results = scored_df.collect()
    assert Counter(row.doc_id for row in results) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in results:
        words = split_words(dict(rows)[row.doc_id], lower=True)
        token_counts = [counts[token] for token in [*words, " end"]]
        base_score = sum(
            math.log10((c + 0.5) / (counts.total() + (len(counts) + 1) / 2))
            for c in token_counts
        )
        encoded = "".join(f" {word}" for word in words).encode()
        prob = sum(p for p, _ in enumerate_segmentations(model, encoded)) * math.exp(
            model.log_end
        )
        assert row[1:5] == (
            row.doc_id == 8,
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
        )
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, math.log10(prob))
        )


def test_long_texts_and_words_score_exactly_without_training(spark):
    rows = [(1, "z " * 300_000), (2, "z" * 70_000), (3, "")]
    scored_df = score_documents(
        documents(spark, rows), MODEL, F.lit(True), passes=0
    ).orderBy("doc_id")
    space_logp, letter_logp = (
        MODEL.log_probabilities[MODEL.pieces.index(p)] for p in (b" ", b"z")
    )
    log_probs = np.array(
        [300_000 * (space_logp + letter_logp), space_logp + 70_000 * letter_logp, 0]
    )
    results = scored_df.collect()
    assert [row.score for row in results] == pytest.approx(log_probs / math.log(10))
    assert {(row.n_known, row.train_tokens) for row in results} == {(0, 0)}


def test_rejects_pieces_that_cross_word_boundaries():
    with pytest.raises(ValueError, match="across words"):
        SubwordModel.from_scores({b" of the": -1.0})
