import json
import random
from collections import Counter
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendlake.llm import bpe
from lendlake.llm.queries import WORD_TOKENIZER, tokenizer_path
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_words,
    table,
)
from tests.support import collect_multiset

BYTE_TOKENIZER = "byte_bpe_50k.json"
EDGE_CASE_STRINGS = [
    " ",
    "  ",
    "\n",
    "\xa0",
    " ",
    "\x1c",
    "\x85",
    "\0",
    "'s",
    "'LL",
    "ΑΣ",
    "İ",
    "é",
    "́",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|startoftext|>",
    "</w>",
    "12",
    "the",
    "...",
    "😀",
]


@cache
def both(name):
    path = tokenizer_path(name)
    return bpe.Tokenizer.from_file(path), tokenizers.Tokenizer.from_file(path)


def assert_matches_reference_tokenizer(name, texts):
    tokenizer, reference = both(name)
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == [
        reference.decode(row, False) for row in expected
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text()).map("".join)
    )
)
def test_encode_and_decode_match_reference_for_arbitrary_text(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_long_word_encoding_matches_reference(name):
    letters = "".join(random.Random(1).choices("etaoinshré", k=50_000))
    assert_matches_reference_tokenizer(
        name, ["a" * 50_001, letters, "!" * 9999, "ab" * 20_000]
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_latin_character_tokenization_matches_reference(name):
    texts = [
        f"a{c}b {c}{c} 1{c}. '{c} {c}'S a{c}{c} a{c}\n\nb"
        for c in map(chr, range(0x180))
    ]
    assert_matches_reference_tokenizer(name, texts)


@given(
    st.lists(st.tuples(st.integers(0), st.integers(0))),
    st.text("ab", min_size=1, max_size=40),
)
def test_backtracking_matches_naive_bpe_for_any_vocabulary(index_pairs, piece):
    tokens, merges = ["a", "b"], []
    for index_pair in index_pairs:
        pair = tuple(tokens[index % len(tokens)] for index in index_pair)
        if "".join(pair) not in tokens and len("".join(pair)) < 12:
            tokens.append("".join(pair))
            merges.append(pair)
    parts = list(piece)
    while ranked := [
        (merges.index(p), i) for i, p in enumerate(pairwise(parts)) if p in merges
    ]:
        _, i = min(ranked)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    encoder = bpe.BacktrackingEncoder(
        {text: n for n, text in enumerate(tokens)}, merges
    )
    assert [tokens[token_id] for token_id in encoder.encode(piece)] == parts


def test_encode_decode_round_trip_preserves_documents(spark):
    tokenizer, _ = both(BYTE_TOKENIZER)
    rows = [(1, " Ça  va?\n")] * 2 + [
        (None, ""),
        (2, None),
        (3, " ".join(generate_words(1, 10**6))),
    ]
    encoded = bpe.encode(documents(spark, rows).withColumn("IDS", F.lit(0)), tokenizer)
    decoded = bpe.decode(encoded, tokenizer).collect()
    assert Counter((r.doc_id, r.text) for r in decoded) == Counter(
        (n, t or "") for n, t in rows
    )
    assert_conflicting_columns_preserved(decoded)


def test_decode_handles_nulls_unknown_ids_and_invalid_utf8(spark):
    tokenizer, reference = both(BYTE_TOKENIZER)
    partial_utf8_id = reference.token_to_id("Ã")
    rows = [(None,), ([],), ([64, None, -7, 10**6, 65],), ([partial_utf8_id],)]
    texts = collect_multiset(
        bpe.decode(table(spark, "ids array<int>", rows), tokenizer)
    )
    assert texts == {("",): 2, ("ab",): 1, ("�",): 1}


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(
        Path(tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="plain merges"):
        bpe.Tokenizer(json.dumps(config))
