"""Tests for the corpus queries and pipeline, using sample and empty tables."""

import hashlib
from collections import Counter

import pytest
import tokenizers

import corpus_pipeline
from lendlake.llm import queries
from lendlake.sources.folders import get_table_path
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_words,
    table,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    collect_dict,
    get_sample_data_path,
    make_df,
)

WITH_SQL = [
    "archived_pages",
    "near_duplicate_documents",
    "url_verdicts",
    "repeated_substrings",
    "benchmark_overlap",
]
STANDALONE_QUERIES = [
    "archived_pages",
    "lattice_scores",
    "hilbert_shards",
    "near_duplicate_embeddings",
    "url_verdicts",
]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        queries.tokenizer_path(queries.WORD_TOKENIZER)
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, sample, name):
    sql = getattr(queries, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(queries, name)(spark, sample), sql, sample)


@pytest.mark.parametrize("name", STANDALONE_QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty, name):
    assert getattr(queries, name)(spark, empty).collect() == []


def test_pipeline_returns_no_rows_for_empty_tables(spark, empty):
    assert corpus_pipeline.run(spark, empty).collect() == []


def test_queries_preserve_row_count_for_all_null_tables(spark, sample, tmp_path):
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        schema = queries.read_table(spark, sample, name).schema
        make_df(spark, schema, {}, {}).write.parquet(get_table_path(tmp_path, name))
    for name in sorted(
        {*WITH_SQL, *STANDALONE_QUERIES, "quality_verdicts", "token_digests"}
    ):
        assert len(getattr(queries, name)(spark, str(tmp_path)).collect()) == 2, name


def test_token_digests_match_tokenizers_library(spark, library):
    def compute_digests(doc_id, text):
        ids = library.encode(text, add_special_tokens=False).ids
        texts = (
            " ".join(map(str, ids)),
            library.decode(ids, skip_special_tokens=False),
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    folder = get_sample_data_path("sf0.001")
    texts = collect_dict(
        queries.read_table(spark, folder, "documents"), "doc_id", "text"
    )
    assert collect_multiset(queries.token_digests(spark, folder)) == Counter(
        map(compute_digests, texts, texts.values())
    )


def test_pipeline_applies_every_stage(spark, library, tmp_path):
    def make_text(seed, length=200):
        return " ".join(generate_words(seed, length, vocabulary=30))

    benchmark_text = make_text(100, 15)
    texts = {n: make_text(n) for n in range(20)}
    # Rare words in the documents labelled high quality raise the cutoff well above the regular documents.
    texts |= {
        n: " ".join([*generate_words(-n, 10, vocabulary=10**9), make_text(n)])
        for n in range(20, 60)
    }
    dirty_texts = {
        60: make_text(60).upper(),
        61: None,
        62: texts[1] + " w1",
        63: f"{make_text(63)}\n{make_text(2, 60)}",
        64: f"{make_text(64, 100)} {benchmark_text}",
        65: make_text(3, 100),
    }
    rows = [
        (n, body, "en")
        for n, body in [*texts.items(), *dirty_texts.items(), (0, texts[0])]
    ]
    inputs = {
        "documents": with_conflicting_columns(
            table(spark, "doc_id long, text string, lang string", rows)
        ),
        "labels": spark.range(20, 60).selectExpr(
            "id AS doc_id", "1 AS quality", "0 AS toxic"
        ),
        "benchmark": table(spark, "item_id long, text string", [(1, benchmark_text)]),
    }
    for name, df in inputs.items():
        df.write.parquet(get_table_path(tmp_path, name))

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((row.doc_id, row.ids) for row in result) == [
        (n, library.encode(body, add_special_tokens=False).ids)
        for n, body in (texts | {63: make_text(63)}).items()
    ]
    assert_conflicting_columns_preserved(result)
