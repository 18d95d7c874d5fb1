"""Predefined queries over a corpus folder, with equivalent reference SQL where possible.

The folder contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as
``<name>.parquet``. Texts and tokens are reported as digests so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm import (
    archive_reader,
    archive_writer,
    bpe,
    decontamination,
    documents,
    likelihood,
    minhash,
    pivots,
    sharding,
    substrings,
    url_filter,
)
from lendlake.llm.lattice import SubwordModel
from lendlake.session import make_scratch_path
from lendlake.sources.folders import get_table_path

WORD_TOKENIZER = "word_bpe_49k.json"
SUBWORD_VOCABULARY = "piece_bpe_32k.model"

SHARDS = 40
SHARD_DIMENSIONS = ("lang", "source", "n_chars")

URL_RULES = (
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)

# Host patterns typical of gambling, adult, drug and ad sites; blocked when no URL rule matches.
UNWANTED_HOSTS = (
    "*casino*",
    "*-bets.*",
    "*porn*",
    "adult-*",
    "*-pills.*",
    "ads.*",
    "ads-*",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of a table in the corpus folder."""
    return spark.read.parquet(get_table_path(folder, name))


def read_trusted_doc_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IDs of documents labelled as high quality and not flagged as toxic."""
    labels = read_table(spark, folder, "labels")
    return labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")


def tokenizer_path(name: str, tokenizer_folder: str | None = None) -> str:
    """Resolve ``name`` in ``tokenizer_folder``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_folder = tokenizer_folder or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_folder, name)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and return each page's record metadata."""
    pages = read_table(spark, folder, "pages")
    manifest = archive_writer.write_archives(
        pages, make_scratch_path(spark, "archives")
    )
    records = archive_reader.read_records(archive_reader.read_index(manifest))
    payload_columns = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    metadata_df = records.withColumns(payload_columns).drop("payload")
    resolved_df = archive_reader.resolve_revisits(metadata_df, *payload_columns)
    return resolved_df.select("page_id", *payload_columns, "record_type", "refers_to")


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM originals
"""


def lattice_scores(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Score each document's likelihood under a subword model, using a 20% holdout split."""
    model = SubwordModel.from_sentencepiece(
        tokenizer_path(SUBWORD_VOCABULARY, tokenizer_folder)
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return likelihood.score_documents(
        read_table(spark, folder, "documents"), model, is_held_out
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using MinHash over four-word shingles."""
    docs = read_table(spark, folder, "documents")
    clusters = minhash.find_near_duplicates(
        docs, minhash.MinHashConfig(shingle_words=4)
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_DOCUMENTS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([words[n : n + 3] FOR n IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.size + y.size - common)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, size
"""


def token_digests(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode and decode each document; report its token count and digests of both results."""
    tokenizer = bpe.Tokenizer.from_file(
        tokenizer_path(WORD_TOKENIZER, tokenizer_folder)
    )
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode(docs, tokenizer, round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.col("ids").cast("array<string>"), " ").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def hilbert_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to shards balanced by row count and return their shard assignments."""
    docs = read_table(spark, folder, "documents")
    output_path = make_scratch_path(spark, "shards")
    sharded_df = sharding.write_shards(
        docs, output_path, SHARD_DIMENSIONS, SHARDS, ties=["doc_id"]
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharded_df.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's neighbour count at cosine similarity >= 0.9, and its cluster."""
    return pivots.find_near_duplicates(read_table(spark, folder, "embeddings"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, matching rule and allow/block verdict."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    fallbacks = [url_filter.Rule("block", host) for host in UNWANTED_HOSTS]
    verdicts = url_filter.judge_urls(pages, URL_RULES, fallbacks=fallbacks)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "fallback")


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES
    ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
    ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
parts AS (
    SELECT page_id, regexp_extract(url, '://([^/?#]*)', 1) AS text,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages),
urls AS (SELECT row_number() OVER () AS n, page_id, {_LOWER_TEXT_SQL} AS host, path FROM parts),
unwanted AS (SELECT unnest({list(UNWANTED_HOSTS)}) AS fallback)
SELECT page_id, u.host, u.path, r.host || r.path AS rule,
       coalesce(verdict, if(fallback IS NULL, 'allow', 'block')) AS verdict, fallback
FROM urls u LEFT JOIN rules r ON suffix('.' || u.host, '.' || r.host) AND prefix(u.path, r.path)
LEFT JOIN unwanted ON r.host IS NULL AND ('.' || u.host) GLOB ('*.' || fallback)
QUALIFY 1 = row_number() OVER (
    PARTITION BY n ORDER BY length(rule) DESC, length(fallback) DESC, fallback)
"""


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate spans of 20+ words; report word counts and a digest of the remainder."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    words = documents.split_words("text", documents.WHITESPACE)
    docs_with_counts = docs.withColumn("n_words", F.size(words).cast("long"))
    return (
        substrings.remove_duplicate_spans(docs_with_counts)
        .withColumn("kept", words)
        .select(
            "doc_id",
            "n_words",
            (F.col("n_words") - F.size("kept")).alias("n_removed"),
            _digest(F.col("kept"), " ").alias("kept_sha256"),
        )
    )


REPEATED_SUBSTRINGS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 18)) AS start,
           unnest([words[n : n + 19] FOR n IN range(1, len(words) - 18)]) AS gram
    FROM texts),
repeats AS (
    SELECT doc_id, start FROM windows
    QUALIFY row_number() OVER (PARTITION BY array_to_string(gram, ' ') ORDER BY doc_id, start) > 1),
removed AS (SELECT doc_id, unnest(range(start, start + 20)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS size, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(size, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that overlap benchmark items, and flag contamination."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    flagged_df = decontamination.flag_contamination(
        docs, read_table(spark, folder, "benchmark")
    )
    return flagged_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.sort_array(F.col("item_ids").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        "contaminated",
    )


_PLAIN_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_PLAIN_WORDS_SQL} AS words FROM documents),
items AS (
    SELECT item_id, {_PLAIN_WORDS_SQL} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item_id, size,
           unnest([words[n : n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS gram
    FROM items WHERE size > 0),
grams AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([words[n : n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS gram
    FROM texts, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
          FROM grams JOIN windows USING (gram))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""


def _digest(parts: Column, separator: str) -> Column:
    return F.sha2(F.array_join(parts, separator), 256)
