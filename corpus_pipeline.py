"""Filter, deduplicate, decontaminate and tokenize a corpus of raw documents.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All but the last preserve the input columns, including any extra ones. Every stage accepts an
empty DataFrame, and texts are always processed in full.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm import bpe, decontamination, minhash, quality, queries, substrings
from lendlake.llm.scratch import ScratchDir, materialize
from lendlake.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with high perplexity for their language, or with null or empty text.

    Documents with the same text and language are kept or dropped together.
    """
    return quality.drop_low_quality(docs, queries.read_trusted_doc_ids(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (80% similarity on five-word shingles).

    Duplicate rows are reduced to one. Null and empty texts are not clustered and are kept.
    """
    return minhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans of 20 or more words, keeping the first occurrence.

    Documents left with no words are dropped, but texts that were already null or empty are kept.
    Duplicate rows have the same spans removed.
    """
    return substrings.remove_duplicate_spans(docs, drop_emptied=True)


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids``, ``n_tokens`` and ``decoded_sha256`` digest.

    Existing columns with these names are overwritten, and any ``decoded`` column is dropped.
    Null or empty text produces no tokens.
    """
    tokenizer = bpe.Tokenizer.from_file(queries.tokenizer_path(queries.WORD_TOKENIZER))
    encoded_df = bpe.encode(docs, tokenizer, round_trip=True)
    summary_cols = {
        "n_tokens": F.size("ids").cast("long"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded_df.withColumns(summary_cols).drop("decoded")


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_copies),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet.

    The final table is written to ``output_path``, which must be a new directory and defaults to
    one under the shared directory.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with ScratchDir(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), output_path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus, arguments.output)
