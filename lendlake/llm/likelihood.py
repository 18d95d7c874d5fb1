"""Score documents by their marginal likelihood under a subword model.

Pieces never cross word boundaries, so a document's lattice is the concatenation of its word
lattices, and its probability is the product of the word probabilities. Each distinct word in the
corpus therefore only needs to be scored once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm import count_joins, ragged
from lendlake.llm.batches import Columns, map_batches, replace_column
from lendlake.llm.lattice import Lattice, SubwordModel
from lendlake.llm.scratch import ScratchDir
from lendlake.llm.words import TokenizedBatch, hash_words


def score_documents(
    docs: DataFrame,
    model: SubwordModel,
    held_out: Column,
    passes: int = 2,
    hot_words: int = count_joins.MAX_HOT_KEYS,
) -> DataFrame:
    """Score each document's full ``text``, training on rows where ``held_out`` is false or null.

    A-Z is lower-cased, and each text is tokenized into words plus one end-of-text token. Returns
    one row per input row, including duplicates, with ``doc_id``, ``held_out``, ``n_tokens`` and:

    * ``score``: the log10 probability of the text, marginalised over all segmentations under
      ``model``. The vocabulary is fixed. Its probabilities are first fitted to the training rows
      with ``passes`` iterations of expectation maximisation (EM); 0 leaves them unchanged.
    * ``base_score``: the baseline log10 probability under a word-level unigram model with add-0.5
      smoothing and a single bucket for all out-of-vocabulary tokens.
    * ``n_known``: the number of the document's tokens that occur in the training set.
    * ``train_tokens``: the total number of tokens in the training set.

    A null or empty text has only the end-of-text token. Both models support an empty training set.
    Empty input returns no rows, and other columns are ignored.
    """
    df = docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"
    )
    n_train_docs = df.filter(~F.col("held_out")).count()
    with ScratchDir(docs.sparkSession) as scratch:
        word_counts = scratch.table(_count_words(df))
        train_words = word_counts.filter(F.col("count") > 0)
        n_train_tokens, vocab_size = train_words.agg(
            F.sum("count"), F.count("*")
        ).first()
        n_train_tokens, vocab_size = (
            n_train_tokens or 0
        ) + n_train_docs, vocab_size + (n_train_docs > 0)
        for _ in range(passes):
            model = model.reweighted(_expected_counts(train_words, model), n_train_docs)
        weights = scratch.table(_compute_word_weights(word_counts, model))
        sums = count_joins.sum_weights(
            df, _build_lookup_keys, weights, ["known", "base", "marginal"], hot_words
        )

    log_total = math.log10(n_train_tokens + 0.5 * (vocab_size + 1))
    base_score = (
        F.col("base") + math.log10(n_train_docs + 0.5) - F.col("n_tokens") * log_total
    )
    return sums.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known").cast("long") + int(n_train_docs > 0)).alias("n_known"),
        F.lit(n_train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        ((F.col("marginal") + model.log_end) / math.log(10)).alias("score"),
    )


def _count_words(df: DataFrame) -> DataFrame:
    """Return each distinct ``word`` with its corpus ``frequency`` and training-set ``count``."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        words = TokenizedBatch(batch["text"], lower=True)
        held_out = np.repeat(
            batch["held_out"].to_numpy(zero_copy_only=False), words.sizes
        )
        return {
            "word": words.vocabulary,
            "frequency": np.bincount(words.codes),
            "count": np.bincount(
                words.codes[~held_out], minlength=len(words.vocabulary)
            ),
        }

    partial_counts = map_batches(
        df.drop("doc_id"), count_batch, "word binary, frequency long, count long"
    )
    return (
        partial_counts.groupBy("word")
        .sum("frequency", "count")
        .toDF(*partial_counts.columns)
    )


def _expected_counts(words: DataFrame, model: SubwordModel) -> np.ndarray:
    broadcast_model = words.sparkSession.sparkContext.broadcast(model)

    def run_e_step(batch: pa.RecordBatch) -> Columns:
        counts = Lattice(broadcast_model.value, batch["word"]).expected_counts(
            batch["count"].to_numpy()
        )
        return {"piece": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts = map_batches(
        words.select("word", "count"), run_e_step, "piece long, count double"
    )
    piece_ids, counts = partial_counts.groupBy("piece").sum("count").toArrow().columns
    return np.bincount(piece_ids.to_numpy(), counts.to_numpy(), len(model.pieces))


def _compute_word_weights(words: DataFrame, model: SubwordModel) -> DataFrame:
    broadcast_model = words.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.Array) -> Columns:
        marginals = Lattice(broadcast_model.value, batch).log_probabilities()
        return {"key": hash_words(batch).view(np.int64), "marginal": marginals}

    return replace_column(
        words, "word", score_batch, "key long, marginal double"
    ).withColumns(
        {
            "known": (F.col("count") > 0).cast("double"),
            "base": F.log10(F.col("count") + 0.5),
        }
    )


def _build_lookup_keys(texts: pa.Array) -> count_joins.LookupKeys:
    words = TokenizedBatch(texts, lower=True)
    keys = words.hashes.view(np.int64)
    return count_joins.LookupKeys(
        keys, ragged.parent_indices(words.sizes), words.sizes + 1
    )
