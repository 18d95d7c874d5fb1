"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) as a partitioned table.

Each text is split into case-sensitive words and padded with start and end markers; the words and
the end marker are its tokens. Each order interpolates its discounted counts with the order below::

    p(word | context) = (count - discount) / total + backoff(context) * p(word | shorter context)

The table stores one weight per n-gram seen in training: the log ratio of its probability to its
backed-off probability, plus the log of its own backoff weight as a context. A text's log
probability is then a constant per token plus the weights of the n-grams it contains, so scoring is
one join and an order-independent sum. N-grams are keyed by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm import count_joins, ragged
from lendlake.llm.batches import Columns, map_batches
from lendlake.llm.scratch import ScratchDir, materialize
from lendlake.llm.words import TokenizedBatch, iter_ngram_hashes, hash_words
from lendlake.operators.sets import union_all

# Discounts for counts of 1, 2 and 3+, used if the corpus is too small or regular to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Words never contain spaces, so they cannot be mistaken for these markers.
_START, _END = hash_words(pa.array([b" start", b" end"]))


@dataclass(frozen=True)
class KneserNeyModel:
    """N-gram ``weights`` (``key``, ``frequency``, ``weight``) and the OOV word log probability."""

    order: int
    weights: DataFrame
    log_unknown: float

    def perplexities(
        self, docs: DataFrame, max_hot_keys: int = count_joins.MAX_HOT_KEYS
    ) -> DataFrame:
        """Replace ``text`` with ``n_tokens`` and ``perplexity``, treating null text as empty."""
        passthrough = F.struct("*").dropFields("text", "n_tokens", "perplexity")
        packed = docs.select(passthrough.alias("others"), "text")
        extract_keys = partial(_build_lookup_keys, order=self.order)
        sums = count_joins.sum_weights(
            packed, extract_keys, self.weights, ["weight"], max_hot_keys, True
        )
        perplexity = F.exp(-self.log_unknown - F.col("weight") / F.col("n_tokens"))
        return sums.select("others.*", "n_tokens", perplexity.alias("perplexity"))


def train(docs: DataFrame, order: int = 3) -> KneserNeyModel:
    """Train the model on the ``text`` column. With no rows, every token has probability 1."""
    with ScratchDir(docs.sparkSession) as scratch:
        with ScratchDir(docs.sparkSession) as staging:
            ngrams = scratch.table(
                _adjust_counts(staging.table(_count_ngrams(docs, order)))
            )
        capped_count = F.least("count", F.lit(5))
        counts_of_counts = {
            (n, c): size
            for n, c, size in ngrams.groupBy("n", capped_count).count().collect()
        }
        ngrams = ngrams.withColumn("discount", _discount_expr(counts_of_counts, order))
        total = F.sum("count")
        backoff = (F.sum("discount") / total).alias("backoff")
        contexts = scratch.table(
            ngrams.groupBy("n", "context").agg(total.alias("total"), backoff)
        )

        # Unigrams back off to a uniform distribution over the vocabulary plus one unknown token.
        uniform_prob = 1 / (
            1 + sum(size for (n, _), size in counts_of_counts.items() if n == 1)
        )
        estimates_by_order = []
        for n in range(1, order + 1):
            order_ngrams, order_contexts = (
                df.filter(F.col("n") == n) for df in (ngrams, contexts)
            )
            if estimates_by_order:
                lower_order = (
                    estimates_by_order[-1]
                    .select("key", "probability")
                    .toDF("suffix", "lower")
                )
                order_ngrams = order_ngrams.join(lower_order, "suffix")
            else:
                order_ngrams = order_ngrams.withColumn("lower", F.lit(uniform_prob))
            estimates_by_order.append(
                scratch.table(
                    _interpolate(order_ngrams.join(order_contexts, ["n", "context"]))
                )
            )

        empty_context = contexts.filter(F.col("n") == 1).first()
        backoff_weights = contexts.filter(F.col("n") > 1).select(
            F.col("context").alias("key"),
            F.col("total").alias("frequency"),
            (F.col("n") - 1).alias("n"),
            F.log("backoff").alias("weight"),
        )
        # Break frequency ties in favour of shorter n-grams, which are more likely to recur.
        rank = (F.col("frequency") + 1) * order - F.col("n")
        weights = (
            union_all([*estimates_by_order, backoff_weights])
            .groupBy("key")
            .agg(F.max(rank).alias("frequency"), F.sum("weight").alias("weight"))
        )
        return KneserNeyModel(
            order,
            materialize(weights),
            math.log(empty_context.backoff * uniform_prob) if empty_context else 0.0,
        )


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate one order's three discounts from the number of n-grams with counts 1 to 4."""
    counts_of_counts = (n1, n2, n3, n4)
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    ratio = n1 / (n1 + 2 * n2)
    estimates = tuple(
        c - (c + 1) * ratio * counts_of_counts[c] / counts_of_counts[c - 1]
        for c in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Columns:
        ngrams, positions, _ = _build_ngram_matrix(batch["text"], order)
        # The start marker is only used as context and is not counted as a unigram.
        ends, columns = np.nonzero(positions[:, None] >= np.arange(order).clip(1))
        occurrences = ngrams[ends, columns]
        keys, first_indices, frequency = np.unique(
            occurrences, return_index=True, return_counts=True
        )
        ends = ends[first_indices]
        n = columns[first_indices] + 1
        return {
            "key": keys,
            "n": n,
            "context": np.where(n > 1, ngrams[ends - 1, n - 2], 0),
            "suffix": np.where(n > 1, ngrams[ends, n - 2], 0),
            "frequency": frequency,
        }

    schema = "key long, n int, context long, suffix long, frequency long"
    partial_counts = map_batches(docs.select("text"), count_batch, schema)
    return (
        partial_counts.groupBy("key", "n", "context", "suffix")
        .sum("frequency")
        .toDF(*partial_counts.columns)
    )


def _adjust_counts(ngrams: DataFrame) -> DataFrame:
    """Add each n-gram's continuation ``count``, the number of distinct words that precede it.

    Highest-order n-grams and those beginning with the start marker fall back to raw frequency.
    """
    continuation_counts = (
        ngrams.filter(F.col("n") > 1).groupBy(F.col("suffix").alias("key")).count()
    )
    return ngrams.join(continuation_counts, "key", "left").withColumn(
        "count", F.coalesce("count", "frequency")
    )


def _discount_expr(
    counts_of_counts: Mapping[tuple[int, int], int], order: int
) -> Column:
    discounts_by_order = [
        list(
            estimate_discounts(
                *(counts_of_counts.get((n, count), 0) for count in (1, 2, 3, 4))
            )
        )
        for n in range(1, order + 1)
    ]
    return F.lit(discounts_by_order)[F.col("n") - 1][F.least("count", F.lit(3)) - 1]


def _interpolate(ngrams: DataFrame) -> DataFrame:
    backoff_prob = F.col("backoff") * F.col("lower")
    probability = (F.col("count") - F.col("discount")) / F.col("total") + backoff_prob
    log_ratio = F.log(probability / backoff_prob)
    estimates = probability.alias("probability"), log_ratio.alias("weight")
    return ngrams.select("key", "n", "frequency", *estimates)


def _build_lookup_keys(texts: pa.Array, order: int) -> count_joins.LookupKeys:
    ngrams, positions, sizes = _build_ngram_matrix(texts, order)
    is_complete = positions[:, None] >= np.arange(order)
    text_indices = np.repeat(
        ragged.parent_indices(sizes), np.minimum(positions + 1, order)
    )
    return count_joins.LookupKeys(ngrams[is_complete], text_indices, sizes - 1)


def _build_ngram_matrix(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram keys ending at each word or marker, its position, and padded text sizes."""
    words = TokenizedBatch(texts)
    sizes = words.sizes + 2
    starts = ragged.offsets(sizes)[:-1]
    padded = np.full(sizes.sum(), _END)
    padded[starts] = _START
    padded[ragged.ranges(starts + 1, words.sizes)] = words.hashes
    positions = ragged.ranges(0, sizes)
    ngrams = np.column_stack([*islice(iter_ngram_hashes(padded, positions), order)])
    return ngrams.view(np.int64), positions, sizes
