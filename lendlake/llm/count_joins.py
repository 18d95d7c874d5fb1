"""Skew-aware joins that sum word or n-gram weights per document from a partitioned lookup table.

Word frequencies are extremely skewed, so a plain join would send the hot keys to a few tasks and
shuffle one row per word. Instead, a bounded set of hot keys is broadcast and summed map-side, a
bounded Bloom filter drops most keys missing from the table, and only the remaining long tail is
joined with the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm import ragged
from lendlake.llm.batches import Columns, replace_column
from lendlake.llm.scratch import ScratchDir, materialize

MAX_HOT_KEYS = 1 << 20

# Maximum Bloom filter size in 64-bit words. Each key sets four bits in a single word.
_BLOOM_FILTER_WORDS = 1 << 20
_BLOOM_FILTER_SHIFTS = (40, 46, 52, 58)


class LookupKeys(NamedTuple):
    """A batch's lookup keys in text order, each key's text index, and each text's token count."""

    keys: np.ndarray
    owners: np.ndarray
    n_tokens: np.ndarray


def sum_weights(
    docs: DataFrame,
    extract_keys: Callable[[pa.Array], LookupKeys],
    lookup: DataFrame,
    weight_columns: Sequence[str],
    max_hot_keys: int = MAX_HOT_KEYS,
    use_bloom_filter: bool = False,
) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and the sum of each of ``weight_columns`` over its keys.

    ``lookup`` must be materialized, with a unique, uniformly distributed ``key`` and an integer
    ``frequency`` that ranks the keys. Missing keys have zero weight. If most keys are missing, set
    ``use_bloom_filter`` to drop them before the shuffle.
    """
    sc = docs.sparkSession.sparkContext
    hot_keys_bc = sc.broadcast(_collect_hot_keys(lookup, weight_columns, max_hot_keys))
    bloom_filter_bc = sc.broadcast(
        _build_bloom_filter(lookup) if use_bloom_filter else None
    )

    def scan_batch(texts: pa.Array) -> Columns:
        keys, text_indices, n_tokens = extract_keys(texts)
        hot_index, hot_weights = hot_keys_bc.value
        slots = hot_index.get_indexer(keys)
        tail = np.flatnonzero(slots < 0)
        if use_bloom_filter:
            tail = tail[_might_contain(bloom_filter_bc.value, keys[tail])]
        return {
            "n_tokens": n_tokens,
            "tail": ragged.to_lists(
                keys[tail], np.bincount(text_indices[tail], minlength=len(texts))
            ),
            **{
                name: np.bincount(text_indices, hot_weights[name][slots], len(texts))
                for name in weight_columns
            },
        }

    schema = ", ".join(
        ["n_tokens long", "tail array<long>", *(f"{w} double" for w in weight_columns)]
    )
    with ScratchDir(docs.sparkSession) as scratch:
        scanned = replace_column(docs, "text", scan_batch, schema)
        scanned = scratch.table(
            scanned.withColumn("row", F.monotonically_increasing_id())
        )
        tail_sums = (
            scanned.select("row", F.explode("tail").alias("key"))
            .join(lookup, "key")
            .groupBy("row")
            .agg(
                F.struct(*(F.sum(name).alias(name) for name in weight_columns)).alias(
                    "tail"
                )
            )
        )
        totals = {
            w: F.col(w) + F.coalesce(F.col("tail")[w], F.lit(0.0))
            for w in weight_columns
        }
        joined = scanned.drop("tail").join(tail_sums, "row", "left")
        return materialize(joined.withColumns(totals).drop("row", "tail"))


def _collect_hot_keys(
    lookup: DataFrame, weight_columns: Sequence[str], limit: int
) -> tuple[pd.Index, dict]:
    """Collect roughly the top ``limit`` keys and their weights, plus a trailing zero for misses."""
    histogram = lookup.groupBy("frequency").count().orderBy(F.desc("frequency"))
    is_hot, remaining = F.lit(True), limit
    for frequency, n_keys in histogram.take(limit + 1):
        if n_keys > remaining:
            is_sampled = (F.col("frequency") == frequency) & (
                F.pmod("key", n_keys) < remaining
            )
            is_hot = (F.col("frequency") > frequency) | is_sampled
            break
        remaining -= n_keys
    hot_rows = lookup.filter(is_hot).select("key", *weight_columns).toArrow()
    hot_weights = {
        name: np.append(hot_rows[name].to_numpy(), 0.0) for name in weight_columns
    }
    return pd.Index(hot_rows["key"].to_numpy()), hot_weights


def _build_bloom_filter(lookup: DataFrame) -> np.ndarray:
    bitset = np.zeros(
        min(_BLOOM_FILTER_WORDS, 1 << (lookup.count() // 4).bit_length()), np.int64
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {n}) & 63))" for n in _BLOOM_FILTER_SHIFTS
    )
    word_index = F.col("key").bitwiseAND(len(bitset) - 1).alias("cell")
    word_masks = (
        lookup.groupBy(word_index)
        .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    bitset[word_masks["cell"].to_numpy()] = word_masks["bits"].to_numpy()
    return bitset


def _might_contain(bitset: np.ndarray, keys: np.ndarray) -> np.ndarray:
    masks = np.bitwise_or.reduce(
        [1 << ((keys >> shift) & 63) for shift in _BLOOM_FILTER_SHIFTS]
    )
    return bitset[keys & (len(bitset) - 1)] & masks == masks
