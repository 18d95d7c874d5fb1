"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from lendlake.llm import ragged


class TokenizedBatch:
    """A batch of texts split on ASCII whitespace into a flat, dictionary-encoded array of words.

    ``vocabulary`` holds the distinct words, ``codes`` the vocabulary index of each word, and
    ``sizes`` the word count of each text (0 for null). ``lower`` lowercases ASCII letters only.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        token_lists = pc.ascii_split_whitespace(
            pc.ascii_lower(texts) if lower else texts
        )
        tokens = token_lists.flatten()
        is_nonempty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_nonempty).dictionary_encode()
        text_indices = ragged.parent_indices(
            token_lists.value_lengths().fill_null(0).to_numpy()
        )
        self.vocabulary = encoded.dictionary.cast(pa.binary())
        self.codes = encoded.indices.to_numpy()
        self.sizes = np.bincount(text_indices[is_nonempty], minlength=len(texts))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        return hash_words(self.vocabulary)[self.codes]

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of every word within its text."""
        return ragged.ranges(0, self.sizes)

    def grams(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each word, truncated at the start of its text."""
        return next(islice(iter_ngram_hashes(self.hashes, self.positions), n - 1, None))


def hash_words(words: pa.BinaryArray) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across processes."""
    values = words.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


def iter_ngram_hashes(
    hashes: np.ndarray, positions: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield hashes of the n-grams ending at each word for n = 1, 2, ..., within text boundaries."""
    text_starts = np.flatnonzero(positions == 0)
    ngram_hashes = hashes
    while True:
        yield ngram_hashes
        ngram_hashes = np.roll(ngram_hashes, 1)
        ngram_hashes[text_starts] = 0
        ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
        ngram_hashes ^= ngram_hashes >> np.uint64(32)
        ngram_hashes += hashes
