"""Unigram subword model and a segmentation lattice for computing marginal word probabilities."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from lendlake.llm import ragged

# Byte fallback: out-of-vocabulary bytes get the lowest log score minus this penalty.
_BYTE_PENALTY = 10.0


@dataclass(frozen=True, eq=False)
class SubwordModel:
    """Unigram language model that samples subword pieces independently until end of text.

    Pieces are byte strings, and word-initial pieces start with a space. Log probabilities use the
    natural logarithm.
    """

    pieces: tuple[bytes, ...]
    log_probabilities: np.ndarray
    log_end: float = 0.0

    @classmethod
    def from_scores(cls, scores: Mapping[bytes, float]) -> SubwordModel:
        """Build a normalised model from log scores, with byte fallback to cover any text."""
        if any(b" " in piece.lstrip(b" ") for piece in scores):
            raise ValueError("pieces must not reach across words")
        fallback_score = min(scores.values(), default=0.0) - _BYTE_PENALTY
        all_scores = {bytes([byte]): fallback_score for byte in range(256)} | dict(
            scores
        )
        values = np.array([*all_scores.values()])
        return cls(tuple(all_scores), values - np.logaddexp.reduce(values))

    @classmethod
    def from_sentencepiece(cls, path: str) -> SubwordModel:
        """Load pieces and scores from a local SentencePiece model file.

        Unigram scores are already log probabilities. BPE scores are integers that only rank the
        pieces, so they are converted to probabilities using Zipf's law.
        """
        sp = sentencepiece.SentencePieceProcessor(model_file=path)
        skip_checks = (sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused)
        ids = [
            i
            for i in range(sp.get_piece_size())
            if not any(check(i) for check in skip_checks)
        ]
        scores = np.array([sp.get_score(i) for i in ids])
        if np.array_equal(scores, np.rint(scores)):
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        pieces = (sp.id_to_piece(i).replace("▁", " ").encode() for i in ids)
        return cls.from_scores(dict(zip(pieces, scores)))

    def reweighted(self, piece_counts: np.ndarray, n_texts: int) -> SubwordModel:
        """Return a copy with probabilities re-estimated from piece counts over ``n_texts`` texts.

        The current probabilities act as a prior, with a total pseudocount equal to the vocabulary
        size.
        """
        counts = piece_counts + len(self.pieces) * np.exp(self.log_probabilities)
        log_total = np.log(counts.sum() + n_texts + 1)
        log_end = float(np.log(n_texts + 1) - log_total)
        return replace(
            self, log_probabilities=np.log(counts) - log_total, log_end=log_end
        )

    @cached_property
    def trie(self) -> tuple[pd.Index, np.ndarray]:
        """The vocabulary trie, as a transition index and the piece ID of each node.

        Transition ``n``, encoded as ``parent * 256 + byte``, leads to node ``n``; the root is
        node -1. Non-terminal nodes have a piece ID of -1.
        """
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = -1
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions))
            terminal_nodes.append(node)
        node_to_piece = np.full(len(transitions), -1)
        node_to_piece[terminal_nodes] = np.arange(len(self.pieces))
        return pd.Index([*transitions]), node_to_piece


class Lattice:
    """Segmentation lattice for a batch of words: nodes are byte positions, edges are piece matches.

    A position that no edge spans lies on every segmentation. These cut points split a word into
    independent *sections*, whose probabilities multiply. The forward-backward passes are vectorised
    across sections, advancing one position at a time, and run in log space to avoid underflow on
    long words.
    """

    def __init__(self, model: SubwordModel, words: pa.BinaryArray):
        data, sizes = ragged.unpack(words)
        # Each word has a leading space, its bytes, and an end position with no outgoing edges.
        padded_sizes = sizes + 2
        word_starts = ragged.offsets(padded_sizes)[:-1]
        symbols = np.full(padded_sizes.sum(), -1)
        symbols[word_starts] = ord(" ")
        symbols[ragged.ranges(word_starts + 1, sizes)] = data

        starts, ends, piece_ids = _find_pieces(model, symbols)
        first, last = _find_independent_sections(starts, ends, len(symbols))
        section_ids = np.searchsorted(first, starts, side="right") - 1
        depths = (starts - first[section_ids]).astype(
            np.min_scalar_type((last - first).max())
        )
        by_depth = np.argsort(depths, kind="stable")
        layer_offsets = ragged.offsets(np.bincount(depths)).tolist()
        self._layers = [*map(slice, layer_offsets, layer_offsets[1:])]

        # Offset positions by section ID so that adjacent sections do not share a boundary node.
        self._first, self._last = (pos + np.arange(len(first)) for pos in (first, last))
        self._starts, self._ends = (
            (pos + section_ids)[by_depth] for pos in (starts, ends)
        )
        self._sections = section_ids[by_depth]
        self._pieces = piece_ids[by_depth]
        self._scores = model.log_probabilities[self._pieces]
        self._words = ragged.parent_indices(padded_sizes)[first]
        self._piece_count = len(model.pieces)

    def log_probabilities(self) -> np.ndarray:
        """Return each word's log probability, marginalised over all segmentations."""
        return np.bincount(self._words, self._forward[self._last])

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighting words by ``word_counts``."""
        backward = self._sweep(
            self._last, self._ends, self._starts, reversed(self._layers)
        )
        edge_log_probs = (
            self._forward[self._starts] + self._scores + backward[self._ends]
        )
        edge_counts = np.exp(edge_log_probs - self._forward[self._last][self._sections])
        edge_counts *= word_counts[self._words][self._sections]
        return np.bincount(self._pieces, edge_counts, self._piece_count)

    @cached_property
    def _forward(self) -> np.ndarray:
        return self._sweep(self._first, self._starts, self._ends, self._layers)

    def _sweep(self, start_nodes, src, dst, layers) -> np.ndarray:
        log_probs = np.full(self._last[-1] + 1, -np.inf)
        log_probs[start_nodes] = 0.0
        for layer in layers:
            np.logaddexp.at(
                log_probs, dst[layer], log_probs[src[layer]] + self._scores[layer]
            )
        return log_probs


def _find_pieces(model: SubwordModel, symbols: np.ndarray) -> list[np.ndarray]:
    """Return edge starts, ends and piece IDs by traversing the trie from all positions at once."""
    transitions, node_to_piece = model.trie
    starts = np.flatnonzero(symbols >= 0)
    nodes = np.full(len(starts), -1)
    edges, length = [], 0
    while len(starts):
        next_symbols = symbols[starts + length]
        nodes = transitions.get_indexer(nodes * 256 + next_symbols)
        is_active = (nodes >= 0) & (next_symbols >= 0)
        starts = starts[is_active]
        nodes = nodes[is_active]
        length = length + 1
        piece_ids = node_to_piece[nodes]
        match_starts = starts[piece_ids >= 0]
        edges.append((match_starts, match_starts + length, piece_ids[piece_ids >= 0]))
    return [np.concatenate(column) for column in zip(*edges)]


def _find_independent_sections(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Return each section's first and last position, splitting at positions that no edge spans."""
    out_degree, in_degree = (np.bincount(pos, minlength=size) for pos in (starts, ends))
    is_cut = np.cumsum(out_degree - in_degree) == out_degree
    return np.flatnonzero(is_cut & (out_degree > 0)), np.flatnonzero(
        is_cut & (in_degree > 0)
    )
