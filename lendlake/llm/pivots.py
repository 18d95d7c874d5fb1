"""Near-duplicate embedding detection using a pivot-permutation index.

Similar vectors rank a set of reference points, the *pivots*, in nearly the same order by distance.
Each vector is encoded as a permutation of its nearest pivots, nearest first, and added to the
posting lists of the first few. Vectors that share a posting list and have enough pivots in common
become candidates, which are verified by cosine similarity.

Posting lists store int8-quantized vectors. The quantization error is bounded, so these codes prune
most candidates without losing a true match; full vectors are fetched only for the remainder.

Identical vectors are indexed once. Long posting lists are split into blocks and compared tile by
tile, and tasks return link counts and components rather than pairs. No posting lists or candidates
are dropped.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm import clusters, ragged
from lendlake.llm.batches import Columns, replace_column
from lendlake.llm.scratch import ScratchDir
from lendlake.operators.graphs import connected_components

# Maximum element counts for the broadcast pivot matrix and for each vector-pivot similarity matrix.
_PIVOT_CELLS = 1 << 24
_SCORE_CELLS = 1 << 22

# Posting lists are keyed by pivot and vector dimension.
_POSTING_LIST_KEY = ("pivot", "width")
_POSTING_SCHEMA = "pivot int, width int, node long, permutation binary, block long, low long, high long"


@dataclass(frozen=True)
class PivotIndexConfig:
    """Matching thresholds and sizing for the pivot-permutation index.

    Vectors with a cosine similarity of at least ``similarity`` are linked if the index retrieves
    them. Pivots are sampled by hash from the ``n`` distinct vectors. The sample size is
    ``posted * sqrt(n)``, which balances encoding and search costs, capped at ``max_pivots``. Each
    permutation holds ``described`` pivots, and the vector is indexed under the first ``posted``.
    Candidates must share at least ``min_shared`` pivots. Each task holds about two blocks of
    ``block_vectors`` vectors.
    """

    similarity: float = 0.9
    max_pivots: int = 65_536
    described: int = 24
    posted: int = 8
    min_shared: int = 4
    block_vectors: int = 1024

    @property
    def pivot_type(self) -> np.dtype:
        """The smallest dtype that can hold any pivot ID."""
        return np.min_scalar_type(self.max_pivots - 1)


def find_near_duplicates(
    embeddings: DataFrame, index: PivotIndexConfig = PivotIndexConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ``embedding``.

    ``n_links`` counts the other rows linked directly, including identical vectors and duplicate
    rows. Each connected component is identified by its minimum ID, and rows with that ID are kept.
    A null ID is kept only if the component has no non-null ID. Cosine similarity is computed in
    double precision. Null, empty and zero vectors never match, nor do vectors with null or
    non-finite elements or pairs with different dimensions. Empty input returns no rows, and other
    columns are ignored.
    """
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = is_finite & F.exists("embedding", lambda x: x != 0)
    digest = F.concat_ws(
        " ", *(F.xxhash64(F.lit(salt), "embedding") for salt in range(2))
    )
    hashed_df = embeddings.select(
        "vec_id", "embedding", F.when(is_valid, digest).alias("content")
    )

    with ScratchDir(embeddings.sparkSession) as scratch:
        members, nodes = clusters.collapse_exact_duplicates(
            hashed_df, "embedding", scratch
        )
        tiles = _build_tiles(scratch.table(_encode_nodes(nodes, index)), index)
        candidates = clusters.search_tiles(
            tiles, _POSTING_LIST_KEY, partial(_prefilter_tile, index), _POSTING_SCHEMA
        )
        enriched_tiles = scratch.table(candidates).join(nodes.drop("content"), "node")
        link_fn = partial(_link_tile, index)
        schema = "node long, links long, root long"
        matches = scratch.table(
            clusters.search_tiles(enriched_tiles, _POSTING_LIST_KEY, link_fn, schema)
        )

        link_counts = scratch.table(
            matches.groupBy("node").agg(F.sum("links").alias("n_links"))
        )
        member_counts = members.join(link_counts, "node", "left").withColumns(
            {
                "n_links": F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1,
                "component": F.col("node"),
            }
        )
        components = connected_components(matches.select("node", "root").toDF("a", "b"))
        results = clusters.assign_component_ids(
            clusters.relabel_components(member_counts, components), "vec_id", scratch
        )
        return results.select("vec_id", "n_links", "component_id", "kept")


def quantize_int8(vectors: pa.ListArray) -> pa.BinaryArray:
    """Quantize finite, non-zero vectors to int8, scaling each to a maximum magnitude of 127."""
    values = vectors.flatten().to_numpy()
    sizes = vectors.value_lengths().to_numpy()
    values = values.astype(np.float64)
    max_abs = np.maximum.reduceat(np.abs(values), ragged.offsets(sizes)[:-1])
    return ragged.pack(
        np.rint(values / np.repeat(max_abs, sizes) * 127).astype(np.int8), sizes
    )


def cosine_ceilings(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return upper bounds on the pairwise cosine similarities of vectors, given their int8 codes.

    Rounding changes each element by at most 0.5, which bounds the angle between a vector and its
    code. The error in the cosine is at most the error in the angle.
    """

    def max_angle_error(codes: np.ndarray) -> np.ndarray:
        max_l2_error = 0.5 * math.sqrt(codes.shape[1])
        return np.arcsin(np.minimum(max_l2_error / np.linalg.norm(codes, axis=1), 1))

    return (
        _cosine_similarities(left, right)
        + max_angle_error(left)[:, None]
        + max_angle_error(right)
    )


def _choose_pivots(nodes: DataFrame, index: PivotIndexConfig) -> np.ndarray:
    """Sample pivots as unit vectors of the most common dimension, removing near duplicates."""
    n_nodes, dim = nodes.agg(
        F.count("*"), F.mode(F.size("embedding"), deterministic=True)
    ).first()
    if not n_nodes:
        return np.ones((1, 1), np.float32)
    n_pivots = min(
        math.ceil(index.posted * n_nodes**0.5),
        index.max_pivots,
        _PIVOT_CELLS // dim + 1,
    )
    hashed_df = nodes.withColumn("draw", F.pmod(F.xxhash64("content"), F.lit(n_nodes)))
    sample = (
        hashed_df.filter(F.col("draw") < 2 * n_pivots + 64)
        .orderBy("draw", "content")
        .limit(n_pivots)
    )
    pivots = _to_unit_vectors(
        sample.select("embedding").toArrow()["embedding"].combine_chunks(), dim
    )

    # Deduplicate pivots so that a cluster of near-identical ones cannot fill entire permutations.
    is_distinct = np.ones(len(pivots), bool)
    for chunk in _chunks(len(pivots), len(pivots)):
        is_similar = pivots[chunk] @ pivots[: chunk.stop].T >= index.similarity
        is_distinct[chunk] = ~np.tril(is_similar, chunk.start - 1).any(axis=1)
    return pivots[is_distinct]


def _encode_nodes(nodes: DataFrame, index: PivotIndexConfig) -> DataFrame:
    """Compute each node's nearest-pivot ``permutation``, ``posted`` pivots and int8 ``code``."""
    broadcast_pivots = nodes.sparkSession.sparkContext.broadcast(
        _choose_pivots(nodes, index)
    )

    def encode_batch(vectors: pa.Array) -> Columns:
        pivots = broadcast_pivots.value
        n_nearest = min(index.described, len(pivots))
        permutations = np.empty((len(vectors), n_nearest), index.pivot_type)
        for chunk in _chunks(len(vectors), max(pivots.shape)):
            distances = -_to_unit_vectors(vectors[chunk], pivots.shape[1]) @ pivots.T
            nearest = np.argpartition(distances, n_nearest - 1, axis=1)[:, :n_nearest]
            order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
            permutations[chunk] = np.take_along_axis(nearest, order, axis=1)
        postings = permutations[:, : index.posted].astype(np.int32)
        return {
            "posted": ragged.to_lists(
                postings.ravel(), np.full(len(vectors), postings.shape[1])
            ),
            "permutation": ragged.pack(
                permutations.ravel(), np.full(len(vectors), n_nearest)
            ),
            "code": quantize_int8(vectors),
        }

    schema = "posted array<int>, permutation binary, code binary"
    return replace_column(
        nodes.select("node", "embedding"), "embedding", encode_batch, schema
    )


def _build_tiles(encoded_nodes: DataFrame, index: PivotIndexConfig) -> DataFrame:
    key_cols = F.length("code").alias("width"), F.explode("posted").alias("pivot")
    postings = encoded_nodes.select("node", "permutation", "code", *key_cols)
    # Block counts are safe to broadcast: one row per pivot, so at most ``max_pivots`` rows.
    n_blocks = F.ceil(F.count("*") / index.block_vectors).alias("blocks")
    block_counts = postings.groupBy("pivot").agg(n_blocks)
    block = F.pmod(F.xxhash64("node"), "blocks")
    postings_with_counts = postings.join(F.broadcast(block_counts), "pivot")
    return clusters.replicate_to_tiles(
        postings_with_counts, block, F.col("blocks")
    ).drop("blocks")


def _prefilter_tile(index: PivotIndexConfig, tile: pa.RecordBatch) -> Columns:
    """Prune candidates using the int8 codes and split the remaining entries into smaller tiles."""
    codes = ragged.unpack_matrix(tile["code"], np.int8)
    src, dst = _find_similar_pairs(index, tile, codes, cosine_ceilings)

    # A full vector is four times the size of its code, so sub-blocks hold a quarter as many rows.
    ranks = np.cumsum(np.bincount(src, minlength=len(codes)) > 0)
    sub_blocks = tile["block"].to_numpy() << 32 | 4 * ranks // index.block_vectors
    block_ids, block_indices = np.unique(sub_blocks, return_inverse=True)
    has_candidate = np.zeros((len(codes), len(block_ids)), bool)
    has_candidate[src, block_indices[dst]] = True
    entries, dst_blocks = np.nonzero(has_candidate)
    return {
        **{
            name: tile[name].take(entries)
            for name in (*_POSTING_LIST_KEY, "node", "permutation")
        },
        "block": sub_blocks[entries],
        "low": np.minimum(sub_blocks[entries], block_ids[dst_blocks]),
        "high": np.maximum(sub_blocks[entries], block_ids[dst_blocks]),
    }


def _link_tile(index: PivotIndexConfig, tile: pa.RecordBatch) -> Columns:
    """Return the linked row count and component root for each node with a match in this tile."""
    src, dst = _find_similar_pairs(
        index, tile, ragged.to_matrix(tile["embedding"]), _cosine_similarities
    )
    nodes = tile["node"].to_numpy()
    row_counts = tile["copies"].to_numpy()
    n_links = np.bincount(src, row_counts[dst], len(nodes)).astype(np.int64)
    roots = nodes[_label_components(len(nodes), src, dst)]
    return {
        "node": nodes[n_links > 0],
        "links": n_links[n_links > 0],
        "root": roots[n_links > 0],
    }


def _find_similar_pairs(
    index: PivotIndexConfig,
    tile: pa.RecordBatch,
    vectors: np.ndarray,
    similarity_fn: Callable,
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of candidate pairs that meet the threshold, in both directions."""
    block = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(block == tile[side].to_numpy()) for side in ("high", "low")
    )
    permutations = ragged.unpack_matrix(tile["permutation"], index.pivot_type).astype(
        np.int32
    )
    min_shared = min(index.min_shared, permutations.shape[1])
    candidates = (
        _count_shared_pivots(permutations[left], permutations[right]) >= min_shared
    )

    # Assign a pair that shares several posting lists to the lowest pivot ID, so it counts once.
    postings = permutations[:, : index.posted]
    lower_pivots = np.where(postings < tile["pivot"][0].as_py(), postings, -1)
    candidates &= (_count_shared_pivots(lower_pivots[left], postings[right]) == 0) & (
        left[:, None] < right
    )

    rows = candidates.any(axis=1)
    columns = candidates.any(axis=0)
    left = left[rows]
    right = right[columns]
    candidates = candidates[rows][:, columns]
    is_similar = similarity_fn(vectors[left], vectors[right]) >= index.similarity
    rows, columns = np.nonzero(candidates & is_similar)
    left, right = left[rows], right[columns]
    return np.concatenate([left, right]), np.concatenate([right, left])


def _count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count shared pivots for all pairs by summing bitmaps of the right side's posting lists."""
    pivots, pivot_indices = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    pivot_indices = pivot_indices.reshape(-1, left.shape[1])
    bitmaps = np.zeros((len(pivots), len(right)), np.min_scalar_type(left.shape[1]))
    bitmaps[pivot_indices[len(left) :], np.arange(len(right))[:, None]] = 1
    return sum(bitmaps[column] for column in pivot_indices[: len(left)].T)


def _label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with its connected component's minimum index. Edges must be symmetric."""
    roots = np.arange(n_nodes)
    while not np.array_equal(roots[src], roots[dst]):
        np.minimum.at(roots, roots[src], roots[dst])
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = _rescale_vectors(left)
    right = _rescale_vectors(right)
    squared_norm_products = np.outer(
        np.square(left).sum(axis=1), np.square(right).sum(axis=1)
    )
    return left @ right.T / np.sqrt(squared_norm_products)


def _to_unit_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Pad or truncate vectors to ``dim`` and L2-normalise them, for pivot comparisons only."""
    sizes = vectors.value_lengths().to_numpy()
    positions = ragged.ranges(0, sizes)
    in_bounds = positions < dim
    matrix = np.zeros((len(vectors), dim))
    matrix[ragged.parent_indices(sizes)[in_bounds], positions[in_bounds]] = (
        vectors.flatten().to_numpy()[in_bounds]
    )
    matrix = _rescale_vectors(matrix)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(0.5)).astype(
        np.float32
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two to a maximum magnitude in [0.5, 1)."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _chunks(n_rows: int, n_cols: int) -> list[slice]:
    chunk_size = max(1, _SCORE_CELLS // n_cols)
    return [slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size)]
