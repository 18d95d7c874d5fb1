"""Near-duplicate document detection using an inverted-index join on MinHash signatures.

1. Documents with identical shingle sets are collapsed into one node, which is indexed under each
   (coordinate, value) pair of its signature.
2. Prefix filtering generates candidates. A node's *prefix* is its posting lists sorted by length,
   excluding the ``min_matches - 1`` longest. Two nodes with ``min_matches`` collisions must have
   overlapping prefixes, so only prefixes are merged. The long lists are checked only for the
   resulting candidates.
3. Pairs with enough collisions are verified against their full shingle sets. Pairs already in the
   same component are skipped, so a cluster of near duplicates takes time linear in its size.

Posting lists with the same minimum node ID (``home``) form a *neighbourhood* and are merged in one
task. Large neighbourhoods are split into blocks: the first pass links nodes within overlapping
blocks, and the second compares nodes outside the largest component with the whole neighbourhood.
No posting lists or candidates are dropped.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from lendlake.llm import clusters, documents, ragged
from lendlake.llm.batches import Columns, replace_column
from lendlake.llm.documents import DOC_KEY
from lendlake.llm.scratch import ScratchDir, materialize
from lendlake.llm.words import TokenizedBatch
from lendlake.operators.graphs import connected_components


@dataclass(frozen=True)
class MinHashConfig:
    """Matching thresholds and task sizing for MinHash deduplication.

    Documents are linked if the Jaccard similarity of their sets of ``shingle_words``-word shingles
    is at least ``similarity``. The false-negative probability for a pair exactly at the threshold
    is at most ``miss_rate``, and pairs below it are never linked. Each task holds about two blocks
    of ``block_shingles`` shingles.
    """

    shingle_words: int = 5
    similarity: Fraction = Fraction(4, 5)
    coordinates: int = 128
    miss_rate: float = 1e-6
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.coordinates <= 256
            or not self.min_matches
        ):
            raise ValueError(
                "needs a word a shingle, and up to 256 coordinates that suffice"
            )

    @property
    def min_matches(self) -> int:
        """The highest collision threshold that keeps false negatives within ``miss_rate``."""
        n, p = self.coordinates, float(self.similarity)
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)


def find_near_duplicates(
    docs: DataFrame, method: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the document key, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Each connected component is identified by its minimum ``doc_id``, and rows with that ID are
    kept. A null ID is kept only if the component has no non-null ID. Shingles are built from the
    full text, with A-Z lower-cased, and compared by 64-bit hash. A text shorter than the shingle
    size yields one shingle; a null or empty text yields none and never matches. Duplicate rows get
    the same result, empty input returns no rows, and other columns are ignored.
    """
    texts = documents.select_keyed_texts(docs)
    schema = "n_shingles long, content binary, signature array<long>"
    sketches = replace_column(
        texts, "text", partial(_compute_signatures, method), schema
    )
    with ScratchDir(docs.sparkSession) as scratch:
        members, nodes = clusters.collapse_exact_duplicates(
            sketches, "signature", scratch
        )
        prefixes = scratch.table(_build_prefix_postings(nodes, method, scratch))
        candidates = _with_shingle_sets(prefixes, members, texts, method)
        candidates = scratch.table(candidates.withColumn("component", F.col("node")))
        members = members.withColumn("component", F.col("node"))

        def find_components(tiles: DataFrame) -> DataFrame:
            enriched_tiles = tiles.select(
                "home", "low", "high", "block", "node", "component"
            ).join(candidates.select("node", "prefix", "signature", "shingles"), "node")
            link_fn = partial(_link_tile, method.min_matches, method.similarity)
            return connected_components(
                clusters.search_tiles(
                    enriched_tiles, ["home"], link_fn, "a long, b long"
                )
            )

        neighbours = _build_neighbourhoods(candidates, method, scratch)
        components = scratch.table(
            find_components(_assign_overlapping_blocks(neighbours))
        )
        members = clusters.relabel_components(members, components)

        multi_block = scratch.table(
            clusters.relabel_components(neighbours.filter("blocks > 1"), components)
        )
        if not multi_block.isEmpty():
            members = clusters.relabel_components(
                members,
                find_components(_build_unresolved_tiles(multi_block, method, scratch)),
            )
        return clusters.assign_component_ids(members, "doc_id", scratch)


def drop_near_duplicates(
    docs: DataFrame, method: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, deduplicated by ID and text."""
    results = find_near_duplicates(docs, method)
    dropped_keys = results.filter(~F.col("kept")).select(*DOC_KEY)
    duplicate_keys = (
        results.filter("kept").groupBy(*DOC_KEY).count().filter(F.col("count") > 1)
    )
    duplicate_keys = materialize(duplicate_keys.select(*DOC_KEY))
    unique_docs = documents.without(docs, dropped_keys.union(duplicate_keys))
    if duplicate_keys.isEmpty():
        return unique_docs
    # Deduplicate only rows with duplicate keys, so a single duplicate does not shuffle every text.
    return unique_docs.union(
        documents.filter_by_doc_keys(docs, duplicate_keys).dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _build_prefix_postings(
    nodes: DataFrame, method: MinHashConfig, scratch: ScratchDir
) -> DataFrame:
    """Return the ``prefix`` postings and their ``homes`` for nodes that can reach ``min_matches``.

    Singleton posting lists sort first in every prefix and cannot produce collisions, so they count
    towards the prefix length but are not stored.
    """
    postings = nodes.select("node", F.explode("signature").alias("posting"))
    list_stats = postings.groupBy("posting").agg(
        F.count("*").alias("size"), F.min("node").alias("home")
    )
    shared_postings = (
        postings.join(scratch.table(list_stats.filter(F.col("size") > 1)), "posting")
        .repartition("node")
        .groupBy("node")
        .agg(F.collect_list(F.struct("size", "posting", "home")).alias("lists"))
        .filter(F.size("lists") >= method.min_matches)
    )
    prefix = F.slice(
        F.sort_array("lists"), 1, F.size("lists") - (method.min_matches - 1)
    )
    return shared_postings.select("node", prefix.alias("lists")).select(
        "node",
        F.col("lists.posting").alias("prefix"),
        F.array_distinct("lists.home").alias("homes"),
    )


def _with_shingle_sets(
    prefixes: DataFrame, members: DataFrame, texts: DataFrame, method: MinHashConfig
) -> DataFrame:
    """Add full shingle sets for candidate nodes only, since the sets are larger than the texts."""
    candidates = members.select(*DOC_KEY, F.col("row").alias("node")).join(
        prefixes, "node"
    )
    candidate_texts = documents.with_texts(candidates, texts).dropDuplicates(["node"])
    schema = "n_shingles long, signature array<long>, shingles binary"
    return replace_column(
        candidate_texts.drop(*DOC_KEY),
        "text",
        partial(_compute_signatures, method),
        schema,
    )


def _build_neighbourhoods(
    candidates: DataFrame, method: MinHashConfig, scratch: ScratchDir
) -> DataFrame:
    """Return (``node``, ``home``) rows with block counts, excluding single-node neighbourhoods."""
    weight = F.col("n_shingles") + 2 * method.coordinates
    entries = candidates.select(
        "node", "component", weight.alias("weight"), F.explode("homes").alias("home")
    )
    sizes = entries.groupBy("home").agg(
        F.count("*").alias("nodes"), _blocks(F.sum("weight"), method).alias("blocks")
    )
    return entries.join(scratch.table(sizes.filter(F.col("nodes") > 1)), "home")


def _assign_overlapping_blocks(neighbours: DataFrame) -> DataFrame:
    """Hash each node into up to two blocks, so that links within blocks also connect the blocks."""
    block_ids = (
        F.pmod(F.xxhash64("home", "node", F.lit(salt)), "blocks") for salt in range(2)
    )
    assignments = neighbours.withColumn(
        "block", F.explode(F.array_distinct(F.array(*block_ids)))
    )
    return assignments.withColumns({"low": F.col("block"), "high": F.col("block")})


def _build_unresolved_tiles(
    neighbours: DataFrame, method: MinHashConfig, scratch: ScratchDir
) -> DataFrame:
    """Tile all pairs in each neighbourhood, except those within its largest component by weight."""
    component_weights = neighbours.groupBy("home", "component").agg(
        F.sum("weight").alias("weight")
    )
    layouts = component_weights.groupBy("home").agg(
        F.max_by("component", "weight").alias("main"),
        _blocks(F.max("weight"), method).alias("inner"),
        _blocks(F.sum("weight") - F.max("weight"), method).alias("outer"),
    )
    unresolved = neighbours.join(
        scratch.table(layouts.filter(F.col("outer") > 0)), "home"
    )
    n_inner = F.col("inner")
    n_outer = F.col("outer")
    node_hash = F.xxhash64("node")
    in_main = F.col("component") == F.col("main")
    block = F.when(in_main, n_outer + F.pmod(node_hash, n_inner)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    return clusters.replicate_to_tiles(
        unresolved, block, F.when(in_main, n_outer).otherwise(n_outer + n_inner)
    )


def _blocks(weight: Column, method: MinHashConfig) -> Column:
    return F.ceil(weight / method.block_shingles)


def _compute_signatures(method: MinHashConfig, texts: pa.Array) -> Columns:
    shingles, sizes = _build_shingle_sets(
        TokenizedBatch(texts, lower=True), method.shingle_words
    )
    starts = ragged.offsets(sizes)[:-1][sizes > 0]
    signatures = np.empty((len(starts), method.coordinates), np.uint64)
    permuted = np.empty_like(shingles)
    for coordinate in range(method.coordinates):
        np.multiply(
            shingles,
            np.uint64(xxh3_64_intdigest(bytes([coordinate])) | 1),
            out=permuted,
        )
        # The minimum's high byte has little entropy, so shift it out to fit the coordinate index.
        signatures[:, coordinate] = (
            np.minimum.reduceat(permuted, starts) << 8 | coordinate
        )

    shingle_sets = ragged.pack(shingles, sizes)
    postings = signatures.ravel().view(np.int64)
    return {
        "n_shingles": sizes,
        "shingles": shingle_sets,
        "content": [
            xxh3_128_digest(data) if data else None for data in shingle_sets.to_pylist()
        ],
        "signature": ragged.to_lists(postings, (sizes > 0) * method.coordinates),
    }


def _build_shingle_sets(
    words: TokenizedBatch, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and the size of each set."""
    counts = np.maximum(words.sizes - (shingle_size - 1), words.sizes > 0)
    shingles = words.grams(shingle_size)[
        ragged.ranges(np.cumsum(words.sizes) - counts, counts)
    ]
    offsets = ragged.offsets(counts).tolist()
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    text_indices = ragged.parent_indices(counts)
    is_distinct = ragged.changes(text_indices, shingles)
    return shingles[is_distinct], np.bincount(
        text_indices[is_distinct], minlength=len(counts)
    )


def _link_tile(min_matches: int, similarity: Fraction, tile: pa.RecordBatch) -> Columns:
    """Probe the high block's index with the low block's nodes; return component pairs to merge."""
    block = tile["block"].to_numpy()
    initial_components = tile["component"].to_numpy()
    components = initial_components.copy()
    signatures = ragged.to_matrix(tile["signature"])
    prefix_index = _PrefixIndex(tile["prefix"], posted=block == tile["high"].to_numpy())
    shingle_sets = _ShingleSets(tile["shingles"])

    for probe in np.flatnonzero(block == tile["low"].to_numpy()):
        candidates = prefix_index.earlier_partners(probe)
        candidates = candidates[components[candidates] != components[probe]]
        collisions = (signatures[candidates] == signatures[probe]).sum(axis=1)
        candidates = candidates[
            np.argsort(-collisions)[: np.count_nonzero(collisions >= min_matches)]
        ]
        # Verify the most likely candidate first: a match lets us skip the rest of its component.
        batch_size = 1
        while len(candidates):
            matches = shingle_sets.similar(probe, candidates[:batch_size], similarity)
            candidates = candidates[batch_size:]
            batch_size = batch_size * 8
            if len(matches):
                ids_to_merge = components[np.append(matches, probe)]
                components[np.isin(components, ids_to_merge)] = ids_to_merge.min()
                candidates = candidates[components[candidates] != components[probe]]
    changed = components != initial_components
    return {"a": initial_components[changed], "b": components[changed]}


class _PrefixIndex:
    """Inverted index over the prefixes of the tile's nodes selected by the ``posted`` mask."""

    def __init__(self, prefixes: pa.ListArray, posted: np.ndarray):
        postings = prefixes.flatten().to_numpy()
        sizes = prefixes.value_lengths().to_numpy()
        node_indices = ragged.parent_indices(sizes)
        entries = np.flatnonzero(posted[node_indices])
        entries = entries[np.argsort(postings[entries])]
        self._nodes = node_indices[entries]
        self._bounds = ragged.offsets(sizes)
        self._starts = np.searchsorted(postings[entries], postings)
        self._sizes = (
            np.searchsorted(postings[entries], postings, side="right") - self._starts
        )

    def earlier_partners(self, probe: int) -> np.ndarray:
        """Return the indexed nodes that precede ``probe`` and share a prefix posting with it."""
        probe_slice = slice(self._bounds[probe], self._bounds[probe + 1])
        candidates = self._nodes[
            ragged.ranges(self._starts[probe_slice], self._sizes[probe_slice])
        ]
        return np.flatnonzero(np.bincount(candidates)[:probe])


class _ShingleSets:
    """A tile's full shingle sets, dictionary-encoded so that intersections are array lookups."""

    def __init__(self, packed: pa.BinaryArray):
        shingles, self._sizes = ragged.unpack(packed, np.uint64)
        self._starts = ragged.offsets(self._sizes)
        self._numbers, unique_shingles = pd.factorize(shingles)
        self._marked = np.zeros(len(unique_shingles), bool)

    def similar(
        self, probe: int, candidates: np.ndarray, similarity: Fraction
    ) -> np.ndarray:
        """Return the ``candidates`` whose Jaccard similarity to ``probe`` meets the threshold."""
        probe_shingles = self._numbers[self._starts[probe] : self._starts[probe + 1]]
        sizes = self._sizes[candidates]
        self._marked[probe_shingles] = True
        in_probe = self._marked[
            self._numbers[ragged.ranges(self._starts[candidates], sizes)]
        ]
        self._marked[probe_shingles] = False
        intersection = np.add.reduceat(
            in_probe, ragged.offsets(sizes)[:-1], dtype=np.int64
        )
        union = len(probe_shingles) + sizes - intersection
        return candidates[
            intersection * similarity.denominator >= union * similarity.numerator
        ]
