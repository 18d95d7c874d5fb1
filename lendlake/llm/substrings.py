"""Deduplicate substrings across a corpus using suffix automata built over reference shards.

The corpus is matched against itself, so streaming every document through every shard would take
quadratic time. Instead, each passage is routed to the one shard that can contain a match:

1. A window's *anchor* (minimizer) is the minimum hash of its half-length n-grams, so equal windows
   have equal anchors. Windows whose anchor occurs only once cannot be duplicates and are skipped.
2. An anchor's *shard* is the document chunk in which it first occurs. Documents are split into
   passages whose windows share a shard. Those inside the chunk itself are its *reference* passages;
   the rest are *query* passages.
3. Each query passage is streamed through its shard's automaton. Matching statistics that reach the
   window length mark a maximal duplicate span. Automata for the hottest shards are broadcast, up to
   a size limit. The others are built in the tasks that receive their query passages, using as many
   tasks as the load requires.
4. The few windows that share an anchor with their shard but do not occur in it are compared with
   each other directly.

A word is removed if any window covering it also occurs earlier, either in a document with a smaller
ID or in the same document. Matching runs on the full input texts, is case-sensitive, and compares
words by 64-bit hash. Null IDs sort last, and texts with the same ID are ordered by hash. Rows with
the same ID and text count as one document and all get the same result. Null texts, empty texts and
empty tables are returned unchanged. Other columns pass through.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lendlake.llm import documents, ragged
from lendlake.llm.batches import Columns, map_batches
from lendlake.llm.documents import DOC_KEY, WHITESPACE
from lendlake.llm.scratch import ScratchDir, materialize
from lendlake.llm.suffix_automaton import SuffixAutomaton
from lendlake.llm.words import TokenizedBatch

# Each intermediate row represents a run of consecutive windows in one document.
_RUN_SCHEMA = "doc_id long, text_hash long, start int, windows int"


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Minimum duplicate length in words (``window``) and size limits for the search.

    A shard holds at most ``shard_windows`` windows. The broadcast automata hold at most
    ``broadcast_words`` words in total. Each task handles about ``task_readers`` queries per anchor.
    """

    window: int = 20
    shard_windows: int = 512
    broadcast_words: int = 100_000
    task_readers: int = 1000


def remove_duplicate_spans(
    docs: DataFrame,
    rule: SubstringDedupConfig = SubstringDedupConfig(),
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove duplicate spans from ``docs``; ``drop_emptied`` drops rows that lose every word.

    Whitespace in the remaining text is preserved, and ``n_chars`` is recomputed if present.
    """
    spans = find_duplicate_spans(docs, rule)
    if drop_emptied:
        docs = documents.without(
            docs, spans.filter(F.col("n_removed") == F.col("n_words"))
        )
    return documents.remove_spans(docs, spans, WHITESPACE)


def find_duplicate_spans(
    docs: DataFrame, rule: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return the key, ``n_words``, ``n_removed`` and spans of each document with duplicate text.

    Spans are maximal. ``starts`` and ``ends`` are zero-based word offsets, and ends are exclusive.
    """
    texts = documents.select_keyed_texts(docs)
    with ScratchDir(docs.sparkSession) as scratch:
        routed_df = documents.with_texts(
            _route_runs_to_shards(texts, rule, scratch), texts
        )
        schema = f"{_RUN_SCHEMA}, n_words int, shard long, is_reference boolean, tasks int, words binary"
        passages = scratch.table(
            map_batches(routed_df, partial(_extract_passages, rule), schema)
        )

        results = scratch.table(_match_passages(passages, rule))
        matched_df = results.filter(F.isnull("unknown"))
        duplicates = matched_df.unionByName(
            _find_duplicate_windows(results.dropna(subset="unknown"), scratch)
        )
        runs_by_doc = _group_runs_by_doc(duplicates, "n_words", "start", "windows")
        schema = "doc_id long, text_hash long, n_words long, n_removed long"
        schema += ", starts array<int>, ends array<int>"
        return materialize(
            map_batches(runs_by_doc, partial(_merge_spans, rule), schema)
        )


def _route_runs_to_shards(
    texts: DataFrame, rule: SubstringDedupConfig, scratch: ScratchDir
) -> DataFrame:
    """Return each document's ``runs`` of windows with a repeated anchor, and their shards."""
    anchors = map_batches(
        texts, partial(_find_anchors, rule), f"{_RUN_SCHEMA}, anchor long"
    )

    def get_shard_id(position: Column) -> Column:
        chunk_index = F.floor(position["start"] / rule.shard_windows)
        return F.xxhash64(position["id"], position["text_hash"], chunk_index)

    # The unfiltered runs table is large, so delete it before any text is shuffled.
    with ScratchDir(texts.sparkSession) as anchor_scratch:
        runs = anchor_scratch.table(anchors)
        shards = _find_first_occurrences(runs, "anchor").select(
            "anchor",
            get_shard_id(F.col("first")).alias("shard"),
            F.ceil(F.col("count") / rule.task_readers).cast("int").alias("tasks"),
        )
        routed_df = runs.join(anchor_scratch.table(shards), "anchor")
        routed_df = routed_df.withColumn(
            "is_reference", F.col("shard") == get_shard_id(_corpus_position())
        )
        return scratch.table(
            _group_runs_by_doc(
                routed_df, "start", "windows", "shard", "is_reference", "tasks"
            )
        )


def _match_passages(passages: DataFrame, rule: SubstringDedupConfig) -> DataFrame:
    """Return runs that match earlier text in their shard, plus unmatched ``unknown`` windows."""
    automata = _build_hot_shard_automata(passages, rule)
    automata_bc = passages.sparkSession.sparkContext.broadcast(automata)

    def match_batch(batch: pa.RecordBatch) -> Columns:
        queries = zip(batch["shard"].to_pylist(), _unpack_word_lists(batch))
        match_lengths = [
            automata_bc.value[shard].matching_statistics(words)
            for shard, words in queries
        ]
        return _matches_to_runs(rule, batch, match_lengths)

    is_reference = F.col("is_reference")
    is_broadcast = F.col("shard").isin(*automata)
    is_map_side = is_broadcast & ~is_reference
    num_tasks = F.when(is_broadcast, 1).otherwise(F.col("tasks"))
    query_task = F.array(F.pmod(F.xxhash64(*DOC_KEY, "start"), num_tasks).cast("int"))
    task_ids = F.when(is_reference, F.sequence(F.lit(0), num_tasks - 1)).otherwise(
        query_task
    )
    shuffled_df = (
        passages.filter(~is_map_side)
        .withColumn("task", F.explode(task_ids))
        .repartition("shard", "task")
        .sortWithinPartitions("shard", "task", ~is_reference, *DOC_KEY, "start")
    )
    schema = f"{_RUN_SCHEMA}, n_words int, unknown binary"
    map_side_results = map_batches(passages.filter(is_map_side), match_batch, schema)
    return map_side_results.unionByName(
        map_batches(shuffled_df, _SortedShardMatcher(rule), schema)
    )


def _build_hot_shard_automata(
    passages: DataFrame, rule: SubstringDedupConfig
) -> dict[int, SuffixAutomaton]:
    """Build automata for the shards with the most query words, up to the broadcast size limit."""
    word_count = F.col("windows") + (rule.window - 1)
    is_reference = F.col("is_reference")
    shard_stats = passages.groupBy("shard").agg(
        F.sum(F.when(is_reference, word_count)).alias("size"),
        F.sum(F.when(~is_reference, word_count)).alias("load"),
    )
    max_shards = rule.broadcast_words // rule.shard_windows
    candidates = shard_stats.dropna().orderBy(F.desc("load"), "shard").take(max_shards)
    totals = accumulate(row["size"] for row in candidates)
    hot_shards = [
        row.shard
        for row, total in zip(candidates, totals)
        if total <= rule.broadcast_words
    ]

    references = passages.filter(is_reference & F.col("shard").isin(hot_shards))
    references = references.select("shard", "start", "words").distinct().toArrow()
    automata = defaultdict(SuffixAutomaton)
    for shard, words in zip(
        references["shard"].to_pylist(), _unpack_word_lists(references)
    ):
        automata[shard].add(words)
    return dict(automata)


class _SortedShardMatcher:
    """Match a partition's passages, which must be sorted by shard and task, references first."""

    def __init__(self, rule: SubstringDedupConfig):
        self._rule = rule
        self._group = self._last_reference = None
        self._automaton = SuffixAutomaton()

    def __call__(self, batch: pa.RecordBatch) -> Columns:
        columns = (
            batch.select(["shard", "task", "is_reference", *DOC_KEY, "start"])
            .to_pydict()
            .values()
        )
        match_lengths = []
        for (shard, task, is_reference, *position), words in zip(
            zip(*columns), _unpack_word_lists(batch)
        ):
            if self._group != (shard, task):
                self._group, self._last_reference = (shard, task), None
                self._automaton = SuffixAutomaton()
            if not is_reference:
                match_lengths.append(self._automaton.matching_statistics(words))
            elif position == self._last_reference:
                # A duplicate row is the same text at the same position, not an earlier occurrence.
                match_lengths.append([0] * len(words))
            else:
                self._last_reference = position
                match_lengths.append(self._automaton.add(words))
        return _matches_to_runs(self._rule, batch, match_lengths)


def _find_duplicate_windows(windows: DataFrame, scratch: ScratchDir) -> DataFrame:
    first_seen_df = scratch.table(_find_first_occurrences(windows, "unknown"))
    return (
        windows.join(first_seen_df, "unknown")
        .filter(_corpus_position() > F.col("first"))
        .drop("first", "count")
    )


def _find_first_occurrences(runs: DataFrame, key: str) -> DataFrame:
    """Return the ``first`` position and ``count`` of each duplicated value of ``key``."""
    counts = runs.groupBy(key).agg(
        F.min(_corpus_position()).alias("first"), F.count("*").alias("count")
    )
    return counts.filter(F.col("count") > 1)


def _corpus_position() -> Column:
    """Return a sort key for a run's position in the corpus, with null IDs last."""
    return F.struct(
        F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), "text_hash", "start"
    )


def _group_runs_by_doc(runs: DataFrame, *fields: str) -> DataFrame:
    """Collect each document's distinct ``runs`` into a sorted array, bounded by its word count."""
    return runs.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_set(F.struct(*fields))).alias("runs")
    )


def _find_anchors(rule: SubstringDedupConfig, batch: pa.RecordBatch) -> Columns:
    words = TokenizedBatch(batch["text"])
    ngram_size = (rule.window + 1) // 2
    ngram_hashes = words.grams(ngram_size)
    min_hashes, width = ngram_hashes, 1
    while step := min(width, rule.window - ngram_size + 1 - width):
        min_hashes = np.minimum(min_hashes, np.roll(min_hashes, step))
        width = width + step

    is_window_end = words.positions >= rule.window - 1
    anchors = min_hashes[is_window_end]
    starts = words.positions[is_window_end] - (rule.window - 1)
    # Also start a new run when the anchor recurs, so that no run contains two identical windows.
    is_new_occurrence = ngram_hashes[is_window_end] == anchors
    is_chunk_start = starts % rule.shard_windows == 0
    first_idx, n_windows = ragged.runs(
        ragged.changes(anchors) | is_new_occurrence | is_chunk_start
    )
    return {
        **_take_rows(
            batch,
            ragged.parent_indices(words.sizes)[is_window_end][first_idx],
            *DOC_KEY,
        ),
        "start": starts[first_idx],
        "windows": n_windows,
        "anchor": anchors[first_idx].view(np.int64),
    }


def _extract_passages(rule: SubstringDedupConfig, batch: pa.RecordBatch) -> Columns:
    """Merge adjacent runs routed to the same shard and extract their word hashes."""
    words = TokenizedBatch(batch["text"])
    row_idx, (starts, n_windows, shards, is_reference, num_tasks) = (
        _flatten_struct_lists(batch["runs"])
    )
    gaps = starts - ragged.offsets(n_windows)[:-1]
    first_idx, _ = ragged.runs(ragged.changes(row_idx, shards, is_reference, gaps))
    n_windows = np.add.reduceat(n_windows, first_idx)

    # A shard's reference contains all its anchors, so it is replicated to any task a query can use.
    _, shard_idx = np.unique(shards, return_inverse=True)
    max_tasks = np.zeros(len(shards), np.int32)
    np.maximum.at(max_tasks, shard_idx, num_tasks)

    row_idx = row_idx[first_idx]
    starts = starts[first_idx]
    sizes = n_windows + (rule.window - 1)
    word_idx = ragged.ranges(ragged.offsets(words.sizes)[row_idx] + starts, sizes)
    return {
        **_take_rows(batch, row_idx, *DOC_KEY),
        "start": starts,
        "windows": n_windows,
        "n_words": words.sizes[row_idx],
        "shard": shards[first_idx],
        "is_reference": is_reference[first_idx],
        "tasks": max_tasks[shard_idx[first_idx]],
        "words": ragged.pack(words.hashes[word_idx], sizes),
    }


def _matches_to_runs(
    rule: SubstringDedupConfig, passages: pa.RecordBatch, match_lengths: list[list[int]]
) -> Columns:
    """Convert matching statistics to runs of duplicate windows and individual unmatched windows."""
    words, sizes = ragged.unpack(passages["words"], np.uint64)
    counts = sizes - (rule.window - 1)
    row_idx = ragged.parent_indices(counts)
    window_starts = ragged.ranges(ragged.offsets(sizes)[:-1], counts)
    flat_lengths = np.fromiter(chain.from_iterable(match_lengths), np.int64, len(words))
    is_duplicate = flat_lengths[window_starts + (rule.window - 1)] >= rule.window

    # An unmatched reference window is a first occurrence, so it needs no further comparison.
    is_query = ~passages["is_reference"].to_numpy(zero_copy_only=False)
    first_idx, n_windows = ragged.runs(
        ragged.changes(row_idx, is_duplicate) | ~is_duplicate
    )
    should_emit = is_duplicate[first_idx] | is_query[row_idx[first_idx]]
    first_idx, n_windows = first_idx[should_emit], n_windows[should_emit]
    unmatched_digests = [
        None if is_match else xxh3_128_digest(words[start : start + rule.window])
        for is_match, start in zip(
            is_duplicate[first_idx].tolist(), window_starts[first_idx].tolist()
        )
    ]
    return {
        **_take_rows(passages, row_idx[first_idx], *DOC_KEY, "n_words"),
        "start": ragged.ranges(passages["start"].to_numpy(), counts)[first_idx],
        "windows": n_windows,
        "unknown": unmatched_digests,
    }


def _merge_spans(rule: SubstringDedupConfig, batch: pa.RecordBatch) -> Columns:
    """Merge runs with adjacent or overlapping word ranges. No window belongs to two runs."""
    row_idx, (n_words, starts, n_windows) = _flatten_struct_lists(batch["runs"])
    ends = starts + n_windows + (rule.window - 1)
    first_idx, sizes = ragged.runs(
        ragged.changes(row_idx) | (starts > np.roll(ends, 1))
    )
    starts = starts[first_idx]
    ends = ends[first_idx + sizes - 1]
    n_spans = np.bincount(row_idx[first_idx])
    return {
        **{name: batch[name] for name in DOC_KEY},
        "n_words": n_words[ragged.changes(row_idx)],
        "n_removed": np.bincount(row_idx[first_idx], ends - starts).astype(np.int64),
        "starts": ragged.to_lists(starts, n_spans),
        "ends": ragged.to_lists(ends, n_spans),
    }


def _flatten_struct_lists(lists: pa.ListArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten lists of structs into parent row indices and one array per field."""
    fields = [
        field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()
    ]
    return ragged.parent_indices(lists.value_lengths().to_numpy()), fields


def _unpack_word_lists(passages: pa.RecordBatch | pa.Table):
    return (
        memoryview(words).cast("q").tolist() for words in passages["words"].to_pylist()
    )


def _take_rows(
    batch: pa.RecordBatch, row_idx: np.ndarray, *column_names: str
) -> Columns:
    return {name: batch[name].take(row_idx) for name in column_names}
