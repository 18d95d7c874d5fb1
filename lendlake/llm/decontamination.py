"""Detect benchmark contamination in pure Spark SQL, using a broadcast set of n-gram hashes.

Texts are compared by word: A-Z is lowercased, and every non-alphanumeric ASCII character is a
separator. A benchmark item's n-grams are its sequences of ``window`` consecutive words; a shorter
item is a single n-gram, and an item without words has none. A document's word is a *hit* if it
falls within an occurrence of any of these n-grams.

Null and empty texts have no words, and texts are not truncated. Duplicate items count once, an item
with a null id matches but is not listed, and duplicate documents each get the same result. An empty
benchmark matches nothing, and an empty corpus returns no rows. Other columns pass through unless
their name collides with an output column.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm import documents
from lendlake.llm.documents import ASCII_NON_ALPHANUMERIC, DOC_KEY
from lendlake.llm.scratch import ScratchDir, materialize
from lendlake.operators.sets import union_all


@dataclass(frozen=True)
class ContaminationConfig:
    """The n-gram size, contamination threshold and broadcast limit.

    A document is contaminated if at least ``share`` of its words are hits. A benchmark with more
    than ``broadcast_hashes`` n-grams is split into hash buckets, with one corpus scan per bucket.
    """

    window: int = 13
    share: Fraction = Fraction(1, 20)
    broadcast_hashes: int = 4_000_000


def flag_contamination(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, the sorted matching ``item_ids``, and ``contaminated``."""
    empty_item_ids = F.array().cast(
        f"array<{items.schema['item_id'].dataType.simpleString()}>"
    )

    def build_report_columns(hits: Column) -> dict[str, Column]:
        return {
            "n_hit": F.coalesce(F.array_size(hits["positions"]), F.lit(0)).cast("long"),
            "item_ids": F.coalesce(hits["item_ids"], empty_item_ids),
            "contaminated": F.coalesce(hits["contaminated"], F.lit(False)),
        }

    n_words = F.size(documents.split_words("text", ASCII_NON_ALPHANUMERIC)).cast("long")
    with_counts = docs.withColumn("n_words", n_words)
    return documents.annotate_documents(
        with_counts, find_contamination(docs, items, config), build_report_columns
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the uncontaminated rows of ``docs``, unchanged."""
    return documents.without(
        docs, find_contamination(docs, items, config).filter("contaminated")
    )


def remove_contaminated_spans(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return all rows of ``docs``, with every matched word removed from their text."""
    ends = F.transform("positions", lambda position: position + 1)
    spans = find_contamination(docs, items, config).select(
        *DOC_KEY, F.col("positions").alias("starts"), ends.alias("ends")
    )
    return documents.remove_spans(docs, spans, ASCII_NON_ALPHANUMERIC)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per document that shares an n-gram with ``items`` (``item_id``, ``text``).

    Each row has the document key, ``n_words``, the ``positions`` of matched words, ``item_ids`` and
    ``contaminated``. The scan keeps only n-grams whose hash is in the broadcast set; these
    candidates are then verified by an exact match against the benchmark n-grams.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        item_ngrams = scratch.table(_build_item_ngrams(items, config.window))
        n_ngrams, lengths = item_ngrams.agg(
            F.count("*"), F.collect_set(F.size("gram"))
        ).first()
        n_buckets = n_ngrams // config.broadcast_hashes + 1
        hashes = item_ngrams.select(F.xxhash64("gram").alias("hash"))
        candidates = union_all(
            scratch.table(
                _find_candidate_ngrams(
                    docs, hashes.filter(F.pmod("hash", n_buckets) == bucket), lengths
                )
            )
            for bucket in range(n_buckets)
        )

        positions = F.sequence("start", F.col("start") + F.size("gram") - 1)
        hits = (
            candidates.join(item_ngrams, "gram")
            .groupBy(*DOC_KEY, "n_words")
            .agg(
                _array_union_agg(positions).alias("positions"),
                _array_union_agg("item_ids").alias("item_ids"),
            )
        )
        n_hit = F.size("positions").cast("long")
        n_words = F.col("n_words").cast("long")
        is_contaminated = (
            n_hit * config.share.denominator >= n_words * config.share.numerator
        )
        return materialize(hits.withColumn("contaminated", is_contaminated))


def _build_item_ngrams(items: DataFrame, ngram_size: int) -> DataFrame:
    starts = _explode_word_positions(items.select("item_id", "text"))
    ngrams = _with_ngrams(
        starts.withColumn("length", F.least("n_words", F.lit(ngram_size)))
    )
    return ngrams.groupBy("gram").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )


def _find_candidate_ngrams(
    docs: DataFrame, hashes: DataFrame, lengths: list[int]
) -> DataFrame:
    starts = _explode_word_positions(documents.select_keyed_texts(docs))
    ngrams = _with_ngrams(
        starts.withColumn("length", F.explode(F.lit(lengths).cast("array<int>")))
    )
    candidates = ngrams.join(
        F.broadcast(hashes), F.xxhash64("gram") == F.col("hash"), "left_semi"
    )
    return candidates.select(*DOC_KEY, "n_words", "start", "gram")


def _explode_word_positions(texts: DataFrame) -> DataFrame:
    words = documents.split_words(documents.ascii_lower("text"), ASCII_NON_ALPHANUMERIC)
    tokenized = texts.withColumn("words", words).withColumn("n_words", F.size("words"))
    return tokenized.withColumn("start", F.explode(F.sequence(F.lit(0), "n_words")))


def _with_ngrams(starts: DataFrame) -> DataFrame:
    in_bounds = F.col("length").between(1, F.col("n_words") - F.col("start"))
    return starts.filter(in_bounds).withColumn(
        "gram", F.slice("words", F.col("start") + 1, "length")
    )


def _array_union_agg(arrays: Column | str) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))
