"""Document keys, and helpers for joining per-document results back to the source rows.

A document's composite key is its ``doc_id`` and a hash of its text. Rows with a null or duplicate
id therefore keep their own results, and rows with the same id and text count as one document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY = ("doc_id", "text_hash")

# Regex character classes for word separators.
WHITESPACE = r"[\x20\x09-\x0D]"
ASCII_NON_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def select_keyed_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the document key, ``text`` and any ``extra_columns``."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return docs.select(
        doc_id, F.xxhash64("text").alias("text_hash"), "text", *extra_columns
    )


def annotate_documents(
    docs: DataFrame,
    results: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``results`` and set the columns derived from each match (null if unmatched)."""
    struct_name = unique_column_name(docs, "found")
    return (
        _join_on_doc_key(docs, results, struct_name, "left")
        .withColumns(derive_columns(F.col(struct_name)))
        .drop(struct_name)
    )


def without(docs: DataFrame, excluded: DataFrame, *extra_keys: str) -> DataFrame:
    """Anti join ``docs`` with ``excluded`` on the document key and any ``extra_keys``."""
    keys = excluded.select(*DOC_KEY, *extra_keys).distinct()
    return _join_on_doc_key(
        docs, keys, unique_column_name(docs, "found"), "left_anti", *extra_keys
    )


def filter_by_doc_keys(docs: DataFrame, included: DataFrame) -> DataFrame:
    """Semi join ``docs`` with ``included`` on the document key."""
    return _join_on_doc_key(
        docs, included.select(*DOC_KEY), unique_column_name(docs, "found"), "left_semi"
    )


def with_texts(results: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the document ``text`` to ``results``, returning one row per matching row of ``docs``."""
    joined = _join_on_doc_key(docs.select("doc_id", "text"), results, "found", "inner")
    return joined.select("found.*", "text")


def _join_on_doc_key(
    docs: DataFrame, results: DataFrame, struct_name: str, how: str, *extra_keys: str
) -> DataFrame:
    """Join on the document key, hashing first so that ``text`` is only shuffled if selected."""
    result = F.col(struct_name)
    hash_column = unique_column_name(docs, "own_hash")
    conditions = [
        F.col(column).eqNullSafe(result[column]) for column in ("doc_id", *extra_keys)
    ]
    packed = results.select(F.struct("*").alias(struct_name))
    hashed = docs.withColumn(hash_column, F.xxhash64("text"))
    return hashed.join(
        packed, [*conditions, F.col(hash_column) == result["text_hash"]], how
    ).drop(hash_column)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def split_words(text: Column | str, separators: str) -> Column:
    """Split text into words on the ``separators`` character class; null gives an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def remove_spans(docs: DataFrame, spans: DataFrame, separators: str) -> DataFrame:
    """Remove spans of words from ``text`` and recompute ``n_chars`` if present.

    ``spans`` has the document key and the ascending arrays ``starts`` and ``ends`` of zero-based
    word indices. Ends are exclusive, and spans may overlap. Separators following a removed word
    are also removed. All other characters and documents are unchanged.
    """
    cleaned_column = unique_column_name(docs, "cut")

    def derive_cleaned_text(doc_spans: Column) -> dict[str, Column]:
        return {
            cleaned_column: F.when(
                doc_spans.isNotNull(), _text_outside_spans(doc_spans, separators)
            )
        }

    updates = {"text": F.coalesce(cleaned_column, "text")}
    if "n_chars" in docs.columns:
        length = F.length(cleaned_column).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.coalesce(length, "n_chars")
    return (
        annotate_documents(docs, spans, derive_cleaned_text)
        .withColumns(updates)
        .drop(cleaned_column)
    )


def _text_outside_spans(spans: Column, separators: str) -> Column:
    def concat_gaps(parts: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            size = F.greatest(F.coalesce(end, F.size(parts)) - start, F.lit(0))
            return F.array_join(F.slice(parts, start + 2, size), "")

        gap_starts = F.array_prepend(spans["ends"], -1)
        return F.array_join(F.zip_with(gap_starts, spans["starts"], extract_gap), "")

    # Prepend a space so that the first part is everything before word 0 and word n is part n + 1.
    parts = F.split(F.concat(F.lit(" "), "text"), f"(?<={separators})(?!{separators})")
    # Bind the parts to a lambda variable so that the text is split once rather than once per gap.
    return F.substr(F.transform(F.array(parts), concat_gaps)[0], F.lit(2))
