"""Join operators for detail rows with potentially skewed join keys.

Adaptive query execution (AQE) handles skew automatically when both sides of a join come directly
from a shuffle, so joins between stored tables need no special handling. It cannot do so when one
side is aggregated on the join key. :func:`repartition_for_skew_join` fixes this for plans that
must stay lazy, while :func:`lookup_join` measures the aggregate first to avoid shuffling the
detail rows where possible. :func:`split_by_bloom_filter` separates out rows that cannot match
before a join.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from lendlake.functions.logic import all_of, is_true
from lendlake.session import checkpoint, checkpoint_as_table
from lendlake.sources import storage

# Keys with at least this fraction of the rows are salted, which limits salting to 500 keys.
HOT_KEY_SHARE = 0.002

# Maximum number of copies of a row that ``repeat_rows`` generates per chunk.
COPIES_PER_CHUNK = 10_000

# Each Bloom filter block is eight 64-bit words, so the bit array is at most 16 MB.
KEYS_PER_BLOCK = 32
MAX_BLOCKS = 2**18


def repartition_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Add a shuffle after an aggregation so that AQE can handle skew in a downstream join."""
    return aggregated_df.hint("rebalance")


def summary_fits_broadcast(df: DataFrame, size_ratio: float) -> bool:
    """Check whether the input file size, scaled by ``size_ratio``, fits the broadcast threshold.

    Estimates the size from up to 64 files without reading any rows. Returns False if ``df`` has
    no input files.
    """
    spark = df.sparkSession
    files = sorted(df.inputFiles())
    sampled_sizes = [
        storage.file_size(spark, uri) for uri in files[:: len(files) // 64 + 1]
    ]
    return bool(files) and fmean(sampled_sizes) * len(
        files
    ) * size_ratio <= _broadcast_threshold(spark)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join the detail rows in ``df`` to a derived ``lookup_df``, avoiding skew on hot keys.

    The lookup is materialized and measured first. If it fits the session's broadcast threshold,
    it is broadcast and ``df`` is not shuffled. Otherwise, falls back to :func:`salted_join`.
    """
    lookup_df = checkpoint(lookup_df)
    if _size_in_bytes(lookup_df) <= _broadcast_threshold(df.sparkSession):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``df`` to reduce skew.

    Hot keys are detected in one scan of the key columns. Their detail rows are salted by input
    partition ID, which spreads out duplicate rows and is stable across task retries. The matching
    ``lookup_df`` rows are replicated for every salt value. Other keys join as usual.
    """
    if how not in {"inner", "left", "left_semi", "left_anti"}:
        raise ValueError(f"a {how} join would return the salted copies")
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))
    hot_hashes = (
        df.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_SHARE).first()[0]
    )
    salts_per_key = F.when(key_hash.isin(hot_hashes), num_salts).otherwise(1)

    salted = df.withColumn(
        "_salt", F.pmod(F.spark_partition_id(), salts_per_key).cast("int")
    )
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], max_blocks: int = MAX_BLOCKS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches for the keys in ``keys_df``.

    The keys are broadcast as a size-limited Bloom filter, so ``df`` is not shuffled. Matching is
    null-safe. The first result contains every match plus false positives, which increase as the
    filter saturates, so it still needs an exact check. Both inputs are read twice and must be
    deterministic.
    """
    num_blocks = min(keys_df.count() // KEYS_PER_BLOCK + 1, max_blocks)
    key_hash = F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))
    hash_cols = {"_hash": key_hash, "_block": F.pmod(F.xxhash64(key_hash), num_blocks)}
    bit_masks = {
        f"_word{word}": F.expr(
            f"shiftleft(1L, int(shiftright(_hash, {6 * word}) & 63))"
        )
        for word in range(8)
    }
    bloom_filter = (
        keys_df.withColumns(hash_cols)
        .groupBy("_block")
        .agg(*(F.bit_or(mask).alias(word) for word, mask in bit_masks.items()))
    )
    probed = df.withColumns(hash_cols).join(
        F.broadcast(checkpoint_as_table(bloom_filter)), "_block", "left"
    )
    may_match = is_true(
        all_of(F.col(word).bitwiseAND(mask) != 0 for word, mask in bit_masks.items())
    )
    return (
        probed.filter(may_match).select(*df.columns),
        probed.filter(~may_match).select(*df.columns),
    )


def flag_presence(
    df: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if the key exists in ``other``. Assumes unique keys in ``df``."""
    existing_keys = other.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    return df.join(existing_keys, list(keys), "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def repeat_rows(
    df: DataFrame, repeat_count: Column, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Emit each row ``repeat_count`` times. The count must be at least 1.

    This reproduces the fan-out of a join whose other side was counted instead of joined. Counts
    up to ``chunk`` are exploded without a shuffle. Larger counts are split into chunks, which are
    repartitioned across tasks before being exploded.
    """
    with_counts = df.withColumn("_times", repeat_count.cast("long"))
    is_large = F.col("_times") > chunk
    repartitioned = (
        with_counts.filter(is_large)
        .withColumn(
            "_first", F.explode(F.sequence(F.lit(1), F.col("_times"), F.lit(chunk)))
        )
        .repartition("_first", *df.columns)
    )
    chunks = (
        with_counts.filter(~is_large)
        .withColumn("_first", F.lit(1))
        .unionByName(repartitioned)
    )
    chunk_end = F.least(F.col("_first") + (chunk - 1), F.col("_times"))
    exploded = chunks.withColumn(
        "_copy", F.explode(F.sequence(F.col("_first"), chunk_end))
    )
    return exploded.select(*df.columns)


def _size_in_bytes(df: DataFrame) -> float:
    """Estimate the size in Spark's row format: 8 bytes per field plus variable-length data.

    Returns infinity if any column has a non-atomic type.
    """
    if not all(isinstance(field.dataType, AtomicType) for field in df.schema):
        return float("inf")
    row_size = F.lit(8 * (len(df.columns) + 1)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_size += F.coalesce(F.octet_length(field.name) + 7, F.lit(0))
    return df.agg(F.sum(row_size)).first()[0] or 0


def _broadcast_threshold(spark: SparkSession) -> int:
    """Return the AQE broadcast threshold in bytes, falling back to the static threshold."""
    static_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    threshold = spark.conf.get(
        "spark.sql.adaptive.autoBroadcastJoinThreshold", static_threshold
    ).lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold.strip()).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
