"""Split a table into equal-sized shards along a Hilbert curve over its metadata, in pure Spark SQL.

Rows that are close on the curve are close in every dimension. Each shard therefore covers a narrow
range of each dimension, so a filter on any of them can skip most files using Parquet statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from lendlake.llm.documents import unique_column_name
from lendlake.llm.scratch import ScratchDir
from lendlake.operators.columns import create_literal_df
from lendlake.operators.running import running_totals

_SLICE_OFFSET_SCHEMA = "shard int, shift long"


def write_shards(
    df: DataFrame,
    output_path: str,
    dimensions: Sequence[str],
    num_shards: int,
    ties: Sequence[str] = (),
    bits: int = 8,
) -> DataFrame:
    """Write ``df`` to a new directory at ``output_path``, partitioned by shard, and read it back.

    Each of the ``dimensions``, which may have any orderable type, is split into ``2 ** bits``
    buckets by exact quantiles. Adds or replaces the columns ``curve`` (the Hilbert index), ``slot``
    (the consecutive, zero-based position within the shard) and ``shard``.

    Shard sizes differ by at most one row regardless of skew. With fewer rows than shards, some
    shards are empty, and an empty input produces no files. Nulls sort first. Rows with the same
    Hilbert index are ordered by ``ties``; any remaining ties, such as duplicates, get adjacent
    positions in arbitrary order. Text is passed through without being inspected. Rows are shuffled
    once, and a large shard is written by multiple tasks.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) < 63:
        raise ValueError(
            "sharding needs a shard, a dimension, and a curve of at most 62 bits"
        )
    spark = df.sparkSession
    curve_index = hilbert_index(_quantile_buckets(df, dimensions, 1 << bits), bits)

    # Until shards are assigned, ``shard`` holds the Spark partition ID and ``slot`` a row ID.
    indexed_df = df.withColumns({"curve": curve_index, "shard": F.spark_partition_id()})
    sort_keys = ["curve", *ties, "shard"]
    sorted_df = indexed_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    id_columns = {
        "shard": F.spark_partition_id(),
        "slot": F.monotonically_increasing_id(),
    }
    with ScratchDir(spark) as scratch:
        sharded_df = _assign_shards(
            scratch.table(sorted_df.withColumns(id_columns)), num_shards
        )
        sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(output_path)
    return spark.read.schema(sharded_df.schema).parquet(output_path)


def shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's row count and min/max per dimension, for shard pruning."""
    ranges = (
        F.struct(F.min(name).alias("least"), F.max(name).alias("greatest")).alias(name)
        for name in dimensions
    )
    return sharded_df.groupBy("shard").agg(F.count("*").alias("rows"), *ranges)


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a point whose coordinates have ``bits`` bits each.

    Starting from the most significant, each bit inverts or swaps the lower bits. Interleaving the
    result gives the Gray code of the index (Skilling, "Programming the Hilbert curve", 2004).
    """
    steps = F.sequence(F.lit(0), F.lit(bits * len(coordinates) - 1))
    bit_masks = F.lit([1 << bit for bit in reversed(range(bits)) for _ in coordinates])

    def is_bit_set(point: Column, step: Column) -> Column:
        return point[step % len(coordinates)].bitwiseAND(bit_masks[step]) != 0

    def invert_or_swap(point: Column, step: Column) -> Column:
        axis = step % len(coordinates)
        low_bits_mask = bit_masks[step] - 1
        differing_bits = point[0].bitwiseXOR(point[axis]).bitwiseAND(low_bits_mask)

        def update_coordinate(value: Column, i: Column) -> Column:
            invert_mask = F.when(i == 0, low_bits_mask).otherwise(0)
            swap_mask = F.when((i == 0) | (i == axis), differing_bits).otherwise(0)
            return value.bitwiseXOR(
                F.when(is_bit_set(point, step), invert_mask).otherwise(swap_mask)
            )

        return F.transform(point, update_coordinate)

    def decode_gray_code(point: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            return index * 2 + (index + is_bit_set(point, step).cast("long")) % 2

        return F.aggregate(steps, F.lit(0).cast("long"), append_bit)

    point = F.array(*coordinates).cast("array<long>")
    return F.aggregate(steps, point, invert_or_swap, decode_gray_code)


def _quantile_buckets(
    df: DataFrame, dimensions: Sequence[str], num_buckets: int
) -> list[Column]:
    """Return a bucket index per dimension, based on the fraction of rows with a smaller value."""
    aliases = [f"value_{axis}" for axis in range(len(dimensions))]
    axis = F.coalesce(
        *(F.when(F.isnotnull(name), axis) for axis, name in enumerate(aliases))
    )
    counts = (
        df.select(*dimensions)
        .toDF(*aliases)
        .groupingSets([[name] for name in aliases], *aliases)
        .agg(F.count("*").alias("rows"))
        .withColumn("axis", axis)
        .dropna(subset="axis")
    )
    totals = running_totals(
        counts,
        ["axis"],
        [*map(F.col, aliases)],
        {"up_to": F.col("rows")},
        {"total": F.col("rows")},
    )
    bucket = F.floor(
        (F.col("up_to") - F.col("rows")) / F.col("total") * num_buckets
    ).alias("cell")
    min_values = (F.min(name).alias(name) for name in aliases)
    edges = sorted(
        totals.groupBy("axis", bucket).agg(*min_values).collect(), key=lambda e: e.cell
    )

    def bucketize(axis: int, name: str) -> Column:
        axis_edges = [edge for edge in edges if edge.axis == axis]
        bounds = F.lit([edge[aliases[axis]] for edge in axis_edges])
        bounds = bounds.cast(ArrayType(counts.schema[aliases[axis]].dataType))
        insertion_index = F.size(F.filter(bounds, lambda bound: bound <= F.col(name)))
        return F.lit([0, *(edge.cell for edge in axis_edges)])[insertion_index]

    return [bucketize(axis, name) for axis, name in enumerate(dimensions)]


def _assign_shards(df: DataFrame, num_shards: int) -> DataFrame:
    """Convert row IDs in sorted partitions to shards and slots, using per-partition row counts."""
    offsets, total_rows = [], 0
    partition_stats = df.groupBy("shard").agg(F.min("slot"), F.count("*"))
    for partition_id, first_row_id, row_count in sorted(partition_stats.collect()):
        offsets.append((partition_id, total_rows - first_row_id))
        total_rows += row_count

    offset_col = unique_column_name(df, "shift")
    offsets_df = create_literal_df(
        df.sparkSession, offsets, StructType.fromDDL(_SLICE_OFFSET_SCHEMA)
    )
    rank = F.col("slot") + F.col(offset_col)
    shard = F.call_function("div", rank * num_shards, F.lit(max(total_rows, 1)))
    first_rank = F.call_function(
        "div", shard * total_rows + (num_shards - 1), F.lit(num_shards)
    )
    return (
        df.join(F.broadcast(offsets_df.toDF("shard", offset_col)), "shard")
        .withColumns({"shard": shard.cast("int"), "slot": rank - first_rank})
        .drop(offset_col)
    )
