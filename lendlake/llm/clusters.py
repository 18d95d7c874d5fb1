"""Shared near-duplicate helpers: exact deduplication, tiling large groups and component ids."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.batches import Columns, configure_workers
from lendlake.llm.scratch import ScratchDir, materialize


def collapse_exact_duplicates(
    df: DataFrame, feature_column: str, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Collapse rows with the same ``content`` into one *node*, so searches skip exact duplicates.

    Returns the rows, with a unique ``row`` id and their ``node`` but without the large
    ``feature_column``, and the nodes, with that column and their row count in ``copies``.
    A node's id is its lowest row id. A null-content row is its own node, omitted from the nodes.
    """
    # This table holds a second copy of the feature column, so delete it before the search starts.
    with ScratchDir(df.sparkSession) as staging:
        with_row_ids = staging.table(
            df.withColumn("row", F.monotonically_increasing_id())
        )
        nodes = scratch.table(
            with_row_ids.dropna(subset="content")
            .groupBy("content")
            .agg(
                F.min("row").alias("node"),
                F.count("*").alias("copies"),
                F.first(feature_column).alias(feature_column),
            )
        )
        joined = with_row_ids.drop(feature_column).join(
            nodes.drop(feature_column), "content", "left"
        )
        members = joined.withColumn("node", F.coalesce("node", "row")).drop("content")
        return scratch.table(members.fillna(1, "copies")), nodes


def replicate_to_tiles(df: DataFrame, block: Column, n_partners: Column) -> DataFrame:
    """Replicate each row to the tiles (``low``, ``high``) that pair its ``block`` with a partner.

    Partner blocks range from 0 (inclusive) to ``n_partners`` (exclusive).
    """
    paired = df.withColumn("block", block).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    tile_keys = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    return paired.withColumns(tile_keys).drop("partner")


def search_tiles(
    tiles: DataFrame,
    keys: Sequence[str],
    search: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``search`` to each tile of each group, with rows sorted by descending block."""
    configure_workers(tiles.sparkSession)

    def search_tile(tile: pa.Table) -> pa.Table:
        ordered = tile.sort_by([("block", "descending"), ("node", "ascending")])
        (batch,) = ordered.combine_chunks().to_batches()
        return pa.table(search(batch))

    return tiles.groupBy(*keys, "low", "high").applyInArrow(search_tile, schema)


def relabel_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Update each row's ``component`` to the component it was merged into, if any."""
    mapping = components.select("node", "component").toDF("component", "merged")
    joined = df.join(mapping, "component", "left")
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def assign_component_ids(
    members: DataFrame, id_column: str, scratch: ScratchDir
) -> DataFrame:
    """Add ``component_id``, the minimum id per ``component``; flag rows with that id ``kept``."""
    members = scratch.table(members)
    min_ids = scratch.table(
        members.groupBy("component").agg(F.min(id_column).alias("component_id"))
    )
    labeled = members.join(min_ids, "component").drop(
        "component", "node", "row", "copies"
    )
    return materialize(
        labeled.withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))
    )
