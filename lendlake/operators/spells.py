"""Build SCD Type 2 histories with validity intervals from daily snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_spells(
    snapshots: DataFrame, key: str, date_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive snapshots with equal ``tracked_cols`` into one row (spell).

    Comparisons are null-safe, and missing days do not end a spell. In addition to the key and
    tracked columns, each row has ``valid_from`` and ``last_seen`` (first and last snapshot date),
    ``snapshots`` (snapshot count) and ``valid_to`` (start of the next spell, null for the latest).

    Requires one snapshot per key and day, so the date range bounds each window partition's size.
    """
    window = Window.partitionBy(key).orderBy(date_col)
    state = F.struct(*tracked_cols)
    with_change_flag = snapshots.withColumn(
        "_changed", ~state.eqNullSafe(F.lag(state).over(window))
    )
    with_spell_id = with_change_flag.withColumn(
        "_spell", F.count_if("_changed").over(window)
    )
    spells = with_spell_id.groupBy(key, "_spell", *tracked_cols).agg(
        F.min(date_col).alias("valid_from"),
        F.max(date_col).alias("last_seen"),
        F.count("*").alias("snapshots"),
    )
    next_start = F.lead("valid_from").over(Window.partitionBy(key).orderBy("_spell"))
    return spells.withColumn("valid_to", next_start).drop("_spell")
