"""Keyed table (key, value): summaries, upserts and change-log merges.

Parquet has no MERGE, so every change produces a new snapshot: rows whose key is
not touched pass through, touched keys take their winning change.  Winners are
chosen with one grouped ``max`` over an ordering struct, which has a map-side
partial step: a hot key that changes millions of times is reduced inside each
task before the shuffle instead of landing whole in one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def summary(table: DataFrame) -> DataFrame:
    """One row: ``row_count`` and ``value_sum`` (non-null values, 0.0 when none)."""
    return table.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum("value").cast("double"), F.lit(0.0)).alias("value_sum"),
    )


def summary_with_first(table: DataFrame) -> DataFrame:
    """Row count, the row with the smallest key (code-point order) and value sum.

    A single aggregate: the smallest ``(key, value)`` struct is the first row
    because keys are unique.  An empty table gives nulls for the first row.
    """
    agg = table.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(F.struct("key", "value")).alias("_first"),
        F.coalesce(F.sum("value").cast("double"), F.lit(0.0)).alias("value_sum"),
    )
    return agg.select("row_count", F.col("_first.key").alias("first_key"),
                      F.col("_first.value").alias("first_value"), "value_sum")


def first_row(table: DataFrame) -> DataFrame:
    """The row with the smallest key; planned as a per-task top-1 merged once."""
    return table.orderBy(F.col("key").asc()).limit(1)


def upsert(table: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` replace stored rows with exactly their keys or are added.

    ``rows`` must be unique on key.  Applying the same rows again yields the
    same table.
    """
    kept = table.join(rows.select("key"), "key", "left_anti")
    return kept.unionByName(rows.select("key", F.col("value").cast("int")))


def _winners(changes: DataFrame, order: list[Column]) -> DataFrame:
    """The winning change per key under ``order`` (greatest struct wins)."""
    best = F.max(F.struct(*order, F.col("value").isNotNull().alias("_has"),
                          F.col("value").alias("_value")))
    return changes.groupBy("key").agg(best.alias("_w")).select(
        "key", F.col("_w._value").alias("value"))


def latest_written(changes: DataFrame) -> DataFrame:
    """Per key: latest ``written_at``, then non-null over null, then larger value."""
    return _winners(changes, [F.col("written_at")])


def latest_batch(changes: DataFrame) -> DataFrame:
    """Per key: highest ``batch_id``, then latest ``written_at``, non-null, larger value."""
    return _winners(changes, [F.col("batch_id"), F.col("written_at")])


def apply_winners(table: DataFrame, winners: DataFrame) -> DataFrame:
    """Stored rows overlaid with one winning change per key (null values kept).

    ``winners`` comes out of a grouped aggregate already hash-partitioned by key,
    so the join shuffles only the stored table.
    """
    w = winners.select("key", F.col("value").alias("_new"), F.lit(True).alias("_changed"))
    joined = table.join(w, "key", "full_outer")
    value = F.when(F.col("_changed"), F.col("_new")).otherwise(F.col("value"))
    return joined.select("key", value.cast("int").alias("value"))


def merge_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """The table after applying the change log, latest write winning per key."""
    return apply_winners(table, latest_written(changes))


def replay_batches(table: DataFrame, changes: DataFrame) -> DataFrame:
    """The table after applying change batches in ascending ``batch_id`` order."""
    return apply_winners(table, latest_batch(changes))
