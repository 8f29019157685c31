"""Jobs over the keyed table (``kv_rows``) and its change log (``kv_upserts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alertlake.operators import keyed
from alertlake.sinks import snapshots
from alertlake.sinks.folders import run_folder
from alertlake.sources import tables

# The literal rows the demo job upserts.
LITERAL_ROWS = [("key3", 3), ("key4", 4)]


def table_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and sum of non-null values of the keyed table."""
    return keyed.summary(tables.keyed_rows(spark, folder))


TABLE_SUMMARY_SQL = """
SELECT count(*) AS row_count, coalesce(CAST(sum(value) AS DOUBLE), 0.0) AS value_sum FROM kv_rows
"""


def table_first(spark: SparkSession, folder: str) -> DataFrame:
    """The row with the smallest key in code-point order."""
    return keyed.first_row(tables.keyed_rows(spark, folder))


TABLE_FIRST_SQL = """
SELECT key, value FROM kv_rows ORDER BY key LIMIT 1
"""


def table_upsert_literal(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Upsert the literal rows by key into a new snapshot and return that snapshot."""
    path = out or run_folder(spark, "table_upsert_literal")
    rows = tables.literal_rows(spark, LITERAL_ROWS, "key string, value int")
    snapshots.write_snapshot(keyed.upsert(tables.keyed_rows(spark, folder), rows), path)
    return snapshots.read_snapshot(spark, path)


TABLE_UPSERT_LITERAL_SQL = """
SELECT key, value FROM kv_rows WHERE key NOT IN ('key3', 'key4')
UNION ALL SELECT * FROM (VALUES ('key3', 3), ('key4', 4)) AS t(key, value)
"""


def keyed_table_demo(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Summarise the table (count, first row, sum), then upsert the literal rows.

    The summary describes the table before the upsert; the upserted state is
    written as a new snapshot next to it.
    """
    table = tables.keyed_rows(spark, folder)
    before = keyed.summary_with_first(table).cache()
    before.count()
    path = out or run_folder(spark, "keyed_table_demo")
    rows = tables.literal_rows(spark, LITERAL_ROWS, "key string, value int")
    snapshots.write_snapshot(keyed.upsert(table, rows), path)
    return before


KEYED_TABLE_DEMO_SQL = """
SELECT count(*) AS row_count, arg_min(key, key) AS first_key, arg_min(value, key) AS first_value,
       coalesce(CAST(sum(value) AS DOUBLE), 0.0) AS value_sum
FROM kv_rows
"""

_MERGE_WINNERS = """
WITH w AS (
  SELECT key, value, row_number() OVER (PARTITION BY key
           ORDER BY {order} written_at DESC, value IS NULL, value DESC) AS r
  FROM kv_upserts)
SELECT coalesce(w.key, t.key) AS key,
       CASE WHEN w.key IS NOT NULL THEN w.value ELSE t.value END AS value
FROM kv_rows t FULL OUTER JOIN (SELECT key, value FROM w WHERE r = 1) w ON t.key = w.key
"""


def table_merge_changes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge the change log; each key holds its most recently written value.

    The merged state is written as a new snapshot and read back.
    """
    path = out or run_folder(spark, "table_merge_changes")
    merged = keyed.merge_changes(tables.keyed_rows(spark, folder),
                                 tables.keyed_changes(spark, folder))
    snapshots.write_snapshot(merged, path)
    return snapshots.read_snapshot(spark, path)


TABLE_MERGE_CHANGES_SQL = _MERGE_WINNERS.format(order="")


def table_replay_batches(spark: SparkSession, folder: str, log: str | None = None) -> DataFrame:
    """Apply change batches in ascending batch order; a later batch always wins.

    Pending batches are written to a log folder, one partition per batch id, and
    the table state is the stored table overlaid with the log.
    """
    path = log or run_folder(spark, "table_replay_batches")
    snapshots.log_batches(spark, tables.keyed_changes(spark, folder), path)
    return snapshots.state_from_log(spark, tables.keyed_rows(spark, folder), path)


TABLE_REPLAY_BATCHES_SQL = _MERGE_WINNERS.format(order="batch_id DESC,")


def table_summary_after_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Count, first row and value sum of the table after merging the change log."""
    merged = keyed.merge_changes(tables.keyed_rows(spark, folder),
                                 tables.keyed_changes(spark, folder))
    return keyed.summary_with_first(merged)


TABLE_SUMMARY_AFTER_MERGE_SQL = f"""
WITH m AS ({_MERGE_WINNERS.format(order="")})
SELECT count(*) AS row_count, arg_min(key, key) AS first_key, arg_min(value, key) AS first_value,
       coalesce(CAST(sum(value) AS DOUBLE), 0.0) AS value_sum
FROM m
"""
