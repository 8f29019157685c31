"""Keyed table jobs against DuckDB, and hand-worked examples on small tables."""

import pytest

from alertlake.operators import keyed
from alertlake.plans import keyed as plans
from alertlake.sinks import snapshots
from tests.helpers import assert_same_rows

CASES = [
    (plans.table_summary, plans.TABLE_SUMMARY_SQL),
    (plans.table_first, plans.TABLE_FIRST_SQL),
    (plans.table_upsert_literal, plans.TABLE_UPSERT_LITERAL_SQL),
    (plans.keyed_table_demo, plans.KEYED_TABLE_DEMO_SQL),
    (plans.table_merge_changes, plans.TABLE_MERGE_CHANGES_SQL),
    (plans.table_replay_batches, plans.TABLE_REPLAY_BATCHES_SQL),
    (plans.table_summary_after_merge, plans.TABLE_SUMMARY_AFTER_MERGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale, request):
    folder = request.getfixturevalue("sf001" if scale == "sf0.01" else "odd")
    assert_same_rows(job(spark, folder), folder, sql)


def test_summary_before_and_after_upsert(spark):
    table = spark.createDataFrame([("key1", 1), ("key2", 2), ("key3", 30)], "key string, value int")
    rows = spark.createDataFrame(plans.LITERAL_ROWS, "key string, value int")
    before = keyed.summary_with_first(table).first()
    assert tuple(before) == (3, "key1", 1, 33.0)
    after = keyed.upsert(table, rows)
    again = keyed.upsert(after, rows)
    for state in (after, again):
        assert tuple(keyed.summary_with_first(state).first()) == (4, "key1", 1, 10.0)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "key string, value int")
    assert tuple(keyed.summary_with_first(empty).first()) == (0, None, None, 0.0)
    assert keyed.first_row(empty).count() == 0


def test_null_values_are_skipped_and_case_orders_first(spark):
    table = spark.createDataFrame([("key1", None), ("Key9", 5), ("key1 ", 2)],
                                  "key string, value int")
    assert tuple(keyed.summary_with_first(table).first()) == (3, "Key9", 5, 7.0)


def test_merge_tie_rules(spark):
    table = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "key string, value int")
    changes = spark.createDataFrame([
        ("a", 10, "2024-01-01 00:00:00", 1), ("a", 20, "2024-01-01 00:00:01", 1),
        ("b", None, "2024-01-01 00:00:05", 1), ("b", 7, "2024-01-01 00:00:05", 1),
        ("b", 9, "2024-01-01 00:00:05", 1), ("d", None, "2024-01-01 00:00:00", 2),
        ("c", 5, "2024-01-01 00:00:09", 1), ("c", 4, "2024-01-01 00:00:01", 2),
    ], "key string, value int, written_at string, batch_id bigint").selectExpr(
        "key", "value", "cast(written_at as timestamp) as written_at", "batch_id")
    merged = dict(keyed.merge_changes(table, changes).collect())
    assert merged == {"a": 20, "b": 9, "c": 5, "d": None}
    replayed = dict(keyed.replay_batches(table, changes).collect())
    assert replayed == {"a": 20, "b": 9, "c": 4, "d": None}


def test_batch_log_resumes_and_is_idempotent(spark, scratch):
    table = spark.createDataFrame([("a", 1)], "key string, value int")
    changes = spark.createDataFrame([
        ("a", 5, "2024-01-01 00:00:09", 1), ("a", 4, "2024-01-01 00:00:01", 2),
        ("b", 8, "2024-01-01 00:00:01", 3),
    ], "key string, value int, written_at string, batch_id bigint").selectExpr(
        "key", "value", "cast(written_at as timestamp) as written_at", "batch_id")
    log = f"{scratch}/batch-log"
    snapshots.log_batches(spark, changes.where("batch_id <= 2"), log)
    snapshots.log_batches(spark, changes, log)
    snapshots.log_batches(spark, changes, log)
    assert spark.read.parquet(log).count() == 3
    state = dict(snapshots.state_from_log(spark, table, log).collect())
    assert state == {"a": 4, "b": 8}
    # Batch 1 is retried with one more change, after later batches were logged.
    more = changes.where("batch_id = 1").union(changes.where("batch_id = 3").selectExpr("'c'", "7", "written_at", "1L"))
    snapshots.log_batches(spark, more, log)
    assert dict(snapshots.state_from_log(spark, table, log).collect()) == {"a": 4, "b": 8, "c": 7}
