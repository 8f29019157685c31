"""Streaming jobs: final outputs equal batch results; late rows, watermarks and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from alertlake.operators import alerts as ops
from alertlake.operators import counts
from alertlake.plans import archive, frames
from alertlake.plans import streams as plans
from alertlake.sinks import streams as sink
from alertlake.sources import tables, topics
from alertlake.streaming import jobs


def same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_protocol_updates_equal_batch_rate(spark, sf001):
    got = counts.flatten_windows(plans.stream_protocol_updates(spark, sf001))
    same(got, archive.protocol_rate(spark, sf001))


def test_running_totals_equal_batch_totals(spark, sf001):
    got = plans.stream_running_totals(spark, sf001)
    same(got, counts.kind_totals(tables.alert_archive(spark, sf001)))


def test_events_restart_delivers_each_row_once(spark, odd):
    same(plans.stream_events_restart(spark, odd), archive.events_normalized(spark, odd))


def test_event_ingest_equals_batch_decode(spark, sf001):
    got = plans.alert_event_ingest(spark, sf001)
    decoded = frames.decode_latest(spark, sf001)
    same(got, ops.normalize_events(decoded, keep=["partition", "offset"]))


def test_label_ingests_equal_batch(spark, sf001):
    decoded = frames.decode_latest(spark, sf001)
    same(plans.flow_labels_text_ingest(spark, sf001),
         ops.flow_labels_text(decoded, keep=["partition", "offset"]))
    same(plans.flow_labels_epoch_ingest(spark, sf001),
         ops.flow_labels_epoch(decoded, keep=["partition", "offset"]))


def test_decoded_rate_and_calendar_equal_batch(spark, sf001):
    decoded = frames.decode_latest(spark, sf001)
    same(counts.flatten_windows(plans.protocol_rate_stream(spark, sf001)),
         counts.protocol_rate(decoded))
    same(plans.protocol_calendar_feed(spark, sf001), counts.protocol_rate_calendar(decoded))
    docs = counts.count_documents(counts.kind_totals(decoded))
    same(plans.running_totals_stream(spark, sf001), docs)


def test_raw_archive_is_unconverted_and_once(spark, sf001):
    got = plans.raw_alert_archive(spark, sf001)
    same(got, frames.decode_latest(spark, sf001).drop("schema_id"))


def test_fan_out_counts(spark, sf001):
    got = {r["output"]: r["rows"] for r in plans.alert_fan_out(spark, sf001).collect()}
    decoded = frames.decode_latest(spark, sf001)
    n = decoded.count()
    assert got["labels"] == n and got["archive"] == n
    assert got["signature_totals"] == decoded.select("sig_id").distinct().count()
    assert got["message_totals"] == decoded.select("alert_msg").distinct().count()
    assert got["protocol_totals"] == decoded.select("protocol").distinct().count()


def test_tail_labels_follow_marks(spark, sf001):
    got = plans.stream_tail_labels(spark, sf001)
    messages = tables.alert_frames(spark, sf001)
    marks = topics.partition_marks(messages, plans.TAIL_START)
    cut = messages.join(marks, ["topic", "partition"], "left").where(
        F.col("mark").isNull() | (F.col("offset") > F.col("mark"))).select("partition", "offset")
    expected = frames.decode_latest(spark, sf001).join(cut.distinct(), ["partition", "offset"])
    same(got, ops.flow_labels_text(expected, keep=["partition", "offset"]))
    assert got.count() < frames.decode_latest(spark, sf001).count()


def test_latest_status_stream_equals_batch(spark, sf001):
    same(plans.sensor_latest_status(spark, sf001),
         frames.latest_status(frames.decode_nested(spark, sf001)))


# Micro-batches of (time text, protocol): one file per batch.
SEQUENCE = [
    [("100.1", "TCP"), ("100.9", "TCP"), ("101.0", "UDP"), (None, "TCP"), ("100.2", None)],
    [("500.0", "TCP")],
    [("501.0", "TCP")],
    [("100.5", "TCP")],
]


def _sequence_folder(spark, root):
    for i, rows in enumerate(SEQUENCE):
        path = os.path.join(root, f"batch{i}")
        spark.createDataFrame(rows, "timestamp string, protocol string").coalesce(1) \
            .write.parquet(path)
        part = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
        target = os.path.join(root, "in", f"{i:03d}.parquet")
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(os.path.join(path, part), "rb") as src, open(target, "wb") as dst:
            dst.write(src.read())
        os.utime(target, (1_000_000 + i, 1_000_000 + i))
    return os.path.join(root, "in")


@pytest.mark.parametrize("watermark", [None, "10 seconds"])
def test_late_rows_with_and_without_watermark(spark, scratch, watermark):
    root = os.path.join(scratch, f"sequence-{watermark is None}")
    source = _sequence_folder(spark, root)
    stream = topics.folder_stream(spark, source, "timestamp string, protocol string",
                                  max_files_per_trigger=1)
    jobs.start_protocol_updates(stream, f"{root}/out", f"{root}/ckpt",
                                watermark=watermark).awaitTermination()
    rows = spark.read.parquet(f"{root}/out").select(
        "batch_id", "protocol", F.unix_seconds("window.start").alias("start"), "count").collect()
    emitted = sorted((r["batch_id"], r["protocol"] or "", r["start"], r["count"]) for r in rows)
    late = [(3, "TCP", 100, 3)] if watermark is None else []
    assert emitted == sorted([(0, "TCP", 100, 2), (0, "UDP", 101, 1), (0, "", 100, 1),
                              (1, "TCP", 500, 1), (2, "TCP", 501, 1)] + late)


def test_restart_adds_no_duplicates(spark, scratch):
    root = os.path.join(scratch, "restart")
    source = _sequence_folder(spark, root)
    schema = "timestamp string, protocol string"
    out, ckpt = f"{root}/out", f"{root}/ckpt"
    for _ in range(2):
        stream = topics.folder_stream(spark, source, schema, max_files_per_trigger=1)
        jobs.start_parquet_append(stream, out, ckpt).awaitTermination()
    assert spark.read.parquet(out).count() == 8
    totals = {r["name"]: r["count"] for r in counts.protocol_totals(spark.read.parquet(out))
              .withColumnRenamed("protocol", "name").collect()}
    assert totals == {"TCP": 6, "UDP": 1, None: 1}


def test_replayed_batch_overwrites_its_folder(spark, scratch):
    folder = os.path.join(scratch, "replay")
    write = sink.batch_writer({"rows": lambda b: b}, {"rows": folder})
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    write(df, 0)
    write(df, 0)
    write(df, 1)
    assert sink.appended(spark, folder).count() == 2


def test_updates_compacted_between_batches(spark, scratch):
    folder, keys = os.path.join(scratch, "updates"), ["k"]
    write = sink.batch_writer({"rows": lambda b: b}, {"rows": folder})
    batch = lambda *rows: spark.createDataFrame(rows, "k string, v int")
    table = lambda base=None: sorted(map(tuple, sink.last_per_group(spark, folder, keys, base).collect()), key=str)
    write(batch(("a", 1), ("b", 1), (None, 1)), 0)
    write(batch(("a", 2)), 1)
    sink.compact_updates(spark, folder, keys, f"{folder}-1")
    write(batch(("a", 2), ("c", 1)), 1)  # the newest batch comes again, complete this time
    assert table(f"{folder}-1") == table() == [("a", 2), ("b", 1), ("c", 1), (None, 1)]
    write(batch(("b", 5)), 2)
    sink.compact_updates(spark, folder, keys, f"{folder}-2", f"{folder}-1")
    write(batch(("b", 5)), 2)
    write(batch(("a", 9)), 3)
    assert table(f"{folder}-2") == table(f"{folder}-1") == table() == [("a", 9), ("b", 5), ("c", 1), (None, 1)]


def test_tail_restart_keeps_first_marks(spark, sf001, scratch):
    root = os.path.join(scratch, "tail-restart")
    first = plans.stream_tail_labels(spark, sf001, root=root).count()
    again = plans.stream_tail_labels(spark, sf001, start="2024-11-09 00:00:00", root=root)
    assert again.count() == first
    assert again.select("partition", "offset").distinct().count() == first


def test_console_sink_prints_changed_totals(spark, scratch):
    root = os.path.join(scratch, "console")
    source = _sequence_folder(spark, root)
    stream = topics.folder_stream(spark, source, "timestamp string, protocol string",
                                  max_files_per_trigger=1)
    query = jobs.start_protocol_console(stream, f"{root}/ckpt")
    query.awaitTermination()
    assert query.exception() is None
    batches = {p["batchId"] for p in query.recentProgress if p["numInputRows"] > 0}
    assert batches == {0, 1, 2, 3}


def test_sensor_group_totals_stream_equals_batch(spark, sf001):
    decoded = frames.decode_latest(spark, sf001)
    expected = counts.sensor_group_totals(decoded, tables.sensors(spark, sf001)).select(
        "sensor_group", "protocol", "alerts")
    same(plans.sensor_group_totals_stream(spark, sf001), expected)
