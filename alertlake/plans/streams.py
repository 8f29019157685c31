"""Streaming jobs run over landed topics and the archive, returning what the sinks hold.

Each job starts its queries with an ``availableNow`` trigger over the landed
files in ``folder``, waits for them, and reads its output folders back.  Outputs
and checkpoints go to a fresh folder under the shared ``spark.checkpoint.dir``.
A deployment starts the same ``alertlake.streaming.jobs`` functions on the Kafka
source with a continuous trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.functions import times
from alertlake.operators import alerts as ops
from alertlake.operators import decode
from alertlake.sinks import streams as sink
from alertlake.sinks.folders import run_folder
from alertlake.sources import tables, topics
from alertlake.streaming import alarms, jobs, matching, replay

ALERT_SUBJECT = "alerts-value"
STATUS_SUBJECT = "sensor-status-value"
KINDS = ("signature", "message", "protocol")

# Default start of the tailing job: messages appended from this broker time on.
TAIL_START = "2024-11-03 00:00:00"


def _decoded_alerts(spark: SparkSession, folder: str, keep: list[str]) -> DataFrame:
    schemas = decode.resolve_subject(tables.schema_catalog(spark, folder), ALERT_SUBJECT)
    messages = topics.landed_stream(spark, folder, "alert_frames")
    return jobs.decoded_stream(messages, schemas, tables.data_keys(spark, folder), keep, landed=True)


def _ingest(spark: SparkSession, folder: str, job: str, project) -> DataFrame:
    root = run_folder(spark, job)
    decoded = _decoded_alerts(spark, folder, ["partition", "offset"])
    jobs.start_ingest(decoded, project, f"{root}/rows", f"{root}/quarantine",
                      f"{root}/_checkpoint").awaitTermination()
    return sink.appended(spark, f"{root}/rows")


def alert_event_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the alert topic into typed events; undecodable messages are quarantined."""
    return _ingest(spark, folder, "alert_event_ingest", jobs.event_rows)


def flow_labels_text_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the alert topic into flow labels with UTC text time, appended to a store."""
    return _ingest(spark, folder, "flow_labels_text_ingest", jobs.text_label_rows)


def flow_labels_epoch_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the alert topic into flow labels with epoch-second time, appended to a store."""
    return _ingest(spark, folder, "flow_labels_epoch_ingest", jobs.epoch_label_rows)


def alert_document_store(spark: SparkSession, folder: str) -> DataFrame:
    """An event document and a flow-label document per decodable alert, fed by a stream."""
    root = run_folder(spark, "alert_document_store")
    collections = {name: f"{root}/{name}" for name in jobs.COLLECTIONS}
    jobs.start_document_store(_decoded_alerts(spark, folder, ["partition", "offset"]), collections, f"{root}/quarantine",
                              f"{root}/_checkpoint").awaitTermination()
    held = [sink.appended(spark, path).select(F.lit(name).alias("collection"), "partition", "offset", "document")
            for name, path in collections.items()]
    return held[0].unionByName(held[1])


def protocol_rate_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-protocol one-second counts of decoded alerts as a stream of updated totals.

    Returns the last total emitted for each (protocol, window).
    """
    root = run_folder(spark, "protocol_rate_stream")
    alerts = decode.decoded_only(_decoded_alerts(spark, folder, ["partition", "offset"]))
    jobs.start_protocol_updates(alerts, f"{root}/updates", f"{root}/_checkpoint").awaitTermination()
    return sink.last_per_group(spark, f"{root}/updates", ["protocol", "window"])


def protocol_calendar_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed table of per-protocol second counts with calendar parts, kept by a stream."""
    root = run_folder(spark, "protocol_calendar_feed")
    alerts = decode.decoded_only(_decoded_alerts(spark, folder, ["partition", "offset"]))
    jobs.start_calendar_feed(alerts, f"{root}/table", f"{root}/_checkpoint").awaitTermination()
    return sink.last_per_group(spark, f"{root}/table", ["protocol", "datetime"])


def _totals(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    parts = [sink.latest_snapshot(spark, folders[k]) for k in KINDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def running_totals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals of decoded alerts as count documents, one snapshot per trigger."""
    root = run_folder(spark, "running_totals_stream")
    alerts = decode.decoded_only(_decoded_alerts(spark, folder, ["partition", "offset"]))
    folders = {k: f"{root}/{k}" for k in KINDS}
    jobs.start_running_totals(alerts, folders, f"{root}/_checkpoint").awaitTermination()
    return _totals(spark, folders)


def raw_alert_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every decoded alert, unconverted, as JSON lines with a checkpoint."""
    root = run_folder(spark, "raw_alert_archive")
    alerts = decode.decoded_only(_decoded_alerts(spark, folder, ["partition", "offset"]))
    schema = alerts.select("partition", "offset", *jobs.RECORD_COLUMNS).schema
    jobs.start_json_archive(alerts, f"{root}/archive", f"{root}/_checkpoint").awaitTermination()
    return spark.read.schema(schema).json(f"{root}/archive")


def alert_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    """Decode once; feed labels, three running totals and the raw archive; count each output.

    Decoding writes one shared Parquet table with the exactly-once file sink;
    every output streams from that table with its own checkpoint.  When one
    output fails the others are stopped.
    """
    root = run_folder(spark, "alert_fan_out")
    alerts = decode.decoded_only(_decoded_alerts(spark, folder, ["partition", "offset"]))
    jobs.await_all(jobs.start_fan_out(alerts, root, f"{root}/_checkpoint"))
    rows = [("labels", spark.read.parquet(f"{root}/labels").count()),
            ("archive", spark.read.schema(alerts.schema).json(f"{root}/archive").count())]
    rows += [(f"{k}_totals", sink.latest_snapshot(spark, f"{root}/{k}_totals").count()) for k in KINDS]
    return spark.createDataFrame(rows, "output string, rows bigint")


def stream_tail_labels(spark: SparkSession, folder: str, start: str = TAIL_START,
                       root: str | None = None) -> DataFrame:
    """Label only messages that arrive after ``start``, as a live tailing job does.

    Each partition's mark (its greatest offset appended before ``start``) is
    recorded under ``root`` at first start; running again with the same ``root``
    keeps the recorded marks and resumes from the checkpoint.  On Kafka the same
    cut is ``startingOffsetsByTimestamp``.
    """
    root = root or run_folder(spark, "stream_tail_labels")
    marks = jobs.recorded_marks(tables.alert_frames(spark, folder), start, f"{root}/_marks")
    schemas = decode.resolve_subject(tables.schema_catalog(spark, folder), ALERT_SUBJECT)
    jobs.start_tail_labels(topics.landed_stream(spark, folder, "alert_frames"), marks, schemas,
                           tables.data_keys(spark, folder), f"{root}/labels",
                           f"{root}/_checkpoint", landed=True).awaitTermination()
    return spark.read.parquet(f"{root}/labels")


def _archive_stream(spark: SparkSession, folder: str) -> DataFrame:
    return topics.landed_stream(spark, folder, "alert_archive")


def stream_protocol_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Per-protocol second counts over the archive as a stream; late rows always count."""
    root = run_folder(spark, "stream_protocol_updates")
    jobs.start_protocol_updates(_archive_stream(spark, folder), f"{root}/updates",
                                f"{root}/_checkpoint").awaitTermination()
    return sink.last_per_group(spark, f"{root}/updates", ["protocol", "window"])


def stream_protocol_watermark(spark: SparkSession, folder: str,
                              watermark: str = "10 seconds") -> DataFrame:
    """Per-protocol second counts with an event-time watermark bounding state.

    Rows later than the watermark are dropped, so counts can be below the batch
    counts; state for windows behind the watermark is evicted.
    """
    root = run_folder(spark, "stream_protocol_watermark")
    jobs.start_protocol_updates(_archive_stream(spark, folder), f"{root}/updates",
                                f"{root}/_checkpoint", watermark=watermark).awaitTermination()
    return sink.last_per_group(spark, f"{root}/updates", ["protocol", "window"])


def stream_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals by signature, message and protocol over the archive as a stream."""
    root = run_folder(spark, "stream_running_totals")
    folders = {k: f"{root}/{k}" for k in KINDS}
    jobs.start_running_totals(_archive_stream(spark, folder), folders, f"{root}/_checkpoint",
                              documents=False).awaitTermination()
    return _totals(spark, folders)


def stream_count_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete count snapshot stored per micro-batch, keyed by batch id."""
    root = run_folder(spark, "stream_count_snapshots")
    folders = {k: f"{root}/{k}" for k in KINDS}
    jobs.start_running_totals(_archive_stream(spark, folder), folders, f"{root}/_checkpoint",
                              documents=False).awaitTermination()
    parts = [spark.read.parquet(folders[k]) for k in KINDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("batch_id").cast("bigint").alias("batch_id"), "kind", "name", "count")


def stream_events_restart(spark: SparkSession, folder: str, restarts: int = 2) -> DataFrame:
    """Typed events from the archive as a checkpointed stream, stopped and restarted.

    The exactly-once file sink and the checkpoint make every run after the
    first resume where the last one stopped, so each archive row lands once.
    """
    root = run_folder(spark, "stream_events_restart")
    for _ in range(1 + restarts):
        rows = ops.normalize_events(_archive_stream(spark, folder))
        jobs.start_parquet_append(rows, f"{root}/events", f"{root}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/events")


def sensor_group_totals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per registered sensor group and protocol, kept as running totals by a stream."""
    root = run_folder(spark, "sensor_group_totals_stream")
    alerts = decode.decoded_only(_decoded_alerts(spark, folder, ["partition", "offset"]))
    jobs.start_sensor_group_totals(alerts, tables.sensors(spark, folder), f"{root}/totals",
                                   f"{root}/_checkpoint").awaitTermination()
    return sink.latest_snapshot(spark, f"{root}/totals")


def sensor_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Latest decoded status report per sensor, kept by a stream as an upserted table."""
    root = run_folder(spark, "sensor_latest_status")
    schemas = decode.resolve_subject(tables.schema_catalog(spark, folder), STATUS_SUBJECT)
    messages = topics.landed_stream(spark, folder, "status_frames")
    status = decode.decoded_only(jobs.decoded_stream(messages, schemas, None,
                                                     ["partition", "offset"], landed=True))
    jobs.start_latest_status(status, f"{root}/table", f"{root}/_checkpoint").awaitTermination()
    return sink.last_per_group(spark, f"{root}/table", ["device_id"])


def _decoded_reports(spark: SparkSession, folder: str, keep: list[str], landed: bool = True) -> DataFrame:
    schemas = decode.resolve_subject(tables.schema_catalog(spark, folder), STATUS_SUBJECT)
    messages = topics.landed_stream(spark, folder, "status_frames").withColumn("broker_time", F.col("timestamp"))
    return jobs.decoded_stream(messages, schemas, None, keep, landed=landed)


def silent_sensor_alarm(spark: SparkSession, folder: str, limit: int = 3600) -> DataFrame:
    """Alarms for sensors without a status report for ``limit`` seconds, cleared by the next report."""
    root = run_folder(spark, "silent_sensor_alarm")
    # A copied message is a report at a time that is known already, so copies may stay.
    reports = _decoded_reports(spark, folder, ["broker_time"], landed=False).select("device_id", F.col("broker_time").alias("timestamp"), "error")
    alarms.start_silence_alarms(reports, f"{root}/state", f"{root}/_checkpoint", limit).awaitTermination()
    return alarms.silence_alarms(spark, f"{root}/state", limit)


def alerts_with_reports_live(spark: SparkSession, folder: str, span: int = 300, lateness: int = 172_800) -> DataFrame:
    """Each alert with the reports that its sensor made within ``span`` seconds of it, joined as both topics arrive."""
    root = run_folder(spark, "alerts_with_reports_live")
    schemas = decode.resolve_subject(tables.schema_catalog(spark, folder), ALERT_SUBJECT)
    messages = topics.landed_stream(spark, folder, "alert_frames").withColumnRenamed("timestamp", "broker_time")
    keep = ["partition", "offset", "broker_time"]
    alerts = jobs.decoded_stream(messages, schemas, tables.data_keys(spark, folder), keep, landed=True)
    reported = F.when(F.col("reported_at").between(times.MIN_EPOCH_MILLI, times.MAX_EPOCH_MILLI), F.col("reported_at"))
    pairs = matching.alerts_with_reports(alerts, times.event_millis("timestamp"), _decoded_reports(spark, folder, keep), reported, span, lateness)
    jobs.start_parquet_append(pairs, f"{root}/pairs", f"{root}/_checkpoint").awaitTermination()
    return spark.read.schema(pairs.schema).parquet(f"{root}/pairs")


def quarantine_replay(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Decode the quarantined alert messages again once a new schema version is known.

    The first run knows all versions but the latest.  One row per message that it quarantined: the error then,
    and the one that is left after the replay.  Events, quarantine and outcomes are kept under ``root``.
    """
    root = root or run_folder(spark, "quarantine_replay")
    catalog, keys = tables.schema_catalog(spark, folder), tables.data_keys(spark, folder)
    latest = catalog.where(F.col("subject") == ALERT_SUBJECT).agg(F.max("version")).first()[0]
    before = decode.resolve_subject(catalog.where((F.col("subject") != ALERT_SUBJECT) | (F.col("version") != latest)), ALERT_SUBJECT)
    events, quarantine, noted = f"{root}/events", f"{root}/quarantine", f"{root}/outcomes"
    decoded = jobs.decoded_stream(topics.landed_stream(spark, folder, "alert_frames").drop("timestamp"), before, keys,
                                  ["partition", "offset", "value"], landed=True)
    replay.start_ingest(decoded, jobs.event_rows, events, quarantine, f"{root}/_checkpoint").awaitTermination()
    replay.replay(spark, quarantine, noted, events, decode.resolve_subject(catalog, ALERT_SUBJECT), keys, jobs.event_rows)
    first = spark.read.parquet(quarantine).select("partition", "offset", F.col("error").alias("first_error"))
    left = replay.quarantined(spark, quarantine, noted).select("partition", "offset", "error")
    return first.join(left, ["partition", "offset"], "left")
