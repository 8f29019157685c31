"""Streaming jobs: ingest, per-second counts, running totals, archives and fan-out.

Every job takes a streaming DataFrame (Kafka or landed files), output folders and
a checkpoint folder, starts its queries and returns them.  Checkpoints record
source offsets and sink commits, so a restarted query neither loses nor repeats
messages; sinks either are Spark's exactly-once file sink or write one folder
per batch id with overwrite (``alertlake.sinks.streams``).  No job deletes
existing output when it starts.

``trigger`` is passed to ``DataStreamWriter.trigger``: ``{"availableNow": True}``
processes what is there and stops; ``{"processingTime": "10 seconds"}`` runs
continuously.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from alertlake.functions import times
from alertlake.operators import alerts as ops
from alertlake.operators import counts
from alertlake.operators import decode
from alertlake.operators import frames as fr
from alertlake.sinks.streams import batch_writer
from alertlake.sources import topics

AVAILABLE_NOW = {"availableNow": True}

RECORD_COLUMNS = ["timestamp", "device_id", "protocol", "ip_type", "src_mac", "dest_mac",
                  "src_ip", "dest_ip", "src_port", "dst_port", "alert_msg", "classification",
                  "priority", "sig_id", "sig_gen", "sig_rev", "site"]


def decoded_stream(messages: DataFrame, schemas: decode.SubjectSchemas, keys: DataFrame | None,
                   keep: list[str], landed: bool = False) -> DataFrame:
    """Messages decoded with ``schemas``: ``keep`` columns, record fields, error.

    ``landed`` topics may hold copies of a message, of which one is kept; a broker has none.
    """
    messages = fr.unique_messages(messages) if landed else messages
    return decode.decode_topic(messages, schemas, keys, keep)


def _start(df: DataFrame, checkpoint: str, trigger: dict, mode: str = "append",
           foreach=None, fmt: str | None = None, path: str | None = None,
           name: str | None = None) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if foreach is not None:
        w = w.foreachBatch(foreach)
    else:
        w = w.format(fmt).option("path", path)
    return w.trigger(**trigger).start()


def quarantined(batch: DataFrame) -> DataFrame:
    """The undecodable messages and their reasons."""
    return batch.where(F.col("error").isNotNull()).select("partition", "offset", "error")


def start_ingest(decoded: DataFrame, project: Callable[[DataFrame], DataFrame], out: str,
                 quarantine: str, checkpoint: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Append projected rows of decodable messages to ``out``; errors to ``quarantine``.

    ``decoded`` comes from ``decoded_stream`` with partition and offset kept.
    Both outputs come from one cached micro-batch, so each message is decoded
    once.
    """
    outputs = {"rows": lambda b: project(decode.decoded_only(b)), "quarantine": quarantined}
    sink = batch_writer(outputs, {"rows": out, "quarantine": quarantine})
    return _start(decoded, checkpoint, trigger, foreach=sink)


def event_rows(decoded: DataFrame) -> DataFrame:
    """Typed events keyed by message coordinates."""
    return ops.normalize_events(decoded, keep=["partition", "offset"])


def text_label_rows(decoded: DataFrame) -> DataFrame:
    """Flow labels with UTC text time keyed by message coordinates."""
    return ops.flow_labels_text(decoded, keep=["partition", "offset"])


def epoch_label_rows(decoded: DataFrame) -> DataFrame:
    """Flow labels with epoch-second time keyed by message coordinates."""
    return ops.flow_labels_epoch(decoded, keep=["partition", "offset"])


#: Collections of the document store and the rows that each holds.
COLLECTIONS = {"events": event_rows, "labels": text_label_rows}


def json_documents(rows: DataFrame) -> DataFrame:
    """Rows keyed by message coordinates as JSON texts: every field is there, and times are epoch milliseconds."""
    fields = [F.unix_millis(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
              for f in rows.schema if f.name not in ("partition", "offset")]
    text = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return rows.select("partition", "offset", text.alias("document"))


def start_document_store(decoded: DataFrame, collections: dict[str, str | Callable[[DataFrame], None]], quarantine: str,
                         checkpoint: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Put an event and a flow label per decodable message into ``COLLECTIONS``; errors go to ``quarantine``.

    A collection is a folder, which gets JSON documents, or a writer such as ``connectors.collection_writer``.
    """
    def rows_for(name: str) -> Callable[[DataFrame], DataFrame]:
        project, shape = COLLECTIONS[name], json_documents if isinstance(collections[name], str) else lambda rows: rows
        return lambda batch: shape(project(decode.decoded_only(batch)))

    outputs = {name: rows_for(name) for name in COLLECTIONS} | {"quarantine": quarantined}
    return _start(decoded, checkpoint, trigger, foreach=batch_writer(outputs, collections | {"quarantine": quarantine}))


def protocol_window_counts(alerts: DataFrame, watermark: str | None = None) -> DataFrame:
    """Per-protocol one-second window counts of a stream of alert records.

    Without ``watermark`` every window's state is kept and late rows always
    count; with one (for example ``"10 seconds"``) state is evicted and rows
    later than the watermark are dropped.
    """
    ticks = alerts.select(
        "protocol", times.second_instant(times.epoch_second("timestamp")).alias("_ts"),
    ).where(F.col("_ts").isNotNull())
    if watermark:
        ticks = ticks.withWatermark("_ts", watermark)
    return ticks.groupBy("protocol", F.window("_ts", "1 second")).count()


def start_protocol_updates(alerts: DataFrame, out: str, checkpoint: str,
                           watermark: str | None = None,
                           trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Emit each (protocol, window)'s new total whenever it changes, one folder per batch."""
    windows = protocol_window_counts(alerts, watermark)
    sink = batch_writer({"rows": lambda b: b}, {"rows": out})
    return _start(windows, checkpoint, trigger, mode="update", foreach=sink)


def start_protocol_console(alerts: DataFrame, checkpoint: str,
                           trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Print changed (protocol, window) totals untruncated, for watching a live topic."""
    windows = protocol_window_counts(alerts)
    return (windows.writeStream.outputMode("update").format("console")
            .option("truncate", False).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def start_calendar_feed(alerts: DataFrame, out: str, checkpoint: str,
                        trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Keep per-protocol second counts with calendar parts as an upserted keyed table.

    Changed rows of each batch go to their batch folder; the table is the last
    row per (protocol, datetime), so a replayed batch leaves it unchanged.
    """
    seconds = alerts.select("protocol", times.epoch_second("timestamp").alias("_second"))
    agg = seconds.where(F.col("_second").isNotNull()).groupBy("protocol", "_second").count()
    def rows(batch: DataFrame) -> DataFrame:
        return batch.select("protocol", *counts.calendar_columns("_second"), "count")

    return _start(agg, checkpoint, trigger, mode="update",
                  foreach=batch_writer({"rows": rows}, {"rows": out}))


def start_running_totals(alerts: DataFrame, folders: dict[str, str], checkpoint: str,
                         documents: bool = True, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Running totals by signature, message and protocol, re-emitted whole each trigger.

    ``folders`` maps ``signature``, ``message`` and ``protocol`` to collection
    folders; each trigger writes one complete snapshot per collection under its
    batch id.
    """
    totals = counts.kind_totals(alerts).where(F.col("kind").isin(*folders))

    def shape(b: DataFrame) -> DataFrame:
        return counts.count_documents(b) if documents else b.select("kind", "name", "count")

    outputs = {kind: (lambda b, k=kind: shape(b.where(F.col("kind") == F.lit(k))))
               for kind in folders}
    return _start(totals, checkpoint, trigger, mode="complete",
                  foreach=batch_writer(outputs, folders))


def start_sensor_group_totals(alerts: DataFrame, sensors: DataFrame, out: str, checkpoint: str,
                              trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Running alerts per registered sensor group and protocol, one snapshot per trigger.

    The registry is the static side of a stream-static join; each trigger
    re-emits the complete totals to its batch folder.
    """
    groups = sensors.select("device_id", "sensor_group")
    rows = alerts.select("device_id", "protocol").join(groups, "device_id")
    totals = rows.groupBy("sensor_group", "protocol").agg(F.count(F.lit(1)).alias("alerts"))
    return _start(totals, checkpoint, trigger, mode="complete",
                  foreach=batch_writer({"rows": lambda b: b}, {"rows": out}))


def start_json_archive(alerts: DataFrame, out: str, checkpoint: str,
                       trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Append every decoded alert, unconverted, as JSON lines (exactly-once file sink)."""
    cols = ["partition", "offset", *RECORD_COLUMNS]
    return _start(alerts.select(*cols), checkpoint, trigger, fmt="json", path=out)


def start_parquet_append(rows: DataFrame, out: str, checkpoint: str,
                         trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Append rows to a Parquet folder with Spark's exactly-once file sink."""
    return _start(rows, checkpoint, trigger, fmt="parquet", path=out)


def start_latest_status(status: DataFrame, out: str, checkpoint: str,
                        trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Upsert the latest report per sensor (greatest reported_at, partition, offset).

    A late report never replaces a newer one, because the state keeps the
    maximum; ``reports`` counts every decodable message of the device.  A time
    outside years 1-9999 is shown as null.
    """
    best = F.max(F.struct("reported_at", "partition", "offset", "state", "cpu_load",
                          "inline_mode"))
    agg = status.groupBy("device_id").agg(best.alias("_b"), F.count(F.lit(1)).alias("reports"))
    def rows(batch: DataFrame) -> DataFrame:
        return batch.select(
            "device_id", times.millis_instant("_b.reported_at").alias("reported_at"),
            F.col("_b.state").alias("state"), F.col("_b.cpu_load").alias("cpu_load"),
            F.col("_b.inline_mode").alias("inline_mode"), "reports")

    return _start(agg, checkpoint, trigger, mode="update",
                  foreach=batch_writer({"rows": rows}, {"rows": out}))


def recorded_marks(landed: DataFrame, start, path: str) -> DataFrame:
    """Partition marks for tailing, recorded at ``path`` at first start only.

    A restart reads the recorded marks back, whatever ``start`` it is given, so
    it resumes from its checkpoint rather than from a new cut.
    """
    spark = landed.sparkSession
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
    topics.partition_marks(landed, start).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def start_tail_labels(messages: DataFrame, marks: DataFrame, schemas: decode.SubjectSchemas,
                      keys: DataFrame | None, out: str, checkpoint: str,
                      trigger: dict = AVAILABLE_NOW, landed: bool = False) -> StreamingQuery:
    """Label only messages above their partition's mark (tailing a topic)."""
    tailed = topics.after_marks(messages, marks)
    decoded = decoded_stream(tailed, schemas, keys, ["partition", "offset"], landed)
    return start_parquet_append(text_label_rows(decode.decoded_only(decoded)), out,
                                checkpoint, trigger)


def start_fan_out(alerts: DataFrame, out: str, checkpoint: str, trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Decode once; feed labels, three running totals and the raw archive, each with its own checkpoint.

    Decoded alerts go to ``<out>/decoded``, from which every output streams.
    """
    checkpoint = checkpoint.rstrip("/")
    decoding = start_parquet_append(alerts, f"{out}/decoded", f"{checkpoint}/decoded", trigger)
    if "availableNow" in trigger:
        decoding.awaitTermination()  # outputs that stop by themselves must find everything
    decoded = topics.folder_stream(alerts.sparkSession, f"{out}/decoded", alerts.schema)
    return [
        decoding,
        start_parquet_append(text_label_rows(decoded), f"{out}/labels", f"{checkpoint}/labels", trigger),
        start_json_archive(decoded, f"{out}/archive", f"{checkpoint}/archive", trigger),
        *[start_running_totals(decoded, {k: f"{out}/{k}_totals"}, f"{checkpoint}/{k}_totals", documents=False, trigger=trigger)
          for k in ("signature", "message", "protocol")],
    ]


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query; when one fails, stop the others and raise its error."""
    pending = list(queries)
    try:
        while pending:
            # Raises the query's error if it failed.
            pending = [q for q in pending if not q.awaitTermination(1)]
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
