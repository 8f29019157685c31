"""Command line for the streaming jobs, on one machine or on a cluster.

One machine::

    python -m alertlake.streaming.cli labels-epoch --master 'local[*]' \\
        --tables /data/landed --out /data/labels --checkpoint /data/ckpt/labels

Cluster (the master comes from spark-submit)::

    spark-submit --py-files alertlake.zip alertlake/streaming/cli.py labels-epoch \\
        --kafka broker1:9092 --topic alerts --starting earliest --tables /shared/side \\
        --out /shared/labels --checkpoint /shared/ckpt/labels

``--tables`` names the folder holding ``schema_catalog`` and ``data_keys``
(and the landed ``alert_frames`` or ``status_frames`` when no ``--kafka`` is given).
``documents`` fills folders of JSON documents, or a document store with ``--store``;
``tail-labels`` labels only what arrives after ``--since``, by default after the start.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from alertlake.operators import decode
from alertlake.sinks import connectors
from alertlake.sources import tables, topics
from alertlake.streaming import jobs

INGESTS = {
    "events": jobs.event_rows,
    "labels-text": jobs.text_label_rows,
    "labels-epoch": jobs.epoch_label_rows,
}
JOBS = [*INGESTS, "documents", "tail-labels", "protocol-rate", "calendar-feed", "running-totals", "archive", "fan-out",
        "latest-status"]
TOTALS = ("signature", "message", "protocol")


def _utc(text: str) -> dt.datetime:
    time = dt.datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)


def build_parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="alertlake.streaming.cli")
    p.add_argument("job", choices=JOBS)
    p.add_argument("--master", help="Spark master for a single machine, e.g. local[*]")
    p.add_argument("--tables", required=True, help="folder with schema_catalog and data_keys")
    p.add_argument("--kafka", help="bootstrap servers; without it the landed topic is read")
    p.add_argument("--topic", help="default: alerts, or sensor-status for latest-status")
    p.add_argument("--starting", default="latest", choices=["latest", "earliest"])
    p.add_argument("--since", type=_utc, help="broker time (UTC) from which tail-labels starts")
    p.add_argument("--out", required=True, help="output folder")
    p.add_argument("--store", help="connection URI of a document store for the documents job")
    p.add_argument("--database", default="alerts", help="database in the document store")
    p.add_argument("--quarantine", help="folder for undecodable messages (ingest jobs)")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--trigger", default="10 seconds",
                   help="processing-time interval, or 'once' to process what is there")
    p.add_argument("--watermark", help="event-time watermark for protocol-rate")
    p.add_argument("--max-per-trigger", type=int,
                   help="cap per micro-batch: Kafka offsets, or landed files")
    p.add_argument("--state-partitions", type=int,
                   help="shuffle and state partitions; fixed by the checkpoint after the first start")
    return p


def _messages(spark: SparkSession, args: argparse.Namespace, table: str, topic: str) -> DataFrame:
    """The topic as a stream, from the broker or as landed."""
    if not args.kafka:
        return topics.landed_stream(spark, args.tables, table, max_files_per_trigger=args.max_per_trigger)
    options = {"maxOffsetsPerTrigger": str(args.max_per_trigger)} if args.max_per_trigger else {}
    if args.since:
        options["startingTimestamp"] = str(int(args.since.timestamp() * 1000))
    return topics.kafka_topic(spark, args.kafka, args.topic or topic, args.starting, **options)


def start(spark: SparkSession, args: argparse.Namespace) -> list[StreamingQuery]:
    """Start the queries of a job."""
    trigger = jobs.AVAILABLE_NOW if args.trigger == "once" else {"processingTime": args.trigger}
    out, checkpoint, landed = args.out.rstrip("/"), args.checkpoint, not args.kafka
    quarantine = args.quarantine or f"{out}_quarantine"
    catalog, keep = tables.schema_catalog(spark, args.tables), ["partition", "offset"]
    if args.job == "latest-status":
        status = jobs.decoded_stream(_messages(spark, args, "status_frames", "sensor-status"),
                                     decode.resolve_subject(catalog, "sensor-status-value"), None, keep, landed)
        return [jobs.start_latest_status(decode.decoded_only(status), out, checkpoint, trigger)]

    messages, keys = _messages(spark, args, "alert_frames", "alerts"), tables.data_keys(spark, args.tables)
    schemas = decode.resolve_subject(catalog, "alerts-value")
    if args.job == "tail-labels" and landed:
        since = args.since or dt.datetime.now(dt.timezone.utc)
        marks = jobs.recorded_marks(tables.alert_frames(spark, args.tables), since, f"{checkpoint.rstrip('/')}_marks")
        return [jobs.start_tail_labels(messages, marks, schemas, keys, out, checkpoint, trigger, landed)]
    decoded = jobs.decoded_stream(messages, schemas, keys, keep, landed)
    alerts = decode.decoded_only(decoded)
    if args.job in INGESTS:
        return [jobs.start_ingest(decoded, INGESTS[args.job], out, quarantine, checkpoint, trigger)]
    if args.job == "documents":
        collections = {name: connectors.collection_writer(args.store, args.database, name) if args.store else f"{out}/{name}"
                       for name in jobs.COLLECTIONS}
        return [jobs.start_document_store(decoded, collections, quarantine, checkpoint, trigger)]
    if args.job == "tail-labels":  # the broker itself starts at the given time
        return [jobs.start_parquet_append(jobs.text_label_rows(alerts), out, checkpoint, trigger)]
    if args.job == "protocol-rate":
        return [jobs.start_protocol_updates(alerts, out, checkpoint, args.watermark, trigger)]
    if args.job == "calendar-feed":
        return [jobs.start_calendar_feed(alerts, out, checkpoint, trigger)]
    if args.job == "running-totals":
        return [jobs.start_running_totals(alerts, {k: f"{out}/{k}" for k in TOTALS}, checkpoint, trigger=trigger)]
    if args.job == "fan-out":
        return jobs.start_fan_out(alerts, out, checkpoint, trigger)
    return [jobs.start_json_archive(alerts, out, checkpoint, trigger)]


def run(args: argparse.Namespace) -> None:
    # Window state is kept until a watermark evicts it, so it lives in RocksDB
    # (on local disk, checkpointed) rather than in executor memory.
    builder = (SparkSession.builder.appName(f"alertlake-{args.job}")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    if args.state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(args.state_partitions))
    jobs.await_all(start(spark, args))


def main(argv: list[str] | None = None) -> None:
    run(build_parser().parse_args(argv))


if __name__ == "__main__":
    main()
