"""Streaming sources: broker topics, and topics or archives landed as Parquet files.

A live deployment reads the broker with the Kafka source.  The same jobs run on
landed copies of a topic (a folder of Parquet files in the broker's message
layout), read with the file source and an explicit schema.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.sources.tables import table_path


def kafka_topic(spark: SparkSession, servers: str, topic: str, starting: str = "latest",
                **options: str) -> DataFrame:
    """Stream a broker topic.

    ``starting="latest"`` follows only messages that arrive after the first
    start (tailing); ``"earliest"`` replays retained history first.  The
    checkpoint decides where a restarted query resumes.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def landed_stream(spark: SparkSession, folder: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one landed table, ``<folder>/<name>.parquet``: a single file or a folder of part files.

    The schema is taken from a footer, so no data is read to plan the stream.
    """
    path = table_path(folder, name)
    table = spark.read.parquet(path)
    files = table.inputFiles()
    if len(files) != 1 or not files[0].endswith(f"/{name}.parquet"):
        return folder_stream(spark, path, table.schema, max_files_per_trigger)
    reader = spark.readStream.schema(table.schema).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def folder_stream(spark: SparkSession, path: str, schema,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file of a folder, in modification-time order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def partition_marks(messages: DataFrame, start) -> DataFrame:
    """Per partition, the greatest offset with broker time before ``start``.

    ``start`` is a datetime or ISO text; without an offset of its own it is UTC.  Computed
    once, at a tailing job's first start, from the landed topic.
    """
    start = dt.datetime.fromisoformat(start) if isinstance(start, str) else start
    start = start if start.tzinfo else start.replace(tzinfo=dt.timezone.utc)
    micros = (start - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    before = messages.where(F.unix_micros("timestamp") < micros)
    return before.groupBy("topic", "partition").agg(F.max("offset").alias("mark"))


def after_marks(stream: DataFrame, marks: DataFrame) -> DataFrame:
    """Messages above their partition's mark (partitions without a mark all pass).

    A stream-static join against the marks, one row per topic partition.
    """
    joined = stream.join(marks, ["topic", "partition"], "left")
    return joined.where(F.col("mark").isNull() | (F.col("offset") > F.col("mark"))).drop("mark")
