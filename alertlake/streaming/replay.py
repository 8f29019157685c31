"""Replay of quarantined messages, for example after a new schema version was registered.

The quarantine keeps the messages themselves.  A replay decodes those that no earlier replay
recovered, adds the recovered ones to the store and notes the outcome of each.  It writes to
folders numbered by replay, so one that was cut short is done again without doubling a row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from alertlake.operators import decode
from alertlake.sinks.streams import batch_path, batch_writer

AVAILABLE_NOW = {"availableNow": True}
_OUTCOMES = "partition int, offset long, error string, replay long"


def start_ingest(decoded: DataFrame, project: Callable[[DataFrame], DataFrame], store: str, quarantine: str, checkpoint: str,
                 trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Append projected rows of decodable messages to ``store``, and the other messages whole to ``quarantine``.

    ``decoded`` comes from ``jobs.decoded_stream`` with partition, offset and value kept.
    """
    outputs = {"rows": lambda b: project(decode.decoded_only(b)),
               "quarantine": lambda b: b.where("error IS NOT NULL").select("partition", "offset", "value", "error")}
    sink = batch_writer(outputs, {"rows": store, "quarantine": quarantine})
    return decoded.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink).trigger(**trigger).start()


def outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """What each replay noted per message: ``partition``, ``offset``, ``error`` (null if recovered), ``replay``."""
    try:
        return spark.read.schema(_OUTCOMES).parquet(folder)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _OUTCOMES)


def quarantined(spark: SparkSession, quarantine: str, noted: str) -> DataFrame:
    """The messages that still can't be decoded: ``partition``, ``offset``, ``value``, and the latest ``error``."""
    latest = (outcomes(spark, noted).groupBy("partition", "offset")
              .agg(F.max_by(F.struct("error"), "replay").alias("latest")))
    held = spark.read.parquet(quarantine).select("partition", "offset", "value", "error")
    return (held.join(latest, ["partition", "offset"], "left").where("latest IS NULL OR latest.error IS NOT NULL")
            .select("partition", "offset", "value", F.coalesce("latest.error", "error").alias("error")))


def replay(spark: SparkSession, quarantine: str, noted: str, store: str, schemas: decode.SubjectSchemas, keys: DataFrame | None,
           project: Callable[[DataFrame], DataFrame]) -> None:
    """Decode the quarantined messages again; recovered rows join ``store``, all outcomes go to ``noted``.

    Batches of a stream count up from 0, and replays down from -1.  The outcomes are written last: until they are
    there, a repeated replay has the same number and replaces what the one before wrote.
    """
    number = 1 + (outcomes(spark, noted).agg(F.max("replay")).first()[0] or 0)
    decoded = decode.decode_topic(quarantined(spark, quarantine, noted).drop("error"), schemas, keys, ["partition", "offset"])
    project(decode.decoded_only(decoded)).write.mode("overwrite").parquet(batch_path(store, -number))
    decoded.select("partition", "offset", "error").write.mode("overwrite").parquet(f"{noted}/replay={number}")
