"""Alarms for sensors that fall silent, kept by a stream of their status reports.

The state of a sensor is its runs of reports without a long pause, each with a first and a last
time.  A report joins, extends or starts a run wherever it belongs in time, so the order in which
reports arrive doesn't matter, nor does a report that arrives twice.  The gaps between runs are the
sensor's silences.  Each batch writes the whole state anew, with the time up to which the topic is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from alertlake.sinks.streams import batch_path

AVAILABLE_NOW = {"availableNow": True}
_STATE = "device_id string, first long, last long, clock long"


def joined_runs(runs: DataFrame, limit: int) -> DataFrame:
    """Runs (device_id, first, last; microseconds) that are at most ``limit`` apart made one."""
    in_time = Window.partitionBy("device_id").orderBy("first", "last")
    known = F.max("last").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    number = F.sum("starts").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    starts = F.when(known.isNull() | (F.col("first") - known > limit), 1).otherwise(0)
    return (runs.withColumn("starts", starts).withColumn("run", number)
            .groupBy("device_id", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run"))


def _state(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """The state that a batch left; the clock is in rows of its own, without a device."""
    if batch_id < 0:
        return spark.createDataFrame([], _STATE)
    return spark.read.schema(_STATE).parquet(batch_path(folder, batch_id))


def start_silence_alarms(reports: DataFrame, out: str, checkpoint: str, limit: int = 3600, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Keep the runs of reports of every sensor under ``out``.

    ``reports`` has a row per message of the status topic: device_id, timestamp (of the broker) and
    error, which is null if the message is a report.  Every message moves the clock on.  A batch that
    is written again starts from the state before it, so it changes nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        before = _state(batch.sparkSession, out, batch_id - 1)
        at = F.unix_micros("timestamp")
        # Few rows are left of a batch: its own runs per sensor, and the clock.
        rows = batch.select("device_id", "error", at.alias("first"), at.alias("last"))
        new = joined_runs(rows.where("error IS NULL AND device_id IS NOT NULL").select("device_id", "first", "last").distinct(), limit * 1_000_000)
        runs = joined_runs(before.where("device_id IS NOT NULL").select("device_id", "first", "last").unionByName(new), limit * 1_000_000)
        clock = rows.select(F.col("last").alias("clock")).unionByName(before.select("clock")).agg(F.max("clock").alias("clock"))
        runs.unionByName(clock, allowMissingColumns=True).select("device_id", "first", "last", "clock").write.mode("overwrite").parquet(
            batch_path(out, batch_id))

    return reports.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(**trigger).start()


def silence_alarms(spark: SparkSession, folder: str, limit: int = 3600, batch_id: int | None = None) -> DataFrame:
    """The alarm table after the last batch (or ``batch_id``): ``device_id``, ``last_report``, ``raised_at``, ``cleared_at``.

    An alarm is open, with a null ``cleared_at``, from ``limit`` seconds after a sensor's last report
    until the next one arrives.
    """
    if batch_id is None:
        batch_id = spark.read.parquet(folder).agg(F.max(F.col("batch_id").cast("long"))).first()[0]
    state = _state(spark, folder, batch_id)
    clock = state.agg(F.max("clock")).first()[0]
    following = F.lead("first").over(Window.partitionBy("device_id").orderBy("first"))
    silences = state.where("device_id IS NOT NULL").withColumn("next", following)
    span = F.lit(limit * 1_000_000)
    return silences.where(F.coalesce("next", F.lit(clock)) - F.col("last") > span).select(
        "device_id", F.timestamp_micros("last").alias("last_report"), F.timestamp_micros(F.col("last") + span).alias("raised_at"),
        F.timestamp_micros("next").alias("cleared_at"))
