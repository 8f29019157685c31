"""Snapshots of keyed tables on plain files.

A snapshot is a folder written once.  A new state always goes to a new folder,
so a job never overwrites the snapshot it is reading.  Change batches are kept
as a log folder partitioned by ``batch_id``: a retried batch overwrites only its
own partition, and a restart applies only batches newer than the log holds.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.operators import keyed


def write_snapshot(table: DataFrame, path: str) -> None:
    """Write one snapshot of (key, value)."""
    table.select("key", "value").write.mode("errorifexists").parquet(path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _batch_marks(rows: DataFrame) -> DataFrame:
    """Per batch id: number and checksum of its reduced changes."""
    row = F.xxhash64("key", "written_at", F.col("value").isNull(), "value")
    return rows.groupBy("batch_id").agg(F.count("*").alias("_rows"), F.bit_xor(row).alias("_sum"))


def log_batches(spark: SparkSession, changes: DataFrame, log: str) -> None:
    """Write change batches to the log, one partition per batch id.

    Each batch is reduced to its winning change per key (latest ``written_at``,
    non-null, larger value).  Batches that the log already holds unchanged are
    skipped; a missing batch is added, and one retried with other changes
    replaces its own partition.
    """
    best = F.max(F.struct("written_at", F.col("value").isNotNull().alias("_has"),
                          F.col("value").alias("_value")))
    per_batch = (changes.groupBy("batch_id", "key").agg(best.alias("_w"))
                 .select(F.col("batch_id").cast("bigint").alias("batch_id"), "key",
                         F.col("_w.written_at").alias("written_at"), F.col("_w._value").alias("value")))
    try:
        logged = spark.read.parquet(log).withColumn("batch_id", F.col("batch_id").cast("bigint"))
        done = _batch_marks(per_batch).join(_batch_marks(logged), ["batch_id", "_rows", "_sum"]).select("batch_id")
        per_batch = per_batch.join(done, "batch_id", "left_anti").select("batch_id", "key", "written_at", "value")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
    # Range-partitioning the reduced rows on (batch_id, key) gives each task a
    # few whole batches, so each batch lands in few files, while a very large
    # batch is still split across tasks by key range.
    (per_batch.repartitionByRange("batch_id", "key")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(log))


def state_from_log(spark: SparkSession, base: DataFrame, log: str) -> DataFrame:
    """The keyed table after every batch in the log, applied in batch order."""
    return keyed.replay_batches(base, spark.read.parquet(log))
