"""Micro-batch sinks that stay correct when a batch is replayed.

Each micro-batch is written to ``<folder>/batch_id=<n>`` with overwrite, so a
batch that Spark replays after a failure replaces its own earlier write instead
of adding rows.  Readers reassemble the folder:

* append outputs: all batches together (``appended``);
* update-mode outputs: the last row emitted per group (``last_per_group``);
* complete-mode outputs: the snapshot of the highest batch id (``latest_snapshot``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_path(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/batch_id={batch_id}"


def batch_writer(outputs: dict[str, Callable[[DataFrame], DataFrame]],
                 targets: dict[str, str | Callable[[DataFrame], None]], fmt: str = "parquet"):
    """A ``foreachBatch`` function that writes several outputs per micro-batch.

    A target is a folder, or a function that writes rows and leaves nothing twice when
    it gets a batch again.  With several outputs the batch is cached, so upstream
    work (decoding) runs once per batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if len(outputs) > 1:
            batch.persist()
        try:
            for name, derive in outputs.items():
                rows, target = derive(batch), targets[name]
                if callable(target):
                    target(rows)
                else:
                    rows.write.mode("overwrite").format(fmt).save(batch_path(target, batch_id))
        finally:
            if len(outputs) > 1:
                batch.unpersist()
    return write


def appended(spark: SparkSession, folder: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """All rows appended to a per-batch folder, without the batch id."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(folder).drop("batch_id")


def last_per_group(spark: SparkSession, folder: str, keys: list[str], base: str | None = None) -> DataFrame:
    """For update-mode output: each group's row from its highest batch id.

    With ``base``, written by ``compact_updates``, only batches after it are read from ``folder``.
    """
    return _last_rows(_updates(spark, folder, base), keys).drop("batch_id")


def compact_updates(spark: SparkSession, folder: str, keys: list[str], out: str, base: str | None = None) -> None:
    """Write the last row of each group to ``out``, a new folder, so that readers can skip the batches it covers.

    The newest batch stays out, because a restarted stream may write it again.  ``base`` is the
    result of the compaction before, if any.  Batches up to the new base can then be deleted.
    """
    rows = _updates(spark, folder, base)
    newest = rows.agg(F.max("batch_id")).first()[0]
    _last_rows(rows.where(F.col("batch_id") < F.lit(newest)), keys).write.mode("errorifexists").parquet(out)


def _updates(spark: SparkSession, folder: str, base: str | None) -> DataFrame:
    rows = spark.read.parquet(folder)
    rows = rows.withColumn("batch_id", F.col("batch_id").cast("long"))
    if base is None:
        return rows
    held = spark.read.parquet(base)
    covered = held.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
    return rows.where(F.col("batch_id") > covered).unionByName(held)


def _last_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_last"), F.max("batch_id").alias("batch_id"))
    return latest.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in values], "batch_id")


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """For complete-mode output: the rows of the highest batch id."""
    rows = spark.read.parquet(folder)
    top = rows.agg(F.max("batch_id").alias("b")).first()["b"]
    return rows.where(F.col("batch_id") == F.lit(top)).drop("batch_id")
