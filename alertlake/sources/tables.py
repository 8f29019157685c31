"""Batch readers for the Parquet tables a deployment lands in one folder.

Each table is ``<folder>/<name>.parquet``.  Readers return lazy DataFrames, so
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alertlake.schemas import KEYED_TABLE


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table by name."""
    return spark.read.parquet(table_path(folder, name))


def alert_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded alerts as archived: the alert record fields plus ``site``."""
    return read_table(spark, folder, "alert_archive")


def alert_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Broker messages of the alert topic."""
    return read_table(spark, folder, "alert_frames")


def status_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Broker messages of the sensor status topic."""
    return read_table(spark, folder, "status_frames")


def sensors(spark: SparkSession, folder: str) -> DataFrame:
    """The sensor registry (one row per device id)."""
    return read_table(spark, folder, "sensors")


def schema_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Schema registry snapshot: subject, version, schema_id, schema_json."""
    return read_table(spark, folder, "schema_catalog")


def data_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Key-service export: wrapped_key to data_key."""
    return read_table(spark, folder, "data_keys")


def keyed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table snapshot (key, value)."""
    return read_table(spark, folder, "kv_rows").select(*KEYED_TABLE.fieldNames())


def keyed_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table's change log (key, value, written_at, batch_id)."""
    return read_table(spark, folder, "kv_upserts")


def literal_rows(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """A small literal row set, distributed for a write."""
    return spark.createDataFrame(rows, ddl)
