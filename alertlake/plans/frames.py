"""Jobs over the alert and status topics as landed (``alert_frames``, ``status_frames``).

Copies of a message (equal topic, partition and offset) count once; producer
retries at new offsets are separate messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertlake.functions import times
from alertlake.operators import decode
from alertlake.operators import frames as fr
from alertlake.operators.asof import with_last_fact
from alertlake.sinks.folders import run_folder
from alertlake.sources import tables

ALERT_SUBJECT = "alerts-value"
KEY_SUBJECT = "alerts-key"
STATUS_SUBJECT = "sensor-status-value"
PINNED_VERSION = 2

# Reader schema that decodes only protocol and destination port, the port as double.
NARROW_READER = (
    '{"type":"record","name":"Alert","fields":['
    '{"name":"protocol","type":"string"},'
    '{"name":"dst_port","type":["null","double"],"default":null}]}'
)


def unique_alert_messages(spark: SparkSession, folder: str) -> DataFrame:
    return fr.unique_messages(tables.alert_frames(spark, folder))


def decoded_alerts(spark: SparkSession, folder: str, keep: list[str],
                   version: int | None = None, reader: str | None = None) -> DataFrame:
    """Every alert message decoded as ``alerts-value`` (latest unless pinned), with ``error``."""
    schemas = decode.resolve_subject(tables.schema_catalog(spark, folder), ALERT_SUBJECT,
                                     version=version, reader=reader)
    messages = unique_alert_messages(spark, folder).withColumnRenamed("timestamp", "broker_time")
    return decode.decode_topic(messages, schemas, tables.data_keys(spark, folder), keep)


def frames_split(spark: SparkSession, folder: str) -> DataFrame:
    """Magic byte, writer schema id, wrapped key and body of every alert message."""
    split = fr.split_frames(unique_alert_messages(spark, folder))
    return split.select("partition", "offset", "magic", "schema_id", "wrapped_key", "body")


FRAMES_SPLIT_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM alert_frames),
h AS (SELECT partition, "offset", hex(value) AS x, octet_length(value) AS n FROM m),
s AS (SELECT partition, "offset", x, n,
             CASE WHEN n >= 1 THEN CAST(('0x' || substr(x, 1, 2)) AS INTEGER) END AS magic
      FROM h)
SELECT partition, "offset", magic,
       CASE WHEN n >= 5 THEN CAST(CAST(('0x' || substr(x, 3, 8)) AS UBIGINT) AS BIGINT)
            - CASE WHEN CAST(('0x' || substr(x, 3, 8)) AS UBIGINT) >= 2147483648
                   THEN 4294967296 ELSE 0 END END AS schema_id,
       CASE WHEN magic IN (2, 3) AND n >= 189 THEN unhex(substr(x, 11, 368)) END AS wrapped_key,
       CASE WHEN magic = 0 AND n >= 5 THEN unhex(substr(x, 11))
            WHEN magic IN (2, 3) AND n >= 189 THEN unhex(substr(x, 379)) END AS body
FROM s
"""


def frame_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every undecodable alert message with the first reason, for quarantine."""
    decoded = decoded_alerts(spark, folder, keep=["partition", "offset"])
    return decoded.where(F.col("error").isNotNull()).select("partition", "offset", "error")


def frame_errors_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Undecodable alert messages per UTC broker date and error kind (quarantine trend)."""
    decoded = decoded_alerts(spark, folder, keep=["broker_time"])
    seconds = F.floor(F.unix_micros("broker_time") / F.lit(1_000_000))
    day = F.to_date(times.utc_wall_clock(seconds))
    bad = decoded.where(F.col("error").isNotNull())
    return bad.groupBy(day.alias("broker_date"), "error").agg(F.count(F.lit(1)).alias("messages"))


def data_key_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct wrapped keys of encrypted messages, with use count and resolution."""
    return fr.wrapped_key_usage(unique_alert_messages(spark, folder), tables.data_keys(spark, folder))


DATA_KEY_RESOLUTION_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM alert_frames),
e AS (SELECT unhex(substr(hex(value), 11, 368)) AS wrapped_key FROM m
      WHERE octet_length(value) >= 189 AND substr(hex(value), 1, 2) IN ('02', '03'))
SELECT wrapped_key, count(*) AS messages,
       wrapped_key IN (SELECT wrapped_key FROM data_keys) AS resolved
FROM e GROUP BY wrapped_key
"""


def frames_decrypted(spark: SparkSession, folder: str) -> DataFrame:
    """Encrypted alert frames turned into plain frames; plain frames unchanged."""
    return fr.decrypted_frames(unique_alert_messages(spark, folder), tables.data_keys(spark, folder))


_ALERT_COLUMNS = ["timestamp", "device_id", "protocol", "ip_type", "src_mac", "dest_mac",
                  "src_ip", "dest_ip", "src_port", "dst_port", "alert_msg", "classification",
                  "priority", "sig_id", "sig_gen", "sig_rev"]


def decode_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Alert messages of any writer version decoded into the latest record version."""
    decoded = decoded_alerts(spark, folder, keep=["partition", "offset", "schema_id"])
    return decode.decoded_only(decoded)


def decode_pinned(spark: SparkSession, folder: str) -> DataFrame:
    """Alert messages decoded as ``alerts-value`` version 2."""
    decoded = decoded_alerts(spark, folder, keep=["partition", "offset"], version=PINNED_VERSION)
    return decode.decoded_only(decoded).select("partition", "offset", *_ALERT_COLUMNS)


def decode_narrow(spark: SparkSession, folder: str) -> DataFrame:
    """Only protocol and destination port (as double) of each alert message."""
    decoded = decoded_alerts(spark, folder, keep=["partition", "offset"], reader=NARROW_READER)
    return decode.decoded_only(decoded).select("partition", "offset", "protocol", "dst_port")


def decode_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor status messages (nested records, arrays, maps, enums, unions) as typed columns."""
    schemas = decode.resolve_subject(tables.schema_catalog(spark, folder), STATUS_SUBJECT)
    messages = fr.unique_messages(tables.status_frames(spark, folder))
    decoded = decode.decode_topic(messages, schemas, None, keep=["partition", "offset"])
    return decode.decoded_only(decoded)


def decode_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Message keys of the alert topic decoded with the key subject's latest schema."""
    schemas = decode.resolve_subject(tables.schema_catalog(spark, folder), KEY_SUBJECT)
    messages = unique_alert_messages(spark, folder)
    decoded = decode.decode_topic(messages, schemas, None, keep=["partition", "offset"],
                                  column="key")
    return decode.decoded_only(decoded).select("partition", "offset", "device_id")


def schema_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version, its id and top-level field count for every catalog subject."""
    catalog = tables.schema_catalog(spark, folder)
    latest = catalog.groupBy("subject").agg(
        F.max(F.struct("version", "schema_id", "schema_json")).alias("_l"))
    fields = F.json_array_length(F.get_json_object(F.col("_l.schema_json"), "$.fields"))
    return latest.select("subject", F.col("_l.version").alias("version"),
                         F.col("_l.schema_id").alias("schema_id"),
                         F.coalesce(fields, F.lit(0)).cast("int").alias("field_count"))


SCHEMA_LATEST_SQL = """
SELECT subject, arg_max(version, version) AS version, arg_max(schema_id, version) AS schema_id,
       CAST(json_array_length(arg_max(schema_json, version), '$.fields') AS INTEGER) AS field_count
FROM schema_catalog GROUP BY subject
"""


def writer_schema_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and decoding failures per magic byte and writer schema id."""
    decoded = decoded_alerts(spark, folder, keep=["magic", "schema_id", "broker_time"])
    usable = decoded.where(F.col("schema_id").isNotNull())
    return usable.groupBy("magic", "schema_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.col("error")).alias("undecodable"),
        F.min("broker_time").alias("first_seen"),
        F.max("broker_time").alias("last_seen"),
    )


def key_value_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose key names a different sensor than the alert in the value.

    Value and key are decoded one after the other on the same rows, so no join
    is needed.
    """
    catalog = tables.schema_catalog(spark, folder)
    values = decode.decoded_only(decoded_alerts(spark, folder, keep=["partition", "offset", "key"]))
    values = values.select("partition", "offset", "key", F.col("device_id").alias("value_device"))
    key_schemas = decode.resolve_subject(catalog, KEY_SUBJECT)
    keys = decode.decoded_only(decode.decode_topic(
        values, key_schemas, None, keep=["partition", "offset", "value_device"], column="key"))
    return keys.where(~F.col("device_id").eqNullSafe(F.col("value_device"))).select(
        "partition", "offset", F.col("device_id").alias("key_device"), "value_device")


def late_alert_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: how late alerts reach the broker after their own event time."""
    decoded = decode.decoded_only(decoded_alerts(spark, folder, keep=["broker_time"]))
    event = times.epoch_double("timestamp")
    in_range = times.event_millis("timestamp").isNotNull()
    lag = (F.unix_micros("broker_time") / F.lit(1e6)) - event
    timed = decoded.where(in_range).select("device_id", lag.alias("lag"))
    return timed.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("lag") > 10, True)).alias("late_10s"),
        F.count(F.when(F.col("lag") > 60, True)).alias("late_60s"),
        F.count(F.when(F.col("lag") > 3600, True)).alias("late_1h"),
        F.count(F.when(F.col("lag") < 0, True)).alias("ahead"),
        F.max("lag").alias("max_lag_seconds"),
    )


def sensor_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Latest decoded status report per sensor, with its report count."""
    return latest_status(decode_nested(spark, folder))


def latest_status(status: DataFrame) -> DataFrame:
    """Per device: the report with greatest (reported_at, partition, offset), and the count."""
    best = F.max(F.struct("reported_at", "partition", "offset", "state", "cpu_load", "inline_mode"))
    agg = status.groupBy("device_id").agg(best.alias("_b"), F.count(F.lit(1)).alias("reports"))
    return agg.select(
        "device_id",
        times.millis_instant("_b.reported_at").alias("reported_at"),
        F.col("_b.state").alias("state"),
        F.col("_b.cpu_load").alias("cpu_load"),
        F.col("_b.inline_mode").alias("inline_mode"),
        "reports",
    )


def duplicate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Message values written at two or more distinct offsets (producer retries)."""
    return fr.repeated_values(unique_alert_messages(spark, folder))


DUPLICATE_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM alert_frames)
SELECT value, count(*) AS copies, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM m WHERE octet_length(value) > 0 GROUP BY value HAVING count(*) >= 2
"""


def data_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the key-service export: one 16-byte data key per 184-byte wrapped key."""
    return fr.key_export_check(tables.data_keys(spark, folder))


DATA_KEY_CHECK_SQL = """
SELECT wrapped_key, count(*) AS rows, count(DISTINCT data_key) AS distinct_keys,
       coalesce(count(DISTINCT data_key) = 1 AND max(octet_length(data_key)) = 16
                AND octet_length(wrapped_key) = 184, false) AS valid
FROM data_keys GROUP BY wrapped_key
"""


def partition_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Offset range, messages, gaps and copied rows per topic partition of both topics."""
    cols = ["topic", "partition", "offset", "timestamp"]
    both = (tables.alert_frames(spark, folder).select(*cols)
            .unionByName(tables.status_frames(spark, folder).select(*cols)))
    return fr.partition_offsets(both)


PARTITION_OFFSETS_SQL = """
WITH r AS (SELECT topic, partition, "offset", timestamp FROM alert_frames
           UNION ALL SELECT topic, partition, "offset", timestamp FROM status_frames)
SELECT topic, partition, min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS messages,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS gaps,
       count(*) - count(DISTINCT "offset") AS copied_rows,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM r GROUP BY topic, partition
"""


def decode_errors_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Undecodable alert messages per sensor named in the message key, to find misconfigured sensors.

    ``messages`` counts all of a sensor's messages.  Null and undecodable keys form one group.
    """
    schemas = decode.resolve_subject(tables.schema_catalog(spark, folder), KEY_SUBJECT)
    values = decoded_alerts(spark, folder, keep=["key"]).select("key", F.col("error").alias("value_error"))
    keyed = decode.decode_topic(values, schemas, None, keep=["value_error"], column="key")
    counted = keyed.groupBy("device_id", F.col("value_error").alias("error")).agg(F.count("*").alias("errors"))
    # One row per sensor and kind of error is left, so this window is small.
    everything = F.sum("errors").over(Window.partitionBy("device_id"))
    return counted.withColumn("messages", everything).where(F.col("error").isNotNull())


def sensor_outages(spark: SparkSession, folder: str, limit: int = 3600) -> DataFrame:
    """When registered sensors fell silent for over ``limit`` seconds, or never reported.

    An outage that lasts until the last message of any sensor has no end.
    """
    sensors = tables.sensors(spark, folder).select("device_id")
    reports = decode_nested(spark, folder).select("device_id", times.millis_instant("reported_at").alias("silent_from"))
    reports = reports.where("silent_from IS NOT NULL").distinct()
    end = tables.status_frames(spark, folder).agg(F.max(F.unix_micros("timestamp"))).first()[0]
    following = F.lead("silent_from").over(Window.partitionBy("device_id").orderBy("silent_from"))
    silence = F.coalesce(F.unix_micros("silent_until"), F.lit(end)) - F.unix_micros("silent_from")
    spans = reports.withColumn("silent_until", following)
    return sensors.join(spans, "device_id", "left").where(F.col("silent_from").isNull() | (silence > limit * 1_000_000))


def alert_sensor_state(spark: SparkSession, folder: str) -> DataFrame:
    """Every decodable alert with the state that its sensor had last reported at the alert's time."""
    alerts = decode.decoded_only(decoded_alerts(spark, folder, keep=["partition", "offset"]))
    asked = alerts.select(F.col("device_id").alias("key"), times.event_millis("timestamp").alias("at"),
                          F.struct("partition", "offset").alias("row"))
    reports = decode_nested(spark, folder).select(
        F.col("device_id").alias("key"), F.col("reported_at").alias("at"),
        F.struct(F.col("reported_at").alias("at"), "partition", "offset", "state").alias("fact"))
    # Written once, because the join reads both sides twice and decoding is the costly part.
    root = run_folder(spark, "alert_sensor_state")
    asked.write.parquet(f"{root}/alerts")
    reports.write.parquet(f"{root}/reports")
    return with_last_fact(spark.read.parquet(f"{root}/alerts"), spark.read.parquet(f"{root}/reports")).select(
        "row.partition", "row.offset", F.col("key").alias("device_id"), F.timestamp_millis("at").alias("timestamp"),
        F.col("fact.state").alias("state"), times.millis_instant("fact.at").alias("reported_at"))
