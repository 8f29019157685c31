"""Per-alert projections: typed events, flow labels and protocol ticks.

All operators are narrow (no shuffle) and take any DataFrame that has the alert
record columns, batch or streaming.  Null numbers become 0 where a typed record
would hold a primitive long; null text stays null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake.functions import times
from alertlake.schemas import ALERT_FIELDS, ALERT_LONG_FIELDS


def _long_or_zero(name: str) -> Column:
    return F.coalesce(F.col(name).cast("bigint"), F.lit(0).cast("bigint")).alias(name)


def normalize_events(alerts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Sixteen-field typed events with millisecond event time.

    ``timestamp`` becomes the event time (null when the text is not a valid
    time), null longs become 0, text passes unchanged.  ``keep`` columns (for
    example message coordinates) lead the output.
    """
    cols = [F.col(c) for c in (keep or [])]
    for name in ALERT_FIELDS:
        if name == "timestamp":
            cols.append(times.event_time("timestamp").alias("timestamp"))
        elif name in ALERT_LONG_FIELDS:
            cols.append(_long_or_zero(name))
        else:
            cols.append(F.col(name))
    return alerts.select(*cols)


def _label_columns(ts: Column) -> list[Column]:
    return [
        ts.alias("ts_snort"),
        F.col("dest_ip").alias("dst_ip"),
        _long_or_zero("dst_port"),
        _long_or_zero("src_port"),
        F.col("src_ip"),
        F.col("alert_msg").alias("label"),
    ]


def flow_labels_text(alerts: DataFrame, zone: str | None = None,
                     keep: list[str] | None = None) -> DataFrame:
    """Six-field flow labels with ``yyyy-MM-dd HH:mm:ss`` time text.

    The time is the whole second of the alert in UTC, or in the fixed or named
    ``zone`` given (for example ``"UTC+07:00"``).
    """
    second = times.epoch_second("timestamp")
    ts = times.wall_clock_text(second, zone)
    return alerts.select(*[F.col(c) for c in (keep or [])], *_label_columns(ts))


def flow_labels_epoch(alerts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Six-field flow labels with epoch seconds as a double, fraction kept."""
    ts = times.epoch_double("timestamp")
    return alerts.select(*[F.col(c) for c in (keep or [])], *_label_columns(ts))


def flow_labels_local(alerts: DataFrame, sensors: DataFrame) -> DataFrame:
    """Flow labels with wall-clock time in each sensor's registered zone.

    Devices missing from the registry (exact id match) use UTC.
    """
    zones = sensors.select(F.col("device_id").alias("_device"), F.col("zone").alias("_zone"))
    joined = alerts.join(zones, alerts["device_id"] == zones["_device"], "left")
    zone = F.coalesce(F.col("_zone"), F.lit("UTC"))
    second = times.epoch_second("timestamp")
    labels = _label_columns(times.wall_clock_text(second, zone))
    labels[0] = labels[0].alias("ts_local")
    return joined.select(F.col("device_id"), zone.alias("zone"), *labels)


def sensor_labels(alerts: DataFrame, device: str) -> DataFrame:
    """Flow labels (UTC text time) for one sensor, matched exactly by id."""
    return flow_labels_text(alerts.where(F.col("device_id") == F.lit(device)))


def sensor_group_labels(alerts: DataFrame, sensors: DataFrame, group: str = "dmz") -> DataFrame:
    """Flow labels for alerts of registered sensors in one sensor group.

    A null group never matches.
    """
    members = sensors.where(F.col("sensor_group") == F.lit(group)).select("device_id")
    kept = alerts.join(members, "device_id", "left_semi")
    return flow_labels_text(kept, keep=["device_id"])


def protocol_ticks(alerts: DataFrame) -> DataFrame:
    """(timestamp, protocol, value): whole-second time and a weight of 1."""
    second = times.epoch_second("timestamp")
    return alerts.select(
        times.second_instant(second).alias("timestamp"),
        F.col("protocol"),
        F.lit(1).cast("int").alias("value"),
    )


def time_forms(alerts: DataFrame) -> DataFrame:
    """Each alert's time text in all derived forms, with a validity flag."""
    ms = times.event_millis("timestamp")
    second = times.epoch_second("timestamp")
    return alerts.select(
        F.col("timestamp").alias("time_text"),
        ms.alias("epoch_ms"),
        times.wall_clock_text(second).alias("wall_clock"),
        times.epoch_double("timestamp").alias("epoch_double"),
        ms.isNotNull().alias("valid"),
    )
