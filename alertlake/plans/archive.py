"""Reports over the decoded alert archive (``alert_archive``) and the sensor registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alertlake.operators import alerts as ops
from alertlake.operators import counts
from alertlake.plans.sql_parts import EPOCH_DOUBLE, EVENT_MILLIS, SECOND, instant, wall_clock
from alertlake.sinks import archive as archive_sink
from alertlake.sinks.folders import run_folder
from alertlake.sources import tables

_TIMED = f"(SELECT *, {SECOND} AS second, {EVENT_MILLIS} AS ms FROM alert_archive)"
_LABEL_TAIL = ("dest_ip AS dst_ip, coalesce(dst_port, 0) AS dst_port, "
               "coalesce(src_port, 0) AS src_port, src_ip, alert_msg AS label")


def events_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sixteen-field events with millisecond event time, null numbers as 0."""
    return ops.normalize_events(tables.alert_archive(spark, folder))


EVENTS_NORMALIZED_SQL = f"""
SELECT make_timestamp(ms * 1000) AS timestamp, device_id, protocol, ip_type, src_mac, dest_mac,
       src_ip, dest_ip, coalesce(src_port, 0) AS src_port, coalesce(dst_port, 0) AS dst_port,
       alert_msg, coalesce(classification, 0) AS classification, coalesce(priority, 0) AS priority,
       coalesce(sig_id, 0) AS sig_id, coalesce(sig_gen, 0) AS sig_gen, coalesce(sig_rev, 0) AS sig_rev
FROM {_TIMED}
"""


def labels_text(spark: SparkSession, folder: str) -> DataFrame:
    """Six-field flow labels with UTC wall-clock time text."""
    return ops.flow_labels_text(tables.alert_archive(spark, folder))


LABELS_TEXT_SQL = f"""
SELECT {wall_clock('second')} AS ts_snort, {_LABEL_TAIL} FROM {_TIMED}
"""


def labels_zoned(spark: SparkSession, folder: str, zone: str = "UTC+07:00") -> DataFrame:
    """Flow labels with wall-clock text in a fixed zone, by default UTC+07:00."""
    return ops.flow_labels_text(tables.alert_archive(spark, folder), zone=zone)


LABELS_ZONED_SQL = f"""
SELECT {wall_clock('second + 7 * 3600')} AS ts_snort, {_LABEL_TAIL} FROM {_TIMED}
"""


def labels_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """Six-field flow labels with epoch seconds as a double."""
    return ops.flow_labels_epoch(tables.alert_archive(spark, folder))


LABELS_EPOCH_SQL = f"""
SELECT {EPOCH_DOUBLE} AS ts_snort, {_LABEL_TAIL} FROM alert_archive
"""


def protocol_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-second protocol ticks of weight 1, the input of per-second counting."""
    return ops.protocol_ticks(tables.alert_archive(spark, folder))


PROTOCOL_TICKS_SQL = f"""
SELECT {instant('second')} AS timestamp, protocol, CAST(1 AS INTEGER) AS value FROM {_TIMED}
"""


def alert_time_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Each alert's time text with its millisecond, wall-clock and double forms."""
    return ops.time_forms(tables.alert_archive(spark, folder))


ALERT_TIME_FORMS_SQL = f"""
SELECT timestamp AS time_text, ms AS epoch_ms, {wall_clock('second')} AS wall_clock,
       {EPOCH_DOUBLE} AS epoch_double, ms IS NOT NULL AS valid
FROM {_TIMED}
"""


def labels_local_time(spark: SparkSession, folder: str) -> DataFrame:
    """Flow labels with wall-clock time in each sensor's registered zone."""
    return ops.flow_labels_local(tables.alert_archive(spark, folder), tables.sensors(spark, folder))


LABELS_LOCAL_TIME_SQL = f"""
SELECT a.device_id, coalesce(s.zone, 'UTC') AS zone,
       strftime(timezone(coalesce(s.zone, 'UTC'), to_timestamp(a.second)), '%Y-%m-%d %H:%M:%S')
         AS ts_local,
       {_LABEL_TAIL}
FROM {_TIMED} a LEFT JOIN sensors s ON a.device_id = s.device_id
"""


def sensor_labels(spark: SparkSession, folder: str, device: str = "snsr-orchard-01") -> DataFrame:
    """Flow labels for one sensor chosen by exact device id."""
    return ops.sensor_labels(tables.alert_archive(spark, folder), device)


SENSOR_LABELS_SQL = f"""
SELECT {wall_clock('second')} AS ts_snort, {_LABEL_TAIL} FROM {_TIMED}
WHERE device_id = 'snsr-orchard-01'
"""


def sensor_group_labels(spark: SparkSession, folder: str, group: str = "dmz") -> DataFrame:
    """Flow labels for alerts of registered sensors in one group (default dmz)."""
    return ops.sensor_group_labels(tables.alert_archive(spark, folder),
                                   tables.sensors(spark, folder), group)


SENSOR_GROUP_LABELS_SQL = f"""
SELECT device_id, {wall_clock('second')} AS ts_snort, {_LABEL_TAIL} FROM {_TIMED}
WHERE device_id IN (SELECT device_id FROM sensors WHERE sensor_group = 'dmz')
"""


def unregistered_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Devices that send alerts but are missing from the registry."""
    return counts.unregistered_sensors(tables.alert_archive(spark, folder),
                                       tables.sensors(spark, folder))


UNREGISTERED_SENSORS_SQL = f"""
SELECT device_id, count(*) AS alerts, make_timestamp(min(ms) * 1000) AS first_seen,
       make_timestamp(max(ms) * 1000) AS last_seen
FROM {_TIMED}
WHERE device_id IS NOT NULL AND device_id NOT IN (SELECT device_id FROM sensors)
GROUP BY device_id
"""


def protocol_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per protocol per one-second event-time window (window start)."""
    return counts.protocol_rate(tables.alert_archive(spark, folder))


PROTOCOL_RATE_SQL = f"""
SELECT protocol, {instant('second')} AS datetime, count(*) AS count
FROM {_TIMED} WHERE second IS NOT NULL GROUP BY protocol, second
"""


def protocol_rate_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Per-protocol one-second counts with epoch ms and UTC calendar parts."""
    return counts.protocol_rate_calendar(tables.alert_archive(spark, folder))


PROTOCOL_RATE_CALENDAR_SQL = f"""
SELECT protocol, {instant('second')} AS datetime, second * 1000 AS epoch_ms,
       CAST(year({instant('second')}) AS INTEGER) AS year,
       CAST(month({instant('second')}) AS INTEGER) AS month,
       CAST(day({instant('second')}) AS INTEGER) AS day,
       CAST(hour({instant('second')}) AS INTEGER) AS hour,
       CAST(minute({instant('second')}) AS INTEGER) AS minute,
       CAST(second({instant('second')}) AS INTEGER) AS second,
       count(*) AS count
FROM {_TIMED} WHERE second IS NOT NULL GROUP BY protocol, second
"""


def signature_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per signature id, rendered as text."""
    return counts.signature_totals(tables.alert_archive(spark, folder))


SIGNATURE_TOTALS_SQL = """
SELECT CAST(sig_id AS VARCHAR) AS signature, count(*) AS count FROM alert_archive GROUP BY sig_id
"""


def message_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per exact alert message text."""
    return counts.message_totals(tables.alert_archive(spark, folder))


MESSAGE_TOTALS_SQL = """
SELECT alert_msg AS alertMsg, count(*) AS count FROM alert_archive GROUP BY alert_msg
"""


def protocol_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per exact protocol text over all time."""
    return counts.protocol_totals(tables.alert_archive(spark, folder))


PROTOCOL_TOTALS_SQL = """
SELECT protocol, count(*) AS count FROM alert_archive GROUP BY protocol
"""


def count_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Signature, message and protocol totals as one-member JSON count documents."""
    return counts.count_documents(counts.kind_totals(tables.alert_archive(spark, folder)))


COUNT_DOCUMENTS_SQL = """
WITH t AS (
  SELECT 'signature' AS kind, CAST(sig_id AS VARCHAR) AS name, count(*) AS count
  FROM alert_archive GROUP BY sig_id
  UNION ALL
  SELECT 'message', alert_msg, count(*) FROM alert_archive GROUP BY alert_msg
  UNION ALL
  SELECT 'protocol', protocol, count(*) FROM alert_archive GROUP BY protocol)
SELECT kind, name, count,
       '{' || CAST(to_json(coalesce(name, '__null__')) AS VARCHAR) || ':' || count || '}' AS document
FROM t
"""


def rule_identity_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts and distinct messages per (generator, signature id, revision)."""
    return counts.rule_identity_totals(tables.alert_archive(spark, folder))


RULE_IDENTITY_TOTALS_SQL = """
SELECT sig_gen, sig_id, sig_rev, count(*) AS count, count(DISTINCT alert_msg) AS messages
FROM alert_archive GROUP BY sig_gen, sig_id, sig_rev
"""


def top_protocols_per_second(spark: SparkSession, folder: str) -> DataFrame:
    """Top three protocols by alert count in each one-second window."""
    return counts.top_protocols_per_second(tables.alert_archive(spark, folder))


TOP_PROTOCOLS_PER_SECOND_SQL = f"""
WITH c AS (SELECT second, protocol, count(*) AS count FROM {_TIMED}
           WHERE second IS NOT NULL GROUP BY second, protocol),
r AS (SELECT *, row_number() OVER (PARTITION BY second
        ORDER BY count DESC, protocol ASC NULLS LAST) AS rank FROM c)
SELECT {instant('second')} AS datetime, CAST(rank AS INTEGER) AS rank, protocol, count
FROM r WHERE rank <= 3
"""


def sensor_protocol_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per sensor, protocol and one-second window."""
    return counts.sensor_protocol_rate(tables.alert_archive(spark, folder))


SENSOR_PROTOCOL_RATE_SQL = f"""
SELECT device_id, protocol, {instant('second')} AS datetime, count(*) AS count
FROM {_TIMED} WHERE second IS NOT NULL GROUP BY device_id, protocol, second
"""


def alert_calendar_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly, monthly and daily UTC totals with subtotals and a grand total."""
    return counts.calendar_rollup(tables.alert_archive(spark, folder))


ALERT_CALENDAR_ROLLUP_SQL = f"""
WITH d AS (SELECT CAST(year({instant('second')}) AS INTEGER) AS year,
                  CAST(month({instant('second')}) AS INTEGER) AS month,
                  CAST(day({instant('second')}) AS INTEGER) AS day
           FROM {_TIMED} WHERE second IS NOT NULL)
SELECT year, month, day, count(*) AS alerts FROM d GROUP BY ROLLUP (year, month, day)
"""


def busiest_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred seconds with most alerts across all protocols and sensors."""
    return counts.busiest_seconds(tables.alert_archive(spark, folder))


BUSIEST_SECONDS_SQL = f"""
WITH c AS (SELECT second, count(*) AS count FROM {_TIMED}
           WHERE second IS NOT NULL GROUP BY second),
r AS (SELECT *, row_number() OVER (ORDER BY count DESC, second ASC) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, {instant('second')} AS datetime, count FROM r WHERE rank <= 100
"""


def sensor_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals per registered sensor in the sensor's own time zone."""
    return counts.sensor_daily_totals(tables.alert_archive(spark, folder),
                                      tables.sensors(spark, folder))


SENSOR_DAILY_TOTALS_SQL = f"""
SELECT a.device_id, CAST(timezone(s.zone, to_timestamp(a.second)) AS DATE) AS local_date,
       count(*) AS alerts
FROM {_TIMED} a JOIN sensors s ON a.device_id = s.device_id
WHERE a.second IS NOT NULL GROUP BY 1, 2
"""


def distinct_sources_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct source addresses per sensor and UTC hour."""
    return counts.distinct_sources_per_hour(tables.alert_archive(spark, folder))


def alert_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 99th percentile of per-second counts per protocol."""
    return counts.rate_quantiles(tables.alert_archive(spark, folder))


def archive_by_day(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rewrite the archive partitioned by UTC event date; report rows per date.

    ``out`` defaults to a new folder under the shared checkpoint area.
    """
    path = out or run_folder(spark, "archive_by_day")
    archive_sink.write_by_event_date(tables.alert_archive(spark, folder), path)
    return archive_sink.rows_per_date(spark, path)


ARCHIVE_BY_DAY_SQL = f"""
SELECT CAST({instant('second')} AS DATE) AS event_date, count(*) AS alerts
FROM {_TIMED} GROUP BY 1
"""


def sensor_group_protocol_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per registered sensor group and protocol, with sensor count and time range."""
    return counts.sensor_group_totals(tables.alert_archive(spark, folder),
                                      tables.sensors(spark, folder))


SENSOR_GROUP_PROTOCOL_TOTALS_SQL = f"""
SELECT s.sensor_group, a.protocol, count(*) AS alerts, count(DISTINCT a.device_id) AS sensors,
       make_timestamp(min(a.ms) * 1000) AS first_seen, make_timestamp(max(a.ms) * 1000) AS last_seen
FROM {_TIMED} a JOIN sensors s ON a.device_id = s.device_id
GROUP BY s.sensor_group, a.protocol
"""


def multi_sensor_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Source addresses that set off alerts at several sensors on one day, a sign of a wider attack."""
    return counts.multi_sensor_sources(tables.alert_archive(spark, folder))


MULTI_SENSOR_SOURCES_SQL = f"""
SELECT CAST({instant('second')} AS DATE) AS event_date, src_ip, count(DISTINCT lower(trim(device_id))) AS sensors,
       count(*) AS alerts, {instant('min(second)')} AS first_seen, {instant('max(second)')} AS last_seen
FROM {_TIMED} WHERE second IS NOT NULL AND src_ip IS NOT NULL AND device_id IS NOT NULL
GROUP BY ALL HAVING sensors >= 2
"""


def alert_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Floods of repeated alerts condensed into incidents: runs of one rule at one sensor without a long pause."""
    return counts.alert_incidents(tables.alert_archive(spark, folder))


ALERT_INCIDENTS_SQL = f"""
WITH paused AS (
    SELECT *, coalesce(second - lag(second) OVER series > 300, true) AS new FROM {_TIMED} WHERE second IS NOT NULL
    WINDOW series AS (PARTITION BY device_id, sig_gen, sig_id ORDER BY second)),
numbered AS (
    SELECT *, sum(CAST(new AS INT)) OVER (PARTITION BY device_id, sig_gen, sig_id ORDER BY second, new DESC
                                          ROWS UNBOUNDED PRECEDING) AS incident FROM paused)
SELECT device_id, sig_gen, sig_id, {instant('min(second)')} AS started_at, {instant('max(second)')} AS ended_at,
       count(*) AS alerts, count(DISTINCT src_ip) AS sources
FROM numbered GROUP BY device_id, sig_gen, sig_id, incident
"""


def annual_alert_report(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly report over all sensors: leading sensors, protocols, messages, sources and destinations."""
    return counts.annual_report(tables.alert_archive(spark, folder))


ANNUAL_ALERT_REPORT_SQL = f"""
WITH timed AS (SELECT *, CAST(year({instant('second')}) AS INTEGER) AS year FROM {_TIMED} WHERE second IS NOT NULL),
named AS ({" UNION ALL ".join(f"SELECT year, '{s}' AS section, {c} AS name FROM timed" for s, c in counts.REPORT_SECTIONS.items())}),
counted AS (SELECT year, section, name, count(*) AS alerts FROM named WHERE name IS NOT NULL GROUP BY ALL)
SELECT year, section, CAST(row_number() OVER (PARTITION BY year, section ORDER BY alerts DESC, name) AS INTEGER) AS rank,
       name, alerts, alerts / (SELECT count(*) FROM timed WHERE timed.year = counted.year) AS share
FROM counted QUALIFY rank <= 10
"""


def archive_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The date-partitioned archive after its days were rewritten into fewer files."""
    path, compacted = run_folder(spark, "archive_by_day"), run_folder(spark, "archive_compaction")
    archive_sink.write_by_event_date(tables.alert_archive(spark, folder), path)
    archive_sink.compact_days(spark, path, compacted)
    return archive_sink.read_archive(spark, path, compacted)


ARCHIVE_COMPACTION_SQL = f"""
SELECT CAST({instant('second')} AS DATE) AS event_date, * EXCLUDE (second, ms) FROM {_TIMED}
"""
