"""Investigation jobs: patterns in the archive, shifted rates, lookups and the history of the keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.operators import decode, history, patterns, shifts
from alertlake.plans.frames import decoded_alerts
from alertlake.plans.sql_parts import SECOND, instant
from alertlake.sinks import activity, lookup
from alertlake.sinks.folders import run_folder
from alertlake.sources import tables


def beaconing_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of source and target whose alerts recur at regular intervals, as infected hosts that call home do."""
    return patterns.beaconing_pairs(tables.alert_archive(spark, folder))


BEACONING_PAIRS_SQL = f"""
WITH timed AS (SELECT DISTINCT src_ip, dest_ip, {SECOND} AS second FROM alert_archive WHERE src_ip IS NOT NULL AND dest_ip IS NOT NULL),
gaps AS (SELECT *, second - lag(second) OVER (PARTITION BY src_ip, dest_ip ORDER BY second) AS gap FROM timed WHERE second IS NOT NULL),
periods AS (SELECT *, quantile_disc(gap, 0.5) OVER (PARTITION BY src_ip, dest_ip) AS period FROM gaps)
SELECT src_ip, dest_ip, any_value(period) AS period_seconds, count(*) AS times,
       count(*) FILTER (10 * abs(gap - period) <= period) / count(gap) AS regular_share,
       {instant('min(second)')} AS first_seen, {instant('max(second)')} AS last_seen
FROM periods GROUP BY src_ip, dest_ip HAVING times >= 5 AND regular_share >= 0.8
"""


def attack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Sources whose alerts pass through probing, brute force and beaconing within a day."""
    return patterns.attack_sequences(tables.alert_archive(spark, folder))


def busy_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Source networks that cause many alerts which no smaller busy network explains."""
    return patterns.busy_networks(tables.alert_archive(spark, folder))


def rules_fired_together(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of rules that the same source often sets off within an hour, to merge or tune them."""
    path = run_folder(spark, "rules_fired_together")
    patterns.source_hours(tables.alert_archive(spark, folder)).write.parquet(path)
    return patterns.rules_fired_together(spark.read.parquet(path))


def sensor_rate_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of steady alert rate per sensor; where one ends, rules, traffic or the sensor changed."""
    hour = lambda time: F.floor(F.unix_seconds(time) / 3600).alias("hour")
    alerts = decode.decoded_only(decoded_alerts(spark, folder, keep=["broker_time"]))
    return shifts.rate_shifts(alerts.select("device_id", hour("broker_time")), tables.alert_frames(spark, folder).select(hour("timestamp")))


def table_key_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every value that a key of the keyed table ever had, with the period in which it held."""
    return history.key_history(tables.keyed_rows(spark, folder), tables.keyed_changes(spark, folder))


TABLE_KEY_HISTORY_SQL = """
WITH changes AS (SELECT key, written_at, max(value) AS value FROM kv_upserts GROUP BY key, written_at),
states AS (SELECT key, value, NULL::TIMESTAMPTZ AS valid_from FROM kv_rows UNION ALL SELECT key, value, written_at FROM changes),
starts AS (SELECT * FROM states WINDOW series AS (PARTITION BY key ORDER BY valid_from NULLS FIRST)
           QUALIFY row_number() OVER series = 1 OR value IS DISTINCT FROM lag(value) OVER series)
SELECT key, value, valid_from, lead(valid_from) OVER (PARTITION BY key ORDER BY valid_from NULLS FIRST) AS valid_until FROM starts
"""


def address_alerts(spark: SparkSession, folder: str, address: str | None = None, start=None, end=None) -> DataFrame:
    """Every alert from or to one address in a period, by default the busiest source's over all time.

    The archive is first laid out by address and time.  An investigation does that once and calls
    ``lookup.alerts_of`` for each question.
    """
    alerts = tables.alert_archive(spark, folder)
    path = run_folder(spark, "address_alerts")
    lookup.write_by_address(alerts, path)
    address = lookup.busiest_source(alerts) if address is None else address
    return lookup.alerts_of(spark, path, address, start, end)


ADDRESS_ALERTS_SQL = """
WITH busiest AS (SELECT src_ip FROM alert_archive WHERE src_ip IS NOT NULL GROUP BY src_ip ORDER BY count(*) DESC, src_ip LIMIT 1)
SELECT a.* FROM alert_archive a, busiest b WHERE a.src_ip = b.src_ip OR a.dest_ip = b.src_ip
"""


def active_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct source addresses of each day and of the 7 and 30 days up to it, to see whether attacks spread.

    The archive is first reduced to a sketch per sensor and day.  A deployment adds each new day's alerts
    to the sketches and never reads the old ones again.
    """
    path = run_folder(spark, "active_sources")
    activity.add_alerts(tables.alert_archive(spark, folder), path)
    return activity.active_sources(spark, path)


#: The exact counts that ``active_sources`` estimates.
ACTIVE_SOURCES_SQL = f"""
WITH seen AS (SELECT DISTINCT src_ip, CAST(floor({SECOND} / 86400) AS INT) AS day FROM alert_archive WHERE {SECOND} IS NOT NULL)
SELECT DATE '1970-01-01' + d.day AS day, count(DISTINCT src_ip) FILTER (s.day = d.day) AS day_sources,
       count(DISTINCT src_ip) FILTER (s.day > d.day - 7) AS week_sources, count(DISTINCT src_ip) AS month_sources
FROM (SELECT DISTINCT day FROM seen) d JOIN seen s ON s.day BETWEEN d.day - 29 AND d.day GROUP BY d.day
"""
