"""Alert counts: per protocol and second, running totals, rankings and rollups.

Every count is a hash aggregate with a map-side partial step, so a hot group
(one protocol or one sensor holding a large share of all alerts) is combined
inside each task before the shuffle and crosses the network as one row per
task.  Rankings aggregate first and rank the small aggregated result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlake.functions import times

# Name of the null group in count documents (a JSON member name cannot be null).
NULL_DOCUMENT_NAME = "__null__"


def _seconds(alerts: DataFrame, *cols: str) -> DataFrame:
    """The grouping columns plus the whole event second, invalid times dropped."""
    return (alerts
            .select(*cols, times.epoch_second("timestamp").alias("_second"))
            .where(F.col("_second").isNotNull()))


def protocol_second_counts(alerts: DataFrame) -> DataFrame:
    """(protocol, _second, count) for every non-empty protocol second."""
    return _seconds(alerts, "protocol").groupBy("protocol", "_second").count()


def protocol_rate(alerts: DataFrame) -> DataFrame:
    """Alerts per protocol per one-second window, flattened to the window start.

    Grouping is on the integer second rather than on a window struct, which
    keeps the aggregate key fixed-width; the result is the same buckets.
    """
    return protocol_second_counts(alerts).select(
        "protocol",
        times.second_instant("_second").alias("datetime"),
        F.col("count"),
    )


def flatten_windows(windows: DataFrame) -> DataFrame:
    """(protocol, window, count) to (protocol, datetime, count) at the window start."""
    return windows.select("protocol", F.col("window.start").alias("datetime"), "count")


def calendar_columns(second: Column | str) -> list[Column]:
    """Window start as instant, epoch milliseconds and UTC calendar parts."""
    sec = F.col(second) if isinstance(second, str) else second
    return [
        times.second_instant(sec).alias("datetime"),
        (sec * F.lit(1000)).cast("bigint").alias("epoch_ms"),
        *times.calendar_parts(sec),
    ]


def protocol_rate_calendar(alerts: DataFrame) -> DataFrame:
    """Per-protocol one-second counts with epoch ms and UTC calendar parts."""
    counts = protocol_second_counts(alerts)
    return counts.select("protocol", *calendar_columns("_second"), "count")


def signature_totals(alerts: DataFrame) -> DataFrame:
    """Alerts per ``sig_id`` (generator and revision ignored), id as text.

    The key is rendered after grouping, so the null group stays null and apart
    from the id 0.
    """
    return (alerts.groupBy("sig_id").count()
            .select(F.col("sig_id").cast("string").alias("signature"), "count"))


def message_totals(alerts: DataFrame) -> DataFrame:
    """Alerts per exact message text (byte-exact, null is a group)."""
    return alerts.groupBy("alert_msg").count().withColumnRenamed("alert_msg", "alertMsg")


def protocol_totals(alerts: DataFrame) -> DataFrame:
    """Alerts per exact protocol text over all time, null is a group."""
    return alerts.groupBy("protocol").count()


def count_document(name: Column, count: Column) -> Column:
    """``{"NAME":COUNT}`` JSON text; the null group is named ``__null__``."""
    key = F.coalesce(name, F.lit(NULL_DOCUMENT_NAME))
    return F.to_json(F.create_map(key, count))


def kind_totals(alerts: DataFrame) -> DataFrame:
    """(kind, name, count) for signatures, messages and protocols together.

    One scan feeds the three groupings: each alert is expanded into three
    (kind, name) rows and counted in a single aggregate.
    """
    kinds = F.array(
        F.struct(F.lit("signature").alias("kind"), F.col("sig_id").cast("string").alias("name")),
        F.struct(F.lit("message").alias("kind"), F.col("alert_msg").alias("name")),
        F.struct(F.lit("protocol").alias("kind"), F.col("protocol").alias("name")),
    )
    expanded = alerts.select(F.inline(kinds))
    return expanded.groupBy("kind", "name").count()


def count_documents(totals: DataFrame) -> DataFrame:
    """Add the JSON count document to (kind, name, count) rows."""
    return totals.select("kind", "name", "count",
                         count_document(F.col("name"), F.col("count")).alias("document"))


def rule_identity_totals(alerts: DataFrame) -> DataFrame:
    """Alerts and distinct messages per (sig_gen, sig_id, sig_rev)."""
    return alerts.groupBy("sig_gen", "sig_id", "sig_rev").agg(
        F.count(F.lit(1)).alias("count"),
        F.countDistinct("alert_msg").alias("messages"),
    )


def top_protocols_per_second(alerts: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` protocols per second by count, ties by protocol, null last.

    Ranking runs over the aggregated counts, partitioned by second, so each
    window partition holds one row per protocol seen in that second.
    """
    counts = protocol_second_counts(alerts)
    order = Window.partitionBy("_second").orderBy(
        F.col("count").desc(), F.col("protocol").asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(times.second_instant("_second").alias("datetime"),
                         F.col("rank").cast("int").alias("rank"), "protocol", "count")


def sensor_protocol_rate(alerts: DataFrame) -> DataFrame:
    """Alerts per sensor, protocol and one-second window."""
    counts = _seconds(alerts, "device_id", "protocol").groupBy(
        "device_id", "protocol", "_second").count()
    return counts.select("device_id", "protocol",
                         times.second_instant("_second").alias("datetime"), "count")


def calendar_rollup(alerts: DataFrame) -> DataFrame:
    """Yearly, monthly and daily UTC totals with subtotals and a grand total."""
    ntz = times.utc_wall_clock("_second")
    days = _seconds(alerts).select(
        F.year(ntz).alias("year"), F.month(ntz).alias("month"), F.dayofmonth(ntz).alias("day"))
    return days.rollup("year", "month", "day").agg(F.count(F.lit(1)).alias("alerts"))


def busiest_seconds(alerts: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` seconds with most alerts, ties by earlier second.

    ``orderBy(...).limit(top)`` plans as a per-task top-k merged once, so only
    ``top`` rows per task reach the final step; ranks are numbered after that.
    """
    per_second = _seconds(alerts).groupBy("_second").count()
    best = per_second.orderBy(F.col("count").desc(), F.col("_second").asc()).limit(top)
    order = Window.orderBy(F.col("count").desc(), F.col("_second").asc())
    return best.select(
        F.row_number().over(order).cast("int").alias("rank"),
        times.second_instant("_second").alias("datetime"),
        "count",
    )


def sensor_daily_totals(alerts: DataFrame, sensors: DataFrame) -> DataFrame:
    """Daily totals per registered sensor, by date in the sensor's own zone."""
    zones = sensors.select("device_id", "zone")
    timed = _seconds(alerts, "device_id").join(zones, "device_id")
    local_date = F.to_date(times.zoned_wall_clock("_second", F.col("zone")))
    return (timed.select("device_id", local_date.alias("local_date"))
            .groupBy("device_id", "local_date").agg(F.count(F.lit(1)).alias("alerts")))


def unregistered_sensors(alerts: DataFrame, sensors: DataFrame) -> DataFrame:
    """Devices sending alerts that are not in the registry, with volume and range."""
    known = sensors.select("device_id")
    rows = (alerts.where(F.col("device_id").isNotNull())
            .join(known, "device_id", "left_anti")
            .select("device_id", times.event_time("timestamp").alias("_t")))
    return rows.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.min("_t").alias("first_seen"),
        F.max("_t").alias("last_seen"),
    )


def distinct_sources_per_hour(alerts: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct source addresses per sensor and UTC hour (HyperLogLog).

    A sketch has at most ``2 ** lg_k`` registers and counts small groups exactly, so a hot sensor costs no more memory than a quiet one.
    """
    hours = _seconds(alerts, "device_id", "src_ip").select(
        "device_id", "src_ip", (F.col("_second") - F.pmod("_second", F.lit(3600))).alias("_hour"))
    # A sketch passes over empty text, so it gets hashes.
    source = F.when(F.col("src_ip").isNotNull(), F.xxhash64("src_ip"))
    est = hours.groupBy("device_id", "_hour").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(source, lg_k)), F.lit(0)).alias("sources"))
    return est.select("device_id", times.second_instant("_hour").alias("hour"),
                      F.col("sources").cast("double").alias("sources"))


def rate_quantiles(alerts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of per-second counts per protocol.

    ``percentile_approx`` keeps a bounded-size sketch per protocol; its rank
    error is at most ``seconds / accuracy``.
    """
    counts = protocol_second_counts(alerts)
    q = F.percentile_approx("count", [0.5, 0.99], accuracy)
    agg = counts.groupBy("protocol").agg(
        F.count(F.lit(1)).alias("seconds"),
        F.max("count").alias("max_count"),
        q.alias("_q"),
    )
    return agg.select("protocol", "seconds", "max_count",
                      F.col("_q")[0].cast("double").alias("p50"),
                      F.col("_q")[1].cast("double").alias("p99"))


def sensor_group_totals(alerts: DataFrame, sensors: DataFrame) -> DataFrame:
    """Alerts per registered sensor group and protocol, with sensors and time range.

    Only devices in the registry (exact id) count; a null group is its own group.
    Spark broadcasts a small registry, so the alerts don't shuffle for the join;
    the aggregate combines map-side before its one shuffle.
    """
    groups = sensors.select("device_id", "sensor_group")
    rows = alerts.select("device_id", "protocol",
                         times.event_time("timestamp").alias("_t")).join(groups, "device_id")
    return rows.groupBy("sensor_group", "protocol").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.countDistinct("device_id").alias("sensors"),
        F.min("_t").alias("first_seen"),
        F.max("_t").alias("last_seen"),
    )


def multi_sensor_sources(alerts: DataFrame) -> DataFrame:
    """Per UTC date: source addresses with alerts from two or more sensors.

    Device ids that differ in case or outer spaces are one sensor.  Rows are first reduced
    per date, source and sensor, so a busy source is counted in parts.
    """
    device = F.lower(F.trim("device_id")).alias("_device")
    rows = _seconds(alerts, "src_ip", device).where("src_ip IS NOT NULL AND _device IS NOT NULL")
    day = F.to_date(times.utc_wall_clock("_second")).alias("event_date")
    per_sensor = rows.groupBy(day, "src_ip", "_device").agg(
        F.count("*").alias("_n"), F.min("_second").alias("_from"), F.max("_second").alias("_to"))
    return (per_sensor.groupBy("event_date", "src_ip")
            .agg(F.count("*").alias("sensors"), F.sum("_n").alias("alerts"),
                 times.second_instant(F.min("_from")).alias("first_seen"),
                 times.second_instant(F.max("_to")).alias("last_seen"))
            .where("sensors >= 2"))


def alert_incidents(alerts: DataFrame, gap: int = 300) -> DataFrame:
    """Runs of alerts of one rule at one sensor in which no pause is longer than ``gap`` seconds.

    Only the distinct seconds of a series are put in order, so a flood of alerts costs no
    more there than one alert a second.  Of these, only the seconds that continue an incident go back to the alerts.
    """
    series = ["device_id", "sig_gen", "sig_id"]
    per_source = _seconds(alerts, *series, "src_ip").groupBy(*series, "_second", "src_ip").agg(F.count("*").alias("_n"))
    in_time = Window.partitionBy(*series).orderBy("_second")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pause = F.col("_second") - F.lag("_second").over(in_time)
    seconds = (per_source.select(*series, "_second").distinct()
               .withColumn("_new", F.when(pause.isNull() | (pause > gap), F.col("_second")))
               .withColumn("_start", F.max("_new").over(so_far)))
    key = F.struct(*series).alias("_series")  # equal for null fields too
    continued = seconds.where("_new IS NULL").select(key, "_second", "_start")
    rows = (per_source.select(key, "_second", "src_ip", "_n").join(continued, ["_series", "_second"], "left")
            .select("_series.*", "_second", "src_ip", "_n", F.coalesce("_start", "_second").alias("_start")))
    per_incident = rows.groupBy(*series, "_start", "src_ip").agg(F.sum("_n").alias("_n"), F.max("_second").alias("_end"))
    return per_incident.groupBy(*series, "_start").agg(
        F.max("_end").alias("_end"), F.sum("_n").alias("alerts"), F.count("src_ip").alias("sources")).select(
        *series, times.second_instant("_start").alias("started_at"), times.second_instant("_end").alias("ended_at"),
        "alerts", "sources")


#: Sections of the yearly report and the column that each ranks.
REPORT_SECTIONS = {"sensor": "device_id", "protocol": "protocol", "message": "alert_msg", "source": "src_ip",
                   "destination": "dest_ip"}


def annual_report(alerts: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC year: the ``k`` leading values of each section, with their share of all alerts of the year.

    Ranking runs over counted values, and each task passes on only its own first ``k``.
    """
    year = F.year(times.utc_wall_clock("_second")).alias("year")
    rows = _seconds(alerts, *REPORT_SECTIONS.values())
    entries = F.array(*[F.struct(F.lit(s).alias("section"), F.col(c).alias("name")) for s, c in REPORT_SECTIONS.items()])
    counted = (rows.select(year, F.explode(entries).alias("_e")).select("year", "_e.*").where("name IS NOT NULL")
               .groupBy("year", "section", "name").agg(F.count("*").alias("alerts")))
    order = Window.partitionBy("year", "section").orderBy(F.desc("alerts"), "name")
    leading = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    # At most one row for each of the years 1 to 9999.
    totals = F.broadcast(rows.select(year).groupBy("year").agg(F.count("*").alias("_all")))
    return leading.join(totals, "year").select(
        "year", "section", "rank", "name", "alerts", (F.col("alerts") / F.col("_all")).alias("share"))
