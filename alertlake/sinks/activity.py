"""Distinct sources of any period, from stored sketches instead of the alerts.

A sketch (HyperLogLog) of one sensor's sources on one UTC day has a few kilobytes, however many alerts
there were.  Sketches can be merged, so the sources of a whole year are counted from 365 small rows per
sensor.  Alerts may be added in any order, late or twice: a source that is known already counts once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.functions import times

#: A sketch has ``2 ** LG_K`` registers, for an error of about 0.8 %.
LG_K = 14
#: Periods that end with each day, in days.
SPANS = {"day": 1, "week": 7, "month": 30}


def add_alerts(alerts: DataFrame, path: str) -> None:
    """Add the sources of ``alerts`` to the sketches at ``path``, which has a folder per UTC day.

    Alerts without a readable time are left out.
    """
    day = F.date_from_unix_date(F.floor(times.epoch_second("timestamp") / 86_400).cast("int"))
    # A sketch passes over empty text, so it gets hashes; a null source is none.
    source = F.when(F.col("src_ip").isNotNull(), F.xxhash64("src_ip"))
    (alerts.select("device_id", day.alias("day"), source.alias("source")).where("day IS NOT NULL")
     .groupBy("day", "device_id").agg(F.hll_sketch_agg("source", LG_K).alias("sketch"))
     .repartition("day").write.mode("append").partitionBy("day").parquet(path))


def _sketches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("device_id string, sketch binary, day date").parquet(path)


def _merged(sketch: Column) -> Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketch)), F.lit(0))


def sources_by_sensor(spark: SparkSession, path: str, first: dt.date, last: dt.date) -> DataFrame:
    """``device_id`` and ``sources``, its distinct sources from day ``first`` to day ``last``, both included."""
    return (_sketches(spark, path).where(F.col("day").between(first, last))
            .groupBy("device_id").agg(_merged(F.col("sketch")).alias("sources")))


def active_sources(spark: SparkSession, path: str) -> DataFrame:
    """For each day with alerts the distinct sources, over all sensors, of the ``SPANS`` that end with it."""
    days = _sketches(spark, path).groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch"))
    until = F.explode(F.sequence("day", F.date_add("day", max(SPANS.values()) - 1)))
    reach = days.select("sketch", until.alias("until"), "day")
    within = lambda n: F.when(F.date_diff("until", "day") < n, F.col("sketch"))
    counted = reach.groupBy(F.col("until").alias("day")).agg(*[_merged(within(n)).alias(f"{name}_sources") for name, n in SPANS.items()])
    return counted.join(_sketches(spark, path).select("day").distinct(), "day", "left_semi")
