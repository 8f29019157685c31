"""Patterns of attacks in the alert archive: regular intervals, stages in order, busy networks, rules that go together."""

from __future__ import annotations

import ipaddress
import math
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlake.deploy import ship_package
from alertlake.functions import times
from alertlake.operators.neighbours import with_neighbour

#: Prefix lengths of networks, from single hosts to large blocks.
PREFIXES = {4: (32, 24, 16, 8), 6: (128, 64, 48, 32)}


def beaconing_pairs(alerts: DataFrame, least_times: int = 5, regular: float = 0.8, tolerance: float = 0.1) -> DataFrame:
    """Pairs of source and target whose alerts recur at regular intervals.

    The period of a pair is the (lower) median interval between its distinct seconds.  At least a share
    of ``regular`` of the intervals must be within ``tolerance`` of it.
    """
    pair = ["src_ip", "dest_ip"]
    seconds = (alerts.select(*pair, times.epoch_second("timestamp").alias("second"))
               .where("src_ip IS NOT NULL AND dest_ip IS NOT NULL AND second IS NOT NULL").distinct())
    gaps = with_neighbour(seconds, pair, "second", ["second"], "before", least=least_times).select(
        *pair, "second", (F.col("second") - F.col("before.second")).alias("gap"))
    # Equal intervals are counted first, so finding the median orders lengths and not alerts.
    counted = gaps.groupBy(*pair, "gap").agg(F.count("*").alias("n"), F.min("second").alias("from"), F.max("second").alias("to"))
    whole = Window.partitionBy(*pair)
    so_far = whole.orderBy(F.col("gap").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = counted.withColumn("times", F.sum("n").over(whole)).where(F.col("times") >= least_times)
    middle = F.when(F.col("gap").isNotNull() & (2 * F.sum("n").over(so_far) >= F.col("times") - 1), F.col("gap"))
    counted = counted.withColumn("middle", middle).withColumn("period", F.min("middle").over(whole))
    near = F.abs(F.col("gap") - F.col("period")) <= F.col("period") * F.lit(tolerance)
    found = counted.groupBy(*pair).agg(
        F.first("period").alias("period_seconds"), F.first("times").alias("times"),
        (F.coalesce(F.sum(F.when(near, F.col("n"))), F.lit(0)) / (F.first("times") - 1)).alias("regular_share"),
        times.second_instant(F.min("from")).alias("first_seen"), times.second_instant(F.max("to")).alias("last_seen"))
    return found.where(F.col("regular_share") >= regular)


def attack_sequences(alerts: DataFrame, stages: tuple[str, ...] = ("PROBE", "BRUTE", "BEACON"), span: int = 86_400) -> DataFrame:
    """Sequences of alerts of one source that pass through all ``stages`` in order within ``span`` seconds.

    An alert belongs to a stage if its message begins with the stage's text, in any case of A-Z.  Sequences of a
    source don't overlap: each ends as early as it can, and among those starts as late as it can.
    """
    ship_package(alerts.sparkSession)
    message = F.translate("alert_msg", ascii_uppercase, ascii_lowercase)
    reached = sum((F.when(F.startswith(message, F.lit(s.translate(str.maketrans(ascii_uppercase, ascii_lowercase)))), 1 << k).otherwise(0)
                   for k, s in enumerate(stages)), F.lit(0))
    events = (alerts.select("src_ip", times.epoch_second("timestamp").alias("second"), reached.alias("reached"))
              .where("src_ip IS NOT NULL AND second IS NOT NULL AND reached > 0")
              .groupBy("src_ip", "second").agg(F.bit_or("reached").alias("reached")))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Read events in order; ``latest[k]`` is the latest start of the first k + 1 stages so far."""
        source, latest = None, []
        for batch in batches:
            found = []
            for src, second, held in zip(*(c.to_pylist() for c in batch.columns)):
                if src != source:
                    source, latest = src, [None] * len(stages)
                for k in range(len(stages) - 1, -1, -1):  # from the last, so that each stage is at a later second
                    start = second if k == 0 else latest[k - 1]
                    if held >> k & 1 and start is not None and second - start <= span:
                        latest[k] = start if latest[k] is None else max(latest[k], start)
                if latest[-1] is not None:
                    found.append((source, latest[-1], second))
                    latest = [None] * len(stages)
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], t) for k, t in enumerate((pa.string(), pa.int64(), pa.int64()))],
                                             ["src_ip", "started", "ended"])

    # One source's events are read in order, but never held together.
    ordered = events.repartition("src_ip").sortWithinPartitions("src_ip", "second")
    return ordered.mapInArrow(follow, "src_ip string, started long, ended long").select(
        "src_ip", times.second_instant("started").alias("started_at"), times.second_instant("ended").alias("ended_at"))


def networks_of(address: str) -> list[str] | None:
    """The networks of an IPv4 or IPv6 address, from the address itself to the largest block; None if it isn't one."""
    try:
        ip = ipaddress.ip_address(address)
    except ValueError:
        return None
    if "%" in address:
        return None
    return [str(ipaddress.ip_network((ip, n), strict=False)) for n in PREFIXES[ip.version]]


def busy_networks(alerts: DataFrame, share: float = 0.01) -> DataFrame:
    """Source networks with at least ``share`` of all alerts that no busy network inside them explains.

    Alerts are counted by address first.  Each further level adds up the counts of the one before.
    """
    ship_package(alerts.sparkSession)
    by_address = alerts.select(F.trim("src_ip").alias("address")).where("address != ''").groupBy("address").agg(F.count("*").alias("alerts"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([networks_of(a) for a in batch.column(0).to_pylist()], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([found, batch.column(1)], ["networks", "alerts"])

    placed = by_address.mapInArrow(place, "networks array<string>, alerts long").where("networks IS NOT NULL")
    total = placed.agg(F.coalesce(F.sum("alerts"), F.lit(0))).first()[0]
    rows, found = placed.withColumn("own_alerts", F.col("alerts")), None
    for level in range(4):
        rows = rows.groupBy("networks").agg(F.sum("alerts").alias("alerts"), F.sum("own_alerts").alias("own_alerts"))
        is_busy = F.col("own_alerts") >= F.lit(share) * total
        busy = rows.where(is_busy).select(F.col("networks")[0].alias("network"), "alerts", "own_alerts")
        found = busy if found is None else found.union(busy)
        rows = rows.select(F.slice("networks", 2, 4).alias("networks"), "alerts", F.when(is_busy, 0).otherwise(F.col("own_alerts")).alias("own_alerts"))
    return found


def source_hours(alerts: DataFrame) -> DataFrame:
    """The distinct rules (``items``, as sig_gen:sig_id) that each source set off within each UTC hour."""
    hour = F.floor(times.epoch_second("timestamp") / 3600)
    rules = alerts.select("src_ip", hour.alias("hour"), "sig_gen", "sig_id").dropna().distinct()
    return rules.groupBy("src_ip", "hour").agg(F.collect_list(F.concat_ws(":", "sig_gen", "sig_id")).alias("items")).select("items")


def rules_fired_together(baskets: DataFrame, share: float = 0.0005) -> DataFrame:
    """Sets of two or more rules that at least ``share`` of all ``source_hours`` contain, by parallel FP-growth.

    The baskets are read several times; pass a written table.
    """
    total = baskets.count()
    least = max(1, math.ceil(round(share * total, 6)))
    # Half a basket below the limit, so that rounding can't move it.
    sets = FPGrowth(minSupport=(least - 0.5) / max(total, 1), minConfidence=1.0).fit(baskets).freqItemsets.where(F.size("items") >= 2)
    numbers = F.array_sort(F.transform("items", lambda r: F.struct(
        F.split_part(r, F.lit(":"), F.lit(1)).cast("long").alias("gen"), F.split_part(r, F.lit(":"), F.lit(2)).cast("long").alias("id"))))
    text = F.array_join(F.transform(numbers, lambda r: F.concat_ws(":", r["gen"], r["id"])), ",")
    return sets.select(text.alias("rules"), F.size("items").alias("size"), F.col("freq").alias("source_hours"), (F.col("freq") / F.lit(total)).alias("share"))
