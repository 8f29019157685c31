"""Times at which a rate shifts: the best split of an hourly series into runs of steady rate."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.deploy import ship_package
from alertlake.functions import times


def best_split(counts: np.ndarray, shortest: int) -> list[int]:
    """Starts of the runs, of at least ``shortest`` hours each, that split ``counts`` at the least cost.

    The cost is the squared distance of all counts to their run's mean, plus three times the variance
    times the logarithm of the length for each run after the first.  Of equal costs fewer runs win, then earlier starts.
    """
    n = len(counts)
    if n < 2 * shortest:
        return [0]
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (counts, counts * counts))
    price = 3 * math.log(n) * max(0.0, squares[n] / n - (sums[n] / n) ** 2)
    close = 1e-9 * (1 + squares[n])
    # From the end: the least cost of the hours from i on, its number of runs, and where its second run starts.
    cost, runs, following = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.full(n + 1, n)
    cost[n] = -price
    for i in range(n - shortest, -1, -1):
        ends = np.concatenate((np.arange(i + shortest, n - shortest + 1), [n]))
        own = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = own + price + cost[ends]
        best = np.flatnonzero(total <= total.min() + close)
        best = best[np.lexsort((ends[best], runs[ends[best]]))[0]]
        cost[i], runs[i], following[i] = total[best], runs[ends[best]] + 1, ends[best]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def rate_shifts(alerts: DataFrame, hours: DataFrame, shortest: int = 24) -> DataFrame:
    """Runs of steady alert rate per sensor: ``device_id``, ``starts_at``, ``ends_at``, ``alerts``, ``rate``.

    ``alerts`` has device_id and hour (whole hours since 1970), a row per alert; ``hours`` lists the hours that
    exist.  Alerts are counted by hour first, so a busy sensor is no longer than a quiet one.
    """
    ship_package(alerts.sparkSession)
    # One number for each hour of the topic, 8,760 a year.
    known = np.array(sorted(r.hour for r in hours.select("hour").distinct().collect()), np.int64)

    def split(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        counts = np.zeros(len(known))
        counts[np.searchsorted(known, table.column("hour").to_numpy())] = table.column("alerts").to_numpy()
        starts = best_split(counts, shortest)
        ends = [*starts[1:], len(known)]
        sums = [int(counts[a:b].sum()) for a, b in zip(starts, ends)]
        return pa.table({"device_id": pa.array([table.column("device_id")[0].as_py()] * len(starts), pa.string()),
                         "first": known[starts], "last": known[np.array(ends) - 1], "alerts": pa.array(sums, pa.int64()),
                         "rate": pa.array([s / (b - a) for s, a, b in zip(sums, starts, ends)], pa.float64())})

    counted = alerts.groupBy("device_id", "hour").agg(F.count("*").alias("alerts"))
    found = counted.groupBy("device_id").applyInArrow(split, "device_id string, first long, last long, alerts long, rate double")
    return found.select("device_id", times.second_instant(F.col("first") * 3600).alias("starts_at"),
                        times.second_instant(F.col("last") * 3600).alias("ends_at"), "alerts", "rate")
