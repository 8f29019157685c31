"""As-of join: to each row the last fact known at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Length of a time slice in milliseconds.
SLICE = 60_000


def with_last_fact(rows: DataFrame, facts: DataFrame, slice_ms: int = SLICE) -> DataFrame:
    """``rows`` (key, at, row) with the column ``fact``: the greatest of its key among those not after ``at``.

    ``facts`` has key, at (epoch milliseconds) and fact, a struct that starts with ``at``, so ties go
    by its other fields.  Rows with a null key or time, or before the first fact, get null.

    Rows meet facts within short slices of time, so that a key with a large part of all rows is
    spread over many tasks.  What a slice inherits from earlier ones comes from one row per
    key and slice.  Both sides are read twice; pass written tables if they are costly.
    """
    part = F.floor(F.col("at") / F.lit(slice_ms)).alias("slice")
    timed = rows.where("key IS NOT NULL AND at IS NOT NULL").select("key", part, "at", F.lit(True).alias("asks"), "row")
    known = facts.where("key IS NOT NULL AND at IS NOT NULL").select("key", part, "at", "fact")
    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    inherited = (
        known.select("key", "slice", "fact")
        .unionByName(timed.select("key", "slice").distinct(), allowMissingColumns=True)
        .groupBy("key", "slice").agg(F.max("fact").alias("fact"))
        .withColumn("fact", F.max("fact").over(earlier)).where("fact IS NOT NULL")
        .select("key", "slice", F.col("fact.at").alias("at"), "fact")
    )
    # At equal times facts (asks is null) come first.
    so_far = (Window.partitionBy("key", "slice").orderBy("at", F.col("asks").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    met = (timed.unionByName(known.unionByName(inherited), allowMissingColumns=True)
           .withColumn("fact", F.max("fact").over(so_far)).where("asks").select("key", "at", "row", "fact"))
    untimed = rows.where("key IS NULL OR at IS NULL").select("key", "at", "row")
    return met.unionByName(untimed, allowMissingColumns=True)
