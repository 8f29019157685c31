"""Full history of a keyed table: each value with the period in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.operators.neighbours import with_neighbour

#: Slices of a key's changes, in microseconds: one day.
_DAY = 86_400_000_000


def change_log(changes: DataFrame) -> DataFrame:
    """The change that counts for each key and time: a non-null value before null, then the larger."""
    best = F.max(F.struct(F.col("value").isNotNull().alias("has"), "value"))
    return changes.groupBy("key", "written_at").agg(best.alias("best")).select("key", F.col("best.value").alias("value"), "written_at")


def key_history(table: DataFrame, changes: DataFrame) -> DataFrame:
    """``key``, ``value``, ``valid_from``, ``valid_until`` for each period of unchanged value.

    ``table`` (key, value) is the state before all ``changes`` (key, value, written_at), whose order of arrival
    doesn't matter.  The first period of a stored key has no ``valid_from``, the last of any key no ``valid_until``.
    """
    before_all = F.lit(-(2**62))
    rows = table.select("key", "value", before_all.alias("at")).unionByName(
        change_log(changes).select("key", "value", F.unix_micros("written_at").alias("at")))
    rows = with_neighbour(rows, ["key"], "at", ["at", "value"], "before", length=_DAY)
    starts = rows.where(F.col("before").isNull() | ~F.col("value").eqNullSafe(F.col("before.value"))).select("key", "value", "at")
    # With the value too, so that the rows and the ends of their slices have the same columns and are dealt out once.
    periods = with_neighbour(starts, ["key"], "at", ["at", "value"], "next", after=True, length=_DAY)
    return periods.select("key", F.col("value").cast("int").alias("value"), F.timestamp_micros(F.when(F.col("at") != before_all, F.col("at"))).alias("valid_from"),
                          F.timestamp_micros("next.at").alias("valid_until"))


def corrected_history(history: DataFrame, table: DataFrame, log: DataFrame, late: DataFrame) -> DataFrame:
    """``history`` after ``late`` changes arrived, where ``log`` holds all changes before them.

    Only the keys that changed are worked out again.
    """
    touched = late.select("key").distinct()
    again = log.select("key", "value", "written_at").unionByName(late.select("key", "value", "written_at")).join(touched, "key", "left_semi")
    return history.join(touched, "key", "left_anti").unionByName(key_history(table.join(touched, "key", "left_semi"), again))


def values_at(history: DataFrame, when) -> DataFrame:
    """The keyed table (key, value) as it was at the instant ``when``."""
    when = F.lit(when).cast("timestamp")
    began = F.col("valid_from").isNull() | (F.col("valid_from") <= when)
    return history.where(began & (F.col("valid_until").isNull() | (F.col("valid_until") > when))).select("key", "value")
