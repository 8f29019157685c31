"""The alert archive laid out for lookups by address and time.

An alert is stored under its source and under its target, in folders by a hash of the address and
in order of address and time.  A lookup of one address reads one folder, and there only the row
groups whose range of addresses and times can match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.functions import times

#: Folders that the addresses are dealt into.
BUCKETS = 64


def _bucket(address) -> F.Column:
    return F.pmod(F.xxhash64(address), F.lit(BUCKETS)).cast("int")


def by_address(alerts: DataFrame) -> DataFrame:
    """Each alert under its source and under its target, dealt out and in order by address and time.

    Tasks pass each other only the plain alert, its second and which of its two addresses counts.
    """
    addresses = F.explode(F.array_distinct(F.array_compact(F.array("src_ip", "dest_ip"))))
    copies = alerts.select("*", times.epoch_second("timestamp").alias("_second"), addresses.alias("_address"))
    address = F.when(F.col("_of_source"), F.col("src_ip")).otherwise(F.col("dest_ip"))
    return (copies.withColumn("_of_source", F.col("_address").eqNullSafe(F.col("src_ip"))).drop("_address")
            .repartitionByRange(_bucket(address), address, "_second")
            .select(F.struct(*[F.col(f"`{c}`") for c in alerts.columns]).alias("alert"), address.alias("address"),
                    F.col("_second").alias("second"), _bucket(address).alias("bucket"))
            .sortWithinPartitions("bucket", "address", "second"))


def write_by_address(alerts: DataFrame, path: str) -> None:
    """Write ``alerts`` to ``path``, a new folder.  A busy address is split by time over several files."""
    by_address(alerts).write.mode("errorifexists").partitionBy("bucket").parquet(path)


def alerts_of(spark: SparkSession, path: str, address: str, start=None, end=None) -> DataFrame:
    """Every alert from or to ``address`` (exact text), at or after ``start`` and before ``end``, as archived.

    Bounds are instants.  Alerts without a valid time are found only without bounds.
    """
    found = spark.read.parquet(path).where((F.col("bucket") == _bucket(F.lit(address))) & (F.col("address") == F.lit(address)))
    # Whole seconds, so an instant within a second excludes that second at the start and holds it at the end.
    bound = lambda instant: F.ceil(F.unix_micros(F.lit(instant).cast("timestamp")) / F.lit(1_000_000))
    if start is not None:
        found = found.where(F.col("second") >= bound(start))
    if end is not None:
        found = found.where(F.col("second") < bound(end))
    return found.select("alert.*")


def busiest_source(alerts: DataFrame) -> str | None:
    """The source address with the most alerts; of equals the first in code-point order."""
    top = alerts.where("src_ip IS NOT NULL").groupBy("src_ip").count().orderBy(F.desc("count"), "src_ip").first()
    return top and top.src_ip
