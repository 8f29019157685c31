"""Document-store and key/value-store outputs through Spark's own connectors.

These functions only configure DataFrame readers and writers; the connector
packages (the MongoDB Spark connector, the Cassandra Spark connector) must be
on the cluster.  Offline, the file sinks of ``alertlake.sinks`` hold the same
rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_FORMAT = "mongodb"
KEYED_FORMAT = "org.apache.spark.sql.cassandra"


def collection_writer(uri: str, database: str, collection: str) -> Callable[[DataFrame], None]:
    """A function that puts rows into a collection, one document each.

    ``_id`` is made of a message's partition and offset, and a document with the same id is
    replaced, so a retried batch leaves no second copy.  The collection is never dropped.
    """
    def write(rows: DataFrame) -> None:
        (rows.withColumn("_id", F.concat_ws(":", "partition", "offset")).write.format(DOCUMENTS_FORMAT)
         .option("connection.uri", uri).option("database", database).option("collection", collection)
         .option("operationType", "replace").option("upsertDocument", "true").mode("append").save())
    return write


def read_keyed_table(spark: SparkSession, keyspace: str, table: str) -> DataFrame:
    """Full scan of a key/value-store table."""
    return spark.read.format(KEYED_FORMAT).options(keyspace=keyspace, table=table).load()


def write_keyed_table(rows: DataFrame, keyspace: str, table: str,
                      columns: list[str] | None = None) -> None:
    """Write rows by primary key (the store upserts rows with an existing key)."""
    out = rows.select(*(columns or rows.columns))
    out.write.format(KEYED_FORMAT).options(keyspace=keyspace, table=table).mode("append").save()
