"""Broker message frames: de-duplication, splitting, key resolution and decryption.

Decryption uses Spark's built-in ``try_aes_decrypt`` (AES, ECB, PKCS#5), so it
runs in the JVM inside generated code.  Data keys come from the key-service
export through a join on the wrapped key, which Spark broadcasts if the export is
small, and ``data_key`` is dropped as soon as the body is decrypted so key material
never reaches an output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlake.functions import frames as fx
from alertlake.schemas import MESSAGE_ID

# Decoding errors, in the order they are checked.
SHORT_FRAME = "short_frame"
UNKNOWN_MAGIC = "unknown_magic"
UNKNOWN_SCHEMA_ID = "unknown_schema_id"
UNKNOWN_KEY = "unknown_key"
DECRYPTION_FAILED = "decryption_failed"
BAD_BODY = "bad_body"


def unique_messages(messages: DataFrame) -> DataFrame:
    """One row per message of a landed topic, where equal (topic, partition, offset) rows are copies.

    Batch, over a Parquet scan: copies come in runs (a segment landed twice).  An aggregate over
    the coordinates alone finds every copy but one by file and row, and runs of such rows are
    joined away, so message values are read once and don't move between tasks.

    Stream: copies are dropped however far apart they arrive, which keeps every message's
    coordinates as state.  A broker never repeats an offset, so live topics don't need this step.
    """
    if messages.isStreaming or not messages.inputFiles():
        return messages.dropDuplicates(MESSAGE_ID)
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    places = messages.select(*MESSAGE_ID, place.alias("_place"))
    copied = places.groupBy(*MESSAGE_ID).agg(F.min("_place").alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    surplus = places.join(copied, MESSAGE_ID).where("_place != _first").select("_place.file", "_place.row")
    in_file = Window.partitionBy("file").orderBy("row")
    runs = (surplus.withColumn("run", F.col("row") - F.row_number().over(in_file)).groupBy("file", "run")
            .agg(F.min("row").alias("_from"), F.max("row").alias("_to")).select(F.col("file").alias("_file"), "_from", "_to")
            .cache())
    runs.count()  # so that the planner knows how small the runs are and broadcasts them if it may
    inside = (F.col("_place.file") == F.col("_file")) & F.col("_place.row").between(F.col("_from"), F.col("_to"))
    return messages.withColumn("_place", place).join(runs, inside, "left_anti").drop("_place")


def split_frames(messages: DataFrame, column: str = "value") -> DataFrame:
    """Add magic, schema_id, wrapped_key and body from a frame column."""
    v = F.col(column)
    return messages.select(
        "*",
        fx.magic(v).alias("magic"),
        fx.schema_id(v).alias("schema_id"),
        fx.wrapped_key(v).alias("wrapped_key"),
        fx.body(v).alias("body"),
    )


def key_table(keys: DataFrame) -> DataFrame:
    """The key-service export, one row per wrapped key (repeated rows are copies)."""
    return keys.select("wrapped_key", "data_key").dropDuplicates(["wrapped_key"])


def attach_data_keys(split: DataFrame, keys: DataFrame) -> DataFrame:
    """Left-join the data key of each encrypted frame's wrapped key."""
    return split.join(key_table(keys), "wrapped_key", "left")


def decrypt_bodies(keyed: DataFrame) -> DataFrame:
    """Replace ``body`` by the plain Avro body and drop ``data_key``.

    Plain frames pass through; encrypted frames are decrypted; a missing key, a
    ciphertext that is empty or not whole 16-byte blocks, or bad padding leaves
    ``body`` null.
    """
    enc = F.col("magic").isin(*fx.ENCRYPTED_MAGICS)
    n = F.length("body")
    whole_blocks = (n > 0) & (n % 16 == 0)
    decrypted = F.when(whole_blocks, F.try_aes_decrypt(F.col("body"), F.col("data_key"),
                                                       F.lit("ECB"), F.lit("PKCS")))
    plain = F.when(enc, decrypted).otherwise(F.col("body"))
    return keyed.withColumn("body", plain).drop("data_key")


def frame_error(value: str, schema_ids: list[int]) -> F.Column:
    """The first error that stops a frame before its body is read, else null.

    Call on rows that went through ``attach_data_keys`` and ``decrypt_bodies``;
    ``schema_ids`` are the writer ids the reader accepts.
    """
    v = F.col(value)
    n = F.length(v)
    enc = F.col("magic").isin(*fx.ENCRYPTED_MAGICS)
    return (
        F.when(v.isNull() | (n < fx.HEADER_BYTES), F.lit(SHORT_FRAME))
        .when(~F.col("magic").isin(fx.PLAIN_MAGIC, *fx.ENCRYPTED_MAGICS), F.lit(UNKNOWN_MAGIC))
        .when(enc & (n < fx.ENCRYPTED_HEADER_BYTES), F.lit(SHORT_FRAME))
        .when(~F.col("schema_id").isin(*schema_ids), F.lit(UNKNOWN_SCHEMA_ID))
        .when(enc & F.col("_key_found").isNull(), F.lit(UNKNOWN_KEY))
        .when(enc & F.col("body").isNull(), F.lit(DECRYPTION_FAILED))
    )


def prepare_frames(messages: DataFrame, keys: DataFrame | None, schema_ids: list[int],
                   column: str = "value") -> DataFrame:
    """Split, key and decrypt frames; add ``error`` for frames that fail early.

    Output keeps the message columns and adds magic, schema_id, body (plain) and
    error.  ``keys`` may be None for topics that are never encrypted.
    """
    split = split_frames(messages, column)
    if keys is None:
        keyed = split.withColumn("data_key", F.lit(None).cast("binary"))
    else:
        keyed = attach_data_keys(split, keys)
    keyed = keyed.withColumn("_key_found", F.when(F.col("data_key").isNotNull(), F.lit(True)))
    plain = decrypt_bodies(keyed)
    err = frame_error(column, schema_ids)
    return (plain.withColumn("error", err)
            .withColumn("body", F.when(F.col("error").isNull(), F.col("body")))
            .drop("_key_found", "wrapped_key"))


def decrypted_frames(messages: DataFrame, keys: DataFrame) -> DataFrame:
    """Plain frames: encrypted ones decrypted to magic 0, plain ones unchanged.

    Frames that are short, of unknown magic, with an unknown key or failing
    decryption are left out.
    """
    keyed = attach_data_keys(split_frames(messages), keys)
    plain = decrypt_bodies(keyed)
    enc = F.col("magic").isin(*fx.ENCRYPTED_MAGICS)
    frame = (F.when((F.col("magic") == fx.PLAIN_MAGIC) & (F.length("value") >= fx.HEADER_BYTES),
                    F.col("value"))
             .when(enc & F.col("body").isNotNull(), fx.plain_frame("value", F.col("body"))))
    return plain.select("partition", "offset", frame.alias("frame")).where(F.col("frame").isNotNull())


def wrapped_key_usage(messages: DataFrame, keys: DataFrame) -> DataFrame:
    """Per wrapped key in encrypted frames: message count and whether it resolves."""
    wk = fx.wrapped_key("value")
    used = (messages.select(wk.alias("wrapped_key")).where(F.col("wrapped_key").isNotNull())
            .groupBy("wrapped_key").agg(F.count(F.lit(1)).alias("messages")))
    known = keys.select("wrapped_key").distinct().withColumn("_known", F.lit(True))
    return used.join(known, "wrapped_key", "left").select(
        "wrapped_key", "messages", F.coalesce(F.col("_known"), F.lit(False)).alias("resolved"))


def key_export_check(keys: DataFrame) -> DataFrame:
    """Per wrapped key: rows, distinct data keys, and whether it is one 16-byte key."""
    agg = keys.groupBy("wrapped_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("data_key").alias("distinct_keys"),
        F.max(F.length("data_key")).alias("_len"),
    )
    valid = ((F.col("distinct_keys") == 1) & (F.col("_len") == 16)
             & (F.length("wrapped_key") == fx.WRAPPED_KEY_BYTES))
    return agg.select("wrapped_key", "rows", "distinct_keys",
                      F.coalesce(valid, F.lit(False)).alias("valid"))


def repeated_values(messages: DataFrame) -> DataFrame:
    """Values written at two or more distinct offsets (producer retries).

    ``messages`` must hold one row per message.  Values are first grouped by a
    64-bit hash and their length, which shuffles 12 bytes per message instead of
    the value; only messages whose (hash, length) repeats are then grouped by the
    exact bytes, so hash collisions never merge different values.
    """
    filled = messages.where(F.length("value") > 0).select(
        "value", "timestamp", F.xxhash64("value").alias("_h"), F.length("value").alias("_n"))
    candidates = (filled.groupBy("_h", "_n").count().where(F.col("count") >= 2)
                  .select("_h", "_n"))
    filled = filled.join(candidates, ["_h", "_n"], "left_semi")
    return (filled.groupBy("value").agg(
                F.count(F.lit(1)).alias("copies"),
                F.min("timestamp").alias("first_seen"),
                F.max("timestamp").alias("last_seen"))
            .where(F.col("copies") >= 2))


def partition_offsets(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range, messages, gaps, copied rows, broker time range.

    Two aggregates: rows are first reduced per offset (partial aggregation makes
    a copied segment cost one row per task), then per partition.
    """
    per_offset = messages.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
    )
    agg = per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.sum("_rows").alias("_rows"),
        F.min("_first").alias("first_seen"),
        F.max("_last").alias("last_seen"),
    )
    return agg.select(
        "topic", "partition", "min_offset", "max_offset", "messages",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("gaps"),
        (F.col("_rows") - F.col("messages")).alias("copied_rows"),
        "first_seen", "last_seen",
    )
