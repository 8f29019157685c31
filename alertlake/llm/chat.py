"""Chat formatting: drop logged snapshots of conversations that went on, then render the rest.

A chat service logs a conversation again after every exchange, so most logged conversations
are beginnings of longer ones.  Each turn gets a hash of all turns up to it: the exclusive-or
of per-turn hashes that include the position, which a running window computes without
gathering texts.  A conversation whose hash equals that of a proper beginning of another goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlake.sources.tables import read_table


def _turn_hash(*columns: Column | str) -> Column:
    """64 bits of the columns, in which null differs from every value."""
    columns = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.xxhash64(*[x for c in columns for x in (c.isNull(), c)])


def _turn_order() -> list[Column]:
    """What puts a conversation's turns in order: number, role, the start of the text, and two hashes of both for the rest."""
    return [F.col("turn"), F.col("role"), F.left(F.col("text"), F.lit(32)).alias("start"), _turn_hash("role", "text").alias("a"),
            _turn_hash(F.lit("second"), "text", "role").alias("b")]


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n`` (turns so far), ``h1``, ``h2`` (128 bits of those turns), ``last``.

    Exactly repeated turns count once.  Rows without a conversation id belong to none and are left out.
    """
    one = (
        turns.where(F.col("conv_id").isNotNull())
        .select("conv_id", *_turn_order())
        .repartition("conv_id")
        .distinct()
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "start", "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        one.withColumn("n", F.row_number().over(order))
        .withColumn("last", F.lead("a").over(order).isNull())
        .select("conv_id", "n", "last",
                F.bit_xor(F.xxhash64("n", "a")).over(so_far).alias("h1"),
                F.bit_xor(F.xxhash64("n", "b")).over(so_far).alias("h2"))
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of every conversation that no longer one begins with.

    Of equal conversations the smallest id stays.
    """
    hashes, key = prefix_hashes(turns), ["n", "h1", "h2"]
    whole = hashes.where("last").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    beginnings = hashes.where("NOT last").select(*key).distinct()
    return whole.join(beginnings, key, "left_anti").select("conv_id")


def format_chats(turns: DataFrame, start: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """One row per maximal conversation: ``conv_id``, ``n_turns``, ``text``.

    Each turn is ``start role newline text end newline``, in turn order (ties: by role,
    then by the first 32 characters of the text, then in a fixed order).  A null role or text is empty.  A space replaces each marker inside
    roles and texts, so a turn can't end itself or open another.  One conversation is one training example and so one row.
    """
    turns = turns.select("conv_id", "turn", "role", "text")

    def plain(text: Column) -> Column:
        # A space in a marker's place, so that what stood around it can't form a new one.
        return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit(start), F.lit(" ")), F.lit(end), F.lit(" "))

    shown = F.transform(F.array_sort(F.collect_set(F.struct(*_turn_order(), "text"))), lambda t: F.concat(
        F.lit(start), plain(t["role"]), F.lit("\n"), plain(t["text"]), F.lit(end + "\n")))
    return (
        turns.join(maximal_conversations(turns), "conv_id", "left_semi")
        .groupBy("conv_id").agg(shown.alias("turns"))
        .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join("turns", "").alias("text"))
    )


def formatted_chats(spark, folder: str) -> DataFrame:
    """Every conversation that isn't the beginning of another, as training text."""
    return format_chats(read_table(spark, folder, "conversations"))
