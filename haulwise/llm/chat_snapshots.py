"""Collapsing logged snapshots of a growing conversation, and rendering the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Turn markers of the rendered text.
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def rendered_turn(role: Column, text: Column) -> Column:
    """One turn between markers; markers that role or text hold are broken up, and a role is put on one line."""
    plain = lambda value: F.replace(value, F.lit("<|"), F.lit("< |"))
    name = F.regexp_replace(plain(F.coalesce(role, F.lit("unknown"))), r"\s+", " ")
    return F.concat(F.lit(TURN_START), name, F.lit("\n"), plain(F.coalesce(text, F.lit(""))), F.lit(TURN_END + "\n"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that no longer conversation begins with, as training text.

    ``turns`` has conv_id, turn, role and text.  A service that logs the whole
    history at every reply leaves many conversations that only prefix a later
    one.  Each turn gets two rolling hashes of the conversation up to it.  A
    conversation goes if its last hashes are those of an inner turn of another;
    of equal conversations the lowest conv_id stays.

    Turns are ordered by turn (null last), role and text.  Repeated rows count
    once.  A null or empty text is an empty turn, a null role reads
    ``unknown``.  A row without conv_id is a conversation of one turn.

    Returns conv_id, n_turns, n_copies (equal conversations, itself included)
    and rendered.
    """
    said = turns.select(
        "conv_id",
        F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text")).alias("loose"),
        "turn", "role", "text",
    ).distinct()
    conversation = Window.partitionBy("conv_id", "loose")
    in_order = conversation.orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    # XOR of hashes that know their place: equal for equal beginnings only
    content = [F.col("place"), F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit(""))]
    hashed = (
        said.withColumn("place", F.row_number().over(in_order))
        .withColumn("n_turns", F.count(F.lit(1)).over(conversation))
        .withColumn("one", F.bit_xor(F.xxhash64(*content)).over(so_far))
        .withColumn("two", F.bit_xor(F.xxhash64(F.lit("second"), *content)).over(so_far))
    )
    prefix = ["place", "one", "two"]
    inner = hashed.where("place < n_turns").select(*prefix).distinct()
    whole = (
        hashed.where("place = n_turns")
        .groupBy(*prefix)
        .agg(F.min(F.struct(F.col("conv_id").isNull().alias("unnamed"), "conv_id", "loose")).alias("first"), F.count(F.lit(1)).alias("n_copies"))
    )
    kept = whole.join(inner, prefix, "left_anti").select(
        F.col("first.conv_id").alias("kept_id"), F.col("first.loose").alias("kept_loose"), "n_copies"
    )
    return (
        hashed.join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id")) & F.col("loose").eqNullSafe(F.col("kept_loose")))
        .groupBy("conv_id", "loose", "n_turns", "n_copies")
        .agg(F.array_sort(F.collect_list(F.struct("place", rendered_turn(F.col("role"), F.col("text")).alias("said")))).alias("said"))
        .select("conv_id", "n_turns", "n_copies", F.array_join("said.said", "").alias("rendered"))
    )
