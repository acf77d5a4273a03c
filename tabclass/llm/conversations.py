"""Collapse cumulative snapshots of conversations, then render them for training.

Chat services log a conversation again after every turn, so most logged
conversations are only the beginning of a longer one. Every turn gets a
rolling hash of the turns up to it. A conversation whose last hash also
occurs before the end of another one is a snapshot of that other one and is
left out by an anti-join. Only what remains is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The widely used ChatML layout of one turn.
TURN_TEMPLATE = "<|im_start|>{role}\n{text}<|im_end|>\n"


def _rolling(turn_hash: Column, so_far) -> Column:
    """Hash of a run of turns; each turn's hash includes its place."""
    return F.bit_xor(turn_hash).over(so_far)


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, place, n_turns, h1, h2``: the 128-bit hash of each beginning."""
    by_conv = Window.partitionBy("conv_id")
    in_order = by_conv.orderBy(F.col("turn").asc_nulls_last(), "role", "said")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Only hashes are shuffled here, not the texts.
    light = turns.select(
        "conv_id",
        "turn",
        F.xxhash64("role", "text").alias("role"),
        F.xxhash64(F.lit("second"), "text", "role").alias("said"),
    )
    return (
        light.withColumn("place", F.row_number().over(in_order))
        .withColumn("n_turns", F.count(F.lit(1)).over(by_conv))
        .select(
            "conv_id",
            "place",
            "n_turns",
            _rolling(F.xxhash64("place", "role"), so_far).alias("h1"),
            _rolling(F.xxhash64("said", "place"), so_far).alias("h2"),
        )
    )


def render_turns(parts: Column, template: str = TURN_TEMPLATE) -> Column:
    """Text of an ordered array of ``(role, text)`` structs."""
    before, _, rest = template.partition("{role}")
    between, _, after = rest.partition("{text}")
    return F.array_join(
        F.transform(
            parts,
            lambda t: F.concat(F.lit(before), t["role"], F.lit(between), t["text"], F.lit(after)),
        ),
        "",
    )


def maximal_conversations(conversations: DataFrame, template: str = TURN_TEMPLATE) -> DataFrame:
    """Render the conversations that no longer conversation begins with.

    Takes ``conv_id, turn, role, text`` and returns ``conv_id, n_turns,
    n_copies, text``. Of equal conversations the smallest ``conv_id`` stays;
    ``n_copies`` counts them. Turns are ordered by ``turn`` (nulls last), ties
    by a hash of their content; a repeated row counts once. A null role reads
    ``user``, a null text is empty, and rows without ``conv_id`` belong to no
    conversation and are left out. An empty table gives an empty result.
    """
    turns = (
        conversations.where(F.col("conv_id").isNotNull())
        .select(
            "conv_id",
            "turn",
            F.coalesce("role", F.lit("user")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        .distinct()
    )
    prefixes = turn_prefixes(turns)
    whole = (
        prefixes.where("place = n_turns")
        .groupBy("place", "h1", "h2")
        .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies"))
    )
    begun = prefixes.where("place < n_turns").select("place", "h1", "h2").distinct()
    kept = whole.join(begun, ["place", "h1", "h2"], "left_anti").select(
        "conv_id", F.col("place").cast("long").alias("n_turns"), "n_copies"
    )
    # The same order as in turn_prefixes: turn, then the content's hashes.
    turn = F.struct(
        F.col("turn").isNull().alias("last"),
        "turn",
        F.xxhash64("role", "text").alias("h1"),
        F.xxhash64(F.lit("second"), "text", "role").alias("h2"),
        "role",
        "text",
    )
    return (
        turns.join(kept, "conv_id")
        .groupBy("conv_id", "n_turns", "n_copies")
        .agg(F.array_sort(F.collect_list(turn)).alias("parts"))
        .select("conv_id", "n_turns", "n_copies", render_turns(F.col("parts"), template).alias("text"))
    )
