"""Collapse logged snapshots of growing conversations, and render what remains.

Chat services log a conversation anew after every turn, so most logs are
beginnings of longer ones. Each turn gets a rolling hash of everything up to it.
A conversation whose last hash occurs inside a longer one is a snapshot of it
and goes; equal conversations leave the one with the smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.operators.ordered import cumulative_sum
from tillpoint.session import staged

# A conversation is rendered in parts of this many turns, so that no row grows without bound.
PART_TURNS = 1000


def _turns(conversations: DataFrame) -> DataFrame:
    """Distinct turns with their position, rolling hashes, and the conversation's length."""
    turns = (
        conversations.where(F.col("conv_id").isNotNull())
        .select("conv_id", "turn", "role", "text")
        .distinct()
        .withColumn("content", F.xxhash64("role", F.col("role").isNull(), "text", F.col("text").isNull()))
    )
    # Sums of hashes that include the turn number stand for the sequence of turns.
    hashed = [F.xxhash64(F.lit(salt), "turn", "content").cast("decimal(38,0)") for salt in (1, 2)]
    keyed = turns.withColumns({"one": F.lit(1), "hash_a": hashed[0], "hash_b": hashed[1]})
    return cumulative_sum(
        keyed,
        ["one", "hash_a", "hash_b"],
        order=[F.col("turn").asc_nulls_last(), F.col("content").asc()],
        groups=["conv_id"],
        out=["position", "rolling_a", "rolling_b"],
        totals=["length", "whole_a", "whole_b"],
    ).drop("one", "content", "hash_a", "hash_b")


def render_maximal(conversations: DataFrame) -> DataFrame:
    """(conv_id, part, turns, text) of every conversation that is not the beginning of another.

    The input has conv_id, turn, role and text. Repeated rows count once. Turns
    without a number come last, and several turns of one number keep a fixed
    order. A null role is rendered as `unknown`, a null text as empty. Rows
    without a conversation id belong to no conversation and are left out. A
    conversation of over `PART_TURNS` turns has several parts, numbered from 0.
    """
    turns = staged(_turns(conversations), "chat-turns")
    prefix = ["position", "rolling_a", "rolling_b"]
    inner = turns.where(F.col("position") < F.col("length")).select(*prefix).distinct()
    whole = turns.where(F.col("position") == F.col("length")).groupBy(*prefix).agg(F.min("conv_id").alias("conv_id"))
    maximal = whole.join(inner, prefix, "left_anti").select("conv_id")
    header = F.concat(F.lit("<|im_start|>"), F.coalesce("role", F.lit("unknown")), F.lit("\n"))
    message = F.concat(header, F.coalesce("text", F.lit("")), F.lit("<|im_end|>\n"))
    rendered = turns.join(maximal, "conv_id", "left_semi").select(
        "conv_id",
        F.floor((F.col("position") - 1) / PART_TURNS).cast("int").alias("part"),
        F.struct("position", message.alias("message")).alias("line"),
    )
    lines = F.array_sort(F.collect_list("line"))
    return (
        rendered.groupBy("conv_id", "part")
        .agg(lines.alias("lines"))
        .select("conv_id", "part", F.size("lines").alias("turns"), F.array_join("lines.message", "").alias("text"))
    )
