"""Chat training examples from the perspective of every participant.

A conversation among several speakers holds an example for each of them: that
speaker becomes the assistant whose turns are learned, the others appear as
users under their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Speaks to the model and is no participant.
SYSTEM = "system"
UNNAMED = "unknown"
#: Turn numbers that one example spans.
SPAN = 256


def _rendered(turn: Column, speaker: Column) -> Column:
    """One turn as text before what is learned, the learned text, and the text behind."""
    own = turn["role"] == speaker
    head = F.when(own, F.lit("<|assistant|>\n")).when(turn["role"] == SYSTEM, F.lit("<|system|>\n")).otherwise(
        F.concat(F.lit("<|user:"), turn["role"], F.lit("|>\n")))
    return F.struct(F.concat(head, turn["text"], F.lit("<|end|>\n")).alias("text"), own.alias("own"),
                    F.char_length(head).alias("head"), F.char_length(turn["text"]).alias("body"))


def perspectives(conversations: DataFrame, span: int = SPAN) -> DataFrame:
    """One example per conversation and participant: ``conv_id``, ``speaker``, ``part``, ``text``, ``mask``.

    ``mask`` lists the character ranges ``start`` to ``end`` of ``text`` that are to be learned: each
    own turn with its end mark. Turns are in the order of ``turn`` (null first), then of role and
    text; repeated rows count once. A null text is empty, and a null or empty role is a participant named
    ``unknown``. A conversation of system turns only has no participant and no example. Longer
    conversations give one example for every ``span`` turn numbers, so none is gathered in whole;
    ``part`` numbers them. Each begins with the system turns of the parts before it, so the instructions
    that hold for its turns are there.
    """
    role = F.coalesce(F.when(F.trim("role") != "", F.col("role")), F.lit(UNNAMED))
    turns = conversations.select("conv_id", F.col("turn").cast("long"), role.alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text")).distinct()
    speakers = turns.filter(F.col("role") != SYSTEM).select("conv_id", F.col("role").alias("speaker")).distinct()
    part = F.floor(F.coalesce("turn", F.lit(0)) / span).alias("part")
    parts = turns.groupBy("conv_id", part).agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    instructions = turns.filter(F.col("role") == SYSTEM).groupBy(F.col("conv_id").alias("_of")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", part))).alias("system"))
    earlier = F.transform(F.filter("system", lambda t: t["part"] < F.col("part")),
                          lambda t: F.struct(t["turn"].alias("turn"), t["role"].alias("role"), t["text"].alias("text")))
    parts = parts.join(instructions, F.col("conv_id").eqNullSafe(F.col("_of")), "left").select(
        "conv_id", "part", F.when(F.col("system").isNull(), F.col("turns")).otherwise(F.concat(earlier, "turns")).alias("turns"))
    rendered = parts.join(speakers.withColumnRenamed("conv_id", "_conv"), F.col("conv_id").eqNullSafe(F.col("_conv"))
                          ).select("conv_id", "speaker", "part", F.transform(
                              "turns", lambda t: _rendered(t, F.col("speaker"))).alias("turns"))
    end_mark = len("<|end|>")
    ranges = F.aggregate(
        "turns", F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("mask")),
        lambda done, t: F.struct(
            (done["at"] + F.char_length(t["text"])).alias("at"),
            F.when(t["own"], F.concat(done["mask"], F.array(F.struct(
                (done["at"] + t["head"]).alias("start"), (done["at"] + t["head"] + t["body"] + end_mark).alias("end")))))
            .otherwise(done["mask"]).alias("mask")),
        lambda done: done["mask"])
    return rendered.select("conv_id", "speaker", "part", F.array_join(F.col("turns.text"), "").alias("text"),
                           ranges.alias("mask"))
