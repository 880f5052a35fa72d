"""Formatting conversations for training, from every participant's point of view.

A dialogue of several people is a training example for each of them: once every
speaker takes the part of the assistant, and all others become users with names.
Only what the assistant says is to be learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = 256  # turn numbers in one example


def _clean(text: Column) -> Column:
    """Text that cannot be taken for the markers between messages."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def perspectives(turns: DataFrame, turns_per_example: int = TURNS) -> DataFrame:
    """One row per conversation part and participant of the whole conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Returns
    ``conv_id``, ``part``, ``speaker``, the rendered ``text`` and ``learn``, the
    stretches (``start``, ``end`` in characters) that count in training.

    Messages stand in order of ``turn``, ties by role and text, and repeated rows
    stay.  Long conversations are cut into parts by turn number.  Messages of the
    role ``system`` are shown to everyone and have no perspective of their own; each
    later part begins with all different ones of the parts before it.  A null role
    speaks as ``unknown``, a null text is empty, and a row without ``conv_id`` is a
    conversation of its own.  Turns without a number form part -1, which begins with
    the system messages of all other parts.
    """
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text"))
    rows = turns.select(
        F.struct("conv_id", alone.alias("alone")).alias("talk"),
        F.coalesce(F.floor(F.col("turn") / turns_per_example), F.lit(-1)).cast("long").alias("part"),
        F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"), _clean(F.col("text")).alias("text")).alias("message"),
    )
    parts = rows.groupBy("talk", "part").agg(F.sort_array(F.collect_list("message")).alias("messages"))

    # Speakers and system messages are joined to the bare part numbers first, so
    # that the texts of a long conversation never meet in one task.
    is_system = F.col("role") == "system"
    text_if_system = F.when(F.col("message.role") == "system", F.col("message.text"))
    different = rows.groupBy("talk", F.col("message.role").alias("role"), text_if_system.alias("text")).agg(
        F.min(F.struct("part", "message.turn")).alias("first")
    )
    known = different.groupBy("talk").agg(
        F.collect_list(F.when(~is_system, F.col("role"))).alias("speakers"),
        F.sort_array(F.collect_list(F.when(is_system, F.struct("first", F.struct("first.turn", "role", "text").alias("message"))))).alias("system"),
    )
    elsewhere = F.filter("system", lambda m: (m["first"]["part"] < F.col("part")) | (F.col("part") == -1) & (m["first"]["part"] > -1))
    heads = rows.select("talk", "part").distinct().join(known, "talk").select(
        "talk", "part", "speakers", F.transform(elsewhere, lambda m: m["message"]).alias("before")
    )
    seen = parts.join(heads, ["talk", "part"]).select(
        "talk.conv_id", "part", F.concat("before", "messages").alias("messages"), F.explode("speakers").alias("speaker")
    )

    def render(message: Column) -> Column:
        own = message["role"] == F.col("speaker")
        name = F.when(own, "assistant").when(message["role"] == "system", "system").otherwise(
            F.concat(F.lit("user name="), _clean(message["role"]))
        )
        head = F.concat(F.lit("<|"), name, F.lit("|>\n"))
        return F.struct(head.alias("head"), F.concat(message["text"], F.lit("<|end|>\n")).alias("body"), own.alias("own"))

    def place(done: Column, message: Column) -> Column:
        start = done["length"] + F.length(message["head"])
        end = start + F.length(message["body"])
        stretch = F.when(message["own"], F.array(F.struct(start.alias("start"), end.alias("end")))).otherwise(none)
        return F.struct(end.alias("length"), F.concat(done["learn"], stretch).alias("learn"))

    none = F.array().cast("array<struct<start:int,end:int>>")
    rendered = seen.select("conv_id", "part", "speaker", F.transform("messages", render).alias("messages"))
    text = F.array_join(F.transform("messages", lambda m: F.concat(m["head"], m["body"])), "")
    learn = F.aggregate("messages", F.struct(F.lit(0).alias("length"), none.alias("learn")), place)["learn"]
    return rendered.select("conv_id", "part", "speaker", text.alias("text"), learn.alias("learn"))
