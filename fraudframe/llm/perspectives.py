"""Chat transcripts rendered once from the perspective of every participant.

In each rendering one speaker is the assistant, whose words are to be learnt,
and everyone else is a named user. Mask spans say where the assistant's words,
with the mark that ends them, lie in the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudframe.llm.numbering import numbered_in_order
from fraudframe.session import materialize

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
NARRATOR = "system"
ORDER = ["last", "turn", "role", "text"]


def _rendered(speaker: Column) -> Column:
    """Each turn as (head, body), seen by ``speaker``."""

    def turn(t: Column) -> Column:
        user = F.concat(F.lit(f"{OPEN}user name="), t["role"], F.lit("\n"))
        head = F.when(t["role"] == speaker, f"{OPEN}assistant\n").when(t["role"] == NARRATOR, f"{OPEN}{NARRATOR}\n").otherwise(user)
        return F.struct(head.alias("head"), F.concat(t["text"], F.lit(CLOSE)).alias("body"), (t["role"] == speaker).alias("own"))

    return F.transform("turns", turn)


def rotate_perspectives(turns: DataFrame, max_turns: int = 256) -> DataFrame:
    """One row per dialogue part and participant: its text, mask spans and turn count.

    ``turns`` has conv_id, turn, role and text. Repeated rows count once. Turns
    go by number; equal numbers by role, then text. A null role is the speaker
    "unknown", a null text is empty and turns without a number come last. Rows
    of the role "system" stay system messages and have no perspective; a dialogue
    with no other speaker gives no row.

    Parts are ``max_turns`` turns in a row, numbered from 0, so that no row grows
    with the table; shorter dialogues are one part. Every speaker of the dialogue
    gets every part, silent there or not. A later part opens with the last system
    message before it, which ``n_turns`` counts too.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).distinct()
    rows = numbered_in_order(rows.withColumn("last", F.col("turn").isNull()), "conv_id", ORDER, "number")
    rows = materialize(rows.withColumn("part", F.floor(F.col("number") / max_turns)).drop("number"))

    latest = F.max(F.when(F.col("role") == NARRATOR, F.struct(*ORDER)))
    ends = rows.groupBy("conv_id", "part").agg(latest.alias("latest"))
    before = F.last("latest", ignorenulls=True).over(Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    again = ends.withColumn("latest", before).filter("latest is not null").select("conv_id", "part", "latest.*")
    parts = rows.unionByName(again).groupBy("conv_id", "part")
    parts = parts.agg(F.sort_array(F.collect_list(F.struct(*ORDER))).alias("turns"))
    speakers = rows.filter(F.col("role") != NARRATOR).select(F.col("conv_id").alias("c"), F.col("role").alias("speaker")).distinct()
    views = parts.join(speakers, F.expr("conv_id <=> c")).withColumn("said", _rendered(F.col("speaker")))

    text = F.concat_ws("\n", F.transform("said", lambda t: F.concat(t["head"], t["body"])))
    empty = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,stop:int>>)").alias("spans"))

    def add(seen: Column, t: Column) -> Column:
        start = seen["at"] + F.length(t["head"])
        stop = start + F.length(t["body"])
        own = F.array(F.struct(start.alias("start"), stop.alias("stop")))
        spans = F.when(t["own"], F.concat(seen["spans"], own)).otherwise(seen["spans"])
        return F.struct((stop + 1).alias("at"), spans.alias("spans"))

    return views.select(
        "conv_id", "part", "speaker", F.size("turns").alias("n_turns"), text.alias("text"),
        F.aggregate("said", empty, add, lambda seen: seen["spans"]).alias("mask"),
    )
