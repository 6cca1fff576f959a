"""Preference pairs of conversations as one prompt and two masked completions.

The turns with which the chosen and the rejected conversation both begin are
rendered once, as the prompt.  The rest of each becomes a completion, with the
spans that a model is to be trained on: what the assistant says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.columns import bound

CLOSE = "<|end|>\n"


def opening(role: Column) -> Column:
    return F.concat(F.lit("<|"), role, F.lit("|>\n"))


def rendered(turns: Column) -> Column:
    """Turns (role, text) in the chat template, one after the other."""
    return F.array_join(F.transform(turns, lambda t: F.concat(opening(t["role"]), t["text"], F.lit(CLOSE))), "")


def trained_spans(turns: Column) -> Column:
    """Start and end, in code points, of what the assistant says, with its closing mark."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(done: Column, t: Column) -> Column:
        begin = done["at"] + F.length(opening(t["role"]))
        end = begin + F.length(t["text"]) + len(CLOSE)
        own = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(t["role"] == "assistant", F.concat(done["spans"], own)).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(turns, start, step, lambda done: done["spans"])


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Format pairs of conversations given as turns (conv_id, turn, role, text).

    Returns for each conv_id: prompt, shared_turns, and of either side the
    completion and its trained spans (chosen, chosen_spans, rejected,
    rejected_spans).  Turns are equal if role and text are.  A conversation that
    only one table has gets no prompt and an empty other side; equal ones are all
    prompt.  Null texts are empty, null roles ``user``; repeated rows count once;
    rows without conv_id or turn are left out.
    """
    turn = lambda side: (F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"), F.lit(side).alias("side"))
    rows = chosen.select("conv_id", *turn(0)).union(rejected.select("conv_id", *turn(1))).where("conv_id is not null and t.turn is not null")
    side = lambda k: F.array_sort(F.collect_set(F.when(F.col("side") == k, F.col("t"))))
    pairs = rows.groupBy("conv_id").agg(side(0).alias("a"), side(1).alias("b"))
    same = lambda x, y: (x["role"] == y["role"]) & (x["text"] == y["text"])
    shorter = F.least(F.size("a"), F.size("b"))
    matches = F.zip_with(F.slice("a", 1, shorter), F.slice("b", 1, shorter), same)
    shared = bound(F.array_position(matches, F.lit(False)).cast("int"), lambda p: F.when(p > 0, p - 1).otherwise(shorter))
    split = pairs.withColumn("shared_turns", shared)
    rest = lambda c: F.slice(c, F.col("shared_turns") + 1, F.greatest(F.size(c), F.lit(1)))
    return split.select(
        "conv_id",
        "shared_turns",
        rendered(F.slice("a", 1, F.col("shared_turns"))).alias("prompt"),
        rendered(rest("a")).alias("chosen"),
        trained_spans(rest("a")).alias("chosen_spans"),
        rendered(rest("b")).alias("rejected"),
        trained_spans(rest("b")).alias("rejected_spans"),
    )
