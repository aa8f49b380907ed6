"""Preference pairs formatted for training: one shared prompt and two masked completions.

The prompt is the longest run of turns, from the start, that the chosen and the rejected
conversation have in common. It is rendered once. Each completion is the rest of its conversation;
``trained`` lists the character ranges of it that count for the loss, the assistant's own words and
end marks. Everything is done with DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _rendered(turns: Column) -> Column:
    """Every turn as a struct of its opening tag and its body, the part a model has to write."""
    return F.transform(turns, lambda t: F.struct(
        F.concat(F.lit(TURN_START), F.coalesce(t["role"], F.lit("")), F.lit("\n")).alias("tag"),
        F.concat(F.coalesce(t["text"], F.lit("")), F.lit(f"{TURN_END}\n")).alias("body"),
        (t["role"].eqNullSafe(F.lit("assistant"))).alias("own"),
    ))


def _text(rendered: Column) -> Column:
    return F.concat_ws("", F.transform(rendered, lambda t: F.concat(t["tag"], t["body"])))


def _trained(rendered: Column) -> Column:
    """Start and end, in characters, of each body that the assistant writes."""
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(turn["tag"])
        end = begin + F.length(turn["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["own"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(rendered, start, step, lambda state: state["spans"])


def format_preferences(pairs: DataFrame) -> DataFrame:
    """One row for each pair: ``prompt``, and ``chosen`` and ``rejected`` with their trained ranges.

    ``pairs`` has ``pair_id``, ``chosen`` and ``rejected``, arrays of turns with ``role`` and
    ``text``. A null conversation counts as an empty one, a null role or text as empty text; two nulls
    are equal turns. If one conversation is the start of the other, its completion is empty.
    Repeated pairs are formatted as often as they occur; other columns are ignored.
    """
    none = F.expr("cast(array() as array<struct<role:string,text:string>>)")
    turn = lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))
    turns = {c: F.coalesce(F.transform(c, turn), none) for c in ("chosen", "rejected")}
    shared = F.aggregate(
        F.arrays_zip("chosen", "rejected"),
        F.struct(F.lit(0).alias("n"), F.lit(True).alias("equal")),
        lambda s, t: F.struct(
            (s["n"] + F.when(s["equal"] & t["chosen"].isNotNull() & t["chosen"].eqNullSafe(t["rejected"]), 1).otherwise(0)).alias("n"),
            (s["equal"] & t["chosen"].isNotNull() & t["chosen"].eqNullSafe(t["rejected"])).alias("equal"),
        ),
        lambda s: s["n"],
    )
    rest = lambda c: _rendered(F.slice(c, F.col("n_shared") + 1, F.greatest(F.size(c) - F.col("n_shared"), F.lit(0))))
    return (
        pairs.select("pair_id", *[t.alias(c) for c, t in turns.items()])
        .withColumn("n_shared", shared)
        .select(
            "pair_id", F.col("n_shared").alias("n_prompt_turns"),
            _text(_rendered(F.slice("chosen", 1, F.col("n_shared")))).alias("prompt"),
            rest("chosen").alias("c"), rest("rejected").alias("r"),
        )
        .select(
            "pair_id", "n_prompt_turns", "prompt", _text(F.col("c")).alias("chosen"), _trained(F.col("c")).alias("chosen_trained"),
            _text(F.col("r")).alias("rejected"), _trained(F.col("r")).alias("rejected_trained"),
        )
    )
