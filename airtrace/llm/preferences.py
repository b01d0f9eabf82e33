"""Preference training examples from chosen and rejected conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtrace.llm.common import written

LAST_TURN = 9223372036854775807


def render(role: Column, text: Column) -> Column:
    """One message in chat markup; a missing role reads ``unknown``, a missing text is empty."""
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("unknown")), F.lit("|>\n"),
                    F.coalesce(text, F.lit("")), F.lit("<|end|>\n"))


def preference_examples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Split each pair of conversations into a shared prompt and two completions.

    Both inputs have ``conv_id``, ``turn``, ``role`` and ``text``; conversations
    with the same conv_id form a pair. The prompt is the longest common prefix
    of turns and is rendered once; what follows is each side's completion.

    Returns one row per message: ``conv_id``, ``part`` (prompt, chosen or
    rejected), ``turn``, ``role``, ``rendered`` and ``in_loss`` (true for the
    assistant's messages of a completion). The rows of a part in the order of
    turn, role and rendered text, joined, are its full text, so a
    conversation of any length is never gathered into one row.

    A missing turn number sorts last. Messages repeated within a side are kept
    and must repeat as often on the other side to be common. A pair without a
    difference is all prompt; a conversation found on one side only is all
    completion. Null conv_ids form one conversation. Extra columns are dropped.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(LAST_TURN)).alias("turn"),
                         "role", render(F.col("role"), F.col("text")).alias("rendered"),
                         F.lit(name).alias("part"))

    both = side(chosen, "chosen").unionAll(side(rejected, "rejected"))
    sign = F.when(F.col("part") == "chosen", 1).otherwise(-1)
    parting = written(
        both.groupBy("conv_id", "turn", F.xxhash64("rendered").alias("a"),
                     F.xxhash64(F.lit(1), "rendered").alias("b"))
        .agg(F.sum(sign).alias("more")).where("more != 0")
        .groupBy(F.col("conv_id").alias("pair")).agg(F.min("turn").alias("parting")), "parting-turns")
    shared = F.coalesce(F.col("turn") < F.col("parting"), F.lit(True))
    return (both.join(parting, F.col("conv_id").eqNullSafe(F.col("pair")), "left")
            .where(~shared | (F.col("part") == "chosen"))
            .select("conv_id", F.when(shared, "prompt").otherwise(F.col("part")).alias("part"),
                    F.when(F.col("turn") != LAST_TURN, F.col("turn")).alias("turn"), "role", "rendered",
                    (~shared & F.coalesce(F.col("role") == "assistant", F.lit(False))).alias("in_loss")))
