"""Preference formatting: a shared prompt and two masked completions from a chosen and a rejected conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TURNS = "array<struct<role:string,text:string>>"


def conversation_turns(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: its turns in order as an array of (role, text).

    Turns sort by number, then role and text, so ties and null numbers (first) have a fixed order; an exactly
    repeated turn row counts once.  A null role reads as ``user`` and a null text as empty.  Rows without an
    id belong to no conversation and are left out.
    """
    row = F.struct(F.col("turn"), F.coalesce("role", F.lit("user")).alias("role"),
                   F.coalesce("text", F.lit("")).alias("text"))
    return (turns.where(F.col(id_col).isNotNull()).groupBy(id_col)
            .agg(F.array_sort(F.collect_set(row)).alias("rows"))
            .select(id_col, F.transform("rows", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
                    .alias("turns")))


def common_prefix(a: Column, b: Column) -> Column:
    """Number of leading turns that are equal in role and text."""
    same = F.zip_with(a, b, lambda x, y: x.isNotNull() & x.eqNullSafe(y))
    miss = F.array_position(same, False)
    return F.when(miss == 0, F.size(same)).otherwise(miss - 1).cast("int")


def render(turns: Column, begin: str, end: str) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(begin), t["role"], F.lit("\n"), t["text"],
                                                              F.lit(end))), "")


def trained_spans(turns: Column, begin: str, end: str) -> Column:
    """Code-point ranges (start, end) of the rendered turns that count in the loss: assistant text and its end mark."""

    def step(acc: Column, t: Column) -> Column:
        start = acc["at"] + F.length(t["role"]) + F.lit(len(begin) + 1)
        stop = start + F.length(t["text"]) + F.lit(len(end.rstrip("\n")))
        span = F.struct(start.alias("start"), stop.alias("end"))
        return F.struct((start + F.length(t["text"]) + F.lit(len(end))).alias("at"),
                        F.when(t["role"] == "assistant", F.array_append(acc["spans"], span))
                        .otherwise(acc["spans"]).alias("spans"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(turns, empty, step, lambda acc: acc["spans"])


def format_preferences(pairs: DataFrame, id_col: str = "pair_id", chosen_col: str = "chosen",
                       rejected_col: str = "rejected", begin: str = "<|im_start|>", end: str = "<|im_end|>\n",
                       ) -> DataFrame:
    """Render each pair of conversations (arrays of (role, text)) as one prompt and two completions.

    The longest common prefix of turns becomes ``prompt``, rendered once; ``chosen`` and ``rejected`` hold what
    follows it.  ``chosen_mask`` and ``rejected_mask`` list the code-point ranges of the completion that are
    trained on; role headers and turns of others are masked out.  ``usable`` is false where a completion has
    nothing to train on, as with equal conversations or one that is a prefix of the other; such rows stay.
    Null conversations count as empty; the turns' null roles and texts as ``user`` and empty.  Repeated pairs
    each give a row; other columns are ignored.
    """

    def clean(col: str) -> Column:
        turns = F.coalesce(F.col(col), F.array()).cast(_TURNS)
        return F.transform(turns, lambda t: F.struct(F.coalesce(t["role"], F.lit("user")).alias("role"),
                                                     F.coalesce(t["text"], F.lit("")).alias("text")))

    rows = pairs.select(F.col(id_col).alias("id"), clean(chosen_col).alias("a"), clean(rejected_col).alias("b"))
    rows = rows.withColumn("shared", common_prefix(F.col("a"), F.col("b")))
    rest = {side: F.slice(side, F.col("shared") + 1, F.size(side) + 1) for side in ("a", "b")}
    rows = rows.select("id", "shared", F.slice("a", F.lit(1), F.col("shared")).alias("prompt"),
                       rest["a"].alias("a"), rest["b"].alias("b"))
    out = rows.select(F.col("id").alias(id_col), F.col("shared").alias("prompt_turns"),
                      render(F.col("prompt"), begin, end).alias("prompt"),
                      render(F.col("a"), begin, end).alias("chosen"),
                      trained_spans(F.col("a"), begin, end).alias("chosen_mask"),
                      render(F.col("b"), begin, end).alias("rejected"),
                      trained_spans(F.col("b"), begin, end).alias("rejected_mask"))
    return out.withColumn("usable", (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0))
