"""Format pairs of preferred and rejected conversations for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is written; learning covers the text and the closing mark of an answer.
OPENING, CLOSING = "<|{role}|>\n", "<|end|>\n"


def _turns(turns: DataFrame, name: str) -> DataFrame:
    """Each conversation's turns as one array, in order."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.select("conv_id", turn.alias("turn")).distinct().groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias(name))


def _opening(turn: Column) -> Column:
    before, after = OPENING.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def _answer(turn: Column) -> Column:
    return F.concat(turn["text"], F.lit(CLOSING))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t), _answer(t))), "")


def _learned(turns: Column, learned_role: str) -> Column:
    """Stretches of the rendered turns to learn from, as start and end in characters."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(seen: Column, turn: Column) -> Column:
        begin = seen["at"] + F.length(_opening(turn))
        end = begin + F.length(_answer(turn))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == learned_role, F.concat(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    return F.aggregate(turns, start, step, lambda seen: seen["spans"])


def format_preferences(chosen: DataFrame, rejected: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row for each pair of conversations, the turns they share rendered once.

    Both tables have ``conv_id``, ``turn``, ``role`` and ``text``; conversations with the same
    ``conv_id`` are a pair, and those without a partner are left out. Returns ``conv_id``;
    ``n_shared``, the turns of the longest common beginning; ``prompt``, those turns; and for each
    side the remaining turns, ``chosen`` and ``rejected``, with ``chosen_mask`` and ``rejected_mask``:
    the stretches of characters that ``learned_role`` says, which alone are learned. Equal
    conversations share every turn and have empty completions. Null roles and texts count as
    empty, repeated rows as one; turns with equal numbers are ordered by role and text, and null
    numbers come first. Other columns are ignored.
    """
    pairs = _turns(chosen, "a").join(_turns(rejected, "b"), "conv_id")
    same = F.zip_with("a", "b", lambda x, y: F.coalesce((x["role"] == y["role"]) & (x["text"] == y["text"]), F.lit(False)))
    shared = F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, F.size("a")).cast("int")
    rest = lambda side: F.slice(side, F.col("n_shared") + 1, F.greatest(F.size(side), F.lit(1)))
    parted = pairs.withColumn("n_shared", shared).select(
        "conv_id", "n_shared", F.slice("a", F.lit(1), F.col("n_shared")).alias("start"), rest("a").alias("a"), rest("b").alias("b")
    )
    return parted.select(
        "conv_id", "n_shared", _render(F.col("start")).alias("prompt"), _render(F.col("a")).alias("chosen"),
        _learned(F.col("a"), learned_role).alias("chosen_mask"), _render(F.col("b")).alias("rejected"),
        _learned(F.col("b"), learned_role).alias("rejected_mask"),
    )
