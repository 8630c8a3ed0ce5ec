"""Approximate counts in bounded memory.

``approx_distinct`` is a HyperLogLog++ sketch (``approx_count_distinct``):
each task keeps a fixed-size register array and only the arrays are
shuffled, so memory does not grow with the vocabulary.

``heavy_hitters`` is a frequent-items sketch (``approx_top_k``): it tracks a bounded number
of words per task, and estimates never fall below a word's true count.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def approx_distinct(df: DataFrame, column: str, name: str, rsd: float = 0.01) -> DataFrame:
    """One row: estimated distinct values of ``column`` (0 for empty input)."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias(name))


def heavy_hitters(tokens: DataFrame, share: float = 0.01, capacity: int = 1000) -> DataFrame:
    """Words with more than ``share`` of all occurrences, with estimated counts.

    An estimate exceeds the true count by at most 1 / ``capacity`` of all occurrences and
    never falls below it, so no heavy word is missed.
    """
    # No more than this many words can have such a share, overestimates included.
    most = 2 * math.ceil(1 / share)
    # The sketch's error is 3.5 over the size of its table, which holds the tracked words.
    tracked = max(most, 8 * capacity)
    summary = tokens.agg(F.call_function("approx_top_k", F.col("word"), F.lit(most), F.lit(tracked)).alias("top"), F.count("*").alias("n"))
    found = summary.select("n", F.inline("top").alias("word", "frequency"))
    return found.where(F.col("frequency") >= F.lit(share) * F.col("n")).select("word", "frequency")
