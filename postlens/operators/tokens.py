"""Word tokens of posts.

Two token tables come out of a post: the raw tokens, counted as written
(emoji and accents included), and the normalized tokens, printable ASCII,
that the dictionary and lexicon matching see.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import text as T


def tokenize_posts(posts: DataFrame, keep: Iterable[str] = (), separator: str = " ") -> DataFrame:
    """One row per token occurrence: ``message_id``, ``keep`` columns and ``word``.

    Lower-cases the text, deletes ASCII punctuation (except < > @ [ \\ ] { }),
    digits and whitespace controls, splits on ``separator`` only and drops
    empty pieces. Null or empty text gives no tokens.
    """
    keep = [c for c in keep if c != "message_id"]
    exploded = posts.select("message_id", *keep, F.explode(T.split_tokens("text", separator)).alias("word"))
    return exploded.where(F.col("word") != "")


def tokenize_in_order(posts: DataFrame) -> DataFrame:
    """Every token occurrence with its ``place`` in the post."""
    exploded = posts.select("message_id", F.posexplode(T.split_tokens("text")).alias("place", "word"))
    return exploded.where(F.col("word") != "")


def strip_emoji(tokens: DataFrame) -> DataFrame:
    """Every token with emoji deleted; a token can become ''."""
    return tokens.withColumn("word", T.strip_emoji("word"))


def fold_accents(tokens: DataFrame) -> DataFrame:
    """Every token with precomposed Latin letters folded and marks deleted."""
    return tokens.withColumn("word", T.fold_accents("word"))


def keep_ascii_tokens(tokens: DataFrame) -> DataFrame:
    """Only the tokens made entirely of printable ASCII; others are dropped whole."""
    return tokens.where(T.is_printable_ascii("word"))


def normalize_tokens(tokens: DataFrame) -> DataFrame:
    """Tokens reduced to clean printable ASCII, for the word-list matching.

    Emoji deleted, edges trimmed, lower-cased, accents folded; a result that
    is empty or not printable ASCII is dropped.
    """
    # The normalized word is produced by a generator so that later filters
    # read the computed value instead of repeating the expression.
    cols = [c for c in tokens.columns if c != "word"]
    normalized = tokens.select(*cols, F.explode(F.array(T.normalize_word("word"))).alias("word"))
    return keep_ascii_tokens(normalized)


def both_tokens(tokens: DataFrame) -> DataFrame:
    """Every token with ``normalized``, its form for word-list matching, or null where it has none."""
    cols = [c for c in tokens.columns if c != "word"]
    made = tokens.select(*cols, "word", F.explode(F.array(T.normalize_word("word"))).alias("normalized"))
    return made.withColumn("normalized", F.when(T.is_printable_ascii("normalized"), F.col("normalized")))
