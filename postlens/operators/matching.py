"""Dictionary and lexicon matching over normalized tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.fuzzy import PreparedList, fuzzy_join
from postlens.operators.reports import count_by
from postlens.operators.tokens import normalize_tokens, tokenize_in_order
from postlens.sources.stores import checkpoint
from postlens.sources.tables import fits, join_words
from postlens.sources.word_lists import clean_word_list

# Most distinct dictionary entries broadcast for the exact-match anti join.
MAX_BROADCAST_ENTRIES = 1_000_000


def _entries(dictionary: DataFrame) -> DataFrame:
    return dictionary.where(F.col("entry").isNotNull()).select("entry").distinct()


def unknown_words(tokens: DataFrame, dictionary: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Every token occurrence whose word is not a dictionary entry.

    Exact, case-sensitive comparison with entries as stored (untrimmed);
    duplicates stay. Planned as a broadcast anti join when the dictionary
    passes the size check (``broadcast`` skips the check when known).
    """
    entries = _entries(dictionary)
    if broadcast is None:
        broadcast = fits(dictionary, MAX_BROADCAST_ENTRIES)
    if broadcast:
        return tokens.join(F.broadcast(entries), tokens["word"] == entries["entry"], "left_anti")
    return join_words(tokens, entries, "word", "entry", "left_anti")


def mark_known(tokens: DataFrame, dictionary: DataFrame, name: str = "known") -> DataFrame:
    """Every token occurrence with ``name`` true when its word is a dictionary entry."""
    entries = _entries(dictionary).select(F.col("entry").alias("_entry"), F.lit(True).alias("_hit"))
    if fits(dictionary, MAX_BROADCAST_ENTRIES):
        joined = tokens.join(F.broadcast(entries), tokens["word"] == entries["_entry"], "left")
    else:
        joined = join_words(tokens, entries, "word", "_entry", "left")
    return joined.withColumn(name, F.col("_hit").isNotNull()).drop("_entry", "_hit")


def prepare_dictionary(dictionary: DataFrame, persist: bool = False) -> PreparedList:
    """Dictionary lines keyed for one-edit matching, as ``correction``."""
    return PreparedList.of(dictionary.select(F.col("entry").alias("correction")), "correction", 1, persist)


def prepare_lexicon(lexicon: DataFrame, persist: bool = False) -> PreparedList:
    """Lexicon lines keyed for one-edit matching, as ``term``."""
    return PreparedList.of(lexicon.select(F.col("entry").alias("term")), "term", 1, persist)


def spelling_corrections(unknown: DataFrame, dictionary: DataFrame | PreparedList) -> DataFrame:
    """For each unknown-word occurrence, every dictionary line one edit away.

    Columns: the token columns with ``word`` renamed ``original``, then
    ``correction`` (the entry as stored) and ``distance`` (always 1).
    """
    lines = dictionary if isinstance(dictionary, PreparedList) else prepare_dictionary(dictionary)
    pairs = fuzzy_join(unknown.withColumnRenamed("word", "original"), lines, "original")
    return pairs.where(F.col("distance") == 1)


def lexicon_hits(tokens: DataFrame, lexicon: DataFrame | PreparedList) -> DataFrame:
    """For each token occurrence, every lexicon line within one edit.

    The lexicon is used as given: a blank line matches every one-character
    token and a trailing-space entry can match only at distance 1. A hit is
    a string match, not a verdict.
    """
    lines = lexicon if isinstance(lexicon, PreparedList) else prepare_lexicon(lexicon)
    return fuzzy_join(tokens, lines, "word")


def one_edit_pairs(words: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Pairs of a distinct word and a dictionary line at most one edit apart."""
    distinct = words.select("word").distinct()
    return fuzzy_join(distinct, dictionary.select("line_no", "entry"), "word", "entry", 1).select(
        "word", "line_no", "entry", "distance"
    )


def two_edit_corrections(unknown: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Dictionary lines one or two edits from each distinct unknown word."""
    distinct = unknown.select("word").distinct()
    lines = dictionary.select("line_no", F.col("entry").alias("correction"))
    pairs = fuzzy_join(distinct, lines, "word", "correction", 2)
    return pairs.where(F.col("distance") >= 1).select("word", "line_no", "correction", "distance")


def correction_ambiguity(unknown_counts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per distinct unknown word: occurrences, and distinct entries one edit away."""
    occurrences = unknown_counts.select("word", F.col("frequency").alias("occurrences"))
    entries = _entries(dictionary).select(F.col("entry").alias("correction"))
    candidates = (
        fuzzy_join(occurrences.select("word"), entries, "word", "correction", 1)
        .where(F.col("distance") == 1)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("candidates"))
    )
    return (
        occurrences.join(candidates, "word", "left")
        .select("word", "occurrences", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"))
    )


# ------------------------------------------------------------------ weighted
#
# Reports that only count matches need not expand every occurrence. The
# tokens are first reduced to one row per distinct word with its number of
# occurrences (partial counts combine before the shuffle, which absorbs hot
# words); normalization and matching then run once per distinct word, and
# each match is weighted by the word's count. A word seen n times with c
# candidates contributes n * c rows, exactly as the occurrence bag does.


def normalized_counts(word_counts: DataFrame) -> DataFrame:
    """Raw ``(word, frequency)`` reduced to normalized ``(word, frequency)``."""
    return normalize_tokens(word_counts).groupBy("word").agg(F.sum("frequency").alias("frequency"))


def weighted_hits(counts: DataFrame, lexicon: DataFrame | PreparedList) -> DataFrame:
    """Lexicon matches of each distinct normalized word, with its ``frequency``."""
    return lexicon_hits(counts, lexicon)


def weighted_corrections(counts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One-edit corrections of each distinct unknown word, with its ``frequency``."""
    return spelling_corrections(unknown_words(counts, dictionary), dictionary)


# ------------------------------------------------------------------ rewriting


def likely_corrections(counts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The one correction of each likely misspelling: ``original`` and ``correction``.

    ``counts`` has the occurrences of each normalized word. Of the cleaned dictionary's entries one edit
    away from an unknown word, the most used one is chosen, if it is used more than the word itself;
    ties go to the shorter, then to the first by code point.
    """
    entries = clean_word_list(dictionary)
    pairs = weighted_corrections(counts, entries).withColumnRenamed("frequency", "own")
    used = counts.select(F.col("word").alias("correction"), "frequency")
    better = pairs.join(used, "correction").where(F.col("frequency") > F.col("own"))
    best = F.min(F.struct((-F.col("frequency")).alias("less"), F.length("correction").alias("length"), "correction"))
    return better.groupBy("original").agg(best["correction"].alias("correction"))


def correct_posts(posts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Each post's normalized words in order, with likely misspellings replaced.

    ``posts`` has ``message_id`` and ``text``. Returns ``message_id``; ``corrected``, the words joined by a space;
    and ``changes``, the number of replaced words. Posts without a word give no row.
    """
    tokens = tokenize_in_order(posts)
    counts = checkpoint(normalized_counts(count_by(tokens, "word", "frequency")))
    chosen = checkpoint(likely_corrections(counts, dictionary))
    words = normalize_tokens(tokens)
    if fits(chosen, MAX_BROADCAST_ENTRIES):
        words = words.join(F.broadcast(chosen), F.col("word") == F.col("original"), "left")
    else:
        words = join_words(words, chosen, "word", "original", "left")
    # All words of a post are still in one task, which makes them one row before they are shuffled.
    placed = F.array_sort(F.collect_list(F.struct("place", F.coalesce("correction", "word").alias("word"))))
    return words.groupBy("message_id").agg(placed.alias("words"), F.count("correction").alias("changes")).select(
        "message_id", F.array_join(F.col("words.word"), " ").alias("corrected"), "changes"
    )
