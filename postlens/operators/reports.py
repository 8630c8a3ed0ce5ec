"""Counts, totals and top-k reports over tokens, matches and posts.

Every top-k sorts by its count descending and breaks ties by the key
ascending (binary order, that is by code point), so results are stable.
``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
merge of k rows per partition, never a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def top_k(df: DataFrame, key: str, count_col: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``count_col``, ties by ``key`` ascending."""
    return df.orderBy(F.col(count_col).desc(), F.col(key).asc()).limit(k)


def top_k_per_group(
    df: DataFrame, group: str, key: str, count_col: str, k: int, buckets: int = 64
) -> DataFrame:
    """The ``k`` rows with the largest ``count_col`` within each ``group``.

    Ties go to ``key`` ascending. The rows of one group are first spread over
    ``buckets`` hash buckets of ``key``, and each bucket keeps its own top
    ``k``; a final ranking over at most ``k * buckets`` rows per group picks
    the result. The answer is exact (every global top-k row is in its
    bucket's top k), and a group that holds a large share of all rows is
    ranked by many tasks instead of one.
    """
    order = [F.col(count_col).desc(), F.col(key).asc()]
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets))
    local = Window.partitionBy(group, "_bucket").orderBy(*order)
    final = Window.partitionBy(group).orderBy(*order)
    pruned = (
        df.withColumn("_bucket", bucket)
        .withColumn("_rank", F.row_number().over(local))
        .where(F.col("_rank") <= k)
        .drop("_bucket", "_rank")
    )
    return pruned.withColumn("_rank", F.row_number().over(final)).where(F.col("_rank") <= k).drop("_rank")


def longer_than(df: DataFrame, column: str, n: int) -> DataFrame:
    """Rows whose ``column`` has strictly more than ``n`` code points."""
    return df.where(F.length(column) > n)


def count_by(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Rows per distinct ``key`` (partial counts combine before the shuffle)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def word_counts(tokens: DataFrame) -> DataFrame:
    """Occurrences of each distinct word."""
    return count_by(tokens, "word", "frequency")


def total(df: DataFrame, name: str = "total") -> DataFrame:
    """One row with the number of rows of ``df`` (0 when empty)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def top_words(word_counts: DataFrame, k: int = 10, min_length: int = 3) -> DataFrame:
    """The ``k`` most frequent words longer than ``min_length``."""
    return top_k(longer_than(word_counts, "word", min_length), "word", "frequency", k)


def top_counted(df: DataFrame, key: str, k: int, min_length: int | None = None) -> DataFrame:
    """Count rows per ``key`` (optionally only keys longer than ``min_length``), keep the top ``k``."""
    if min_length is not None:
        df = longer_than(df, key, min_length)
    return top_k(count_by(df, key), key, "count", k)


def named_totals(counts: DataFrame, names: Sequence[str]) -> DataFrame:
    """Turn rows of (name, n) into one row with a column per name (0 when absent)."""

    def pick(name: str) -> Column:
        value = F.max(F.when(F.col("name") == name, F.col("n")))
        return F.coalesce(value, F.lit(0)).cast("bigint").alias(name)

    return counts.agg(*[pick(n) for n in names])


def ingest_volume(messages: DataFrame) -> DataFrame:
    """Total UTF-8 size of ``value`` in bytes, and in MiB to two decimals."""
    return total_volume(messages.select(F.octet_length("value").alias("size")))


def total_volume(sizes: DataFrame) -> DataFrame:
    """The sum of ``size`` in bytes, and in MiB to two decimals."""
    bytes_ = F.coalesce(F.sum("size"), F.lit(0)).cast("bigint")
    return sizes.agg(bytes_.alias("total_bytes")).select(
        "total_bytes", mib(F.col("total_bytes")).alias("mib")
    )


def mib(total_bytes: Column) -> Column:
    """Bytes in units of 2^20, rounded half up to two decimals."""
    exact = total_bytes.cast("decimal(38,0)") / F.lit(1048576).cast("decimal(38,0)")
    return F.round(exact, 2).cast("double")


def merge_word_counts(batch_counts: DataFrame, prior: DataFrame) -> DataFrame:
    """Add each word's stored total (0 when absent) to its batch count.

    Returns only the batch's words; ``prior`` is one row per word.
    """
    p = prior.select(F.col("word").alias("_prior_word"), F.col("frequency").alias("_prior"))
    joined = batch_counts.join(p, batch_counts["word"] == p["_prior_word"], "left")
    return joined.select("word", (F.col("frequency") + F.coalesce("_prior", F.lit(0))).alias("frequency"))


def stored_totals(seen_words: DataFrame) -> DataFrame:
    """One lifetime total per stored word: its rows summed, null as 0."""
    return seen_words.groupBy("word").agg(
        F.coalesce(F.sum(F.coalesce("frequency", F.lit(0))), F.lit(0)).cast("bigint").alias("frequency")
    )


def correction_sets(corrections: DataFrame, words: Sequence[str] | None = None) -> DataFrame:
    """Distinct corrections of each original, ascending; optionally only ``words``."""
    if words is not None:
        corrections = corrections.where(F.col("original").isin(list(dict.fromkeys(words))))
    return corrections.groupBy("original").agg(
        F.array_sort(F.collect_set("correction")).alias("corrections")
    )


def suggestion_string(corrections: Column, n: int = 5) -> Column:
    """The ``n`` shortest corrections (ties by code point) joined by ', '."""
    ranked = F.array_sort(F.transform(corrections, lambda c: F.struct(F.length(c).alias("n"), c.alias("c"))))
    return F.array_join(F.transform(F.slice(ranked, 1, n), lambda s: s["c"]), ", ")


def shortest_suggestions(corrections: DataFrame, n: int = 5) -> DataFrame:
    """Per original, its ``n`` shortest distinct corrections as one display string.

    Candidates are first reduced to distinct (original, correction) pairs,
    so the per-word array holds each dictionary neighbour once whatever the
    number of occurrences.
    """
    pairs = corrections.select("original", "correction").distinct()
    sets = pairs.groupBy("original").agg(F.collect_list("correction").alias("_c"))
    return sets.select("original", suggestion_string(F.col("_c"), n).alias("suggestions"))


def top_misspellings(corrections: DataFrame, k: int = 10, min_length: int = 3) -> DataFrame:
    """Originals with the most correction rows, among those longer than ``min_length``."""
    return top_counted(corrections, "original", k, min_length)


def top_misspelling_corrections(corrections: DataFrame, k: int = 10, min_length: int = 3) -> DataFrame:
    """Distinct correction sets of the ``k`` most counted misspellings.

    The top list has at most ``k`` rows, so it is broadcast into a semi join.
    """
    top = top_misspellings(corrections, k, min_length).select("original")
    picked = corrections.join(F.broadcast(top), "original", "left_semi")
    return correction_sets(picked)


def spelling_panel(corrections: DataFrame, k: int = 10, n: int = 5, min_length: int = 3) -> DataFrame:
    """Top misspellings with their counts and ``n`` shortest suggestions."""
    top = top_misspellings(corrections, k, min_length)
    picked = corrections.join(F.broadcast(top.select("original")), "original", "left_semi")
    suggestions = shortest_suggestions(picked, n)
    return (
        top.join(F.broadcast(suggestions), "original")
        .select("original", "count", "suggestions")
        .orderBy(F.col("count").desc(), F.col("original"))
    )


def order_matches(matches: DataFrame) -> DataFrame:
    """Matches by distance ascending, then word, term and message id."""
    return matches.orderBy("distance", "word", "term", "message_id")


def flagged_posts(hits: DataFrame) -> DataFrame:
    """Per message with a hit: hit rows, distinct terms hit, and whether any is exact."""
    return hits.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("hits"),
        F.array_sort(F.collect_set("term")).alias("terms"),
        F.max(F.col("distance") == 0).alias("exact"),
    )


# ------------------------------------------------------------------ weighted
#
# The same reports over weighted matches: one row per distinct word (or
# original) and match, carrying the word's number of occurrences as
# ``frequency``. Row counts become sums of ``frequency``.


def weighted_total(matches: DataFrame) -> DataFrame:
    """Number of match rows: the sum of the weights (0 when empty)."""
    return matches.agg(F.coalesce(F.sum("frequency"), F.lit(0)).cast("bigint").alias("total"))


def weighted_top(matches: DataFrame, key: str, k: int, min_length: int | None = None) -> DataFrame:
    """Match rows per ``key`` (sum of weights), the top ``k`` among keys longer than ``min_length``."""
    if min_length is not None:
        matches = longer_than(matches, key, min_length)
    counted = matches.groupBy(key).agg(F.sum("frequency").cast("bigint").alias("count"))
    return top_k(counted, key, "count", k)


def _per_original(corrections: DataFrame) -> DataFrame:
    # One row per original: its correction rows and its distinct corrections.
    return corrections.groupBy("original").agg(
        F.sum("frequency").cast("bigint").alias("count"),
        F.array_sort(F.collect_set("correction")).alias("corrections"),
    )


def weighted_top_misspellings(corrections: DataFrame, k: int = 10, min_length: int = 3) -> DataFrame:
    """Top ``k`` originals by correction rows, with their distinct correction sets."""
    return top_k(longer_than(_per_original(corrections), "original", min_length), "original", "count", k)


def weighted_spelling_panel(corrections: DataFrame, k: int = 10, n: int = 5, min_length: int = 3) -> DataFrame:
    """The spelling panel from weighted corrections, in one aggregation.

    Suggestion strings are built after the top-k cut, so only ``k`` rows
    are formatted.
    """
    top = weighted_top_misspellings(corrections, k, min_length)
    return top.select("original", "count", suggestion_string(F.col("corrections"), n).alias("suggestions"))
