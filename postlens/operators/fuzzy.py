"""Edit-distance join between words and a word list.

The join pairs every left row with every right row within ``max_distance``
Levenshtein edits over code points, keeping duplicates on both sides. It
is planned as an equi-join on deletion keys (see ``functions.keys``), never
as a comparison of all pairs:

1. Each right entry is expanded to its deletion keys. A word list is small
   and fixed, so after a size check its keys are broadcast.
2. Each left row is expanded to its keys and looked up in the broadcast
   table. No shuffle, so a word that holds a third of all rows costs no more
   than any other.
3. ``levenshtein(a, b, k)`` verifies each candidate (it returns -1 beyond
   ``k``). Strings one edit apart share exactly one key, and equal strings
   are kept at the key that is the word itself, so each pair appears once
   without a dedup shuffle. For two or more edits a pair can share several
   keys; both sides are then reduced to distinct rows with their
   multiplicities, copies of a pair are removed by a hash distinct, and the
   multiplicities are expanded back, so the result is deterministic.

Words longer than the longest entry plus ``max_distance`` cannot match and
are dropped before their keys are built.

When the word list is too large to broadcast, the left side is first
reduced to its distinct words, those are matched by a shuffle join on the
key, and the matches are joined back to the left rows by word. The most frequent words are
joined apart from the others, so that none gathers its rows in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.keys import deletion_keys
from postlens.sources.tables import join_words

# Most word-list lines broadcast per edit distance: the key table grows with
# the number of deletions, about (length + 1) keys per line for one edit and
# the square of that for two.
MAX_BROADCAST_LINES = {1: 200_000, 2: 20_000}

_KEY = "_fuzzy_key"
_ROW = "_fuzzy_row"
_RIGHT_ROW = "_fuzzy_right_row"


@dataclass
class PreparedList:
    """A word list ready for matching: its keys, longest entry and broadcast choice.

    Preparing reads the list once for its size and longest entry; reuse one
    prepared list across many joins (for example every micro-batch of a
    stream) to skip that pass. ``persist`` keeps the key table in memory.
    """

    keys: DataFrame
    column: str
    max_distance: int
    longest: int | None
    broadcast: bool

    @classmethod
    def of(cls, words: DataFrame, column: str, max_distance: int = 1, persist: bool = False) -> "PreparedList":
        stats = words.agg(F.count(F.lit(1)).alias("n"), F.max(F.length(column)).alias("longest")).first()
        fits = stats["n"] <= MAX_BROADCAST_LINES.get(max_distance, 10_000)
        if max_distance > 1:
            # Repeated lines are matched once and expanded afterwards.
            cols = words.columns
            words = words.groupBy(*cols).agg(F.count(F.lit(1)).alias(_RIGHT_ROW))
        keys = _keyed(words, column, max_distance)
        if persist:
            keys = keys.persist()
        return cls(keys, column, max_distance, stats["longest"], fits)


def _keyed(df: DataFrame, col: str, k: int) -> DataFrame:
    if k == 2:
        return _keyed_two(df, col)
    if k != 1:
        return df.withColumn(_KEY, F.explode(deletion_keys(col, k)))
    # One deletion: one row per position. Deleting any letter of a run of
    # equal letters gives the same key, so only a run's first position is
    # kept; position length(w) stands for the word itself.
    w = F.col(col)
    pos = "_fuzzy_pos"
    at = F.col(pos)
    rows = df.select("*", F.explode(F.sequence(F.lit(0), F.length(w))).alias(pos))
    first_of_run = (at == 0) | (at == F.length(w)) | (F.substring(w, at + 1, 1) != F.substring(w, at, 1))
    key = F.concat(F.substring(w, F.lit(1), at), F.substring(w, at + 2, F.lit(1 << 30)))
    return rows.where(first_of_run).withColumn(_KEY, key).drop(pos)


def _keyed_two(df: DataFrame, col: str) -> DataFrame:
    # Up to two deletions: positions i < j <= length(w), where position
    # length(w) deletes nothing, plus the word itself. A word with repeated
    # letters yields some keys twice; the two-edit path removes the repeated
    # pairs this makes.
    w, n = F.col(col), F.length(F.col(col))
    i, j = F.col("_fuzzy_i"), F.col("_fuzzy_j")
    rows = df.select("*", F.explode(F.sequence(F.lit(0), n)).alias("_fuzzy_i"))
    rows = rows.select("*", F.explode(F.sequence(i, n)).alias("_fuzzy_j"))
    rows = rows.where((j > i) | (i == n))
    key = F.concat(F.substring(w, F.lit(1), i), F.substring(w, i + 2, j - i - 1), F.substring(w, j + 2, F.lit(1 << 30)))
    return rows.withColumn(_KEY, key).drop("_fuzzy_i", "_fuzzy_j")


def _verify(joined: DataFrame, left_col: str, right_col: str, k: int, distance_col: str) -> DataFrame:
    d = F.levenshtein(F.col(left_col), F.col(right_col), k)
    out = joined.withColumn(distance_col, d.cast("int")).where(F.col(distance_col) >= 0)
    if k == 1:
        # Strings one edit apart share exactly one key; equal strings share
        # all of theirs, so keep those at the key that is the word itself.
        once = (F.col(distance_col) == 1) | (F.col(_KEY) == F.col(left_col))
        return out.where(once).drop(_KEY)
    # Within two or more edits a pair can share many keys. Both sides are
    # distinct rows with their multiplicities here, so a hash distinct drops
    # the copies (combining them inside the task that made them, since all
    # copies of a pair come from one left row), and each pair is then
    # expanded back to left count times right count rows.
    pairs = out.drop(_KEY).distinct()
    times = F.col(_ROW) * F.col(_RIGHT_ROW)
    return pairs.withColumn("_fuzzy_copy", F.explode(F.sequence(F.lit(1), times))).drop(_ROW, _RIGHT_ROW, "_fuzzy_copy")


def fuzzy_join(
    left: DataFrame,
    right: DataFrame | PreparedList,
    left_col: str,
    right_col: str | None = None,
    max_distance: int = 1,
    distance_col: str = "distance",
) -> DataFrame:
    """All pairs of left and right rows within ``max_distance`` edits.

    ``right`` is a word-list DataFrame (with ``right_col``) or a
    ``PreparedList``. Output: every left column, every right column and
    ``distance_col``. Column names of the two sides must not clash.
    """
    if not isinstance(right, PreparedList):
        right = PreparedList.of(right, right_col, max_distance)
    k, right_col = right.max_distance, right.column
    if right.longest is not None:
        left = left.where(F.length(left_col) <= right.longest + k)
    if right.broadcast:
        if k > 1:
            left = left.groupBy(*left.columns).agg(F.count(F.lit(1)).alias(_ROW))
        joined = _keyed(left, left_col, k).join(F.broadcast(right.keys), _KEY)
        return _verify(joined, left_col, right_col, k, distance_col)
    # Large word list: match distinct words once, then restore the bag.
    words = left.select(F.col(left_col).alias("_fuzzy_word")).distinct()
    if k > 1:
        words = words.withColumn(_ROW, F.lit(1).cast("bigint"))
    matched = _verify(
        _keyed(words, "_fuzzy_word", k).join(right.keys, _KEY),
        "_fuzzy_word",
        right_col,
        k,
        distance_col,
    )
    return join_words(left, matched, left_col, "_fuzzy_word").drop("_fuzzy_word")
