"""Deletion keys for bounded edit-distance search.

Two strings within ``k`` edits (insert, delete or substitute one character)
always share a string obtained by deleting at most ``k`` characters from
each (Bocek, Hunt and Stiller, 2007). Joining on such keys turns the
similarity join into an equi-join; ``levenshtein`` then verifies each
candidate, because strings that share a key may still be further apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _one_deletion(s: Column) -> Column:
    # Index i deletes the (i+1)-th character; i = length(s) keeps s whole,
    # and the empty string yields itself.
    return F.transform(
        F.sequence(F.lit(0), F.length(s)),
        lambda i: F.concat(F.substring(s, F.lit(1), i), F.substring(s, i + 2, F.lit(1 << 30))),
    )


def deletion_keys(word: Column | str, max_deletions: int = 1) -> Column:
    """Distinct strings made by deleting up to ``max_deletions`` characters.

    The word itself is always included. Positions are code points.
    """
    w = F.col(word) if isinstance(word, str) else word
    if max_deletions < 1:
        return F.array(w)
    keys = _one_deletion(w)
    for _ in range(max_deletions - 1):
        keys = F.flatten(F.transform(keys, _one_deletion))
    return F.array_distinct(keys)

