"""The deletion-key fuzzy join equals a brute-force comparison of all pairs."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.operators.fuzzy import fuzzy_join


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def brute(left, right, k):
    return Counter((w, e, levenshtein(w, e)) for w in left for e in right if levenshtein(w, e) <= k)


def run(spark, left, right, k):
    ldf = spark.createDataFrame([(w,) for w in left], "word STRING")
    rdf = spark.createDataFrame([(e,) for e in right], "entry STRING")
    out = fuzzy_join(ldf, rdf, "word", "entry", k)
    return Counter((r.word, r.entry, r.distance) for r in out.collect())


def test_edge_cases(spark):
    left = ["ab", "ba", "a", "", "saef", "safe", "aa", "word", "word"]
    right = ["ba", "", "safe", "aaa", "word ", "word", "word", "Word"]
    for k in (1, 2):
        assert run(spark, left, right, k) == brute(left, right, k)


def test_code_points_not_bytes(spark):
    left = ["cafe", "nino", "e"]
    right = ["café", "niño", "é", "\U0001F637"]
    assert run(spark, left, right, 1) == brute(left, right, 1)


words = st.lists(st.text(alphabet="abc ", min_size=0, max_size=5), min_size=0, max_size=12)


@settings(max_examples=15, deadline=None)
@given(left=words, right=words)
def test_matches_brute_force(spark, left, right):
    assert run(spark, left, right, 1) == brute(left, right, 1)


@settings(max_examples=8, deadline=None)
@given(left=words, right=words)
def test_two_edits_match_brute_force(spark, left, right):
    assert run(spark, left, right, 2) == brute(left, right, 2)


def test_shuffle_path_for_large_lists(spark, monkeypatch):
    from postlens.operators import fuzzy

    monkeypatch.setattr(fuzzy, "MAX_BROADCAST_LINES", {1: 0, 2: 0})
    left = ["ab", "ba", "a", "", "word", "word", "wrd"]
    right = ["ba", "", "word", "word", "Word", "ward"]
    for k in (1, 2):
        assert run(spark, left, right, k) == brute(left, right, k)
