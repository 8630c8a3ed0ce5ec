"""Rewritten posts, and joins with large word lists. All texts are made up for the tests."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from postlens.operators import fuzzy, matching
from postlens.operators.posts import parse_posts
from postlens.sources import tables
from postlens.sources.tables import join_words
from tests import fixtures as fx

DICTIONARY = ["hat ", "hut", "hot", "hat", "cart", "art", "are", "", "b"]
# 'hxt' is one edit from hat, hut and hot, of which hat and hut are used most; 'artt' from art alone. 'ahre' is one edit
# from are, which nobody uses; 'axt' and 'art' are equally common.
VALUES = [
    fx.post("1", "HXT hat\nhut  hxt!"), fx.post("2", "hut hat hat hut hut hat"), fx.post("3", "hot ahre ärt"), fx.post("4", "axt 😀 你好"),
    fx.post("5", ""), fx.post("6", "你好"), None, fx.post("7", "artt art cart cart"), fx.post("7", "zzz b"),
]
EXPECTED = {
    1: ("hat hathut hat", 2), 2: ("hut hat hat hut hut hat", 0), 3: ("hot ahre art", 0), 4: ("art", 1), 8: ("art art cart cart", 1), 9: ("zzz b", 0),
}


@pytest.mark.parametrize("limit", [1_000_000, 0])
def test_one_choice_for_each_word(spark, monkeypatch, limit):
    monkeypatch.setattr(matching, "MAX_BROADCAST_ENTRIES", limit)
    posts = parse_posts(fx.messages(spark, VALUES, copies={0, 3}))
    rows = matching.correct_posts(posts, fx.word_list(spark, DICTIONARY)).collect()
    assert {r.message_id: (r.corrected, r.changes) for r in rows} == EXPECTED and len(rows) == len(EXPECTED)


def test_large_lists_give_the_same_matches(spark, monkeypatch):
    words = ["hom"] * 400 + ["stay", "idiots", "a", "hommm"] * 3
    tokens = spark.createDataFrame(list(enumerate(words)), "message_id long, word string")
    dictionary, lexicon = fx.word_list(spark, fx.GOLDEN_DICTIONARY * 2), fx.word_list(spark, fx.GOLDEN_LEXICON)

    def matches():
        unknown = matching.unknown_words(tokens, dictionary)
        frames = [unknown, matching.mark_known(tokens, dictionary), matching.spelling_corrections(unknown, dictionary), matching.lexicon_hits(tokens, lexicon)]
        return [Counter(map(tuple, f.collect())) for f in frames]

    small = matches()
    monkeypatch.setattr(matching, "MAX_BROADCAST_ENTRIES", 0)
    monkeypatch.setattr(fuzzy, "MAX_BROADCAST_LINES", {1: 0, 2: 0})
    assert matches() == small and all(small)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_a_frequent_word_stays_spread(spark, monkeypatch, how):
    """A word with a third of all rows isn't gathered in one task; a rare one still finds its entry."""
    monkeypatch.setattr(tables, "FREQUENT_SHARE", 0.1)
    rows = spark.range(9_000).repartition(8).select("id", F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("w"), "id")).alias("word"))
    entries = spark.createDataFrame([("hot", 1), ("w1", 2), ("hot", 3)], "entry string, n int")
    joined = join_words(rows, entries, "word", "entry", how).withColumn("task", F.spark_partition_id()).collect()
    tasks = Counter(r.task for r in joined if r.word == "hot")
    assert sum(tasks.values()) == 6_000 and max(tasks.values()) < 1_500
    assert [r.n for r in joined if r.word == "w1"] == [2] and len(joined) == (6_001 if how == "inner" else 12_000)
