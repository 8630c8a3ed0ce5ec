"""Tag lists of any length. All texts and tags are made up for the tests."""

import random
import re

import pytest

from postlens.operators import tags as tag_matching
from postlens.operators.tags import tag_mentions

ODD_TAGS = ["storm watch", "watch", "c++", "++", "été", "über cool", "снег", "σας", "風", "a.b", "\\E", "istanbul", "kelvin", "x-1", "@bob", "1", "🙂"]
ODD_TEXTS = [
    None, "", "Storm WATCH!", "storm  watch", "watches", "C++", "c++11", "ÉTÉ", "étés", "Über Cool", "СНЕГ идёт", "ΣΑΣ", "大風の日", "a.b", "axb",
    "say \\E", "İstanbul", "ıstanbul", "Kelvin", "x-1", "x-12", "mail@bob", "@Bobby", "1", "21", "hi🙂", "watch watch storm watch",
]


def expected(texts, tags):
    """Every tag's own pattern on every text."""
    patterns = {t: re.compile(rf"(?<![A-Za-z0-9]){re.escape(t)}(?![A-Za-z0-9])", re.IGNORECASE) for t in tags}
    return {(i, t) for i, text in enumerate(texts) for t, p in patterns.items() if text and p.search(text)}


def found(spark, texts, tags):
    posts = spark.createDataFrame(list(enumerate(texts)), "message_id long, text string")
    rows = tag_mentions(posts, spark.createDataFrame([(t,) for t in tags], "tag string")).collect()
    assert len(rows) == len({(r.message_id, r.tag) for r in rows})
    return {(r.message_id, r.tag) for r in rows}


@pytest.mark.parametrize("broadcast", [200_000, 0])
def test_same_mentions_as_one_pattern_a_tag(spark, monkeypatch, broadcast):
    monkeypatch.setattr(tag_matching, "MAX_BROADCAST_TAGS", broadcast)
    assert found(spark, ODD_TEXTS, ODD_TAGS) == expected(ODD_TEXTS, ODD_TAGS)


def test_fifty_thousand_tags(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(rng.randrange(2, 6)))
    tags = sorted({" ".join(word() for _ in range(rng.randrange(1, 3))) for _ in range(90_000)})[:50_000]
    texts = [" ".join(word() for _ in range(12)) for _ in range(300)]
    own, listed = set(), set(tags)
    for i, text in enumerate(texts):
        words = text.split()
        own |= {(i, t) for t in [*words, *map(" ".join, zip(words, words[1:]))] if t in listed}
    assert len(tags) == 50_000 and found(spark, texts, tags) == own
