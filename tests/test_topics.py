"""Topics of posts with planted themes, made up for the test."""

import random
from collections import Counter

from postlens.operators.topics import post_topics


def test_themes_are_told_apart(spark):
    rng = random.Random(6)
    themes = [[f"{name}{c}" for c in "abcdefghijklmnopqrst"] for name in ("storm", "music", "sport", "space", "trade", "bread")]
    posts = [(i, word) for i in range(1_200) for word in rng.choices(themes[i % 6], k=12)]
    posts += [(5_000, "tiny"), (5_001, "of")]
    found = {r.message_id: r for r in post_topics(spark.createDataFrame(posts, "message_id long, word string"), topics=6).collect()}
    assert len(found) == 1_202 and found[5_000].topic is None and found[5_001].topic is None
    groups = [Counter(found[i].topic for i in range(k, 1_200, 6)).most_common(1)[0] for k in range(6)]
    assert sum(n for _, n in groups) > 0.9 * 1_200 and len({topic for topic, _ in groups}) >= 5
    assert all(len(r.leading_words) == 10 and 0 < r.share <= 1 for r in found.values() if r.topic is not None)


def test_too_few_posts(spark):
    found = post_topics(spark.createDataFrame([(1, "storm"), (2, "calm")], "message_id long, word string")).collect()
    assert {(r.message_id, r.topic) for r in found} == {(1, None), (2, None)}
