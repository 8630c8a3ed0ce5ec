"""Reports over a small feed with answers worked out by hand. All posts, accounts and tags are made up for the tests."""

import datetime as dt
import json
import math

import pytest

from postlens.operators import typed
from postlens.plans import jobs
from postlens.sources.tables import MESSAGES_SCHEMA, WATCH_TAGS_SCHEMA
from tests import fixtures as fx


def post(id_str, text, name="Ann", location="Here", lang="en", tags=(), **user):
    doc = {"id_str": id_str, "created_at": "Mon Mar 02 23:30:00 -0130 2026", "text": text, "lang": lang,
           "user": {"id_str": f"u-{name}", "screen_name": name, "location": location, **user}, "entities": {"hashtags": [{"text": t} for t in tags]}}
    return json.dumps({k: v for k, v in doc.items() if v is not None})


# The hour of arrival and the message; the fourth is a resend of the third.
FEED = [
    (0, post("1", "storm hom storm. idiot", tags=["Storm", "storm", "Ash"])),
    (0, post("2", "calm stay", "Bob", "There", tags=["ash"])),
    (1, post("3", "STORM watch; safe hot", "Bob", "There", None, tags=["Storm", 5])),
    (1, post("3", "STORM watch; safe hot", "Bob", "There", None, tags=["Storm", 5], followers_count=7)),
    (1, post("4", "watching idiots a", "Ann", None, "fr")),
    (25, post("5", "storm watch watch", "Cat")),
    (25, '{"limit": {"track": 1}}'),
    (25, "broken"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    start = dt.datetime(2026, 3, 2)
    rows = [(i, 0, start + dt.timedelta(hours=hour, minutes=i), value) for i, (hour, value) in enumerate(FEED, 1)]
    spark.createDataFrame([*rows, rows[0]], MESSAGES_SCHEMA).write.parquet(f"{folder}/messages.parquet")
    fx.word_list(spark, fx.GOLDEN_DICTIONARY).write.parquet(f"{folder}/dictionary.parquet")
    fx.word_list(spark, fx.GOLDEN_LEXICON).write.parquet(f"{folder}/lexicon.parquet")
    tags = [(1, "#Storm", None, True), (2, "storm watch", None, True), (3, "calm", None, False)]
    spark.createDataFrame(tags, WATCH_TAGS_SCHEMA).write.parquet(f"{folder}/watch_tags.parquet")
    return folder


HOUR = [dt.datetime(2026, 3, 2, 0), dt.datetime(2026, 3, 2, 1), dt.datetime(2026, 3, 3, 1)]

KNOWN = {
    "top_hashtags": {("storm", 3), ("ash", 2)},
    "top_authors": {("Bob", 3), ("Ann", 2), ("Cat", 1)},
    "language_mix": {("en", 3), (None, 2), ("fr", 1)},
    "distinct_post_count": {(8, 6, 5)},
    # Of 'storm hom storm idiot', 'calm stay' and 'storm watch watch', the dictionary has 'idiot' and 'stay'.
    "unknown_word_rate": {("en", 9, 7, 7 / 9), (None, 8, 4, 0.5), ("fr", 3, 2, 2 / 3)},
    # The blank line matches 'a', whose author has no location.
    "lexicon_hits_by_location": {("Here", 1, 1)},
    # 'hom' is one edit from ham, him, ho, home, hop, hot and whom.
    "correction_ambiguity": {("hom", 1, 7), ("storm", 5, 0), ("watch", 4, 0), ("calm", 1, 0), ("watching", 1, 0), ("idiots", 1, 1)},
    "tag_trend": {("storm", HOUR[0], 1), ("storm", HOUR[1], 2), ("storm", HOUR[2], 1), ("storm watch", HOUR[1], 2), ("storm watch", HOUR[2], 1)},
    "tag_word_counts": {
        ("storm", "storm", 5), ("storm", "watch", 4), ("storm", "safe", 2), ("storm", "idiot", 1),
        ("storm watch", "watch", 4), ("storm watch", "storm", 3), ("storm watch", "safe", 2),
    },
    "hot_author_share": {(HOUR[0], "Ann", 1, 2, 0.5), (HOUR[1], "Bob", 2, 3, 2 / 3), (HOUR[2], "Cat", 1, 3, 1 / 3)},
    # One hour before the second lies within its day; the third looks back on the second alone.
    "trending_words": {
        (HOUR[1], "watch", 2, 0, 2 / 11), (HOUR[1], "safe", 2, 0, 2 / 11), (HOUR[1], "idiots", 1, 0, 1 / 11), (HOUR[1], "watching", 1, 0, 1 / 11),
        (HOUR[2], "watch", 2, 2, 2 / 3 - 2 / 11), (HOUR[2], "storm", 1, 2, 1 / 3 - 2 / 11),
    },
}


@pytest.mark.parametrize("name", KNOWN)
def test_report(spark, tables, name):
    exact = lambda row: tuple(round(v, 9) if isinstance(v, float) else v for v in row)
    found = getattr(jobs, name)(spark, tables).collect()
    assert {exact(r) for r in found} == {exact(r) for r in KNOWN[name]} and len(found) == len(KNOWN[name])


def test_typed_tables(spark, tables):
    archive = spark.read.parquet(f"{tables}/messages.parquet").distinct()
    posts = {r.id_str: r for r in typed.posts_table(archive).collect()}
    assert set(posts) == {"1", "2", "3", "4", "5"}
    third = posts["3"]
    assert (third.created_at, third.user_id, third.lang, third.hashtags, third.messages) == (dt.datetime(2026, 3, 3, 1), "u-Bob", None, ["Storm"], 2)
    # Whole posts are shuffled once.
    assert typed.posts_table(spark.read.parquet(f"{tables}/messages.parquet"))._jdf.queryExecution().sparkPlan().toString().count("Aggregate(") == 2
    accounts = {r.user_id: r for r in typed.accounts_table(archive).collect()}
    assert (accounts["u-Bob"].followers_count, accounts["u-Bob"].location, accounts["u-Ann"].location) == (7, "There", None)


def test_times_in_other_forms_are_no_times(spark):
    texts = ["Xyz Mar 02 00:01:04 +0000 2026", "2026-03-02 00:01:04", "2026-02-30 00:01:04", "2026-03-02", "Mon Feb 30 00:01:04 +0000 2026", " 2026-03-02 00:01:04", None]
    rows = spark.createDataFrame([(t,) for t in texts], "created_at string")
    time = dt.datetime(2026, 3, 2, 0, 1, 4)
    assert [r[0] for r in rows.select(typed.created_time(rows.created_at)).collect()] == [time, time, None, None, None, None, None]


def test_search(spark, tables):
    found = jobs.search_posts(spark, tables, ["Watch!", "nobody", "watch; storm"], k=2).collect()
    rarity = math.log(1 + (6 - 3 + 0.5) / (3 + 0.5))
    score = rarity * 2 * 2.2 / (2 + 1.2 * (0.25 + 0.75 * 3 / (20 / 6)))
    assert [(r.search, r["rank"], r.message_id) for r in sorted(found)] == [("Watch!", 1, 6), ("Watch!", 2, 3), ("watch; storm", 1, 6), ("watch; storm", 2, 3)]
    assert min(found).score == pytest.approx(score, abs=1e-6)


def test_related_words(spark):
    """'storm' and 'watch' share six of eight posts that hold either; 'calm' comes with both by chance."""
    posts = ["storm watch watch"] * 6 + ["storm calm", "watch calm"] + ["calm"] * 4 + ["quiet tides"] * 4
    rows = [(i, word) for i, text in enumerate(posts) for word in text.split()]
    from postlens.operators.related import related_words

    found = {(r.word, r.related): (r.shared, r.score) for r in related_words(spark.createDataFrame(rows, "message_id long, word string")).collect()}
    cells = [(6, 7 * 7 / 16), (1, 7 * 9 / 16), (1, 9 * 7 / 16), (8, 9 * 9 / 16)]
    expected = 2 * sum(o * math.log(o / e) for o, e in cells)
    assert found == {pair: (6, pytest.approx(expected, abs=1e-4)) for pair in [("storm", "watch"), ("watch", "storm")]}
