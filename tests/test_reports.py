"""Top-k lists, tag matching and sketches on small hand-made inputs."""

import pytest
from pyspark.sql import functions as F

from postlens.functions.time import hour_of, utc_instant, utc_wall_time
from postlens.operators import reports, sketches
from postlens.operators.posts import parse_posts
from postlens.operators.tags import active_tags, mentioning_any
from postlens.sources.word_lists import load_word_list
from tests import fixtures as fx


def test_top_k_per_group_matches_a_full_ranking(spark):
    rows = [("hot", f"w{i:03d}", i % 17) for i in range(500)] + [("cold", "a", 3), ("cold", "b", 3), ("cold", "c", 1)]
    df = spark.createDataFrame(rows, "tag STRING, word STRING, frequency BIGINT")
    got = sorted(tuple(r) for r in reports.top_k_per_group(df, "tag", "word", "frequency", 3, buckets=8).collect())
    want = []
    for tag in ("cold", "hot"):
        members = sorted((r for r in rows if r[0] == tag), key=lambda r: (-r[2], r[1]))[:3]
        want.extend(members)
    assert got == sorted(want)


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("é", 2)], "word STRING, frequency BIGINT")
    assert [r.word for r in reports.top_words(df, k=3, min_length=0).collect()] == ["c", "a", "b"]


def test_tag_boundaries(spark):
    # Made-up posts and tags for the test.
    tags_df = spark.createDataFrame(
        [(1, "  #StormWatch ", True), (2, "stormwatch", True), (3, "ash-cloud", True), (4, "gone", False), (5, "#", True)],
        "tag_id BIGINT, tag STRING, active BOOLEAN",
    )
    tags = active_tags(tags_df)
    assert sorted(r.tag for r in tags.collect()) == ["ash-cloud", "stormwatch"]
    values = [
        fx.post("1", "Big #STORMWATCH tonight"),
        fx.post("2", "stormwatchers unite"),
        fx.post("3", "see ash-cloud."),
        fx.post("4", "x2stormwatch"),
        fx.post("5", "@stormwatch\\nnext"),
        fx.post("6", "gone fishing"),
        fx.post("7", None),
    ]
    kept = {r.message_id for r in mentioning_any(parse_posts(fx.messages(spark, values)), tags).collect()}
    assert kept == {1, 3, 5}
    everything = mentioning_any(parse_posts(fx.messages(spark, values)), tags.limit(0))
    assert everything.count() == 6


def test_heavy_hitters_bound(spark):
    words = ["a"] * 300 + ["b"] * 120 + [f"w{i}" for i in range(2000)]
    df = spark.createDataFrame([(w,) for w in words], "word STRING").repartition(4)
    got = {r.word: r.frequency for r in sketches.heavy_hitters(df, 0.01, capacity=50).collect()}
    n = len(words)
    assert set(got) >= {"a", "b"}
    assert all(abs(got[w] - words.count(w)) <= n / 51 for w in got)
    assert all(words.count(w) >= 0.005 * n for w in got)


def test_late_posts_ignore_the_session_zone(spark):
    from postlens.operators.posts import late_posts

    values = [
        fx.post("1", "on time"),
        fx.post("2", "late"),
        fx.post("3", "odd date"),
    ]
    msgs = fx.messages(spark, values)
    # Made-up creation times for the test: one long-form, one short-form and late, one unreadable.
    import json

    def with_created(v, created):
        doc = json.loads(v)
        doc["created_at"] = created
        return json.dumps(doc)

    rows = msgs.collect()
    fixed = [
        (rows[0].message_id, rows[0].topic_partition, rows[0].received_at, with_created(rows[0].value, "Mon Mar 02 00:00:30 +0000 2026")),
        (rows[1].message_id, rows[1].topic_partition, rows[1].received_at, with_created(rows[1].value, "2026-03-01 21:02:00")),
        (rows[2].message_id, rows[2].topic_partition, rows[2].received_at, with_created(rows[2].value, "yesterday")),
    ]
    df = spark.createDataFrame(fixed, msgs.schema)
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        results.append(sorted(tuple(r) for r in late_posts(parse_posts(df, ["received_at"])).collect()))
    spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1]
    (hour, posts, late, longest), = results[0]
    assert (posts, late) == (2, 1) and abs(longest - 3.0) < 0.01


def test_hours_ignore_the_session_zone(spark):
    """02:30 on the day when clocks in New York skip that hour."""
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        times = spark.sql("SELECT TIMESTAMP_NTZ'2026-03-08 02:30:15.25' AS t, TIMESTAMP'2026-03-08 02:30:15.25Z' AS i")
        row = times.select(hour_of("t").cast("string"), (utc_instant("t") == F.col("i")), utc_wall_time("i").cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == ("2026-03-08 02:00:00", True, "2026-03-08 02:30:15.25")


@pytest.mark.parametrize("text, lines", [("", []), ("\n", [""]), ("a\r\n b \n\nA\rlast", ["a", " b ", "", "A", "last"]), ("é\n", ["é"])])
def test_word_list_from_a_text_file(spark, scratch, text, lines):
    with open(f"{scratch}/words.txt", "w", encoding="utf-8", newline="") as file:
        file.write(text)
    got = load_word_list(spark, f"{scratch}/words.txt", "text").collect()
    assert [tuple(r) for r in got] == list(enumerate(lines, 1))
