"""Golden results on six hand-made posts."""

from collections import Counter

from postlens.operators import matching, reports
from postlens.operators.posts import parse_posts, quarantine_bad_messages
from postlens.operators.tokens import normalize_tokens, tokenize_posts
from tests import fixtures as fx


def _tokens(spark):
    msgs = fx.messages(spark, fx.GOLDEN_VALUES, copies={1})
    return tokenize_posts(parse_posts(msgs))


def test_tokens_and_counts(spark):
    toks = _tokens(spark)
    words = [r.word for r in toks.collect()]
    assert Counter(words) == Counter(
        "stay home stay safe covid stay hom hom \U0001F637 café @bob you idiot idiots amp a clown "
        "safehome httpstcoab saef\U0001F637 straße 你好 dont".split()
    )
    counts = reports.word_counts(toks)
    assert counts.count() == 20
    assert reports.total(toks).first()["total"] == 23
    top = [(r.word, r.frequency) for r in reports.top_words(counts).collect()]
    assert top[0] == ("stay", 3)
    assert [w for w, _ in top[1:]] == ["@bob", "café", "clown", "covid", "dont", "home", "httpstcoab", "idiot", "idiots"]


def test_normalized_and_unknown(spark):
    norm = normalize_tokens(_tokens(spark))
    assert norm.count() == 20
    assert "cafe" in {r.word for r in norm.collect()}
    dictionary = fx.word_list(spark, fx.GOLDEN_DICTIONARY)
    unknown = sorted(r.word for r in matching.unknown_words(norm, dictionary).collect())
    assert unknown == sorted("@bob amp dont hom hom httpstcoab idiots saef safehome".split())


def test_corrections_and_hits(spark):
    norm = normalize_tokens(_tokens(spark))
    dictionary = fx.word_list(spark, fx.GOLDEN_DICTIONARY)
    lexicon = fx.word_list(spark, fx.GOLDEN_LEXICON)
    corr = matching.spelling_corrections(matching.unknown_words(norm, dictionary), dictionary)
    pairs = Counter((r.original, r.correction) for r in corr.collect())
    expected = Counter({("hom", c): 2 for c in "ham him ho home hop hot whom".split()})
    expected[("idiots", "idiot")] = 1
    assert pairs == expected
    assert reports.total(corr).first()["total"] == 15
    hits = matching.lexicon_hits(norm, lexicon)
    got = Counter((r.word, r.term, r.distance) for r in hits.collect())
    assert got == Counter({("a", "", 1): 1, ("clown", "clown ", 1): 1, ("idiot", "idiot", 0): 1, ("idiots", "idiot", 1): 1})
    by_term = [(r.term, r["count"]) for r in reports.top_counted(hits, "term", 10, 2).collect()]
    assert by_term == [("idiot", 2), ("clown ", 1)]
    top = [(r.original, r["count"]) for r in reports.top_misspellings(corr).collect()]
    assert top == [("idiots", 1)]
    panel = reports.shortest_suggestions(corr).where("original = 'hom'").first()
    assert panel.suggestions == "ho, ham, him, hop, hot"
    sets = reports.correction_sets(corr, ["hom", "saef"]).collect()
    assert [(r.original, r.corrections) for r in sets] == [("hom", ["ham", "him", "ho", "home", "hop", "hot", "whom"])]


def test_corrupt_and_notice_messages(spark):
    values = [
        '{"limit":{"track":5}}',
        '{"id_str":"9",',  # cut off on purpose
        None,
        fx.post("7", "fine words", "Paris"),
    ]
    msgs = fx.messages(spark, values, copies={0, 2})
    posts = {r.message_id: r for r in parse_posts(msgs).collect()}
    assert len(posts) == 4
    assert [posts[i].corrupt for i in (1, 2, 3, 4)] == [False, True, True, False]
    assert posts[1].text is None and posts[2].text is None
    q = {r.message_id: r.reason for r in quarantine_bad_messages(msgs).collect()}
    assert q == {2: "malformed", 3: "null"}
    assert [r.word for r in tokenize_posts(parse_posts(msgs)).collect()] == ["fine", "words"]


def test_empty_input_totals(spark):
    msgs = fx.messages(spark, [])
    toks = tokenize_posts(parse_posts(msgs))
    assert reports.total(toks).first()["total"] == 0
    assert reports.top_words(reports.word_counts(toks)).count() == 0
    assert reports.ingest_volume(msgs).first()["total_bytes"] == 0


def test_publish_round_trip_and_views(spark, scratch):
    from postlens.operators.posts import publish_posts
    from postlens.sources.messages import write_feed
    from postlens.sources.tables import register_views

    msgs = fx.messages(spark, fx.GOLDEN_VALUES + ['{"limit":{"track":5}}', None])
    posts = parse_posts(msgs)
    published = publish_posts(posts)
    write_feed(published, "text", f"{scratch}/feed")
    lines = spark.read.text(f"{scratch}/feed").withColumnRenamed("value", "v")
    assert lines.count() == 6
    again = parse_posts(published)
    cols = ["message_id", "id_str", "created_at", "text", "lang", "location"]
    assert sorted(again.select(*cols).collect()) == sorted(posts.where("text IS NOT NULL AND NOT corrupt").select(*cols).collect())
    norm = normalize_tokens(tokenize_posts(posts))
    register_views({"normalized": norm, "dictionary": fx.word_list(spark, fx.GOLDEN_DICTIONARY)})
    via_sql = spark.sql("SELECT word FROM normalized WHERE word NOT IN (SELECT entry FROM dictionary)")
    assert sorted(r.word for r in via_sql.collect()) == sorted("@bob amp dont hom hom httpstcoab idiots saef safehome".split())


def test_weighted_reports_equal_occurrence_reports(spark):
    toks = _tokens(spark)
    dictionary = fx.word_list(spark, fx.GOLDEN_DICTIONARY + ["hom", "stay"] + ["home"])
    lexicon = fx.word_list(spark, fx.GOLDEN_LEXICON + ["idiot"])
    norm = normalize_tokens(toks)
    corr = matching.spelling_corrections(matching.unknown_words(norm, dictionary), dictionary)
    counts = matching.normalized_counts(reports.word_counts(toks))
    wcorr = matching.weighted_corrections(counts, dictionary)
    assert reports.total(corr).first()[0] == reports.weighted_total(wcorr).first()[0]
    assert reports.spelling_panel(corr).collect() == reports.weighted_spelling_panel(wcorr).collect()
    assert sorted(reports.top_misspelling_corrections(corr).collect()) == sorted(
        reports.weighted_top_misspellings(wcorr).select("original", "corrections").collect()
    )
    hits = matching.lexicon_hits(norm, lexicon)
    whits = matching.weighted_hits(counts, lexicon)
    assert reports.top_counted(hits, "term", 10, 2).collect() == reports.weighted_top(whits, "term", 10, 2).collect()
    assert reports.total(hits).first()[0] == reports.weighted_total(whits).first()[0]
