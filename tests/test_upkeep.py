"""Damaged stored tables and edited word lists. All posts and words are made up for the tests."""

import pytest

from postlens.sources import stores
from postlens.streaming import pipeline, upkeep
from tests import fixtures as fx

BATCHES = [
    [fx.post("1", "hom hom safe idiot", "London"), fx.post("2", "stay hom", "Paris"), "broken"],
    [fx.post("3", "idiots a clowns")],
    [fx.post("4", ""), fx.post("5", "hom idiot")],
]
DICTIONARY, LEXICON = fx.GOLDEN_DICTIONARY, fx.GOLDEN_LEXICON
TABLES = ("word_changes", "corrections", "lexicon_hits", "summaries")


def processed(spark, root, dictionary=DICTIONARY, lexicon=LEXICON):
    stores.write_batch(spark.createDataFrame([("hom", 10), ("other", 1)], "word string, frequency long"), root, "word_changes", stores.PRIOR_BATCH)
    lists = pipeline.WordLists.of(fx.word_list(spark, dictionary), fx.word_list(spark, lexicon))
    for number, values in enumerate(BATCHES):
        pipeline.process_batch(fx.messages(spark, values, start_id=1 + 10 * number), number, root, None, None, lists)
    return contents(spark, root)


def contents(spark, root):
    return {name: sorted(map(str, stores.read_stored(spark, root, name).collect())) for name in TABLES}


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_lost_and_doubled_rows_are_repaired(spark, scratch):
    sound = processed(spark, scratch)
    stores.compact_word_totals(spark, scratch)
    lists = fx.word_list(spark, DICTIONARY), fx.word_list(spark, LEXICON)
    assert rows(upkeep.repair_stored_tables(spark, scratch, *lists)) == []
    batches = spark.createDataFrame([(0,), (1,)], "batch_id long")
    hits, counts = (stores.read_stored(spark, scratch, n).join(batches, "batch_id", "left_semi") for n in ("lexicon_hits", "word_changes"))
    stores.replace_batches(hits.unionByName(hits), scratch, "lexicon_hits", batches)
    stores.replace_batches(counts.where("word != 'hom'"), scratch, "word_changes", batches)
    stores.replace_batches(stores.read_stored(spark, scratch, "corrections").limit(0), scratch, "corrections", batches)
    found = rows(upkeep.repair_stored_tables(spark, scratch, *lists))
    assert ("word_totals", "hom", 11, 14) in found and not any(r[1] in ("other", "stay") for r in found)
    assert {r[2:] for r in found if r[0] == "lexicon_hits"} == {(2, 1), (3, 2)}
    assert ("corrections", "idiots", 0, 1) in found
    assert contents(spark, scratch) == sound
    assert rows(upkeep.repair_stored_tables(spark, scratch, *lists)) == []
    assert {r.word: r.frequency for r in stores.read_word_totals(spark, scratch).collect()}["hom"] == 14


@pytest.mark.parametrize("dies", [False, True])
def test_edited_lists(spark, scratch, monkeypatch, dies):
    """Stored matches become those of the new lists; an unchanged batch isn't written again."""
    new = ["hom", "idiot", "clown", "clown", "stay"], ["idiots", "", "sta"]
    wanted = processed(spark, f"{scratch}/new", *new)
    processed(spark, f"{scratch}/old")
    lists = [fx.word_list(spark, words) for words in new]
    replace = stores.replace_batches

    def fail(df, root, name, batches=None):
        if name == "lexicon_hits":
            raise RuntimeError("made-up failure for the test")
        replace(df, root, name, batches)

    if dies:
        with monkeypatch.context() as patched:
            patched.setattr(stores, "replace_batches", fail)
            with pytest.raises(RuntimeError):
                upkeep.refresh_word_lists(spark, f"{scratch}/old", *lists)
    changes = rows(upkeep.refresh_word_lists(spark, f"{scratch}/old", *lists))
    assert ("lexicon_hits", "idiot", "idiots", 0, 2) in changes and ("lexicon_hits", "a", "", 1, 1) not in changes
    if not dies:
        assert ("corrections", "clowns", "clown", 1, 2) in changes and ("corrections", "hom", "home", 4, 0) in changes
    assert contents(spark, f"{scratch}/old") == wanted
    assert rows(upkeep.refresh_word_lists(spark, f"{scratch}/old", *lists)) == []
    old = [fx.word_list(spark, words) for words in (DICTIONARY, LEXICON)]
    back = rows(upkeep.refresh_word_lists(spark, f"{scratch}/old", *old))
    assert dies or back == sorted((t, w, e, after, before) for t, w, e, before, after in changes)


def test_no_batch_is_gathered_in_one_task(spark, scratch):
    """However large a batch list is thought to be, stored rows are picked where they are read."""
    stores.write_batch(spark.range(5).selectExpr("id AS message_id", "CAST(NULL AS TIMESTAMP_NTZ) AS received_at", "'x' AS value"), scratch, "raw_posts", 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        picked = stores.of_batches(stores.read_stored(spark, scratch, "raw_posts"), spark.range(1).toDF("batch_id"))
        assert picked.count() == 5
        assert "hashpartitioning(batch_id" not in picked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_words_are_only_counted_without_a_list(spark, scratch, monkeypatch):
    """No word is brought into the form for word lists when there is none."""
    monkeypatch.setattr(pipeline, "both_tokens", None)
    pipeline.process_batch(fx.messages(spark, ["broken", fx.post("1", "hom Hom safe", "London")]), 0, scratch, None, None)
    assert rows(stores.read_word_totals(spark, scratch)) == [("hom", 2), ("safe", 1)]
    assert {(r.report, r["item"], r.frequency) for r in stores.read_summaries(spark, scratch).collect()} == {("messages", None, 2), ("locations", "London", 1)}
