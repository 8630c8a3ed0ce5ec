"""Deleted posts leave every stored table. All posts and notices are made up for the tests."""

import json

import pytest

from postlens.sources import stores
from postlens.sources.messages import read_message_stream
from postlens.streaming import pipeline, purge
from postlens.streaming.dashboard import stored_dashboard
from tests import fixtures as fx

ONCE = {"availableNow": True}
TABLES = ("raw_posts", "corrections", "lexicon_hits")


def notice(id_str):
    return json.dumps({"delete": {"status": {"id_str": id_str}}})


# Batches of messages: a notice before its post, a resend, an id that no message carries, a notice
# that is no string, and a batch of which nothing is left.
BATCHES = [
    [notice("7"), fx.post("1", "hom safe idiot", "London"), fx.post("2", "stay hom"), notice("none")],
    [fx.post("3", "secretword idiots a", "Paris"), fx.post("3", "secretword idiots a", "Paris")],
    [notice("3"), notice("3"), '{"delete":{"status":{"id_str":1}}}', fx.post("7", ""), fx.post("4", "idiot safe", "Paris"), "broken"],
]
DELETED = {"3", "7"}


def process(spark, root, batches):
    lists = pipeline.WordLists.of(fx.word_list(spark, fx.GOLDEN_DICTIONARY), fx.word_list(spark, fx.GOLDEN_LEXICON))
    for number, (start, values) in enumerate(batches):
        pipeline.process_batch(fx.messages(spark, values, copies={0}, start_id=start), number, root, None, None, lists)


def numbered():
    start, found = 1, []
    for values in BATCHES:
        found.append((start, values))
        start += 100
    return found


def contents(spark, root):
    tables = {n: sorted(map(tuple, stores.read_stored(spark, root, n).drop("batch_id", "received_at").collect()), key=str) for n in TABLES}
    tables["words"] = sorted(map(tuple, stores.read_word_totals(spark, root).collect()))
    tables["dashboard"] = sorted(map(tuple, stored_dashboard(spark, root).collect()), key=str)
    return tables


@pytest.fixture(scope="module")
def without_deleted(spark, tmp_path_factory):
    """What the stored tables hold if the deleted posts are never sent."""
    root = str(tmp_path_factory.mktemp("kept"))
    lists = pipeline.WordLists.of(fx.word_list(spark, fx.GOLDEN_DICTIONARY), fx.word_list(spark, fx.GOLDEN_LEXICON))
    for number, (start, values) in enumerate(numbered()):
        kept = {start + i for i, v in enumerate(values) if not any(f'"id_str": "{d}", "created_at"' in v for d in DELETED)}
        batch = fx.messages(spark, values, start_id=start).where(f"message_id in ({', '.join(map(str, kept)) or 'null'})")
        pipeline.process_batch(batch, number, root, None, None, lists)
    return contents(spark, root)


def removed(df):
    return sorted(map(tuple, df.collect()))


def test_deleted_posts_leave_every_table(spark, scratch, without_deleted):
    process(spark, scratch, numbered())
    stores.compact_word_totals(spark, scratch)
    assert contents(spark, scratch) != without_deleted
    assert removed(purge.purge_deleted_posts(spark, scratch)) == [("3", 2, 6, 2, 4), ("7", 1, 0, 0, 0)]
    assert contents(spark, scratch) == without_deleted
    assert removed(purge.purge_deleted_posts(spark, scratch)) == []
    assert contents(spark, scratch) == without_deleted
    # Neither a late copy nor a replay of its batch brings a deleted post back.
    process(spark, scratch, numbered())
    late = fx.messages(spark, BATCHES[1], start_id=101)
    pipeline.process_batch(late, 3, scratch, None, None)
    assert contents(spark, scratch) == without_deleted


@pytest.mark.parametrize("fails_at", ["corrections", "word_changes", "purges_done"])
def test_a_purge_that_died_is_finished_by_the_next(spark, scratch, without_deleted, monkeypatch, fails_at):
    process(spark, scratch, numbered())
    write = stores.replace_batches

    def fail(df, root, name, batches=None):
        if name == fails_at:
            raise RuntimeError("made-up failure for the test")
        write(df, root, name, batches)

    with monkeypatch.context() as patched:
        patched.setattr(stores, "replace_batches", fail)
        with pytest.raises(RuntimeError):
            purge.purge_deleted_posts(spark, scratch)
    assert removed(purge.purge_deleted_posts(spark, scratch)) == [("3", 2, 6, 2, 4), ("7", 1, 0, 0, 0)]
    assert contents(spark, scratch) == without_deleted


def test_nothing_stored(spark, scratch):
    assert removed(purge.purge_deleted_posts(spark, scratch)) == []


def test_a_feed_without_word_lists(spark, scratch):
    fx.messages(spark, [notice("1"), fx.post("1", "a b"), fx.post("2", "b")]).write.parquet(f"{scratch}/feed")
    stream = read_message_stream(spark, f"{scratch}/feed")
    pipeline.start_feed_processor(stream, f"{scratch}/out", trigger=ONCE).awaitTermination()
    assert removed(purge.purge_deleted_posts(spark, f"{scratch}/out")) == [("1", 1, 2, 0, 0)]
    assert removed(stores.read_word_totals(spark, f"{scratch}/out")) == [("b", 1)]
