"""Streaming jobs: batch cuts, replays and restarts do not change results."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from postlens.operators import reports
from postlens.operators.posts import parse_posts
from postlens.operators.tokens import tokenize_posts
from postlens.plans import jobs
from postlens.sources import stores
from postlens.sources.messages import read_message_stream
from postlens.sources.tables import MESSAGES_SCHEMA, read_table
from postlens.streaming import pipeline
from postlens.streaming.dashboard import stored_dashboard
from tests import fixtures as fx

ONCE = {"availableNow": True}


def _feed(spark, folder, values, parts, copies=()):
    msgs = fx.messages(spark, values, copies=copies)
    n = len(values)
    step = n // parts + 1
    for i in range(parts):
        lo, hi = 1 + i * step, 1 + (i + 1) * step
        msgs.where((F.col("message_id") >= lo) & (F.col("message_id") < hi)).coalesce(1).write.mode("append").parquet(folder)
    return msgs


def _values():
    vals = []
    for i in range(40):
        vals.append(fx.post(str(i), f"word{i % 3} common Común idiot{i % 2} hom", "Port Ellery" if i % 3 else "x"))
    vals[5] = None
    vals[6] = '{"limit":{"track":1}}'
    vals[7] = '{"text":"cut'  # cut off on purpose
    vals[8] = vals[9]  # a resend under a new id
    return vals


def _totals(spark, root):
    return {r.word: r.frequency for r in stores.read_word_totals(spark, root).collect()}


def test_word_totals_do_not_depend_on_cuts(spark, scratch):
    values = _values()
    msgs = fx.messages(spark, values, copies={3, 4, 20})
    expected = {r.word: r.frequency for r in reports.word_counts(tokenize_posts(parse_posts(msgs))).collect()}
    for parts in (1, 3):
        folder = f"{scratch}/feed{parts}"
        _feed(spark, folder, values, parts, copies={3, 4, 20})
        root = f"{scratch}/out{parts}"
        stream = read_message_stream(spark, folder, options={"maxFilesPerTrigger": "1"})
        q = pipeline.start_feed_processor(stream, root, trigger=ONCE)
        q.awaitTermination()
        assert _totals(spark, root) == expected


def test_restart_keeps_totals(spark, scratch):
    values = _values()
    folder = f"{scratch}/feed"
    msgs = _feed(spark, folder, values, 4)
    expected = {r.word: r.frequency for r in reports.word_counts(tokenize_posts(parse_posts(msgs))).collect()}
    root = f"{scratch}/out"
    stream = read_message_stream(spark, folder, options={"maxFilesPerTrigger": "2"})
    pipeline.start_feed_processor(stream, root, trigger=ONCE).awaitTermination()
    before = _totals(spark, root)
    # Two more files arrive after a stop; the restart reads only those.
    more = [fx.post("x", "late words common") for _ in range(3)]
    fx.messages(spark, more, start_id=1000).coalesce(1).write.mode("append").parquet(folder)
    stream = read_message_stream(spark, folder, options={"maxFilesPerTrigger": "1"})
    pipeline.start_feed_processor(stream, root, trigger=ONCE).awaitTermination()
    after = _totals(spark, root)
    assert before == expected
    assert after["common"] == expected["common"] + 3
    assert after["late"] == 3


def test_replayed_batch_adds_nothing(spark, scratch):
    values = _values()
    msgs = fx.messages(spark, values)
    lexicon = fx.word_list(spark, fx.GOLDEN_LEXICON)
    root = f"{scratch}/out"
    pipeline.process_batch(msgs, 0, root, None, lexicon)
    first = Counter(tuple(r) for r in stores.read_stored(spark, root, "lexicon_hits").collect())
    pipeline.process_batch(msgs, 0, root, None, lexicon)
    again = Counter(tuple(r) for r in stores.read_stored(spark, root, "lexicon_hits").collect())
    assert first == again and sum(first.values()) > 0
    assert stores.read_stored(spark, root, "raw_posts").count() == len(values)


def test_compaction_keeps_the_store(spark, scratch):
    values = _values()
    folder = f"{scratch}/feed"
    _feed(spark, folder, values, 3)
    root = f"{scratch}/out"
    prior = spark.createDataFrame([("common", 5), ("unseen", 2)], "word STRING, frequency BIGINT")
    stream = read_message_stream(spark, folder, options={"maxFilesPerTrigger": "1"})
    pipeline.start_feed_processor(stream, root, prior=prior, trigger=ONCE).awaitTermination()
    before = _totals(spark, root)
    log = stores.read_stored(spark, root, "word_changes")
    newest = log.agg({"batch_id": "max"}).first()[0]
    replay = [tuple(r) for r in log.where(f"batch_id = {newest}").select("word", "frequency").collect()]
    assert stores.compact_word_totals(spark, root) == newest - 1
    assert _totals(spark, root) == before
    assert before["unseen"] == 2
    # The newest batch comes again after the compaction.
    stores.write_batch(spark.createDataFrame(replay, "word STRING, frequency BIGINT"), root, "word_changes", newest)
    assert _totals(spark, root) == before
    # A second compaction dies before its snapshot is noted as done.
    stores.write_batch(spark.createDataFrame([("common", 1)], "word STRING, frequency BIGINT"), root, "word_snapshots", newest)
    assert _totals(spark, root) == before


def test_late_messages_are_kept(spark, scratch):
    """One feed partition runs four hours behind, and a copy arrives two hours late."""
    stamp = lambda hour: dt.datetime(2026, 3, 2, hour)
    rows = [[(1, 0, stamp(9), "{}"), (2, 0, stamp(10), "{}")], [(3, 1, stamp(5), "{}"), (1, 0, stamp(11), "{}")]]
    for batch in rows:
        spark.createDataFrame(batch, MESSAGES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
    stream = read_message_stream(spark, f"{scratch}/feed", options={"maxFilesPerTrigger": "1"})
    pipeline.start_feed_processor(stream, f"{scratch}/out", trigger=ONCE).awaitTermination()
    assert sorted(r.message_id for r in stores.read_stored(spark, f"{scratch}/out", "raw_posts").collect()) == [1, 2, 3]


def test_half_written_batch_is_redone(spark, scratch):
    values = _values()
    folder = f"{scratch}/feed"
    msgs = _feed(spark, folder, values, 3)
    lexicon = fx.word_list(spark, fx.GOLDEN_LEXICON + ["common"])
    root = f"{scratch}/out"
    lists = pipeline.WordLists.of(None, lexicon)
    feed = pipeline.deduplicated(read_message_stream(spark, folder, options={"maxFilesPerTrigger": "1"})).drop("_event_time")
    checkpoint = f"{root}/_checkpoints/batches"

    def crash_in_second_batch(batch, batch_id):
        if batch_id == 1:
            # Write the archive, then fail before the matches: a half-written batch.
            stores.archive_raw(batch, root, batch_id)
            raise RuntimeError("made-up failure for the test")
        pipeline.process_batch(batch, batch_id, root, None, None, lists)

    failing = feed.writeStream.foreachBatch(crash_in_second_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        failing.awaitTermination()
    except Exception:
        pass
    assert failing.exception() is not None

    def handle(batch, batch_id):
        pipeline.process_batch(batch, batch_id, root, None, None, lists)

    feed.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()

    from postlens.operators import matching
    from postlens.operators.tokens import normalize_tokens

    expected = Counter(
        (r.message_id, r.word, r.term, r.distance)
        for r in matching.lexicon_hits(normalize_tokens(tokenize_posts(parse_posts(msgs))), lexicon).collect()
    )
    got = Counter(
        (r.message_id, r.word, r.term, r.distance) for r in stores.read_stored(spark, root, "lexicon_hits").collect()
    )
    assert got == expected and sum(got.values()) > 0
    archived = [r.message_id for r in stores.read_stored(spark, root, "raw_posts").collect()]
    assert sorted(archived) == sorted(set(archived)) and len(archived) == len(values)


def test_dashboard_from_stored_tables(spark, scratch, data_dir):
    """Stored reports equal those of the batch jobs over the same feed; word totals add earlier ones."""
    tables = f"{data_dir}/sf0.001"
    stored = {}
    lists = [read_table(spark, tables, name) for name in ("dictionary", "lexicon")]
    root = f"{scratch}/out"
    assert {r.value for r in stored_dashboard(spark, root).collect()} == {0}
    messages = read_table(spark, tables, "messages")
    messages.repartition(2).write.parquet(f"{scratch}/feed")
    stream = read_message_stream(spark, f"{scratch}/feed")
    prior = reports.stored_totals(read_table(spark, tables, "seen_words"))
    pipeline.start_feed_processor(stream, root, *lists, prior, trigger=ONCE).awaitTermination()
    for r in stored_dashboard(spark, root).orderBy("report", "rank").collect():
        stored.setdefault(r.report, []).append((r["rank"], r["item"], r["value"], r["suggestions"]))
    panel = jobs.spelling_panel(spark, tables).collect()
    assert stored["top_misspellings"] == [(i, *r) for i, r in enumerate(panel, 1)]
    for name in ("top_offensive_terms", "top_locations"):
        assert stored[name] == [(i, *r, None) for i, r in enumerate(getattr(jobs, name)(spark, tables).collect(), 1)]
    for name in ("misspelling_count", "offensive_count", "post_count"):
        assert stored[name] == [(1, None, getattr(jobs, name)(spark, tables).first()[0], None)]
    earlier = prior.agg({"frequency": "sum"}).first()[0]
    assert stored["total_words"] == [(1, None, jobs.total_words(spark, tables).first()[0] + earlier, None)]
    assert len(stored["top_words"]) == 10
