"""Structured Streaming jobs over the message feed.

The feed processor is one checkpointed streaming query. Each micro-batch is read, checked for
copies and parsed once, and fills all stored tables: the archive of whole messages, the word
counts, the spelling corrections, the lexicon hits, and a summary that the dashboard's reports
are answered from. A batch writes the counts of its own words only; readers add them up.

A message delivered twice (one ``message_id``) counts once, however late the copy comes. Copies
within a batch are dropped there. Those of earlier batches are looked up in the archive, which
is read only where its ids lie near the batch's, so nothing is kept in memory and no message is
dropped for being late itself.

Every write replaces its ``batch_id`` partition, so a batch replayed after a failure writes
nothing new, and the checkpoint lets a stopped query resume at the first unprocessed message.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from postlens.operators import matching, reports
from postlens.operators.fuzzy import PreparedList
from postlens.operators.posts import locations, parsed_messages
from postlens.operators.tokens import both_tokens, tokenize_posts
from postlens.sources import stores
from postlens.sources.tables import fits, join_words

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# The processing-time trigger of the feed processor.
DEFAULT_TRIGGER = {"processingTime": "4 seconds"}
# Most matches of distinct words broadcast to a batch's words.
MAX_BROADCAST_MATCHES = 1_000_000
# Ids are looked up in the archive by runs of 2^16, in at most this many separate ranges.
ID_RUN_BITS, MAX_ID_RANGES = 16, 200


def deduplicated(stream: DataFrame) -> DataFrame:
    """The feed with each ``message_id`` once, its first delivery; the ids seen are kept as state."""
    return stream.dropDuplicates(["message_id"])


def _start(df: DataFrame, mode: str, handler: Callable, checkpoint: str, trigger: dict | None, name: str | None) -> StreamingQuery:
    conf = df.sparkSession.conf
    before = conf.get(STATE_STORE)
    writer = df.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    # A query keeps the settings it was started with.
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()
    finally:
        conf.set(STATE_STORE, before)


# ---------------------------------------------------------------- the feed processor


@dataclass
class WordLists:
    """The static word lists of the feed processor, prepared once.

    Both lists are fixed-size tables: they are cached and keyed once when
    the stream starts, and every micro-batch joins against the cached keys.
    """

    dictionary: DataFrame | None = None
    lexicon: DataFrame | None = None
    dictionary_keys: PreparedList | None = None
    lexicon_keys: PreparedList | None = None
    dictionary_fits: bool = True

    @classmethod
    def of(cls, dictionary: DataFrame | None, lexicon: DataFrame | None) -> "WordLists":
        lists = cls()
        if dictionary is not None:
            lists.dictionary = dictionary.persist()
            lists.dictionary_keys = matching.prepare_dictionary(lists.dictionary, persist=True)
            lists.dictionary_fits = fits(lists.dictionary, matching.MAX_BROADCAST_ENTRIES)
        if lexicon is not None:
            lists.lexicon = lexicon.persist()
            lists.lexicon_keys = matching.prepare_lexicon(lists.lexicon, persist=True)
        return lists

    def release(self) -> None:
        """Drop the cached lists and keys."""
        keys = [k.keys for k in (self.dictionary_keys, self.lexicon_keys) if k is not None]
        for frame in [*keys, self.dictionary, self.lexicon]:
            if frame is not None:
                frame.unpersist()


class _ReleaseAtEnd(StreamingQueryListener):
    """Releases the word lists of one query when it ends."""

    def __init__(self, lists: WordLists) -> None:
        self.lists, self.query_id = lists, None

    def onQueryStarted(self, event) -> None: ...

    def onQueryProgress(self, event) -> None: ...

    def onQueryIdle(self, event) -> None: ...

    def onQueryTerminated(self, event) -> None:
        if str(event.id) == self.query_id:
            self.lists.release()


def unseen(batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """The batch's messages that no earlier batch holds, each ``message_id`` once.

    Purged messages count as seen, so that neither a late copy nor a replay brings one back.
    """
    run = F.shiftright("message_id", ID_RUN_BITS)
    runs = sorted(r[0] for r in batch.select(run).distinct().limit(MAX_ID_RANGES + 1).collect())
    if not runs:
        return batch
    if len(runs) > MAX_ID_RANGES:
        near = F.col("message_id").between(*batch.agg(F.min("message_id"), F.max("message_id")).first())
    else:
        near = reduce(or_, [F.col("message_id").between(r << ID_RUN_BITS, ((r + 1) << ID_RUN_BITS) - 1) for r in runs])
    spark = batch.sparkSession
    earlier = stores.read_stored(spark, root, "raw_posts").where(F.col("batch_id") < batch_id).where(near).select("message_id")
    purged = stores.read_stored(spark, root, "purged_messages").where(near).select("message_id")
    return batch.dropDuplicates(["message_id"]).join(earlier.unionByName(purged), "message_id", "left_anti")


def _at_once(steps: Iterable[Callable[[], object]], session: SparkSession) -> None:
    """Run independent steps at the same time: each is too small to fill a cluster."""
    steps = list(steps)
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        for done in [pool.submit(inheritable_thread_target(session)(step)) for step in steps]:
            done.result()


def summarize(posts: DataFrame, corrections: DataFrame | None, hits: DataFrame | None, *by: str) -> DataFrame:
    """Counts that the dashboard's reports need, by ``report``, ``item`` and ``detail``.

    ``posts`` has a row for each message with its ``location``; the matches have rows with a
    ``frequency``. ``by`` names further columns of all three to count by.
    """
    none, one = F.lit(None).cast("string"), F.lit(1).cast("bigint")
    parts = [
        posts.select(*by, F.lit("messages").alias("report"), none.alias("item"), none.alias("detail"), one.alias("frequency")),
        posts.where("location != ''").select(*by, F.lit("locations"), "location", none, one),
    ]
    if corrections is not None:
        parts.append(corrections.select(*by, F.lit("corrections"), "original", "correction", "frequency"))
    if hits is not None:
        parts.append(hits.select(*by, F.lit("lexicon_hits"), "term", none, "frequency"))
    return reduce(DataFrame.unionAll, parts).groupBy(*by, "report", "item", "detail").agg(F.sum("frequency").alias("frequency"))


def matched_words(words: DataFrame, lists: WordLists) -> dict[str, DataFrame]:
    """Each distinct normalized word with its corrections and its lexicon hits, by table; nothing without a list."""
    if lists.dictionary is None and lists.lexicon is None:
        return {}
    session = words.sparkSession
    distinct = words.where("normalized is not null").select(F.col("normalized").alias("word")).distinct()
    # Few bytes, but much work: a number given here keeps Spark from merging the words into one task.
    tasks = max(session.sparkContext.defaultParallelism, int(session.conf.get("spark.sql.shuffle.partitions")))
    distinct = distinct.repartition(tasks, "word")
    found = {}
    if lists.dictionary is not None:
        unknown = matching.unknown_words(distinct, lists.dictionary, lists.dictionary_fits)
        found["corrections"] = matching.spelling_corrections(unknown, lists.dictionary_keys)
    if lists.lexicon is not None:
        found["lexicon_hits"] = matching.lexicon_hits(distinct, lists.lexicon_keys)
    return found


def _with_matches(rows: DataFrame, matches: DataFrame) -> DataFrame:
    """``rows`` with a ``normalized`` word, once for each of its matches."""
    word = matches.columns[0]
    if fits(matches, MAX_BROADCAST_MATCHES):
        found = rows.join(F.broadcast(matches), F.col("normalized") == F.col(word))
    else:
        found = join_words(rows, matches, "normalized", word)
    return found.drop("normalized")


def _counted(words: DataFrame, *by: str) -> DataFrame:
    return words.groupBy(*by, "word").agg(F.count("*").alias("frequency"))


def results(posts: DataFrame, words: DataFrame, matches: dict[str, DataFrame], *by: str) -> dict[str, Callable[[], DataFrame]]:
    """What the stored tables hold of ``posts``, as functions: word counts, matches and summaries.

    ``posts`` has ``message_id`` and ``location``, ``words`` all their tokens, in both forms if there are ``matches``: those of
    every distinct word, so that no word is matched twice. ``by`` names further columns of posts and words that all tables keep apart.
    """
    if not matches:
        return {"summaries": lambda: summarize(posts, None, None, *by), "word_changes": lambda: _counted(words, *by)}
    normalized = words.where("normalized is not null").select("message_id", *by, "normalized")

    def summaries() -> DataFrame:
        counted = normalized.groupBy(*by, "normalized").agg(F.count("*").alias("frequency"))
        return summarize(posts, *[_with_matches(counted, matches[n]) if n in matches else None for n in ("corrections", "lexicon_hits")], *by)

    tables = {"summaries": summaries, "word_changes": lambda: _counted(words, *by)}
    return tables | {name: lambda found=found: _with_matches(normalized, found) for name, found in matches.items()}


def process_batch(
    batch: DataFrame,
    batch_id: int,
    root: str,
    dictionary: DataFrame | None,
    lexicon: DataFrame | None,
    lists: WordLists | None = None,
) -> None:
    """Fill every stored table from one micro-batch, read and parsed once."""
    lists = lists or WordLists.of(dictionary, lexicon)
    session, batch = batch.sparkSession, batch.persist()
    posts = parsed_messages(unseen(batch, root, batch_id), ["received_at", "value"], ["text", "location"]).persist()
    words = tokenize_posts(posts)
    if lists.dictionary is not None or lists.lexicon is not None:
        # Both forms of every word: as counted, and as the word lists see it. Without a list, words are only counted, once.
        words = both_tokens(words).persist()
    matches = {name: found.persist() for name, found in matched_words(words, lists).items()}
    tables = results(posts, words, matches)
    try:
        # Each step fills caches that the next ones read.
        for frame in (words, *matches.values()) if matches else (posts,):
            frame.count()
        _at_once([lambda name=name, rows=rows: stores.write_batch(rows(), root, name, batch_id) for name, rows in tables.items()], session)
        # The archive comes last: Spark drops every cache that was made by reading a table once that table is written.
        stores.archive_raw(posts, root, batch_id)
    finally:
        for frame in (*matches.values(), words, posts, batch):
            frame.unpersist()


def start_feed_processor(
    stream: DataFrame,
    root: str,
    dictionary: DataFrame | None = None,
    lexicon: DataFrame | None = None,
    prior: DataFrame | None = None,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start the feed processor: one query that fills all stored tables under ``root``.

    ``prior`` holds the word totals stored before the first run, one row per word; it is
    written once. Without a word list, its matches are left out. The checkpoint sits under
    ``root`` with the tables it guards.
    """
    spark = stream.sparkSession
    if prior is not None and stores.read_stored(spark, root, "word_changes").where(F.col("batch_id") == stores.PRIOR_BATCH).isEmpty():
        stores.write_batch(prior.select("word", "frequency"), root, "word_changes", stores.PRIOR_BATCH)
    lists = WordLists.of(dictionary, lexicon)

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, root, None, None, lists)

    release = _ReleaseAtEnd(lists)
    spark.streams.addListener(release)
    query = _start(stream, "append", handle, f"{root}/_checkpoints/batches", trigger, name)
    release.query_id = query.id
    return query


def stored_table_sizes(spark, root: str) -> DataFrame:
    """Rows of each stored table: archive, word totals, corrections, hits."""
    parts = [
        stores.read_stored(spark, root, "raw_posts").select(F.lit("raw_posts").alias("table_name")),
        stores.read_word_totals(spark, root).select(F.lit("word_totals").alias("table_name")),
        stores.read_stored(spark, root, "corrections").select(F.lit("corrections").alias("table_name")),
        stores.read_stored(spark, root, "lexicon_hits").select(F.lit("lexicon_hits").alias("table_name")),
    ]
    unioned = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    names = spark.createDataFrame([(n,) for n in ("raw_posts", "word_totals", "corrections", "lexicon_hits")], "table_name STRING")
    counts = unioned.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
    return names.join(counts, "table_name", "left").select(
        "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )


# ---------------------------------------------------------------- running reports


def start_running_totals(
    stream: DataFrame,
    root: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Running message count and UTF-8 volume, the full row emitted each batch."""
    feed = deduplicated(stream)
    totals = feed.agg(
        F.count(F.lit(1)).alias("total"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("total_bytes"),
    )

    def handle(rows: DataFrame, batch_id: int) -> None:
        stores.write_batch(rows, root, "running_totals", batch_id)

    return _start(totals, "complete", handle, f"{root}/_checkpoints/running_totals", trigger, name)


def read_running_totals(spark, root: str) -> DataFrame:
    """The latest running totals: messages, bytes and MiB (zeros before any batch)."""
    log = stores.read_stored(spark, root, "running_totals")
    latest = log.agg(
        F.coalesce(F.max_by("total", "batch_id"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.max_by("total_bytes", "batch_id"), F.lit(0)).cast("bigint").alias("total_bytes"),
    )
    return latest.withColumn("mib", reports.mib(F.col("total_bytes")))


def start_location_counts(
    stream: DataFrame,
    root: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Running message count per author location; changed counts per batch."""
    posts = parsed_messages(deduplicated(stream), fields=["location"]).select("message_id", "location", "corrupt")
    counts = reports.count_by(locations(posts), "location")

    def handle(updates: DataFrame, batch_id: int) -> None:
        stores.write_batch(updates, root, "location_counts", batch_id)

    return _start(counts, "update", handle, f"{root}/_checkpoints/location_counts", trigger, name)


def read_top_locations(spark, root: str, k: int = 15) -> DataFrame:
    """The ``k`` largest latest location counts."""
    log = stores.read_stored(spark, root, "location_counts")
    latest = log.groupBy("location").agg(F.max_by("count", "batch_id").alias("count"))
    return reports.top_k(latest, "location", "count", k)
