"""Take deleted posts out of the feed processor's stored tables.

A delete notice is a message that names a post by its id. Every archived message that carries the
id goes, whether it came before or after the notice, with all that the stored tables hold of it.
Only the batches that held such messages are written again. Their word counts and summaries are
computed anew from what is left in the archive, so a batch can be redone any number of times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.posts import parsed_messages
from postlens.operators.tokens import tokenize_posts
from postlens.sources import stores
from postlens.streaming.pipeline import summarize


def deleted_messages(archive: DataFrame) -> DataFrame:
    """Archived messages of posts that a delete notice in ``archive`` names: ``message_id``, ``batch_id`` and ``id_str``."""
    ids = parsed_messages(archive, ["batch_id"], ["id_str", "deleted_id"])
    named = ids.where("deleted_id is not null").select(F.col("deleted_id").alias("id_str")).distinct()
    return ids.where("id_str is not null").join(named, "id_str", "left_semi").select("message_id", "batch_id", "id_str")


def _plan(spark: SparkSession, root: str, purge: int) -> bool:
    """Store which messages ``purge`` takes out and how many rows each has; False if there are none."""
    archive = stores.read_stored(spark, root, "raw_posts")
    gone = deleted_messages(archive).persist()
    try:
        if gone.isEmpty():
            return False
        texts = parsed_messages(archive.join(gone.select("message_id"), "message_id", "left_semi"), fields=["text"])
        counts = {"words": tokenize_posts(texts)} | {n: stores.read_stored(spark, root, n) for n in ("corrections", "lexicon_hits")}
        planned = gone.withColumnRenamed("batch_id", "stored_in")
        for name, rows in counts.items():
            counted = rows.join(gone.select("message_id"), "message_id", "left_semi").groupBy("message_id").agg(F.count("*").alias(name))
            planned = planned.join(counted, "message_id", "left").withColumn(name, F.coalesce(name, F.lit(0)))
        stores.write_batch(planned, root, "purged_messages", purge)
        return True
    finally:
        gone.unpersist()


def _carry_out(spark: SparkSession, root: str, purge: int) -> None:
    """Write the batches again that held messages of ``purge``."""
    planned = stores.read_stored(spark, root, "purged_messages").where(F.col("batch_id") == purge)
    touched = planned.select(F.col("stored_in").alias("batch_id")).distinct().persist()
    stored = lambda name: stores.of_batches(stores.read_stored(spark, root, name), touched)
    replace = lambda name, rows: stores.replace_batches(rows, root, name, touched)

    try:
        for name in ("raw_posts", "corrections", "lexicon_hits"):
            replace(name, stored(name).join(planned.select("message_id"), "message_id", "left_anti"))
        posts = parsed_messages(stored("raw_posts"), ["batch_id"], ["text", "location"])
        words = tokenize_posts(posts, ["batch_id"])
        replace("word_changes", words.groupBy("batch_id", "word").agg(F.count("*").alias("frequency")))
        matches = [stored(name).withColumn("frequency", F.lit(1).cast("bigint")) for name in ("corrections", "lexicon_hits")]
        replace("summaries", summarize(posts, *matches, "batch_id"))
        stores.renew_snapshot(spark, root, touched)
        stores.write_batch(spark.range(1), root, "purges_done", purge)
    finally:
        touched.unpersist()


def purge_deleted_posts(spark: SparkSession, root: str) -> DataFrame:
    """Remove deleted posts from all stored tables under ``root``; returns what this run removed.

    One row per deleted ``id_str`` that an archived message carried: ``messages``, and the ``words``,
    ``corrections`` and ``lexicon_hits`` stored for them. Notices stay archived, so a post that is sent
    again later goes with the next run; a run with nothing new removes nothing. The messages to remove
    are stored first. A run that dies midway is finished by the next one, which then reports its
    removals too. Run it while no batch is being written.
    """
    last = lambda name: stores.read_stored(spark, root, name).agg(F.max("batch_id")).first()[0]
    planned, done = last("purged_messages"), last("purges_done")
    first = new = 0 if planned is None else planned + 1
    if planned != done:
        _carry_out(spark, root, planned)
        first = planned
    if _plan(spark, root, new):
        _carry_out(spark, root, new)
    removed = stores.read_stored(spark, root, "purged_messages").where(F.col("batch_id") >= first)
    sums = [F.sum(c).alias(c) for c in ("words", "corrections", "lexicon_hits")]
    return removed.groupBy("id_str").agg(F.count_distinct("message_id").alias("messages"), *sums)
