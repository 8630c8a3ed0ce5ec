"""Stored result tables: the raw archive, the log of word counts, matches and batch summaries.

Every table is Parquet partitioned by ``batch_id`` and written with dynamic
partition overwrite, so writing a batch again replaces that batch's rows
instead of adding to them. That makes every write safe to replay after a
failure.

Word totals are kept as changes: a batch writes the counts of its own words and reads no
earlier totals, and readers add the changes up.

Stored tables live under a root folder, which ``storage_root`` takes from the
session's settings; on a cluster it is shared storage that every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The batch that holds the totals stored before a processor's first run.
PRIOR_BATCH = -1

SCHEMAS = {
    "raw_posts": "message_id BIGINT, received_at TIMESTAMP_NTZ, value STRING, batch_id BIGINT",
    "word_changes": "word STRING, frequency BIGINT, batch_id BIGINT",
    "word_snapshots": "word STRING, frequency BIGINT, batch_id BIGINT",
    "word_snapshots_done": "id BIGINT, batch_id BIGINT",
    "corrections": "message_id BIGINT, original STRING, correction STRING, distance INT, batch_id BIGINT",
    "lexicon_hits": "message_id BIGINT, word STRING, term STRING, distance INT, batch_id BIGINT",
    # How many messages, matches and located posts each batch held, by item and detail.
    "summaries": "report STRING, item STRING, detail STRING, frequency BIGINT, batch_id BIGINT",
    # Messages that purges took out of the other tables, with the number of rows that went with each.
    "purged_messages": "message_id BIGINT, id_str STRING, stored_in BIGINT, words BIGINT, corrections BIGINT, lexicon_hits BIGINT, batch_id BIGINT",
    "purges_done": "id BIGINT, batch_id BIGINT",
    "quarantine": "message_id BIGINT, received_at TIMESTAMP_NTZ, value STRING, reason STRING, batch_id BIGINT",
    "running_totals": "total BIGINT, total_bytes BIGINT, batch_id BIGINT",
    "location_counts": "location STRING, count BIGINT, batch_id BIGINT",
}

# Tables whose batches may be written again later, with a column that every row has. A batch that is left
# without rows keeps one row of nulls, since only a partition with rows replaces what it held.
REWRITTEN = {"raw_posts": "message_id", "word_changes": "word", "corrections": "message_id", "lexicon_hits": "message_id", "summaries": "report"}


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored tables.

    This is the session's checkpoint folder, or where none is set, a folder in the
    session's warehouse; executors reach both.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_stored").rstrip("/")


def new_run_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the storage root."""
    return f"{storage_root(spark)}/{name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, its lineage cut.

    Every executor reaches that folder, so a lost executor costs no recomputation.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(storage_root(df.sparkSession))
    return df.checkpoint()


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def replace_batches(df: DataFrame, root: str, name: str, batches: DataFrame | None = None) -> None:
    """Write ``df``, which has ``batch_id``, in place of the batches it holds rows of, or of all ``batches``."""
    if batches is not None:
        df = df.unionByName(batches.select("batch_id"), allowMissingColumns=True)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("batch_id").parquet(table_path(root, name))


def write_batch(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    """Write ``df`` as batch ``batch_id`` of table ``name``, replacing that batch.

    Dynamic partition overwrite touches only the ``batch_id`` partition, so a
    replayed batch leaves the table as it was after the first write.
    """
    replace_batches(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), root, name)


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read stored table ``name``; an empty frame before the first write."""
    schema = SCHEMAS[name]
    path = table_path(root, name)
    try:
        stored = spark.read.schema(schema).parquet(path)
    except Exception as exc:  # the folder does not exist yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    return stored.where(F.col(REWRITTEN[name]).isNotNull()) if name in REWRITTEN else stored


def of_batches(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """The rows of ``stored`` that belong to ``batches``.

    The list of batches is small, however much they hold, and goes to every task: a shuffle
    by ``batch_id`` would gather each batch whole in one.
    """
    return stored.join(F.broadcast(batches), "batch_id", "left_semi")


def archive_raw(messages: DataFrame, root: str, batch_id: int) -> None:
    """Store every message of a batch whole, before any analysis."""
    write_batch(messages.select("message_id", "received_at", "value"), root, "raw_posts", batch_id)


def append_results(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    """Append one batch of correction pairs or lexicon hits, duplicates kept."""
    write_batch(df, root, name, batch_id)


def added_up(changes: DataFrame) -> DataFrame:
    """Word totals from the counts of many batches."""
    return changes.groupBy("word").agg(F.sum("frequency").alias("frequency"))


def _compacted_to(spark: SparkSession, root: str) -> int | None:
    """The last batch that a finished snapshot covers."""
    return read_stored(spark, root, "word_snapshots_done").agg(F.max("batch_id")).first()[0]


def _counted(spark: SparkSession, root: str) -> DataFrame:
    """The newest snapshot and the changes of all batches after it."""
    changes, done = read_stored(spark, root, "word_changes"), _compacted_to(spark, root)
    if done is None:
        return changes
    return read_stored(spark, root, "word_snapshots").where(F.col("batch_id") == done).unionByName(changes.where(F.col("batch_id") > done))


def read_word_totals(spark: SparkSession, root: str) -> DataFrame:
    """Current lifetime total of every stored word."""
    return added_up(_counted(spark, root))


def _write_snapshot(spark: SparkSession, root: str, covered: int, counts: DataFrame) -> None:
    write_batch(added_up(counts.where(F.col("batch_id") <= covered)), root, "word_snapshots", covered)


def compact_word_totals(spark: SparkSession, root: str) -> int | None:
    """Write the totals up to the last batch but one as a snapshot; returns that batch.

    The newest batch may still be replayed, so it stays out. The log itself stays, and
    a snapshot counts only once it is noted as done, so a crash midway
    changes nothing. Log batches that a snapshot covers are no longer read.
    """
    log = read_stored(spark, root, "word_changes")
    newest = log.agg(F.max("batch_id")).first()[0]
    covered = log.where(F.col("batch_id") < newest).agg(F.max("batch_id")).first()[0] if newest is not None else None
    done = _compacted_to(spark, root)
    if covered is None or covered == done:
        return done
    _write_snapshot(spark, root, covered, _counted(spark, root))
    write_batch(spark.range(1), root, "word_snapshots_done", covered)
    return covered


def renew_snapshot(spark: SparkSession, root: str, changed: DataFrame) -> None:
    """Write the newest snapshot again from the log if it covers one of the ``changed`` batches."""
    done = _compacted_to(spark, root)
    if done is not None and not changed.where(F.col("batch_id") <= done).isEmpty():
        _write_snapshot(spark, root, done, read_stored(spark, root, "word_changes"))


def read_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Counts over all batches by ``report``, ``item`` and ``detail``."""
    return read_stored(spark, root, "summaries").groupBy("report", "item", "detail").agg(F.sum("frequency").alias("frequency"))
