"""The message feed: batch and streaming readers, and delivery dedup.

A message is one JSON text (``value``) with its feed position
(``message_id``). The same row can be delivered twice under one
``message_id``; such copies are one delivery. A message resent under a new
``message_id`` is a new delivery and counts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.time import utc_wall_time
from postlens.sources.tables import MESSAGES_SCHEMA


def deliveries(messages: DataFrame, *columns: str) -> DataFrame:
    """One row per distinct ``message_id``, keeping ``columns``.

    Copies under one id are identical rows, so the dedup is a ``distinct``
    over the projected columns: a hash aggregate that drops copies within
    each task before the shuffle. Callers project and parse first, so the
    shuffle moves only the columns a job needs.
    """
    cols = ["message_id", *[c for c in columns if c != "message_id"]]
    return messages.select(*cols).distinct()


def read_message_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to the feed as a streaming DataFrame.

    ``fmt`` is any streaming source. For ``kafka`` the record value is cast to
    a string, and ``message_id`` combines the partition (from bit 47 up) with the
    offset, since offsets count per partition; pass ``subscribe`` and
    ``kafka.bootstrap.servers`` in ``options``. For file formats, ``path`` is a
    folder of message files with the feed's columns; pass
    ``maxFilesPerTrigger`` to bound each batch.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        raw = spark.readStream.format("kafka").options(**opts).load()
        return raw.select(
            (F.shiftleft(F.col("partition").cast("bigint"), 47) + F.col("offset")).alias("message_id"),
            F.col("partition").cast("int").alias("topic_partition"),
            utc_wall_time("timestamp").alias("received_at"),
            F.col("value").cast("string").alias("value"),
        )
    return spark.readStream.format(fmt).schema(MESSAGES_SCHEMA).options(**opts).load(path)


def write_feed(messages: DataFrame, fmt: str = "text", path: str | None = None, options: dict[str, str] | None = None) -> None:
    """Publish messages as unkeyed JSON text to a feed.

    ``fmt="text"`` writes one JSON text per line under ``path``;
    ``fmt="kafka"`` sends each ``value`` as an unkeyed record (pass
    ``topic`` and ``kafka.bootstrap.servers`` in ``options``); any other
    format writes ``message_id`` and ``value`` as a table a stream can read
    back.
    """
    opts = dict(options or {})
    if fmt == "text":
        messages.select("value").write.options(**opts).text(path)
    elif fmt == "kafka":
        messages.select("value").write.format("kafka").options(**opts).save()
    else:
        messages.select("message_id", "value").write.format(fmt).options(**opts).save(path)


def spread(messages: DataFrame) -> DataFrame:
    """Spread a feed read in fewer splits than the cluster has cores.

    A feed stored as a few large files (or one row group) is scanned by a
    few tasks, and the JSON parse after the scan would run on those alone.
    In that case the rows are hash-partitioned by ``message_id`` first: the
    parse then runs on every core, and the delivery dedup needs no second
    shuffle because copies already share a partition. A feed read in many
    splits is left as it is, so its dedup shuffle carries only parsed fields.
    """
    cores = messages.sparkSession.sparkContext.defaultParallelism
    if messages.rdd.getNumPartitions() >= cores:
        return messages
    return messages.repartition(cores, "message_id")
