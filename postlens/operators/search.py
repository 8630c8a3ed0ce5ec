"""A stored word index of posts, and free-text searches answered from it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.text import split_tokens
from postlens.operators.reports import top_k_per_group

# BM25: how soon repeats of a word stop counting, and how much a post's length does.
REPEATS, LENGTH_SHARE = 1.2, 0.75


def postings(tokens: DataFrame) -> DataFrame:
    """``word``, ``message_id``, ``times`` and ``length``: how often each post holds each of its words, and its number of words."""
    # Sorted once by post and word, words are counted post by post, and no task holds a table of all its words.
    words = tokens.select("message_id", "word").repartition("message_id").sortWithinPartitions("message_id", "word")
    post, one = Window.partitionBy("message_id"), F.count("*")
    times, before = one.over(Window.partitionBy("message_id", "word")), F.lag("word").over(post.orderBy("word"))
    counted = words.select("word", "message_id", times.alias("times"), one.over(post).alias("length"), before.alias("before"))
    return counted.where("before IS NULL OR before != word").drop("before")


def store_index(tokens: DataFrame, root: str) -> None:
    """Store the index of ``tokens`` (``message_id``, ``word``) under ``root``.

    ``postings`` has a row for each post and word: how often it occurs, and the post's length. Its files hold ranges of
    words, so a search reads only those with its own; posts of a frequent word fill several. ``totals`` has the
    number of posts and of words.
    """
    lengths = tokens.groupBy("message_id").agg(F.count("*").alias("length"))
    postings(tokens).repartitionByRange("word", "message_id").sortWithinPartitions("word", "message_id").write.parquet(f"{root}/postings")
    lengths.agg(F.count("*").alias("posts"), F.sum("length").alias("words")).write.parquet(f"{root}/totals")


def search_posts(spark: SparkSession, root: str, searches: Iterable[str], k: int = 10) -> DataFrame:
    """The ``k`` best posts for each text of ``searches``, from the index under ``root``: ``search``, ``rank``, ``message_id``, ``score``.

    Posts are scored by BM25 over the words they share with the search, which is tokenized like posts. Ties go to
    the smaller ``message_id``. A search without a known word gives no row.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(split_tokens("search"))).alias("word")).where("word != ''")
    words = [r[0] for r in asked.select("word").distinct().collect()]
    # The list of words is pushed down to the scan.
    found = spark.read.schema("word string, message_id long, times long, length long").parquet(f"{root}/postings").where(F.col("word").isin(words))
    totals = spark.read.schema("posts long, words long").parquet(f"{root}/totals")
    holding = found.groupBy("word").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (F.col("posts") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    size = F.col("length") / (F.col("words") / F.col("posts"))
    weight = F.col("times") * (REPEATS + 1) / (F.col("times") + REPEATS * (1 - LENGTH_SHARE + LENGTH_SHARE * size))
    scored = found.join(F.broadcast(holding), "word").join(F.broadcast(totals)).join(F.broadcast(asked), "word")
    scored = scored.groupBy("search", "message_id").agg(F.round(F.sum(rarity * weight), 6).alias("score"))
    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "message_id"))
    return top_k_per_group(scored, "search", "message_id", "score", k).select("search", rank.alias("rank"), "message_id", "score")
