"""Words that share posts more often than chance would have it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.reports import longer_than, top_k_per_group
from postlens.sources.stores import checkpoint


def _surprise(both: Column, one: Column, other: Column, whole: Column) -> Column:
    """The log-likelihood ratio of a table of posts that hold one word or not, and another or not."""
    cells = [(both, one, other), (one - both, one, whole - other), (other - both, whole - one, other), (whole - one - other + both, whole - one, whole - other)]
    part = lambda n, row, column: F.when(n > 0, n * F.log(n * whole / (row.cast("double") * column))).otherwise(0.0)
    return 2 * sum(part(*cell) for cell in cells)


def related_words(tokens: DataFrame, k: int = 10, least: int = 5, min_length: int = 3) -> DataFrame:
    """The ``k`` words most related to each word longer than ``min_length``: ``word``, ``related``, ``shared``, ``score``.

    Two words are related if at least ``least`` posts hold both, and more than would if the words were
    independent. Pairs are counted within posts, of words that are frequent enough to qualify.
    """
    words = checkpoint(longer_than(tokens, "word", min_length).select("message_id", "word").distinct())
    posts = words.agg(F.count_distinct("message_id").alias("posts"))
    holding = words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    # Pairs are by far the most rows, so they are counted by numbers given to the words, and only those that qualify get their words back.
    holding = checkpoint(holding.withColumn("id", F.monotonically_increasing_id()))
    sets = words.join(holding, "word").groupBy("message_id").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    first = sets.select("ids", F.posexplode("ids").alias("place", "id"))
    pairs = first.select("id", F.explode(F.slice("ids", F.col("place") + 2, F.size("ids"))).alias("other"))
    shared = pairs.groupBy("id", "other").agg(F.count("*").alias("shared")).where(F.col("shared") >= least)
    others = holding.select(F.col("id").alias("other"), F.col("word").alias("related"), F.col("n").alias("m"))
    counted = shared.join(holding, "id").join(others, "other").join(F.broadcast(posts))
    # Products of counts can outgrow a long.
    product = lambda a, b: F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")
    related = counted.where(product("shared", "posts") > product("n", "m")).select(
        "word", "related", "shared", F.round(_surprise(*map(F.col, ("shared", "n", "m", "posts"))), 4).alias("score")
    )
    both = related.unionAll(related.select("related", "word", "shared", "score"))
    return top_k_per_group(both, "word", "related", "score", k)
