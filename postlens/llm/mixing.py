"""Mix sources to target weights by weighted fair queueing, in DataFrame operations only.

Every source queues its documents in a random order, once for each time it may be
repeated. A queued copy's virtual finish time is the number of words that its source has
sent up to its end, divided by the source's target. The mix takes copies in order of
finish time until the budget is spent. Running sums are taken in two levels, over random
ranges of the order and then within each range, so no source is held in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.common import checkpoint

WHITE_SPACE = "[ \\t-\\r]+"
WEIGHTS = (5, 2, 1)
#: Documents in one range of a running sum, on average.
RANGE_ROWS = 4_000


def word_count(text: Column) -> Column:
    """Words of a text between white space; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, WHITE_SPACE), "")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, budget_share: float = 1.5, most_repeats: int = 2) -> DataFrame:
    """Words that the mix should take of each source.

    ``sizes`` has a row for each ``source`` with ``source_size``. Sources in code-point order,
    null last, weigh 5, 2, 1, repeating, and share ``budget_share`` of all words. None gets
    more than ``most_repeats`` times its size; the rest is shared again by weight. With the
    sources sorted by size over weight, those at their limit come first, so one running
    sum finds the share of the others.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(WEIGHTS)))
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (place + 1).cast("int")).cast("double"))
    limit = most_repeats * F.col("source_size")
    by_need = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), F.col("source"))
    everything = Window.partitionBy()
    before, onward = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    left = budget_share * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    # Words for a unit of weight if this source and all later ones share what is left.
    level = F.try_divide(left, F.sum("weight").over(onward))
    levels = weighed.withColumn("level", F.when(level * F.col("weight") < limit, level))
    share = F.max("level").over(everything) * F.col("weight")
    return levels.select("source", "source_size", F.least(limit.cast("double"), F.coalesce(share, limit)).alias("target"))


def with_running_sum(rows: DataFrame, groups: list[str], order: list[str], value: str) -> DataFrame:
    """``rows`` with ``running``, the sum of ``value`` up to each row in ``order`` within ``groups``.

    ``range`` numbers spans of the order; rows of a span are summed in one task, and the
    spans' totals are summed before them.
    """
    spans = rows.groupBy(*groups, "range").agg(F.sum(value).alias("total"))
    earlier = Window.partitionBy(*groups).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(*groups, "range", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy(*groups, "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(spans, [*groups, "range"]).withColumn("running", F.col("before") + F.sum(value).over(within)).drop("before")


def mix(docs: DataFrame, budget_share: float = 1.5, most_repeats: int = 2, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Returns ``doc_id``, ``size`` (words),
    ``source_size``, ``target`` (of its source, see ``targets``), ``taken`` (words taken, copies
    counted) and ``copies`` (0 to ``most_repeats``), the same on every run. A null
    source is a source of its own. A document without words takes no room and comes with its
    neighbours in the queue. Repeated rows are one document; other columns are ignored.
    """
    sized = checkpoint(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).distinct())
    n_ranges = max(1, math.ceil(sized.count() / RANGE_ROWS))
    # A string that is never null stands for the source in joins.
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("queue")
    sources = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), budget_share, most_repeats)
    turn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)
    queued = sized.select("doc_id", "size", key, turn.alias("turn"), F.floor(turn / 2.0**63 * n_ranges).alias("range"))
    sent = with_running_sum(queued, ["queue"], ["turn", "doc_id"], "size").drop("range")
    finish = F.coalesce(F.try_divide(F.col("running") + F.col("round") * F.col("source_size"), F.col("target")), F.lit(0.0))
    copies = (
        sent.join(sources.select(key, "source_size", "target"), "queue")
        .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))))
        .withColumn("finish", finish)
        .withColumn("range", F.floor(F.col("finish") * n_ranges))
    )
    budget = sources.agg((budget_share * F.sum("source_size")).alias("budget"))
    taken = F.col("running") <= F.col("budget")
    return (
        with_running_sum(copies, [], ["finish", "turn", "doc_id", "round"], "size")
        .join(F.broadcast(budget))
        .groupBy("doc_id", "queue", "turn", "size", "source_size", "target")
        .agg(F.count(F.when(taken, 1)).alias("copies"))
        .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
    )
