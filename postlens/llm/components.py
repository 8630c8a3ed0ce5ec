"""Connected components of links between rows, as joins and grouped minima."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import checkpoint


def merged_pairs(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For ``n`` places and links between them, the smallest place that each one reaches."""
    lowest = np.arange(n)
    while len(left):
        both = np.minimum(lowest[left], lowest[right])
        new = lowest.copy()
        np.minimum.at(new, left, both)
        np.minimum.at(new, right, both)
        new = new[new]
        if (new == lowest).all():
            break
        lowest = new
    return lowest


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches.

    ``links`` has two columns of ids (long), in either order. Returns ``node`` and
    ``component``, a row for each id that has a link to another. Each round hangs every
    id's greater neighbours, then its smaller ones, onto the smallest; the links become
    stars after a number of rounds that grows with the logarithm of the largest component.
    """
    a, b = links.columns
    # Each round reads the links several times; they are found only once.
    edges = checkpoint(_directed(links.select(F.col(a).alias("u"), F.col(b).alias("v"))))
    seen = None
    while True:
        edges = checkpoint(_hang_smaller(_hang_greater(edges)))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        seen = now


def _directed(edges: DataFrame) -> DataFrame:
    """Each link once, from the greater id ``u`` to the smaller ``v``."""
    return edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _hang_greater(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return _directed(both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")))


def _hang_smaller(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
    moved = edges.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return _directed(moved.union(lowest))
