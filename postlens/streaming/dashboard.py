"""The dashboard's reports, answered from the tables that the feed processor has stored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.operators import reports
from postlens.sources import stores


def _ranked(report: str, top: DataFrame, item: str, value: str, suggestions: Column | None = None) -> DataFrame:
    """A short top list as report rows, ranked from 1."""
    suggested = F.lit(None).cast("string") if suggestions is None else suggestions
    rows = top.select(F.col(item).alias("item"), F.col(value).cast("bigint").alias("value"), suggested.alias("suggestions"))
    rank = F.row_number().over(Window.orderBy(F.desc("value"), "item"))
    return rows.select(F.lit(report).alias("report"), rank.alias("rank"), "item", "value", "suggestions")


def _total(report: str, rows: DataFrame, total: Column) -> DataFrame:
    """One row with a total, 0 when nothing is stored."""
    none = F.lit(None).cast("string")
    counted = rows.agg(F.coalesce(total, F.lit(0)).cast("bigint").alias("value"))
    return counted.select(F.lit(report).alias("report"), F.lit(1).alias("rank"), none.alias("item"), "value", none.alias("suggestions"))


def stored_dashboard(spark: SparkSession, root: str, k: int = 10, places: int = 15) -> DataFrame:
    """Every dashboard report over the stored tables under ``root``, one row per report and rank.

    ``k`` bounds the lists of words, misspellings and flagged terms, ``places`` that of
    author locations. Word totals include those stored before the processor's first run.
    All other reports come from the summaries stored with each batch, so neither the archive nor
    any single match is read.
    """
    words = stores.read_word_totals(spark, root)
    summaries = stores.read_summaries(spark, root)
    of = lambda report: summaries.where(F.col("report") == report)
    corrections = of("corrections").select(F.col("item").alias("original"), F.col("detail").alias("correction"), "frequency")
    panel = reports.weighted_spelling_panel(corrections, k)
    parts = [
        _ranked("top_words", reports.top_words(words, k), "word", "frequency"),
        _ranked("top_misspellings", panel, "original", "count", F.col("suggestions")),
        _ranked("top_offensive_terms", reports.weighted_top(of("lexicon_hits"), "item", k, 2), "item", "count"),
        _ranked("top_locations", reports.top_k(of("locations"), "item", "frequency", places), "item", "frequency"),
        _total("total_words", words, F.sum("frequency")),
        _total("misspelling_count", corrections, F.sum("frequency")),
        _total("offensive_count", of("lexicon_hits"), F.sum("frequency")),
        _total("post_count", of("messages"), F.sum("frequency")),
    ]
    return reduce(DataFrame.unionAll, parts)
