"""Reading the input tables of a folder and checking small-side sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGES_SCHEMA = "message_id BIGINT, topic_partition INT, received_at TIMESTAMP_NTZ, value STRING"
WORD_LIST_SCHEMA = "line_no BIGINT, entry STRING"
SEEN_WORDS_SCHEMA = "entry_id STRING, word STRING, frequency BIGINT"
WATCH_TAGS_SCHEMA = "tag_id BIGINT, tag STRING, added_at TIMESTAMP_NTZ, active BOOLEAN"

_SCHEMAS = {
    "messages": MESSAGES_SCHEMA,
    "dictionary": WORD_LIST_SCHEMA,
    "lexicon": WORD_LIST_SCHEMA,
    "seen_words": SEEN_WORDS_SCHEMA,
    "watch_tags": WATCH_TAGS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a folder with its declared schema (no inference)."""
    schema = _SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; asked before a side of a join is broadcast."""
    return df.count() <= max_rows


# A word with at least this share of all rows is joined apart from the others, so there are at most 10,000.
FREQUENT_SHARE = 1e-4


def join_words(left: DataFrame, right: DataFrame, left_col: str, right_col: str, how: str = "inner") -> DataFrame:
    """Join rows to a word list that is too large to broadcast, without gathering a frequent word in one task.

    The entries of the most frequent words of ``left`` are broadcast; only rows of other words are
    shuffled. ``how`` is ``inner``, ``left`` or ``left_anti``. ``right`` holds few rows for any word.
    """
    word = F.col(left_col).alias("_frequent")
    counts = left.groupBy(word).agg(F.count("*").alias("_rows"))
    total = counts.agg((F.sum("_rows") * FREQUENT_SHARE).alias("_least"))
    frequent = F.broadcast(counts.join(F.broadcast(total), F.col("_rows") >= F.col("_least")).select("_frequent"))
    is_frequent = lambda column: F.col(column) == F.col("_frequent")
    few = F.broadcast(right.join(frequent, is_frequent(right_col), "left_semi"))
    on = F.col(left_col) == F.col(right_col)
    hot = left.join(frequent, is_frequent(left_col), "left_semi").join(few, on, how)
    return hot.unionByName(left.join(frequent, is_frequent(left_col), "left_anti").join(right, on, how))


def register_views(tables: dict[str, DataFrame]) -> None:
    """Make frames queryable in SQL under the given names.

    For example posts, both word lists and the normalized tokens, so that
    a caller can write ``SELECT word FROM normalized WHERE word NOT IN
    (SELECT entry FROM dictionary)``; Catalyst plans that as the same anti
    join that ``unknown_words`` builds.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
