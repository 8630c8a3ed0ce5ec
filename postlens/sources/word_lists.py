"""Word lists: the spelling dictionary and the flagged-term lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.text import EDGE_CONTROLS_PATTERN


def load_word_list(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a word list one line per row, exactly as given.

    ``fmt="text"`` reads a plain UTF-8 text file and numbers its lines from 1;
    the default reads a stored ``(line_no, entry)`` table. Blank lines,
    trailing spaces, case and repeats are kept.
    """
    if fmt == "text":
        # A word list is one small file. Its last line may lack a line end.
        text = spark.read.text(path, wholetext=True).where(F.col("value") != "")
        lines = F.split(F.regexp_replace("value", r"(\r\n|\n|\r)\z", ""), "\r\n|\n|\r")
        return text.select(F.posexplode(lines).alias("place", "entry")).select((F.col("place") + 1).cast("bigint").alias("line_no"), "entry")
    return spark.read.schema("line_no BIGINT, entry STRING").parquet(path)


def clean_word_list(words: DataFrame) -> DataFrame:
    """Entries trimmed of characters up to U+0020, blanks dropped, each entry once.

    Case and inner characters are kept, so 'Word' and 'word' stay apart.
    """
    trimmed = F.regexp_replace(F.col("entry"), EDGE_CONTROLS_PATTERN, "")
    return words.select(trimmed.alias("entry")).where(F.col("entry") != "").distinct()
