"""Turn a table of documents into a deduplicated, mixed and tokenized training corpus.

Each stage takes (spark, docs, tables_dir) and returns a table; ``run`` writes each one as
Parquet and hands what it reads back to the next. All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import language_id, mixing, piece_tokenizer, repeated_passages, simhash
from postlens.llm.common import read
from postlens.llm.queries import piece_model
from postlens.sources.stores import new_run_root


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told; the labelled ones are learned from."""
    return language_id.keep_identified(docs, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, repeated rows once."""
    groups = simhash.near_duplicates(docs, shingle_words=3, max_bits=3)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that stand earlier; those with nothing left go."""
    rest = repeated_passages.remove_repeats(docs).where("text != ''")
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix by source weights takes them."""
    other = "_" + max(docs.columns, key=len)  # a name that no column has
    copies = mixing.mix(docs).groupBy("doc_id").agg(F.max("copies").alias(other)).where(F.col(other) > 0)
    each = F.explode(F.sequence(F.lit(1).cast("long"), F.col(other))).alias(other)
    return docs.join(copies, "doc_id").select(*docs.columns, each).drop(other)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return piece_tokenizer.encode(docs, piece_model())


STAGES = [
    ("language identification", keep_known_languages),
    ("near-copy removal", drop_near_copies),
    ("repeated passage removal", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result goes to a new folder of stored tables."""
    docs = read(spark, tables_dir, "documents")
    folder = new_run_root(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
