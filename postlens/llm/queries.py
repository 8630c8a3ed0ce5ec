"""The operators applied to a folder of Parquet tables; each function takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import (
    embedding_groups, hard_negatives, language_id, language_model, licenses, mixing, outliers, packing, piece_tokenizer, repeated_passages, simhash, whitening,
)
from postlens.llm.common import checkpoint, read


def resemblance_to_good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document scored against those labelled good and not toxic."""
    good = read(spark, tables_dir, "labels").where("quality = 1 and toxic = 0")
    return language_model.score(read(spark, tables_dir, "documents"), good)


def statistical_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text statistics and whether its language and source's estimate keeps it."""
    return outliers.judge(read(spark, tables_dir, "documents"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in every document."""
    return licenses.scan(read(spark, tables_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that stand earlier in the corpus."""
    return repeated_passages.repeat_digests(read(spark, tables_dir, "documents"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings by cosine."""
    return embedding_groups.near_duplicate_vectors(read(spark, tables_dir, "embeddings"))


def vocabulary(name: str) -> bytes:
    """The content of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def piece_model() -> bytes:
    """The bytes of the merge vocabulary that the corpus is encoded with."""
    return vocabulary("piece_bpe_32k.model")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return piece_tokenizer.token_digests(read(spark, tables_dir, "documents"), piece_model())


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of each document."""
    return mixing.mix(read(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    languages = language_id.identify(docs, docs.where(~held_out))
    return languages.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and their groups of near copies."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 1,024 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack(read(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json").decode())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def whole_vectors(embeddings: DataFrame, scale: int, offset: int = 0) -> DataFrame:
    """``embedding`` as whole numbers: each entry times ``scale``, rounded down, plus ``offset``.

    Rows whose embedding is null, or holds a null, a non-finite number or one too large for a long, go.
    """
    # No comparison holds for null, and NaN counts as the largest number.
    usable = embeddings.where(F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < 1e15)), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale) + F.lit(offset).cast("long"))
    return usable.withColumn("vector", whole)


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, a seventh of the labels moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = whole_vectors(read(spark, tables_dir, "embeddings").withColumn("label", moved), 256)
    return hard_negatives.mine(vectors, F.col("vec_id") % 50 == 0)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates of all embeddings along their 32 leading components, one row each, scaled to variance 1."""
    whole = whole_vectors(read(spark, tables_dir, "embeddings"), 64, 1_000_000)
    vectors = checkpoint(whitening.usable_vectors(whole))
    basis = whitening.fit(vectors)
    if basis is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    rows = whitening.whiten(vectors, basis).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.get(F.lit(basis.explained.tolist()).cast("array<double>"), F.col("place"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(basis.n).cast("long").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(basis.identity_error).alias("identity_error"),
    )
