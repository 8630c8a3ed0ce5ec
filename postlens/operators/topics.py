"""Topics that posts are about, learned from the words they share."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.reports import longer_than
from postlens.sources.stores import checkpoint

# Words that topics are told apart by: at most this many, held by the driver and every task.
VOCABULARY = 20_000


def post_topics(tokens: DataFrame, topics: int = 12, leading: int = 10, min_length: int = 3, rounds: int = 40, seed: int = 1) -> DataFrame:
    """The main topic of each message: ``message_id``, ``topic``, ``share`` and ``leading_words``.

    ``topics`` topics are learned (latent Dirichlet allocation) from words longer than ``min_length`` that at least five
    messages hold, but no more than a fifth of them. ``share`` says how much of the message is about its main
    topic, and ``leading_words`` are those most typical of it. A message without such words has no topic.
    """
    words = longer_than(tokens, "word", min_length)
    texts = checkpoint(tokens.select("message_id").distinct().join(words.groupBy("message_id").agg(F.collect_list("word").alias("words")), "message_id", "left"))
    texts = texts.withColumn("words", F.coalesce("words", F.array().cast("array<string>")))
    counter = CountVectorizer(inputCol="words", outputCol="features", vocabSize=VOCABULARY, minDF=5, maxDF=0.2)
    nothing = texts.select("message_id", F.lit(None).cast("int").alias("topic"), F.lit(None).cast("double").alias("share"), F.lit(None).cast("array<string>").alias("leading_words"))
    # Without a word in five messages there is nothing to learn.
    frequent = texts.select("message_id", F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count()
    if frequent.where((F.col("count") >= 5) & (F.col("count") <= 0.2 * texts.count())).isEmpty():
        return nothing
    vectors = counter.fit(texts)
    counted = vectors.transform(texts).select("message_id", "features")
    # Each round learns from a sample of about a twentieth; together they see the whole feed twice.
    model = LDA(k=topics, maxIter=rounds, optimizer="online", subsamplingRate=0.05, seed=seed).fit(counted)
    names = F.lit(vectors.vocabulary)
    typical = model.describeTopics(leading).select("topic", F.transform("termIndices", lambda i: F.get(names, i)).alias("leading_words"))
    shares = vector_to_array("topicDistribution")
    placed = model.transform(counted).select("message_id", shares.alias("shares"), F.array_max(shares).alias("share"))
    # The shares of a message without a known word are all 0.
    main = F.when(F.col("share") > 0, F.array_position("shares", F.col("share")) - 1).cast("int")
    placed = placed.select("message_id", main.alias("topic"), F.when(F.col("share") > 0, F.col("share")).alias("share"))
    return placed.join(F.broadcast(typical), "topic", "left").select("message_id", "topic", "share", "leading_words")
