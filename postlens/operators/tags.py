"""Which posts mention which tracked tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.tags import RUN_PATTERN, reduced_tag, tag_key, tag_pattern, text_keys
from postlens.sources.tables import fits, join_words

# Most tags broadcast to the posts.
MAX_BROADCAST_TAGS = 200_000


def active_tags(watch_tags: DataFrame) -> DataFrame:
    """Reduced, lower-cased, distinct active tags (``tag``)."""
    reduced = watch_tags.where(F.col("active")).select(F.lower(reduced_tag("tag")).alias("tag"))
    return reduced.where(F.col("tag") != "").distinct()


def tag_mentions(posts: DataFrame, tags: DataFrame) -> DataFrame:
    """Posts with each ``tag`` that their ``text`` mentions: a row for each post and tag.

    A mention ignores case and must not touch an ASCII letter or digit on either side; '#',
    '@', punctuation and line ends may touch it. ``posts`` has each ``message_id`` once. Texts meet
    the tags that share a run of letters and digits, and only those are searched for.
    """
    keyed = tags.select("tag", tag_key(F.col("tag")).alias("_tag_key"), tag_pattern(F.col("tag")).alias("_pattern"))
    characters = not tags.where(~F.col("tag").rlike(RUN_PATTERN)).isEmpty()
    texts = posts.select("*", F.explode(text_keys(F.col("text"), characters)).alias("_key"))
    if fits(tags, MAX_BROADCAST_TAGS):
        met = texts.join(F.broadcast(keyed), F.col("_key") == F.col("_tag_key"))
    else:
        met = join_words(texts, keyed, "_key", "_tag_key")
    found = met.where(F.expr("text rlike _pattern"))
    # A tag has one key, and a text each key once.
    return found.drop("_key", "_tag_key", "_pattern")


def mentioning_any(posts: DataFrame, tags: DataFrame) -> DataFrame:
    """Posts that mention any tag; without tags, every post with text."""
    if tags.isEmpty():
        return posts.where(F.col("text").isNotNull())
    return tag_mentions(posts, tags).drop("tag").dropDuplicates(["message_id"])
