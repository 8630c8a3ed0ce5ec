"""Typed tables of posts and accounts, built from the archive of raw messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.time import utc_wall_time
from postlens.operators.posts import created_instant, parsed_messages

# The two ways in which the feed writes times.
TIME_PATTERN = r"\A([A-Z][a-z]{2} [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4}|\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\z"
POST = ("created_at", "user_id", "screen_name", "text", "lang", "hashtags")
PROFILE = ("screen_name", "name", "location", "description", "followers_count", "verified")


def created_time(created_at: Column) -> Column:
    """The UTC wall time of a post's ``created_at``, null where it isn't a valid time in either of the feed's forms."""
    return utc_wall_time(created_instant(F.when(created_at.rlike(TIME_PATTERN), created_at)))


def _newest(messages: DataFrame, key: str, fields: tuple[str, ...]) -> DataFrame:
    """For each ``key``, all ``fields`` of the message with the highest id, and the number of messages. An archive holds each message once."""
    newest = F.max_by(F.struct(*fields), "message_id").alias("newest")
    found = messages.where(F.col(key).isNotNull()).groupBy(key).agg(newest, F.count("*").alias("messages"))
    return found.select(key, "newest.*", "messages")


def posts_table(archive: DataFrame) -> DataFrame:
    """One row per post id, with the values of its newest message; resends merge."""
    posts = _newest(parsed_messages(archive, fields=("id_str", *POST)), "id_str", POST)
    hashtags = F.coalesce("hashtags", F.array().cast("array<string>"))
    return posts.withColumns({"created_at": created_time(F.col("created_at")), "hashtags": hashtags})


def accounts_table(archive: DataFrame) -> DataFrame:
    """One row per account id, with its newest profile."""
    return _newest(parsed_messages(archive, fields=("user_id", *PROFILE)), "user_id", PROFILE)
