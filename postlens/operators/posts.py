"""Parsing messages into posts, and the post-level filters.

``parse_posts`` is the one place that reads message JSON; every other
post operator takes its output. Parsing happens before the delivery dedup,
so the shuffle on ``message_id`` carries only the parsed fields a job uses.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.json import ALL_FIELDS, is_corrupt, parse_post, post_field, string_at
from postlens.functions.time import hour_of, utc_instant
from postlens.sources.messages import deliveries

POST_FIELDS = ("id_str", "created_at", "text", "lang", "location")


def parsed_messages(messages: DataFrame, keep: Iterable[str] = (), fields: Iterable[str] = ALL_FIELDS) -> DataFrame:
    """Messages with the post ``fields`` and a ``corrupt`` flag, one row per message row.

    A corrupt message (null, or not one complete JSON object) has every post
    field null. ``keep`` lists message columns to carry along. Only the
    requested fields are built by the parse.
    """
    fields = tuple(fields)
    # The parse comes out of a generator, so each message is parsed once, and filters on
    # parsed fields run after it instead of being pushed below it.
    parsed = messages.select("message_id", *keep, F.explode(F.array(parse_post("value", fields))).alias("_parsed"))
    corrupt = is_corrupt(F.col("_parsed"))
    cols = [F.when(~corrupt, post_field(F.col("_parsed"), f)).alias(f) for f in fields]
    return parsed.select("message_id", *keep, *cols, corrupt.alias("corrupt"))


def parse_posts(messages: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """One row per delivery: post fields and ``corrupt``.

    Strings are kept exactly as sent; ``created_at`` stays text. Notices
    without post keys give nulls with ``corrupt`` false.
    """
    keep = tuple(keep)
    cols = ("message_id", *keep, *POST_FIELDS, "corrupt")
    return deliveries(parsed_messages(messages, keep, POST_FIELDS).select(*cols), *cols)


def posts_with(messages: DataFrame, *fields: str) -> DataFrame:
    """Deliveries with only the named parsed fields (and ``corrupt``)."""
    carried = [f for f in fields if f in ("received_at", "value", "topic_partition")]
    parsed = parsed_messages(messages, carried, [f for f in fields if f not in carried])
    cols = ["message_id", *fields, "corrupt"]
    return deliveries(parsed.select(*dict.fromkeys(cols)), *cols)


def quarantine_bad_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be read as JSON objects, with the reason.

    Exactly the deliveries that ``parse_posts`` marks corrupt: ``reason`` is
    'null' for a null value and 'malformed' otherwise.
    """
    parsed = parsed_messages(messages, ["received_at", "value"], ()).where(F.col("corrupt"))
    reason = F.when(F.col("value").isNull(), F.lit("null")).otherwise(F.lit("malformed"))
    return deliveries(parsed.select("message_id", "received_at", "value", reason.alias("reason")), "received_at", "value", "reason")


def project_posts(posts: DataFrame) -> DataFrame:
    """Each readable post's text and author location."""
    return posts.where(~F.col("corrupt")).select("message_id", "text", "location")


def filter_language(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Posts labelled with ``lang`` exactly; nothing is detected from the text."""
    return posts.where(~F.col("corrupt") & (F.col("lang") == F.lit(lang))).select("message_id", "lang", "text")


def serialize_post() -> F.Column:
    """JSON text of a parsed post, nulls written as JSON null."""
    post = F.struct(
        "id_str",
        "created_at",
        "text",
        "lang",
        F.struct(F.col("location").alias("location")).alias("user"),
    )
    return F.to_json(post, {"ignoreNullFields": "false"})


def publish_posts(posts: DataFrame) -> DataFrame:
    """Posts with text serialized back into feed messages."""
    keep = ~F.col("corrupt") & F.col("text").isNotNull()
    return posts.where(keep).select("message_id", serialize_post().alias("value"))


def archive_field_lookup(messages: DataFrame, path: str) -> DataFrame:
    """The JSON string at a dotted ``path`` of every delivery, else null."""
    return deliveries(messages.select("message_id", string_at("value", path).alias("field")), "field")


def locations(posts: DataFrame) -> DataFrame:
    """Deliveries whose author location is a non-empty string, verbatim."""
    return posts.where(F.col("location").isNotNull() & (F.col("location") != "")).select("message_id", "location")


def hashtags(posts: DataFrame) -> DataFrame:
    """Each post's distinct hashtag entities, lower-cased; empty tags dropped."""
    tags = posts.where(~F.col("corrupt")).select("message_id", F.explode("hashtags").alias("hashtag"))
    return (
        tags.select("message_id", F.lower("hashtag").alias("hashtag"))
        .where(F.col("hashtag").isNotNull() & (F.col("hashtag") != ""))
        .distinct()
    )


def created_instant(created_at) -> F.Column:
    """The instant a post was created, from either feed format, else null.

    The feed writes ``Mon Mar 02 00:01:04 +0000 2026`` and sometimes
    ``2026-03-02 00:01:04`` (UTC). The leading day name is dropped, since
    its text is implied by the date.
    """
    c = F.col(created_at) if isinstance(created_at, str) else created_at
    long_form = F.try_to_timestamp(F.regexp_replace(c, r"^[A-Za-z]{3} ", ""), F.lit("MMM dd HH:mm:ss Z yyyy"))
    short_form = F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    return F.coalesce(long_form, short_form)


def late_posts(posts: DataFrame, hours: float = 1.0) -> DataFrame:
    """Per hour of arrival: posts, posts created more than ``hours`` before they arrived, and the longest delay.

    Counts the readable posts whose ``created_at`` parses. The hour is the
    arrival time truncated to the hour.
    """
    delay = (F.unix_micros(utc_instant("received_at")) - F.unix_micros(created_instant("created_at"))) / F.lit(3.6e9)
    timed = posts.where(~F.col("corrupt")).select(
        hour_of("received_at").alias("hour"), delay.alias("delay_hours")
    ).where(F.col("delay_hours").isNotNull())
    return timed.groupBy("hour").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("delay_hours") > F.lit(hours), F.lit(1))).alias("late"),
        F.max("delay_hours").alias("max_delay_hours"),
    )
