"""Batch jobs: each takes a session and a folder of tables, returns a DataFrame.

These answer the dashboard's reports and the feed's data questions over
whole tables. Each job states what it returns; the operators it composes
live in ``postlens.operators``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.time import hour_of, utc_instant
from postlens.operators import accounts, matching, posts, related, reports, search, sketches, tokens, topics
from postlens.operators.tags import mentioning_any, tag_mentions
from postlens.plans.feed import Feed
from postlens.sources import stores
from postlens.sources.messages import deliveries, write_feed
from postlens.sources.word_lists import clean_word_list

# ---------------------------------------------------------------- dashboard


def top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent tokens longer than three characters."""
    return reports.top_words(reports.word_counts(Feed(spark, tables_dir).tokens()), k)


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each token over all messages."""
    return reports.word_counts(Feed(spark, tables_dir).tokens())


def total_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total token occurrences, short words included; 0 for no data."""
    return reports.total(Feed(spark, tables_dir).tokens())


def post_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of archived messages (distinct message ids)."""
    messages = Feed(spark, tables_dir).messages
    return messages.agg(F.count_distinct("message_id").alias("total"))


def offensive_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of lexicon hit rows over all messages."""
    return reports.weighted_total(Feed(spark, tables_dir).weighted_hits())


def misspelling_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of spelling correction rows over all messages."""
    return reports.weighted_total(Feed(spark, tables_dir).weighted_corrections())


def top_offensive_terms(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` lexicon entries with the most hit rows, among entries longer than two."""
    return reports.weighted_top(Feed(spark, tables_dir).weighted_hits(), "term", k, 2)


def top_offensive_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` matched tokens with the most hit rows, among tokens longer than two."""
    return reports.weighted_top(Feed(spark, tables_dir).weighted_hits(), "word", k, 2)


def top_misspellings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` unknown words with the most correction rows, longer than three."""
    return reports.weighted_top(Feed(spark, tables_dir).weighted_corrections(), "original", k, 3)


def correction_sets(spark: SparkSession, tables_dir: str, words: str | None = None) -> DataFrame:
    """Distinct dictionary candidates of each listed word (split on ',' only).

    Without ``words``, the list is the originals of ``top_misspellings``.
    """
    corrections = Feed(spark, tables_dir).weighted_corrections()
    if words is None:
        return reports.weighted_top_misspellings(corrections).select("original", "corrections")
    return reports.correction_sets(corrections, words.split(","))


def top_locations(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` author locations with the most messages, verbatim."""
    located = posts.locations(Feed(spark, tables_dir).posts("location"))
    return reports.top_counted(located, "location", k)


def top_authors(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` author screen names with the most messages, verbatim."""
    authors = Feed(spark, tables_dir).posts("screen_name")
    named = authors.where(F.col("screen_name").isNotNull() & (F.col("screen_name") != ""))
    return reports.top_counted(named, "screen_name", k)


def top_hashtags(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` hashtags (case folded) that the most posts carry in their entities."""
    tags = posts.hashtags(Feed(spark, tables_dir).posts("hashtags"))
    return reports.top_counted(tags, "hashtag", k)


def dashboard_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: messages, word occurrences, lexicon hit rows, correction rows."""
    feed = Feed(spark, tables_dir)

    def summed(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("name"), "frequency").groupBy("name").agg(F.sum("frequency").alias("n"))

    parts = [
        feed.messages.select(F.lit("posts").alias("name"), F.col("message_id").alias("v"))
        .groupBy("name")
        .agg(F.count_distinct("v").alias("n")),
        summed(feed.word_counts(), "words"),
        summed(feed.weighted_hits(), "offensive"),
        summed(feed.weighted_corrections(), "misspelled"),
    ]
    unioned = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    return reports.named_totals(unioned, ["posts", "words", "offensive", "misspelled"])


def spelling_panel(spark: SparkSession, tables_dir: str, k: int = 10, n: int = 5) -> DataFrame:
    """Top misspellings with their counts and five shortest suggestions."""
    return reports.weighted_spelling_panel(Feed(spark, tables_dir).weighted_corrections(), k, n)


# ---------------------------------------------------------------- posts


def parse_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery parsed against the post schema, with a corrupt flag."""
    return Feed(spark, tables_dir).posts()


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable messages with the reason, written to their own table and read back."""
    quarantined = posts.quarantine_bad_messages(Feed(spark, tables_dir).messages)
    root = stores.new_run_root(spark, "quarantine")
    stores.write_batch(quarantined, root, "quarantine", 0)
    return stores.read_stored(spark, root, "quarantine").drop("batch_id")


def project_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each readable post's text and author location."""
    return posts.project_posts(Feed(spark, tables_dir).posts("text", "location"))


def filter_language(spark: SparkSession, tables_dir: str, lang: str = "en") -> DataFrame:
    """Posts labelled with ``lang``."""
    return posts.filter_language(Feed(spark, tables_dir).posts("lang", "text"), lang)


def track_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose text mentions an active tracked tag."""
    feed = Feed(spark, tables_dir)
    return mentioning_any(feed.posts("text").where("not corrupt"), feed.tags).select("message_id", "text")


def publish_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts with text serialized back to JSON, written to a feed folder and read back."""
    published = posts.publish_posts(Feed(spark, tables_dir).posts())
    path = f"{stores.new_run_root(spark, 'publish')}/feed"
    write_feed(published, "parquet", path)
    return spark.read.schema("message_id BIGINT, value STRING").parquet(path)


def ingest_tracked_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English posts mentioning an active tag, published unchanged."""
    return _published(spark, tables_dir).select("message_id", "value")


def _published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the tracked feed as JSON text, one message a line; returns each message with its size in bytes.

    The kept messages are computed once into a stored table, which the feed is published from.
    """
    feed = Feed(spark, tables_dir)
    root = stores.new_run_root(spark, "tracked")
    kept = publish_tracked(feed.messages, feed.tags).withColumn("size", F.octet_length("value").cast("long"))
    kept.write.parquet(f"{root}/kept")
    stored = spark.read.schema("message_id BIGINT, value STRING, size BIGINT").parquet(f"{root}/kept")
    write_feed(stored, "text", f"{root}/feed")
    return stored


def publish_tracked(messages: DataFrame, tags: DataFrame, lang: str = "en") -> DataFrame:
    """Messages that are posts in ``lang`` mentioning any tag, value unchanged; all of them without a tag."""
    parsed = posts.posts_with(messages, "value", "lang", "text").where(~F.col("corrupt") & (F.col("lang") == F.lit(lang)))
    kept = parsed if tags.isEmpty() else mentioning_any(parsed, tags)
    return kept.select("message_id", "value")


def tracked_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and MiB that a run of ``ingest_tracked_feed`` publishes, from the sizes it stores with the messages."""
    return reports.total_volume(_published(spark, tables_dir))


def archive_field_lookup(spark: SparkSession, tables_dir: str, path: str = "user.screen_name") -> DataFrame:
    """The JSON string at ``path`` of every message, else null."""
    return posts.archive_field_lookup(Feed(spark, tables_dir).messages, path)


def ingest_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total UTF-8 bytes and MiB of all messages."""
    sizes = Feed(spark, tables_dir).messages.select("message_id", F.octet_length("value").alias("size"))
    return reports.total_volume(deliveries(sizes, "size"))


def late_posts(spark: SparkSession, tables_dir: str, hours: float = 1.0) -> DataFrame:
    """Per hour of arrival: posts, those created more than ``hours`` earlier, and the longest delay."""
    return posts.late_posts(Feed(spark, tables_dir).posts("received_at", "created_at"), hours)


def distinct_post_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, messages that are posts, and distinct post ids."""
    p = Feed(spark, tables_dir).posts("id_str")
    return p.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("id_str").alias("post_messages"),
        F.count_distinct("id_str").alias("distinct_posts"),
    )


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per language label; null lang is one group."""
    p = Feed(spark, tables_dir).posts("id_str", "lang")
    return reports.count_by(p.where(~F.col("corrupt") & F.col("id_str").isNotNull()), "lang", "posts")


def account_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts ranked by who mentions and reposts them."""
    # Links count once, so repeated deliveries need not be dropped first.
    parsed = posts.parsed_messages(Feed(spark, tables_dir).messages, fields=["screen_name", "text"])
    return accounts.influence(accounts.mentions_by_account(parsed))


SEARCHES = ("StormWatch floodline", "gridfail, #HeatAlert AshCloud")


def search_posts(spark: SparkSession, tables_dir: str, searches: Iterable[str] = SEARCHES, k: int = 10) -> DataFrame:
    """Index all posts by word, and answer ``searches`` from the stored index."""
    root = stores.new_run_root(spark, "search")
    search.store_index(Feed(spark, tables_dir).tokens(), root)
    return search.search_posts(spark, root, searches, k)


def related_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each longer word, the ``k`` words that share posts with it most beyond chance."""
    return related.related_words(Feed(spark, tables_dir).tokens(), k)


def post_topics(spark: SparkSession, tables_dir: str, k: int = 12) -> DataFrame:
    """The main one of ``k`` learned topics for every post, with the topic's leading words."""
    return topics.post_topics(Feed(spark, tables_dir).tokens(), k)


# ---------------------------------------------------------------- tokens


def tokenize_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence with its message id."""
    return Feed(spark, tables_dir).tokens()


def strip_emoji(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token with emoji deleted (a token may become empty)."""
    return tokens.strip_emoji(Feed(spark, tables_dir).tokens())


def fold_accents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token with precomposed Latin letters folded to ASCII."""
    return tokens.fold_accents(Feed(spark, tables_dir).tokens())


def keep_ascii_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the tokens made entirely of printable ASCII."""
    return tokens.keep_ascii_tokens(Feed(spark, tables_dir).tokens())


def normalize_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens reduced to clean printable ASCII for word-list matching."""
    return Feed(spark, tables_dir).normalized()


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct words: raw, normalized, and unknown to the dictionary.

    All three come from the distinct raw words: normalization and the
    dictionary check run once per distinct word, not per occurrence.
    """
    feed = Feed(spark, tables_dir)
    raw = feed.word_counts()
    normalized = matching.normalized_counts(raw)
    unknown = matching.unknown_words(normalized, feed.dictionary)
    parts = [
        raw.select(F.lit("distinct_words").alias("name")),
        normalized.select(F.lit("distinct_normalized").alias("name")),
        unknown.select(F.lit("distinct_unknown").alias("name")),
    ]
    per_name = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    return reports.named_totals(per_name, ["distinct_words", "distinct_normalized", "distinct_unknown"])


def new_words_by_arrival_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words first seen in each hour of arrival."""
    toks = tokens.tokenize_posts(posts.posts_with(Feed(spark, tables_dir).messages, "received_at", "text"), ["received_at"])
    first = toks.groupBy("word").agg(F.min("received_at").alias("first"))
    return first.groupBy(hour_of("first").alias("hour")).agg(
        F.count(F.lit(1)).alias("new_words")
    )


def trending_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per hour of arrival, the ``k`` longer words whose share rose most above that of the day before."""
    hourly = Feed(spark, tables_dir).tokens("received_at").groupBy(hour_of("received_at").alias("hour"), "word").agg(F.count("*").alias("count"))
    hourly = hourly.withColumn("number", F.floor(F.unix_seconds(utc_instant("hour")) / 3600))
    # A word has one row an hour by now, however often it occurs.
    day = lambda window: window.orderBy("number").rangeBetween(-24, -1)
    totals = hourly.groupBy("number").agg(F.sum("count").alias("total"))
    totals = totals.withColumn("day_total", F.sum("total").over(day(Window.partitionBy()))).where("day_total > 0")
    counted = hourly.withColumn("day_count", F.coalesce(F.sum("count").over(day(Window.partitionBy("word"))), F.lit(0)))
    # Within an hour, the rise is in proportion to this whole number.
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    rise = exact("count") * exact("day_total") - exact("day_count") * exact("total")
    rising = reports.longer_than(counted, "word", 3).join(totals, "number").withColumn("exact_rise", rise).where("exact_rise > 0")
    shown = (F.col("count") / F.col("total") - F.col("day_count") / F.col("day_total")).alias("rise")
    return reports.top_k_per_group(rising, "hour", "word", "exact_rise", k).select("hour", "word", "count", "day_count", shown)


def hot_author_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of arrival, the busiest author and their share of all messages."""
    authors = Feed(spark, tables_dir).posts("received_at", "screen_name")
    name = F.nullif("screen_name", F.lit("")).alias("screen_name")
    counted = authors.groupBy(hour_of("received_at").alias("hour"), name).agg(F.count("*").alias("n"))
    busiest = F.min(F.when(F.col("screen_name").isNotNull(), F.struct((-F.col("n")).alias("less"), "screen_name"))).alias("busiest")
    hours = counted.groupBy("hour").agg(busiest, F.sum("n").alias("messages"))
    theirs = F.coalesce(-F.col("busiest.less"), F.lit(0)).alias("author_messages")
    return hours.select("hour", "busiest.screen_name", theirs, "messages").withColumn("share", F.col("author_messages") / F.col("messages"))


def tag_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts that mention each tracked tag, per hour of arrival."""
    feed = Feed(spark, tables_dir)
    tagged = tag_mentions(feed.posts("received_at", "text").where("not corrupt"), feed.tags)
    return tagged.groupBy("tag", hour_of("received_at").alias("hour")).agg(F.count("*").alias("posts"))


def tag_word_counts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent longer words among posts mentioning each tag."""
    feed = Feed(spark, tables_dir)
    tagged = tag_mentions(feed.posts("text").where("not corrupt"), feed.tags)
    toks = reports.longer_than(tokens.tokenize_posts(tagged, ["tag"]), "word", 3)
    counts = toks.groupBy("tag", "word").agg(F.count(F.lit(1)).alias("frequency"))
    return reports.top_k_per_group(counts, "tag", "word", "frequency", k)


# ---------------------------------------------------------------- word lists


def load_word_list(spark: SparkSession, tables_dir: str, name: str = "lexicon") -> DataFrame:
    """A word list one line per row, exactly as stored."""
    return Feed(spark, tables_dir).table(name).select("line_no", "entry")


def load_word_list_clean(spark: SparkSession, tables_dir: str, name: str = "lexicon") -> DataFrame:
    """A word list trimmed, without blanks, each entry once."""
    return clean_word_list(Feed(spark, tables_dir).table(name))


def read_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored lifetime totals, one per word."""
    return reports.stored_totals(Feed(spark, tables_dir).seen_words)


def merge_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All messages as one batch, their word counts plus the stored totals."""
    feed = Feed(spark, tables_dir)
    return reports.merge_word_counts(reports.word_counts(feed.tokens()), reports.stored_totals(feed.seen_words))


# ---------------------------------------------------------------- matching


def unknown_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized token occurrences that the dictionary lacks."""
    return Feed(spark, tables_dir).unknown()


def one_edit_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct normalized words paired with dictionary lines within one edit."""
    feed = Feed(spark, tables_dir)
    return matching.one_edit_pairs(feed.normalized_counts(), feed.dictionary)


def spelling_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unknown-word occurrence with each entry one edit away."""
    return Feed(spark, tables_dir).corrections()


def lexicon_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every normalized token occurrence with each lexicon line within one edit."""
    return Feed(spark, tables_dir).hits()


def lexicon_hits_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon hits against the trimmed, blank-free, deduplicated lexicon."""
    return Feed(spark, tables_dir).hits(clean=True)


def order_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon hits sorted by distance, word, term and message id."""
    return reports.order_matches(Feed(spark, tables_dir).hits())


def top_misspelling_corrections(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Distinct correction sets of the ``k`` most counted misspellings."""
    return reports.weighted_top_misspellings(Feed(spark, tables_dir).weighted_corrections(), k).select(
        "original", "corrections"
    )


def shortest_suggestions(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Every unknown word's ``n`` shortest suggestions as a display string."""
    return reports.shortest_suggestions(Feed(spark, tables_dir).weighted_corrections(), n)


def correct_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post's words with likely misspellings replaced by the candidate that the feed uses most."""
    feed = Feed(spark, tables_dir)
    return matching.correct_posts(feed.posts("text"), feed.dictionary)


def top_unknown_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` unknown words with the most occurrences."""
    return reports.weighted_top(Feed(spark, tables_dir).unknown_counts(), "word", k)


def correction_ambiguity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct unknown word: occurrences and one-edit candidates."""
    feed = Feed(spark, tables_dir)
    return matching.correction_ambiguity(feed.unknown_counts(), feed.dictionary)


def two_edit_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary lines one or two edits from each distinct unknown word."""
    feed = Feed(spark, tables_dir)
    return matching.two_edit_corrections(feed.unknown_counts(), feed.dictionary)


def flagged_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages with a lexicon hit, their hit count, distinct terms and exactness."""
    return reports.flagged_posts(Feed(spark, tables_dir).hits())


def lexicon_hits_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit rows and flagged messages per author location."""
    feed = Feed(spark, tables_dir)
    located = tokens.normalize_tokens(feed.tokens("location"))
    located = located.where(F.col("location").isNotNull() & (F.col("location") != ""))
    hits = matching.lexicon_hits(located, feed.lexicon)
    return hits.groupBy("location").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("message_id").alias("posts")
    )


def unknown_word_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of normalized occurrences the dictionary lacks, per language."""
    feed = Feed(spark, tables_dir)
    # Occurrences per (language, raw word) first; normalization and the
    # dictionary check then run once per distinct pair.
    counted = feed.tokens("lang").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("frequency"))
    flagged = matching.mark_known(tokens.normalize_tokens(counted), feed.dictionary)
    return (
        flagged.groupBy("lang")
        .agg(
            F.sum("frequency").alias("tokens"),
            F.coalesce(F.sum(F.when(~F.col("known"), F.col("frequency"))), F.lit(0)).alias("unknown"),
        )
        .withColumn("rate", F.col("unknown") / F.col("tokens"))
    )


# ---------------------------------------------------------------- sketches


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tokens, in one bounded-memory pass."""
    return sketches.approx_distinct(Feed(spark, tables_dir).tokens(), "word", "distinct_words")


def approx_unknown_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct unknown words."""
    return sketches.approx_distinct(Feed(spark, tables_dir).unknown_counts(), "word", "distinct_unknown")


def approx_top_words(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Tokens with more than ``share`` of all occurrences, estimated counts."""
    return sketches.heavy_hitters(Feed(spark, tables_dir).tokens(), share)
