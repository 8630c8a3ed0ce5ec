"""Shared building blocks of the jobs: the input tables and derived frames.

``Feed`` reads a folder holding ``messages``, ``dictionary``, ``lexicon``,
``seen_words`` and ``watch_tags`` tables, and builds the derived frames the
reports share (posts, tokens, normalized tokens, unknown words, matches).
Everything is lazy; nothing is read until a job's result is used.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import matching, posts, tokens
from postlens.operators.tags import active_tags
from postlens.sources.messages import spread
from postlens.sources.tables import read_table
from postlens.sources.word_lists import clean_word_list


class Feed:
    """Input tables of one folder and the frames derived from them."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def messages(self) -> DataFrame:
        return spread(self.table("messages"))

    @cached_property
    def dictionary(self) -> DataFrame:
        return self.table("dictionary")

    @cached_property
    def lexicon(self) -> DataFrame:
        return self.table("lexicon")

    @cached_property
    def seen_words(self) -> DataFrame:
        return self.table("seen_words")

    @cached_property
    def watch_tags(self) -> DataFrame:
        return self.table("watch_tags")

    @cached_property
    def tags(self) -> DataFrame:
        return active_tags(self.watch_tags)

    def posts(self, *fields: str) -> DataFrame:
        """Deliveries with the named post fields and ``corrupt``."""
        if not fields:
            return posts.parse_posts(self.messages)
        return posts.posts_with(self.messages, *fields)

    def tokens(self, *keep: str) -> DataFrame:
        """Raw token occurrences, with ``keep`` post fields carried along."""
        return tokens.tokenize_posts(self.posts("text", *keep), keep)

    def normalized(self, *keep: str) -> DataFrame:
        return tokens.normalize_tokens(self.tokens(*keep))

    def unknown(self, *keep: str) -> DataFrame:
        return matching.unknown_words(self.normalized(*keep), self.dictionary)

    def corrections(self) -> DataFrame:
        return matching.spelling_corrections(self.unknown(), self.dictionary)

    def word_counts(self) -> DataFrame:
        """Occurrences of each raw token."""
        from postlens.operators.reports import word_counts

        return word_counts(self.tokens())

    def normalized_counts(self) -> DataFrame:
        """Occurrences of each normalized token, from the raw counts."""
        return matching.normalized_counts(self.word_counts())

    def unknown_counts(self) -> DataFrame:
        """Occurrences of each normalized token that the dictionary lacks."""
        return matching.unknown_words(self.normalized_counts(), self.dictionary)

    def weighted_hits(self) -> DataFrame:
        """Lexicon matches per distinct normalized word, weighted by its count."""
        return matching.weighted_hits(self.normalized_counts(), self.lexicon)

    def weighted_corrections(self) -> DataFrame:
        """Corrections per distinct unknown word, weighted by its count."""
        return matching.weighted_corrections(self.normalized_counts(), self.dictionary)

    def hits(self, clean: bool = False) -> DataFrame:
        lexicon = clean_word_list(self.lexicon) if clean else self.lexicon
        return matching.lexicon_hits(self.normalized(), lexicon)
