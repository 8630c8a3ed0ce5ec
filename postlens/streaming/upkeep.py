"""Keep the stored tables right after damage, and in line with edited word lists.

Both jobs compare what is stored with what the archive gives, and write only those batches again that
differ. Summaries are written first and the tables that are compared last, so a run that
dies is completed by the next.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import matching
from postlens.operators.posts import parsed_messages
from postlens.operators.tokens import both_tokens, tokenize_posts
from postlens.sources import stores
from postlens.streaming.pipeline import WordLists, matched_words, results

# Matches by table, with the columns that hold the word and the list's entry.
MATCHES = {"corrections": ("original", "correction"), "lexicon_hits": ("word", "term")}


def _from_archive(archive: DataFrame, lists: WordLists) -> dict[str, DataFrame]:
    posts = parsed_messages(archive, ["batch_id"], ["text", "location"])
    words = both_tokens(tokenize_posts(posts, ["batch_id"]))
    matches = {name: stores.checkpoint(found) for name, found in matched_words(words, lists).items()}
    return {name: table() for name, table in results(posts, words, matches, "batch_id").items()}


def _rewrite(spark: SparkSession, root: str, batches: DataFrame, lists: WordLists, *names: str) -> None:
    """Write the summaries and the tables ``names`` of ``batches`` again from the archive."""
    archive = stores.of_batches(stores.read_stored(spark, root, "raw_posts"), batches)
    tables = _from_archive(archive, lists)
    for name in ("summaries", *names):
        stores.replace_batches(tables[name], root, name, batches)


def _rows_by_word(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each word in each batch, with a digest of what they hold besides."""
    parts = [tables["word_changes"].select(F.lit("word_totals").alias("table_name"), "batch_id", "word", F.col("frequency").alias("n"), F.lit(0).cast("decimal(38,0)").alias("digest"))]
    for name, (word, entry) in MATCHES.items():
        digest = F.sum(F.xxhash64("message_id", entry, "distance").cast("decimal(38,0)"))
        counted = tables[name].groupBy("batch_id", word).agg(F.count("*").alias("n"), digest.alias("digest"))
        parts.append(counted.select(F.lit(name), "batch_id", word, "n", "digest"))
    return reduce(DataFrame.unionAll, parts)


def repair_stored_tables(spark: SparkSession, root: str, dictionary: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Check the word totals and matches under ``root`` against the archive, repair them, and report the damage.

    One row per ``table_name`` and ``word`` whose number was wrong: ``stored``, the word's total or number of rows as
    found, and ``correct``. The archive and the totals from before the first run are taken as sound.
    """
    lists = WordLists.of(dictionary, lexicon)
    stored = {name: stores.read_stored(spark, root, name) for name in ("word_changes", *MATCHES)}
    archive = stores.read_stored(spark, root, "raw_posts")
    right = _from_archive(archive, lists)
    prior = stored["word_changes"].where(F.col("batch_id") == stores.PRIOR_BATCH)
    right["word_changes"] = right["word_changes"].unionByName(prior)
    side = lambda tables, name: _rows_by_word(tables).withColumnsRenamed({"n": name, "digest": f"{name}_digest"})
    both = side(stored, "stored").join(side(right, "correct"), ["table_name", "batch_id", "word"], "full")
    both = stores.checkpoint(both.fillna(0, ["stored", "correct"]))
    wrong = (F.col("stored") != F.col("correct")) | ~F.col("stored_digest").eqNullSafe(F.col("correct_digest"))
    batches = stores.checkpoint(both.where(wrong).select("batch_id").distinct())
    try:
        if not batches.isEmpty():
            _rewrite(spark, root, batches, lists, "word_changes", *MATCHES)
            stores.renew_snapshot(spark, root, batches)
    finally:
        lists.release()
    numbers = both.groupBy("table_name", "word").agg(F.sum("stored").alias("stored"), F.sum("correct").alias("correct"))
    return numbers.where("stored != correct")


def refresh_word_lists(spark: SparkSession, root: str, dictionary: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Bring stored corrections and lexicon hits in line with new word lists, and report what changed.

    One row per ``table_name``, ``word`` and ``entry`` whose number of rows changed, from ``rows_before`` to
    ``rows_after``. The numbers come from distinct words; posts are matched again only in batches that hold
    a word with a change.
    """
    lists = WordLists.of(dictionary, lexicon)
    counts = stores.read_stored(spark, root, "word_changes").where(F.col("batch_id") != stores.PRIOR_BATCH)
    words = matching.normalized_counts(stores.added_up(counts))
    expected = _weighted(words, lists)
    parts = []
    for name, columns in MATCHES.items():
        word, entry = (F.col(c).alias(n) for c, n in zip(columns, ("word", "entry")))
        before = stores.read_stored(spark, root, name).groupBy(word, entry).agg(F.count("*").alias("rows_before"))
        after = expected[name].groupBy(word, entry).agg(F.sum("frequency").alias("rows_after"))
        parts.append(before.join(after, ["word", "entry"], "full").select(F.lit(name).alias("table_name"), "word", "entry", "rows_before", "rows_after"))
    changes = parts[0].unionAll(parts[1]).fillna(0, ["rows_before", "rows_after"]).where("rows_before != rows_after")
    changes = stores.checkpoint(changes)
    changed = changes.select(F.col("word").alias("normalized")).distinct()
    batches = stores.checkpoint(both_tokens(counts).join(changed, "normalized", "left_semi").select("batch_id").distinct())
    try:
        if not batches.isEmpty():
            _rewrite(spark, root, batches, lists, *MATCHES)
    finally:
        lists.release()
    return changes


def _weighted(words: DataFrame, lists: WordLists) -> dict[str, DataFrame]:
    """Matches of distinct ``words`` with their ``frequency``."""
    unknown = matching.unknown_words(words, lists.dictionary, lists.dictionary_fits)
    return {"corrections": matching.spelling_corrections(unknown, lists.dictionary_keys), "lexicon_hits": matching.lexicon_hits(words, lists.lexicon_keys)}
