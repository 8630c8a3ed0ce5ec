"""Words that share posts. All posts are made up for the tests."""

from postlens.operators.related import related_words


def test_pairs_are_counted_by_number(spark):
    """Rows are right, and the many pairs of words are shuffled as numbers, not as text."""
    posts = [["storm", "flood"]] * 5 + [["storm", "quiet"]] + [["calm"]] * 4
    tokens = spark.createDataFrame([(i, w) for i, words in enumerate(posts) for w in words], "message_id long, word string")
    found = related_words(tokens)
    assert sorted((r.word, r.related, r.shared) for r in found.collect()) == [("flood", "storm", 5), ("storm", "flood", 5)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "keys=[id#" in plan and "keys=[word#" not in plan
