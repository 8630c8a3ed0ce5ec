"""The word index of posts. All posts are made up for the tests."""

from postlens.operators.search import postings


def test_words_are_counted_post_by_post(spark):
    """Rows are right, and come from sorted posts: no task keeps a hash table of all its words."""
    tokens = spark.createDataFrame([(1, "b"), (1, "a"), (1, "b"), (2, "b"), (3, "c"), (3, "c")], "message_id long, word string")
    found = postings(tokens)
    assert sorted(map(tuple, found.collect())) == [("a", 1, 1, 3), ("b", 1, 2, 3), ("b", 2, 1, 1), ("c", 3, 2, 2)]
    assert "HashAggregate" not in found._jdf.queryExecution().executedPlan().toString()
