"""What each stage of the corpus pipeline keeps and drops. All texts are made up for the tests."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _copies string, _copy string"


def words(letters, n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randrange(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def make(spark):
    def make(texts):
        rows = [(i, t, "x" if i % 2 else "y", f"s{i % 3}" if i % 4 else None, len(t or ""), "a", "b") for i, t in texts.items()]
        return spark.createDataFrame(rows, SCHEMA).repartition(3)

    return make


def ids(df):
    assert df.columns == SCHEMA.replace(",", "").split()[::2]
    return sorted(r.doc_id for r in df.collect())


def test_documents_without_a_language_go(spark, make):
    texts = {i: words("abcde" if i % 2 else "stuvw", 60, i) for i in range(40)} | {100: None, 101: "", 102: "123 !!! 456"}
    assert ids(pipeline.keep_known_languages(spark, make(texts), "")) == list(range(40))


def test_one_of_each_group_of_near_copies_stays(spark, make):
    texts = {i: words("abcdefgh", 400, i) for i in range(6)}
    texts |= {10: texts[0], 11: texts[1] + " end", 12: texts[0].upper(), 20: None, 21: ""}
    docs = make(texts)
    assert ids(pipeline.drop_near_copies(spark, docs.unionAll(docs), "")) == [0, 1, 2, 3, 4, 5, 20]


def test_passages_that_stand_earlier_are_cut(spark, make):
    passage = words("abcdefgh", 40, 1)
    texts = {1: words("stuv", 9, 2) + passage, 2: "Own words. " + passage + " More.", 3: passage, 4: None, 5: "short"}
    kept = {r.doc_id: r for r in pipeline.cut_repeated_passages(spark, make(texts), "").collect()}
    assert {i: r.text for i, r in kept.items()} == {1: texts[1], 2: "Own words.  More.", 5: "short"}
    assert all(r.n_chars == len(r.text) for r in kept.values())


def test_sources_are_mixed_by_repeating_documents(spark, make):
    texts = {i: words("abcdefgh", 50, i) for i in range(400)}
    taken = Counter(ids(pipeline.mix_sources(spark, make(texts), "")))
    assert set(taken.values()) <= {1, 2} and sum(taken.values()) == pytest.approx(600, rel=0.02)


def test_texts_are_tokenized_and_decoded(spark, make):
    rows = {r.doc_id: r for r in pipeline.tokenize(spark, make({1: "two words", 2: None}), "").collect()}
    assert rows[1].decoded == "two words" and len(rows[2].ids) == 1
