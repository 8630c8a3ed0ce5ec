"""Packing documents into sequences. All texts are made up for the tests."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from postlens.llm import packing
from postlens.llm.queries import vocabulary

ODD = [None, "", " ", "One.", "<|endoftext|> a", "a\x1cb \x85 ᠎  x", "'s''ll I'LL", "   b\n\n  c\t\t", "é́ ß 你好 😀", "x" * 9000, " " * 200_000 + "b"]


@pytest.fixture(scope="module")
def tokenizer():
    return vocabulary("byte_bpe_50k.json").decode()


def texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 7)))
    made = [". ".join(" ".join(word() for _ in range(rng.randrange(1, 30))) for _ in range(rng.randrange(1, 40))) + "." for _ in range(150)]
    return [*ODD, *made, *made[:5]]


def padding(lengths):
    return sum(0 if n & (n - 1) == 0 else 1024 - n for n in lengths)


@pytest.mark.parametrize("held", [1 << 20, 20_000])
def test_every_token_is_in_one_place(spark, tokenizer, held, monkeypatch):
    monkeypatch.setattr(packing, "HELD", held)
    rows = [(i, t, "x", "x") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, start string").repartition(3)
    pieces = packing.pack(docs, tokenizer).toPandas()
    library = Tokenizer.from_str(tokenizer)
    for i, text, *_ in rows:
        mine = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(mine.ids), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert mine.start.tolist() == [0, *mine.length.cumsum()[:-1]] and set(mine.doc_tokens) == {len(ids)}
    filled = []
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        filled.append(int(sequence.length.sum()))
    assert max(filled) <= 1024 and padding(filled) <= 0.03 * sum(filled)


def test_repeated_rows_and_empty_tables(spark, tokenizer):
    docs = spark.createDataFrame([(1, "Twice."), (1, "Twice."), (None, None)], "doc_id long, text string")
    pieces = packing.pack(docs.coalesce(1), tokenizer).collect()
    assert sorted((r.doc_id or 0, r.start, r.length) for r in pieces) == [(0, 0, 1), (1, 0, 4), (1, 0, 4)]
    assert packing.pack(docs.limit(0), tokenizer).collect() == []


@pytest.mark.parametrize("shorter", [False, True])
def test_cheapest_cuts(shorter):
    """The total cost equals that of the best of all ways to cut."""
    rng = random.Random(1)

    def padded(length, size):
        return 0 if shorter and length & (length - 1) == 0 else size - length

    for _ in range(200):
        size, places = 16, [0]
        while len(places) < 12:
            places.append(places[-1] + rng.randrange(1, 9))
        costs = [0, *(rng.choice([0, 2, 5]) for _ in places[2:]), 0]
        least = [0] + [10**9] * (len(places) - 1)
        for j in range(1, len(places)):
            ways = [least[i] + padded(places[j] - places[i], size) for i in range(j) if places[j] - places[i] <= size]
            least[j] = min(ways) + costs[j]
        ends = packing.window_ends(places, costs, size, shorter)
        spent = sum(padded(b - a, size) + costs[places.index(b)] for a, b in zip([0, *ends], ends))
        assert ends[-1] == places[-1] and spent == least[-1]
