"""Language identification by cross-parsing.

For each language a suffix automaton is built of labelled text. A document is then cut
greedily into phrases, each the longest match of what follows that occurs anywhere in a
language's text; the language whose text needs the fewest phrases per character wins.
Texts are parsed side by side, one character of every piece at a time, in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Labelled text learned from, in characters: of each language, and at most from one document.
SAMPLE_CHARS, CHARS_PER_DOCUMENT = 30_000, 400
#: Length of the pieces that are parsed side by side.
PIECE = 512
#: Transitions that a task holds in full tables; automata beyond that are searched instead.
TABLE_CELLS = 16_000_000
GAP, OTHER = 0, 1  # codes of non-letters and of letters that were not learned


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions, by state and code, of the automaton that accepts every substring of ``codes``.

    State 1 is the start; without a transition no match goes on.
    """
    steps, link, length = [{}, {}], [0, 0], [0, 0]
    last = 1
    for code in codes:
        new, at = len(steps), last
        steps.append({})
        length.append(length[last] + 1)
        link.append(1)
        while at and code not in steps[at]:
            steps[at][code], at = new, link[at]
        if at:
            to = steps[at][code]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(steps)
                steps.append(steps[to].copy())
                length.append(length[at] + 1)
                link.append(link[to])
                while at and steps[at].get(code) == to:
                    steps[at][code], at = copy, link[at]
                link[to] = link[new] = copy
        last = new
    return steps


class Parser:
    """A language's automaton over the codes of its own letters, for many states at a time."""

    def __init__(self, codes: np.ndarray, n_codes: int):
        known = np.union1d(codes, [GAP, OTHER])
        self.own = np.full(n_codes, OTHER, dtype=np.int32)  # letters of other languages are all alike
        self.own[known] = np.arange(len(known))
        self.width = len(known)
        steps = suffix_automaton(self.own[codes].tolist())
        self.cells = len(steps) * self.width
        found = sorted((state * self.width + code, to) for state, row in enumerate(steps) for code, to in row.items())
        self.keys, self.targets = np.array([*found, (self.cells, 0)], dtype=np.int64).T.copy()
        self.table = None

    def fill_table(self) -> None:
        self.table = np.zeros(self.cells, dtype=np.int32)
        self.table[self.keys[:-1]] = self.targets[:-1]

    def follow(self, states: np.ndarray | int, codes: np.ndarray) -> np.ndarray:
        """The next states, 0 where no match goes on."""
        wanted = states * self.width + codes
        if self.table is not None:
            return self.table[wanted]
        at = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[at] == wanted, self.targets[at], 0)


def letter_codes(text: str, alphabet: np.ndarray) -> np.ndarray:
    """The text's letters in lower case as codes, each run of other characters one gap."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    codes = alphabet[points]
    return codes[(codes != GAP) | (np.append(OTHER, codes[:-1]) != GAP)] if len(codes) else codes


def make_alphabet(letters: str) -> np.ndarray:
    """The code of every code point."""
    table = np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=np.min_scalar_type(len(letters) + OTHER), count=0x110000)
    for code, letter in enumerate(letters, OTHER + 1):
        table[ord(letter)] = code
    return table


def phrase_counts(texts: list[np.ndarray], parsers: list[Parser]) -> np.ndarray:
    """Phrases that each text needs with each language, as a row per text."""
    counts = np.zeros((len(texts), len(parsers)), dtype=np.int64)
    pieces = [(t, text[s : s + PIECE]) for t, text in enumerate(texts) for s in range(0, len(text), PIECE)]
    if not pieces:
        return counts
    pieces.sort(key=lambda p: -len(p[1]))
    lengths = np.array([len(p) for _, p in pieces])
    grid = np.zeros((len(pieces), PIECE), dtype=pieces[0][1].dtype)
    for row, (_, piece) in enumerate(pieces):
        grid[row, : len(piece)] = piece
    grid = np.ascontiguousarray(grid.T)
    active = [int(np.searchsorted(-lengths, -step, side="left")) for step in range(PIECE)]
    owner = np.array([t for t, _ in pieces])
    for k, parser in enumerate(parsers):
        start = np.maximum(parser.follow(1, np.arange(parser.width)), 1)  # an unknown letter begins the next phrase
        state, phrases = np.ones(len(pieces), dtype=np.int64), np.ones(len(pieces), dtype=np.int32)
        for step, n in enumerate(active):
            if not n:
                break
            code = parser.own[grid[step, :n]]
            to = parser.follow(state[:n], code)
            ended = to == 0
            phrases[:n] += ended
            state[:n] = np.where(ended, start[code], to)
        np.add.at(counts[:, k], owner, phrases)
    return counts


def learn(docs: DataFrame, sample_chars: int = SAMPLE_CHARS) -> tuple[list[str], str, list[Parser]]:
    """Languages, letters and parsers from the labelled rows of ``docs`` (``text``, ``lang``).

    Learns from a bounded sample: about ``sample_chars`` characters of each language, with
    at most ``CHARS_PER_DOCUMENT`` from a document. Every letter in it is told apart.
    """
    labelled = docs.select("text", "lang").where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return [], "", []
    wanted = 2 * sample_chars // CHARS_PER_DOCUMENT + 1
    portion = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, 2 * wanted / n))])
    chosen = (F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000) < portion[F.col("lang")]
    rows = labelled.where(chosen).select("lang", F.substring("text", 1, CHARS_PER_DOCUMENT).alias("text")).distinct().collect()
    texts = {lang: "" for lang in sorted(sizes)}
    for row in sorted(rows):
        if len(texts[row["lang"]]) < sample_chars:
            texts[row["lang"]] += " " + row["text"].lower()
    letters = "".join(sorted(set(filter(str.isalpha, "".join(texts.values())))))
    alphabet = make_alphabet(letters)
    return list(texts), letters, [Parser(letter_codes(t, alphabet), len(letters) + OTHER + 1) for t in texts.values()]


def identify(docs: DataFrame, labelled: DataFrame, sample_chars: int = SAMPLE_CHARS) -> DataFrame:
    """The language of every document.

    ``docs`` has ``doc_id`` and ``text``; ``labelled`` has ``text`` and ``lang`` to learn
    from. Returns ``doc_id``, ``lang_pred`` and ``score``: the share of phrases that the
    best language saves against the second best, from 0 to 1. Null texts, texts without a
    letter, and all texts when there is nothing to learn from, are ``und`` with score 0.
    Among equals the first language in alphabetical order wins. Repeated rows are judged
    alike; other columns are ignored.
    """
    judge = _judge(docs, labelled, sample_chars)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, languages, score in judge(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, labelled: DataFrame, sample_chars: int = SAMPLE_CHARS) -> DataFrame:
    """``docs``, with all its columns, without the rows that ``identify`` finds ``und``."""
    judge = _judge(docs, labelled, sample_chars)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, languages, _ in judge(batches):
            yield batch.filter(pa.array([language != UNDETERMINED for language in languages]))

    return docs.mapInArrow(run, docs.schema)


def _judge(docs: DataFrame, labelled: DataFrame, sample_chars: int):
    """A function that gives batches of rows with their languages and scores."""
    model = docs.sparkSession.sparkContext.broadcast(learn(labelled, sample_chars))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str], np.ndarray]]:
        languages, letters, parsers = model.value
        alphabet = make_alphabet(letters)
        room = TABLE_CELLS
        for parser in sorted(parsers, key=lambda p: p.cells):
            if parser.cells <= room:
                parser.fill_table()
                room -= parser.cells
        for part in (b.slice(first, 2_000) for b in batches for first in range(0, b.num_rows, 2_000)):
            texts = [letter_codes(t or "", alphabet) for t in part.column("text").to_pylist()]
            known = np.array([bool((t != GAP).any()) and bool(languages) for t in texts])
            texts = [t if k else t[:0] for t, k in zip(texts, known)]
            counts = phrase_counts(texts, parsers) if languages else np.ones((len(texts), 1))
            ranked = np.sort(counts, axis=1)
            second = np.maximum(ranked[:, min(1, ranked.shape[1] - 1)], 1)
            best = [languages[b] if k else UNDETERMINED for b, k in zip(counts.argmin(axis=1), known)]
            yield part, best, np.where(known, 1 - ranked[:, 0] / second, 0.0)

    return run
