"""Pack documents into token sequences of one length with little padding, keeping their order.

Every task tokenizes the documents it reads and lays them end to end, each followed by an end
id. Where to cut this stream into windows is found by dynamic programming: a window costs the
padding it needs, and a cut costs nothing at the end of a document, a little at the end of a
sentence and more within one. A queue of possible window starts, kept in rising order of cost,
gives the best start for each cut in constant time. No text is shuffled.

A window whose length is a power of two needs no padding. That helps where a task's stream
ends, so there any token may end a window.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: How byte-level vocabularies of this kind part a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Costs of a cut at a sentence's end and within a sentence, in tokens of padding.
SENTENCE_CUT, INNER_CUT = 2, 24
#: Cuts within sentences are tried at every such place of the stream.
STEP = 64
#: Tokens held before windows are cut, and windows left open for what follows.
HELD, OPEN = 1 << 20, 16


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class ByteTokenizer:
    """A byte-level merge vocabulary in the JSON format of the tokenizers library.

    Texts are encoded by tiktoken, several times faster and with the same ids. That needs
    merges in the order of their ids, which is checked here. The tokenizers library itself takes
    the texts that tiktoken refuses, such as those with very long runs of spaces.
    """

    def __init__(self, text: str) -> None:
        content = json.loads(text)
        symbols, vocabulary = _byte_symbols(), content["model"]["vocab"]
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        pieces = {bytes(symbols[c] for c in piece): i for piece, i in vocabulary.items() if piece not in special}
        merges = [m if isinstance(m, str) else " ".join(m) for m in content["model"]["merges"]]
        made = [vocabulary[m.replace(" ", "")] for m in merges]
        if made != sorted(made):
            raise ValueError("merges must stand in the order of their ids")
        self.library = Tokenizer.from_str(text)
        self.encoding = tiktoken.Encoding("documents", pat_str=WORDS, mergeable_ranks=pieces, special_tokens=special)
        size = max([*vocabulary.values(), *special.values()]) + 1
        #: Whether a piece ends a sentence, and whether one may begin with it.
        self.ends, self.begins = np.zeros(size, bool), np.zeros(size, bool)
        for piece, i in pieces.items():
            self.ends[i] = bool(re.search(rb"[.!?][\"')\]]*$|\n$", piece))
            self.begins[i] = piece[:1].isspace()

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(1)
def _loaded(text: str) -> ByteTokenizer:
    # Loading takes half a second; a worker keeps the tokenizer for its next tasks.
    return ByteTokenizer(text)


def window_ends(places: list[int], costs: list[int], size: int, shorter: bool = False) -> list[int]:
    """The cheapest ends of windows that cover ``places[0]`` to ``places[-1]``.

    ``places`` are possible cuts in rising order, no two neighbours more than ``size`` apart, and
    ``costs`` what a cut at each costs. A window costs ``size`` less its length. With ``shorter``,
    one whose length is a power of two costs nothing.
    """
    total, came = [places[0]] + [0] * (len(places) - 1), [0] * len(places)
    # ``total`` holds a place's own number besides its cost, so that windows compare directly.
    waiting = deque([0])
    at = {p: i for i, p in enumerate(places)} if shorter else {}
    powers = [1 << k for k in range(size.bit_length()) if 1 << k < size] if shorter else []
    for j in range(1, len(places)):
        place = places[j]
        while places[waiting[0]] < place - size:
            waiting.popleft()
        best = waiting[0]
        cost = total[best] + size - place
        for power in powers:
            i = at.get(place - power)
            if i is not None and total[i] - places[i] < cost:
                best, cost = i, total[i] - places[i]
        came[j] = best
        total[j] = mine = cost + costs[j] + place
        while waiting and total[waiting[-1]] >= mine:
            waiting.pop()
        waiting.append(j)
    ends, j = [], len(places) - 1
    while j:
        ends.append(places[j])
        j = came[j]
    return ends[::-1]


class _Stream:
    """Documents laid end to end, and the windows cut from them. Places count from the task's first token."""

    def __init__(self, tokenizer: ByteTokenizer, size: int, end_id: int, first_sequence: int) -> None:
        self.tokenizer, self.size, self.end_id, self.sequence = tokenizer, size, end_id, first_sequence
        self.ids = np.zeros(0, np.uint32)  # from place ``base`` on
        self.base = 0
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.names: pa.Array | None = None
        self.new: list[np.ndarray] = []

    def add(self, names: pa.Array, texts: list[str | None]) -> None:
        encoded = [np.append(self.tokenizer.encode(t or ""), np.uint32(self.end_id)) for t in texts]
        lengths = np.array([len(e) for e in encoded], np.int64)
        begin = self.starts[-1] + self.lengths[-1] if len(self.starts) else self.base
        self.starts = np.append(self.starts, begin + np.cumsum(lengths) - lengths)
        self.lengths = np.append(self.lengths, lengths)
        self.names = names if self.names is None else pa.concat_arrays([self.names, names])
        self.new += encoded

    @property
    def waiting(self) -> int:
        return int(self.starts[-1] + self.lengths[-1] - self.base) if len(self.starts) else 0

    def cut(self, last: bool) -> Iterator[pa.RecordBatch]:
        """Cut windows; all but the last few, unless the stream ends here."""
        if not self.waiting:
            return
        self.ids = ids = np.concatenate([self.ids, *self.new]).astype(np.uint32)
        self.new = []
        n = len(ids)
        costs = np.full(n + 1, -1, np.int64)
        costs[-self.base % STEP :: STEP] = INNER_CUT
        if last:
            costs[max(0, n - self.size) :] = INNER_CUT
        costs[1:n][self.tokenizer.ends[ids[:-1]] & self.tokenizer.begins[ids[1:]]] = SENTENCE_CUT
        costs[self.starts[self.starts >= self.base] - self.base] = 0
        costs[[0, n]] = 0
        places = np.nonzero(costs >= 0)[0]
        ends = window_ends(places.tolist(), costs[places].tolist(), self.size)
        if last:
            # The last full-length stretch is cut anew, with shorter windows allowed.
            kept = [e for e in ends if e <= n - self.size]
            rest = places[places >= (kept[-1] if kept else 0)]
            ends = kept + window_ends(rest.tolist(), costs[rest].tolist(), self.size, shorter=True)
        else:
            ends = [e for e in ends if e <= n - OPEN * self.size]
        if ends:
            yield from self._pieces(np.array([0, *ends[:-1]]) + self.base, ends[-1] + self.base)

    def _pieces(self, windows: np.ndarray, end: int) -> Iterator[pa.RecordBatch]:
        """Rows for the windows that start at ``windows``, the last one ending at ``end``."""
        begins = np.union1d(windows, self.starts[(self.starts >= self.base) & (self.starts < end)])
        lengths = np.diff(np.append(begins, end))
        doc = np.searchsorted(self.starts, begins, "right") - 1
        window = np.searchsorted(windows, begins, "right") - 1
        count = end - self.base
        for low in range(0, len(begins), 4096):
            part = slice(low, low + 4096)
            first = begins[part][0] - self.base
            places = np.append(begins[part] - self.base, begins[part][-1] - self.base + lengths[part][-1]) - first
            data = self.ids[first : first + places[-1]].astype("<u4").tobytes()
            ids = pa.Array.from_buffers(pa.binary(), len(places) - 1, [None, pa.py_buffer((places * 4).astype(np.int32)), pa.py_buffer(data)])
            d, w = doc[part], window[part]
            columns = [begins[part] - self.starts[d], lengths[part], ids, self.lengths[d], self.sequence + w, begins[part] - windows[w]]
            yield pa.RecordBatch.from_arrays([self.names.take(pa.array(d)), *(c if isinstance(c, pa.Array) else pa.array(c) for c in columns)], NAMES)
        self.sequence += len(windows)
        self.ids, self.base = self.ids[count:], end
        open_from = int(np.searchsorted(self.starts + self.lengths, end, "right"))
        self.starts, self.lengths, self.names = self.starts[open_from:], self.lengths[open_from:], self.names.slice(open_from)


NAMES = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]


def pack(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 0) -> DataFrame:
    """Every document's pieces and their places in sequences of at most ``size`` tokens.

    ``docs`` has ``doc_id`` and ``text``; ``tokenizer`` is the content of a vocabulary file. Returns a
    row for each piece: ``doc_id``; ``start``, the tokens of its document before it; ``length``;
    ``ids``, as little-endian 32-bit numbers; ``doc_tokens``, the document's tokens with its end id;
    ``sequence_id``; and ``offset``, its place there. A null text counts as empty and has the end id
    alone. Repeated rows are packed each time; other columns are ignored. A sequence is to be
    padded to ``size`` unless its length is a power of two.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    kind = docs.select("doc_id").schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Tasks number their sequences in ranges of their own.
        stream = _Stream(_loaded(shared.value), size, end_id, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                stream.add(part.column(0), part.column(1).to_pylist())
                if stream.waiting >= HELD:
                    yield from stream.cut(last=False)
        yield from stream.cut(last=True)

    columns = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {columns}")
