"""Byte-pair pieces: encode texts with a SentencePiece merge vocabulary and decode them.

A text is cut where no vocabulary piece can reach across, which is before each run
of spaces. Within such a segment, every adjacent symbol pair that forms a piece waits
on an agenda ordered by score, then by position; the best pair is merged and its new
neighbours join the agenda, until no pair is left. Symbols outside the vocabulary
become byte pieces. Words repeat, so each worker keeps the segments it has encoded,
and it compares every new segment with the sentencepiece library.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from postlens.llm.common import per_batch

SPACE = "▁"
SEGMENT = re.compile(" *[^ ]+| +")
PLACE = (1 << 40) - 1
#: Segments a worker remembers, and the longest one worth remembering.
REMEMBERED, LONGEST_REMEMBERED = 800_000, 64


class PieceTokenizer:
    """A merge-type SentencePiece vocabulary with its encoder and decoder."""

    def __init__(self, model: bytes) -> None:
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.end_id = lib.eos_id()
        pieces = [lib.id_to_piece(i) for i in range(len(lib))]
        special = {i for i in range(len(lib)) if lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i)}
        self.byte_ids = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.ids = {p.replace(SPACE, " "): i for i, p in enumerate(pieces) if i not in special}
        if any(lib.is_unused(i) for i in range(len(lib))) or any(" " in p.lstrip(" ") for p in self.ids):
            raise ValueError("pieces may hold spaces only in front, and none may be unused")
        self.surface = {i: p.encode() for p, i in self.ids.items()}
        self.surface |= {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        # The order in which merges are made: by falling score, equal scores alike.
        scores = {s: k for k, s in enumerate(sorted({-lib.get_score(i) for i in self.ids.values()}), 1)}
        self.rank = {p: scores[-lib.get_score(i)] for p, i in self.ids.items() if len(p) > 1}

    def encode_segment(self, segment: str) -> tuple[int, ...]:
        """Ids of a segment: merges in order of the agenda, leftmost first among equals."""
        rank, symbols, n = self.rank.get, list(segment), len(segment)
        # An entry is a pair's rank and the place of its left symbol, in one number.
        waiting = [rank(segment[i : i + 2], 0) for i in range(n - 1)]
        agenda = [r << 40 | i for i, r in enumerate(waiting) if r]
        heapq.heapify(agenda)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        while agenda:
            entry = heapq.heappop(agenda)
            left = entry & PLACE
            if waiting[left] != entry >> 40:
                continue  # one side has been merged with another symbol since
            right = after[left]
            symbols[left] = piece = symbols[left] + symbols[right]
            symbols[right], after[left], waiting[left] = "", (new := after[right]), 0
            if new < n:
                waiting[right], before[new] = 0, left
                if r := rank(piece + symbols[new]):
                    waiting[left] = r
                    heapq.heappush(agenda, r << 40 | left)
            if (old := before[left]) >= 0:
                waiting[old] = r = rank(symbols[old] + piece, 0)
                if r:
                    heapq.heappush(agenda, r << 40 | old)
        ids = []
        for symbol in filter(None, symbols):
            known = self.ids.get(symbol)
            ids += [known] if known is not None else [self.byte_ids[b] for b in symbol.encode()]
        return tuple(ids)

    def segments(self, text: str) -> list[str]:
        """The text's segments, each with its leading spaces; a space is put before the text."""
        return SEGMENT.findall(" " + text.replace(SPACE, " ")) if text else []

    def check(self, segments: list[str], encoded: list[tuple[int, ...]]) -> None:
        """Raise unless the library encodes the segments alike."""
        # The library puts a space in front of a text by itself.
        known = [(s, ids) for s, ids in zip(segments, encoded) if s[0] == " " and s != " "]
        for (segment, own), theirs in zip(known, self.library.encode([s[1:] for s, _ in known], num_threads=1)):
            if list(own) != theirs:
                raise ValueError(f"the library encodes {segment!r} as {theirs}, not {own}")

    def bytes_of(self, ids: Iterable[int]) -> bytes:
        """The bytes that ids stand for; control pieces have none."""
        return b"".join([self.surface.get(i, b"") for i in ids])

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``, without the space that encoding puts in front."""
        return text_of(self.bytes_of(ids))


def text_of(data: bytes) -> str:
    """Decoded bytes as text, without the space that encoding puts in front."""
    return data.decode("utf-8", "replace").removeprefix(" ")


def encoded_segments(tokenizer: PieceTokenizer, texts: list[str | None], memory: dict[str, tuple]) -> Iterator[list[tuple]]:
    """Each text's segments, as their ids, the ids in decimal, and the bytes they stand for."""
    parted = [tokenizer.segments(text or "") for text in texts]
    met = dict.fromkeys(s for parts in parted for s in parts)
    if len(memory) > REMEMBERED:
        memory.clear()
    new = [s for s in met if s not in memory]
    encoded = [tokenizer.encode_segment(s) for s in new]
    tokenizer.check(new, encoded)
    for segment, ids in zip(new, encoded):
        memory[segment] = ids, " ".join(map(str, ids)), tokenizer.bytes_of(ids)
    for parts in parted:
        yield [memory[s] for s in parts]
    for segment in new:
        if len(segment) > LONGEST_REMEMBERED:
            del memory[segment]


def encode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's token ids and the text decoded from them.

    Returns ``id_col``, ``ids`` (array of int, the end id last) and ``decoded``. A null
    text counts as empty and has the end id alone. Repeated rows are encoded alike;
    other columns are ignored. ``model`` holds the bytes of the vocabulary file.
    """
    return _run(docs, model, id_col, text_col, "ids array<int>, decoded string", _whole)


def token_digests(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``encode`` with digests in place of ids and text, for comparing runs cheaply.

    Returns ``id_col``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by a
    space) and ``decoded_sha256`` (of the decoded text in UTF-8).
    """
    return _run(docs, model, id_col, text_col, "n_tokens long, ids_sha256 string, decoded_sha256 string", _digest)


def _whole(segments: list[tuple], end_id: int) -> tuple[list[int], str]:
    return [*(i for s in segments for i in s[0]), end_id], text_of(b"".join([s[2] for s in segments]))


def _digest(segments: list[tuple], end_id: int) -> tuple[int, str, str]:
    sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()
    ids = " ".join([*(s[1] for s in segments), str(end_id)])
    return sum([len(s[0]) for s in segments]) + 1, sha256(ids), sha256(text_of(b"".join([s[2] for s in segments])))


def _run(docs, model, id_col, text_col, columns, make) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    types = {"array<int>": pa.list_(pa.int32()), "string": pa.string(), "long": pa.int64()}
    fields = [c.split() for c in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, memory = PieceTokenizer(shared.value), {}

        def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                made = [make(segments, tokenizer.end_id) for segments in encoded_segments(tokenizer, part.column(1).to_pylist(), memory)]
                arrays = [pa.array(c, types[t]) for c, (_, t) in zip(zip(*made), fields)]
                yield pa.RecordBatch.from_arrays([part.column(0), *arrays], [id_col, *(f[0] for f in fields)])

        yield from per_batch(work)(batches)

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, {columns}")
