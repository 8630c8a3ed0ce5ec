"""Remove passages that stand earlier in the corpus, byte for byte.

The index is a family of suffix arrays. Arrays hold suffixes by a hash of the bytes that
must match, so equal beginnings stand together and no text is kept in them. Suffixes arrive
in the order of the corpus, batch by batch. Each batch is sorted into an array of its own and
merge-scanned against the arrays before it: what is found there has an earlier copy. Arrays of
like size are then merged, so there are only ever a logarithmic number of them. Spark deals
suffixes out by content; every partition keeps its own family.

Not every suffix is dealt out. Suffixes that follow each other and share a rare 32-byte seed
within their first bytes form a run, and the first pass indexes whole runs, one for some 35
bytes. Only runs whose seed occurs elsewhere in other surroundings, as at the edges of a
copied passage, are then indexed suffix by suffix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import checkpoint, per_batch

#: Bytes that must match, bytes of a seed, and suffixes hashed at a time.
MATCH, SEED, SLICE = 100, 32, 1 << 20
#: Runs with one seed beyond which their suffixes are dealt out one by one.
CROWDED = 2_000
BASE = 0x9E3779B97F4A7C15
RUN = "key long, span long, doc_id long, start long, length long, known boolean"
FOUND = "doc_id long, start long, length long, seed long, open boolean, crowded boolean"


@cache
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value for each byte, and the powers of the base and of its inverse."""
    values = np.random.default_rng(7).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    size = SLICE + MATCH + 1
    power = lambda base: np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size, base, np.uint64)]))
    return values, power(BASE), power(pow(BASE, -1, 1 << 64))


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Hasher:
    """Hashes of any stretch of up to ``SLICE + MATCH`` bytes, equal for equal bytes."""

    def __init__(self, data: np.ndarray) -> None:
        values, powers, self.inverse = _powers()
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values[data] * powers[: len(data)], out=self.sums[1:])

    def all(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from every place on."""
        sums = self.sums
        return _scramble((sums[length:] - sums[:-length]) * self.inverse[: len(sums) - length])

    def at(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return _scramble((self.sums[starts + lengths] - self.sums[starts]) * self.inverse[starts])


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[: len(x) - (width - span)], x[width - span :]) if span < width else x


class SuffixArrays:
    """The family of arrays: hashes of suffixes in order, with the place of the first of each."""

    def __init__(self) -> None:
        self.arrays: list[tuple[np.ndarray, ...]] = []

    def add(self, hashes: np.ndarray, *places: np.ndarray) -> np.ndarray:
        """Index a batch that follows all earlier ones; true where the same bytes stand earlier.

        The first two ``places`` say where a suffix stands. One that is given twice has no
        earlier copy in itself.
        """
        order = np.argsort(hashes, kind="stable")
        ordered = hashes[order]
        leads = np.append(True, ordered[1:] != ordered[:-1]) if len(order) else np.empty(0, bool)
        first = order[np.maximum.accumulate(np.where(leads, np.arange(len(order)), 0))]
        moved = lambda a, b: (places[0][a] != b[0]) | (places[1][a] != b[1])
        earlier = np.zeros(len(hashes), dtype=bool)
        earlier[order] = moved(order, [p[first] for p in places[:2]])
        new = np.zeros(len(hashes), dtype=bool)
        new[order] = leads
        for array in self.arrays:
            at = np.minimum(np.searchsorted(array[0], ordered), len(array[0]) - 1)
            hit = array[0][at] == ordered
            met = order[hit]
            earlier[met] = moved(met, [p[at[hit]] for p in array[1:3]])
            new[met] = False
        kept = order[new[order]]
        if len(kept):
            self.arrays.append((hashes[kept], *(p[kept] for p in places)))
            while len(self.arrays) > 1 and len(self.arrays[-2][0]) < 2 * len(self.arrays[-1][0]):
                self._merge()
        return earlier

    def _merge(self) -> None:
        b, a = self.arrays.pop(), self.arrays.pop()
        order = np.argsort(np.concatenate([a[0], b[0]]), kind="stable")
        self.arrays.append(tuple(np.concatenate([x, y])[order] for x, y in zip(a, b)))

    def merged(self) -> tuple[np.ndarray, ...] | None:
        """All arrays as one."""
        while len(self.arrays) > 1:
            self._merge()
        return self.arrays[0] if self.arrays else None


def _record(columns: str, *arrays: np.ndarray | list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], [c.split()[0] for c in columns.split(", ")])


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of suffixes in a batch of documents; repeated ones are ``known`` copies at once."""
    batch = batch.sort_by("doc_id")
    ids = batch.column(0).to_numpy(zero_copy_only=False)
    texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    for low in range(0, len(data) - MATCH + 1, SLICE):
        part = data[low : low + SLICE + MATCH - 1]
        hasher, n = Hasher(part), len(part) - MATCH + 1
        grams = hasher.all(SEED)
        seeds = _sliding_minimum(grams, MATCH - SEED + 1)
        inside = np.diff(np.clip(bounds, low, low + n))
        doc = np.repeat(np.arange(len(ids)), inside)
        place = np.nonzero(np.arange(low + MATCH, low + MATCH + n) <= bounds[doc + 1])[0]
        if not len(place):
            continue
        seed = seeds[place]
        # A run also ends where its seed does, if the next suffix has the same one anew.
        ends = (np.diff(place) != 1) | (seed[1:] != seed[:-1]) | (grams[place[:-1]] == seed[:-1])
        begins = np.nonzero(np.append(True, ends))[0]
        start, length = place[begins], np.diff(np.append(begins, len(place)))
        span, at = hasher.at(start, length + MATCH - 1), doc[start]
        where = (ids[at], start + low - bounds[at])
        known = SuffixArrays().add(span, *where)
        # Known copies need no comparison, so neighbours are joined and dealt out evenly.
        key = np.where(known, _scramble(span + (start + low).astype(np.uint64)), seed[begins])
        joined = np.append(False, known[1:] & known[:-1] & (start[1:] == start[:-1] + length[:-1]))
        leads = np.nonzero(~joined)[0]
        length = np.add.reduceat(length, leads)
        yield _record(RUN, *(a[leads] for a in (_signed(key), _signed(span), *where)), length, known[leads])


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs with an earlier copy, and ``open`` ones, which share their seed with different runs."""
    family = SuffixArrays()
    for batch in batches:
        key, span, doc, start, length = (batch.column(c).to_numpy() for c in range(5))
        known = batch.column(5).to_numpy(zero_copy_only=False).copy()
        fresh = np.nonzero(~known)[0]
        known[fresh] = family.add(span[fresh], doc[fresh], start[fresh], length[fresh], key[fresh])
        if known.any():
            no = np.zeros(known.sum(), dtype=bool)
            yield _record(FOUND, doc[known], start[known], length[known], key[known], no, no)
    if (rows := family.merged()) is not None:
        _, doc, start, length, seed = rows
        _, inverse, count = np.unique(seed, return_inverse=True, return_counts=True)
        count = count[inverse]
        shared = count > 1
        if shared.any():
            yield _record(FOUND, doc[shared], start[shared], length[shared], seed[shared], shared[shared], count[shared] > CROWDED)


PIECE = "key long, doc_id long, start long, bytes binary, length long"


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The bytes of open runs. Crowded ones are cut into suffixes, dealt out by content.

    A suffix met before in the batch is passed on as a copy, without bytes.
    """
    batch = batch.select(["doc_id", "text", "_runs"]).sort_by("doc_id")
    texts = batch.column(1).cast(pa.binary())
    family, rows = SuffixArrays(), []
    for doc, text, runs in zip(batch.column(0).to_pylist(), texts, batch.column(2).to_pylist()):
        if runs is None:
            continue
        text = text.as_py()
        for run in runs:
            start, n = run["start"], run["length"]
            piece = text[start : start + n + MATCH - 1]
            if not run["crowded"]:
                rows.append((run["seed"], doc, start, piece, n))
                continue
            for low in range(0, n, SLICE):
                hashes = Hasher(np.frombuffer(piece[low : low + SLICE + MATCH - 1], dtype=np.uint8)).all(MATCH)
                places = np.arange(start + low, start + low + len(hashes))
                copies = family.add(hashes, np.full(len(hashes), doc), places)
                for key, place, copy in zip(_signed(hashes).tolist(), places.tolist(), copies.tolist()):
                    rows.append((key ^ doc if copy else key, doc, place, None if copy else text[place : place + MATCH], 1))
        if len(rows) >= 20_000:
            yield _piece_record(rows)
            rows = []
    if rows:
        yield _piece_record(rows)


def _piece_record(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], [c.split()[0] for c in PIECE.split(", ")])


def _compare_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of suffixes in the pieces that have an earlier copy."""
    family = SuffixArrays()
    for batch in batches:
        doc, start, length = (batch.column(c).to_numpy() for c in (1, 2, 4))
        pieces = batch.column(3).to_pylist()
        whole = np.array([p is None for p in pieces])
        if whole.any():
            yield _record("doc_id long, start long, length long", doc[whole], start[whole], length[whole])
        rest = np.nonzero(~whole)[0]
        low = 0
        while low < len(rest):
            # As many pieces as fit into a slice; a longer piece is cut.
            sizes = np.cumsum([len(pieces[i]) for i in rest[low : low + SLICE // MATCH]])
            high = low + max(1, int(np.searchsorted(sizes, SLICE, side="right")))
            chosen = rest[low:high]
            yield from _compare_bytes(family, doc[chosen], start[chosen], [pieces[i] for i in chosen])
            low = high


def _compare_bytes(family: SuffixArrays, doc: np.ndarray, start: np.ndarray, pieces: list[bytes]) -> Iterator[pa.RecordBatch]:
    data, bounds = np.frombuffer(b"".join(pieces), dtype=np.uint8), np.cumsum([0, *map(len, pieces)])
    for low in range(0, len(data) - MATCH + 1, SLICE):
        part = data[low : low + SLICE + MATCH - 1]
        n = len(part) - MATCH + 1
        of = np.repeat(np.arange(len(pieces)), np.diff(np.clip(bounds, low, low + n)))
        place = np.nonzero(np.arange(low + MATCH, low + MATCH + n) <= bounds[of + 1])[0]
        of = of[place]
        where = start[of] + place + low - bounds[of]
        copies = np.nonzero(family.add(Hasher(part).all(MATCH)[place], doc[of], where))[0]
        if len(copies):
            begins = np.nonzero(np.append(True, (np.diff(copies) != 1) | (np.diff(of[copies]) != 0)))[0]
            yield _record("doc_id long, start long, length long", doc[of[copies[begins]]], where[copies[begins]], np.diff(np.append(begins, len(copies))))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Where the ``MATCH`` bytes from a place on also start earlier in the corpus.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``start`` and ``length``: each of the
    ``length`` places from ``start`` on, counted in UTF-8 bytes, begins such a repetition.
    """
    in_order = lambda rows: rows.repartition("key").sortWithinPartitions("doc_id", "start")
    runs = docs.select("doc_id", "text").mapInArrow(per_batch(_runs), RUN)
    found = checkpoint(in_order(runs).mapInArrow(_compare_runs, FOUND))
    opened = found.where("open").groupBy("doc_id").agg(F.collect_set(F.struct("start", "length", "seed", "crowded")).alias("_runs"))
    # A left join of all columns, like the one that cuts the texts later, so that both read
    # one shuffle of them.
    pieces = docs.join(opened, "doc_id", "left").mapInArrow(per_batch(_pieces), PIECE)
    edges = in_order(pieces).mapInArrow(_compare_pieces, "doc_id long, start long, length long")
    return found.where("not open").select("doc_id", "start", "length").unionAll(edges)


def without_stretches(text: bytes, stretches: list[dict] | None) -> tuple[bytes, int]:
    """The text without every byte that a repetition covers, and the number of gaps."""
    if not stretches:
        return text, 0
    kept, at, gaps = [], 0, 0
    end = -1
    for start, length in sorted((s["start"], s["length"]) for s in stretches):
        if start > end:
            kept.append(text[at:start])
            gaps += 1
        end = max(end, start + length + MATCH - 1)
        at = end
    return b"".join([*kept, text[at:]]), gaps


def _with_stretches(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_stretches``, those of ``repeated_stretches``."""
    stretches = repeated_stretches(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("_stretches"))
    return docs.join(stretches, "doc_id", "left")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents without the passages that stand earlier in the corpus.

    ``docs`` has ``doc_id`` and ``text``. A passage is any 100 bytes that also start earlier, in
    a document of smaller ``doc_id`` or earlier in the same one; passages may overlap, and are
    judged on the texts as given. Returns ``docs`` with its columns and the remaining ``text``. A
    character cut in two goes whole; a null text stays null. Repeated rows are one document, and
    each gets its text. No column may be named ``_runs`` or ``_stretches``.
    """

    names = docs.columns

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, stretches = batch.column("text").cast(pa.binary()), batch.column("_stretches")
        rest = [t.as_py() if t.as_py() is None else without_stretches(t.as_py(), s.as_py())[0].decode("utf-8", "ignore") for t, s in zip(texts, stretches)]
        columns = [pa.array(rest, pa.string()) if c == "text" else batch.column(c) for c in names]
        return pa.RecordBatch.from_arrays(columns, names)

    return _with_stretches(docs).mapInArrow(per_batch(cut), docs.schema)


def repeat_digests(docs: DataFrame) -> DataFrame:
    """What ``remove_repeats`` takes out of each document, in numbers.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken stretches of removed bytes)
    and ``kept_sha256`` of the bytes left. A null text counts as empty.
    """

    def digest(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = []
        for text, stretches in zip(batch.column("text").cast(pa.binary()), batch.column("_stretches")):
            kept, gaps = without_stretches(text := text.as_py() or b"", stretches.as_py())
            made.append((len(text), len(text) - len(kept), gaps, hashlib.sha256(kept).hexdigest()))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*made))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return _with_stretches(docs.select("doc_id", "text")).mapInArrow(
        per_batch(digest), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
