"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where more than half of the document's shingle hashes have
it. Two fingerprints that differ in at most ``r`` bits agree on one at least of any
``r + 1`` groups of bits, so fingerprints are dealt out by each group in turn. Within a
partition they are compared tile by tile, exactly, in numpy; sorted by their number of
set bits, most tile pairs beyond the radius are never looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import checkpoint, per_batch
from postlens.llm.components import connected_components, merged_pairs

#: Fingerprints on each side of a tile.
TILE = 256
SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, ASCII letters in lower case."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, span = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: len(words) - span].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, (ends[span - 1 :] - 1).tolist())]
    bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint``, the 64 bits as a signed long, of every row."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(made.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(per_batch(run), "doc_id long, fingerprint long")


def close_pairs(prints: np.ndarray, keys: np.ndarray, ones: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of fingerprints that differ in at most ``max_bits``, for every pair with equal keys.

    The rows are sorted by key, then by number of set bits.
    """
    found_left, found_right = [], []
    for i in range(0, len(prints), TILE):
        last = min(i + TILE, len(prints)) - 1
        for j in range(i, len(prints), TILE):
            # Later tiles share only the last key of this one, and hold ever more set bits.
            if j > i and (keys[j] != keys[last] or ones[j] - ones[last] > max_bits):
                break
            apart = np.bitwise_count(prints[i : last + 1, None] ^ prints[None, j : j + TILE])
            left, right = np.nonzero(apart <= max_bits)
            ahead = left + i < right + j
            found_left.append(left[ahead] + i)
            found_right.append(right[ahead] + j)
    none = [np.empty(0, dtype=np.int64)]
    return np.concatenate(found_left or none), np.concatenate(found_right or none)


def similar_fingerprints(classes: DataFrame, max_bits: int, groups: int | None = None) -> DataFrame:
    """Links between the ids of similar fingerprints.

    ``classes`` has distinct ``fingerprint`` values, each with an ``id``. Returns ``a`` and
    ``b``, enough of the links to connect all that are connected. The 64 bits are cut into
    ``groups`` (``max_bits + 1`` unless given); two similar fingerprints agree on all but
    ``max_bits`` of them, and are compared where they do. More groups make smaller
    partitions of more rows, for billions of fingerprints.
    """
    groups = groups or max_bits + 1
    edges = [64 * g // groups for g in range(groups + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(parts, groups - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = classes.select(
        F.explode(F.array(*[F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)])).alias("key"),
        F.bit_count("fingerprint").alias("ones"), "fingerprint", "id",
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is None or not rows.num_rows:
            return
        key, ones, prints, ids = (rows.column(c).to_numpy() for c in range(4))
        left, right = close_pairs(prints.view(np.uint64), key, ones, max_bits)
        first = merged_pairs(len(ids), left, right)
        linked = np.nonzero(first != np.arange(len(ids)))[0]
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[first[linked]])], ["a", "b"])

    return keyed.repartition("key").sortWithinPartitions("key", "ones").mapInArrow(compare, "a long, b long").where("a != b")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Every document with its fingerprint and its group of near copies.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``fingerprint`` (16 lower-case
    hex digits) and ``component_id``, the smallest ``doc_id`` reachable over fingerprints that
    differ in at most ``max_bits`` bits. A text of fewer words than a shingle is one shingle;
    null texts and texts without a word have fingerprint zero and are linked like any other.
    Repeated rows are one group; other columns are ignored.
    """
    prints = checkpoint(fingerprints(docs, shingle_words))
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    groups = connected_components(similar_fingerprints(classes, max_bits))
    classes = classes.join(groups, classes["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(classes, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
