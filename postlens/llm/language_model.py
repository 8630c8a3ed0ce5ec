"""Score documents by how much more they resemble a target corpus than the whole.

Two models, one of the target documents and one of all, have the frequency of each word after
each other, for every pair of words in the corpus, and back off to single words where a pair is
rare. A document's score is the difference of its losses per token. Its own pairs don't count
for it: most pairs stand in one document only, and would just tell whether that is a target.

Pairs of the most frequent words are counted in memory, so none is hot in a shuffle. All others,
whose number grows with the corpus, are dealt out by pair, or by their second word if it is
rare, so that each task has every occurrence of what it counts. Words are told apart by 63-bit hashes.
The counts go back to where a document's other pairs are, packed by slices of the corpus: so the way back
takes a few bytes for each pair, however many tasks have counted a document's pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from postlens.llm.common import checkpoint, per_batch

#: Words whose pairs are counted in memory, and words whose frequencies every task holds.
CLASSES, FREQUENT = 1_000, 50_000
MOST_FREQUENT = 65_535  # numbers of 16 bits without 0
#: Weight of single-word frequencies in a pair's probability, in occurrences.
SMOOTHING = 20.0
#: Bytes of text that a task takes apart at once, and pairs that it counts at once.
SLICE, BUCKET = 4 << 20, 1_000_000
#: Bits that tell most documents apart from the target's before they are joined; 2 MB, however large the target is.
SLOTS = 1 << 24
END = 0  # stands for a text's end, which also precedes the next text's first word

#: A document's own row has the last columns, a row of pairs has the first; ``doc`` is a document's place in its slice of the corpus.
DEALT = pa.schema({
    "bucket": pa.int64(), "of_target": pa.bool_(), "slice": pa.int64(), "pairs": pa.binary(),
    "doc": pa.int32(), "doc_id": pa.int64(), "n": pa.int64(), "background_loss": pa.float64(), "other_loss": pa.float64(), "own_loss": pa.float64(),
})
COUNTED = pa.schema(list(DEALT)[2:])
SUMMED = pa.schema(list(DEALT)[5:])
#: Columns of packed pairs. Frequent words are numbered from 1 in 16 bits; 0 stands for the next of the rare words, which
#: have columns of their own.
ASKED = {"doc": np.uint16, "times": np.int32, "before": np.uint16, "word": np.uint16, "rare_before": np.int64, "rare_word": np.int64}
ANSWERED = {"doc": np.uint16, "times": np.int32, "word": np.uint16, "every": np.int32, "target": np.int32, "rare_every": np.int32, "rare_target": np.int32}


class Frequencies(NamedTuple):
    """Occurrences in all documents and in the target, in two rows, of frequent words and of the pairs among the first."""

    hashes: np.ndarray
    ranks: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    total: int


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``SLICE`` bytes of ``text``, or one longer text, and at most 16,384 rows."""
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // SLICE, prepend=0) + np.diff(np.arange(len(ends)) >> 14, prepend=0))
    for start, end in zip([0, *cuts], [*cuts, len(ends)]):
        if end > start:
            yield batch.slice(start, end - start)


def _sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words, then each occurrence's text and place among the hashes, with each text's end."""
    split = pc.ascii_split_whitespace(texts)
    words, owners = split.flatten(), pc.list_parent_indices(split)
    real = pc.greater(pc.binary_length(words), 0)
    coded, owners = words.filter(real).dictionary_encode(), owners.filter(real).to_numpy()
    hashes = [xxhash.xxh64_intdigest(w) >> 1 for w in coded.dictionary.cast(pa.binary()).to_pylist()]
    every = np.arange(len(texts))
    ends = np.searchsorted(owners, every, "right")
    return np.array([END, *hashes], dtype=np.int64), np.insert(owners, ends, every), np.insert(coded.indices.to_numpy().astype(np.int64) + 1, ends, 0)


def _packed(kinds: dict[str, type], **columns: np.ndarray) -> bytes:
    """The columns' lengths, then each column compressed apart."""
    codec, lengths = pa.Codec("zstd", compression_level=1), np.array([len(columns[name]) for name in kinds], dtype=np.int32)
    return lengths.tobytes() + b"".join(codec.compress(columns[name].astype(kind).tobytes(), asbytes=True) for name, kind in kinds.items() if len(columns[name]))


def _unpacked(kinds: dict[str, type], packed: pa.ChunkedArray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The columns of all rows together, and each row's number of pairs."""
    codec, head = pa.Codec("zstd"), 4 * len(kinds)
    found, sizes = {name: [np.zeros(0, dtype=kind)] for name, kind in kinds.items()}, []
    for row in packed:
        row = row.as_buffer()
        lengths = np.frombuffer(row, np.int32, len(kinds)).tolist()
        width = sum(n * np.dtype(kind).itemsize for n, kind in zip(lengths, kinds.values()))
        data, start = codec.decompress(row.slice(head), width) if width else b"", 0
        for n, (name, kind) in zip(lengths, kinds.items()):
            found[name].append(np.frombuffer(data, kind, n, start) if n else found[name][0])
            start += n * np.dtype(kind).itemsize
        sizes.append(lengths[0])
    return {name: np.concatenate(parts) for name, parts in found.items()}, np.array(sizes, dtype=np.int64)


def _ranks(hashes: np.ndarray, known: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The rank of each frequent word, and a negative number of its own for each other."""
    places = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[places] == hashes, ranks[places], ~hashes)


def _before(places: np.ndarray) -> np.ndarray:
    """The place of the word before each, or of a text's end."""
    return np.concatenate([[0], places[:-1]])


def _frequent_words(texts: DataFrame, n: int) -> list[Row]:
    """``word``, a hash, of up to ``n`` words, with every word that makes up over 2/n of the corpus, most frequent first.

    Only words that make up 1/n of some part of the corpus, or lead it, are counted, and only there.
    """

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in _slices(batch):
            hashes, _, words = _sequences(part["text"])
            counts = np.bincount(words, minlength=len(hashes))
            often = counts >= min(len(words) / n, counts.max())
            yield pa.RecordBatch.from_arrays([pa.array(hashes[often]), pa.array(counts[often])], ["word", "every"])

    found = texts.select("text").mapInArrow(per_batch(run), "word long, every long")
    return _most_frequent(checkpoint(found.groupBy("word").agg(F.sum("every").alias("every"))), n)


def _most_frequent(words: DataFrame, n: int) -> list[Row]:
    """The ``n`` rows with the most occurrences, however many tasks there are.

    Words are first counted by their number of occurrences, roughly; only those that can be among the
    ``n`` are then sorted, and by executors.
    """
    level = F.floor(F.log2("every") * 8)
    least, held = None, 0
    for row in words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        if held < n:
            least, held = row["level"], held + row["count"]
    return checkpoint(words.where(level >= F.lit(least)).orderBy(F.desc("every"), "word").limit(n)).collect()


def _frequencies(texts: DataFrame, target: DataFrame, top: list[Row], classes: int) -> Frequencies:
    """Exact occurrences of the words in ``top``, and of the pairs among its first ``classes``."""
    ranked = np.array([r["word"] for r in top], dtype=np.int64)
    ranks = np.argsort(ranked)
    known, width = ranked[ranks], min(classes, len(ranked))
    shared = texts.sparkSession.sparkContext.broadcast((known, ranks))
    size = width * width + len(ranked) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, dtype=np.int64)
        for part in (part for batch in batches if batch.num_rows for part in _slices(batch)):
            hashes, _, places = _sequences(part["text"])
            codes = _ranks(hashes, *shared.value)
            words, before = codes[places], codes[_before(places)]
            counts += np.bincount((before * width + words)[_in_memory(before, words, width)], minlength=size)
            counts += np.bincount(words[words >= 0] + width * width, minlength=size)
            counts[-1] += len(words)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["key", "times"])

    counts = np.zeros((2, size), dtype=np.int64)
    for row, chosen in zip(counts, (texts, target)):
        found = chosen.select("text").mapInArrow(run, "key long, times long").groupBy("key").agg(F.sum("times").alias("times")).toArrow()
        row[found["key"].to_numpy()] = found["times"].to_numpy()
    pairs, words = counts[:, : width * width], counts[:, width * width : -1]
    return Frequencies(known, ranks, words, pairs.reshape(2, width, width), int(counts[0, -1]))


def _in_memory(before: np.ndarray, words: np.ndarray, width: int) -> np.ndarray:
    return (words >= 0) & (words < width) & (before >= 0) & (before < width)


def _losses(times: np.ndarray, pairs: np.ndarray, words: np.ndarray, total: int) -> np.ndarray:
    """Each pair's part in its document's losses: by all documents, by the target, and by the target for one of its own.

    ``pairs`` and ``words`` have the occurrences of each pair and of its second word. A pair's loss has the
    occurrences of its first word too. Every word is once the second and once the first of a pair, so these
    are taken from the second.
    """
    # The last row is only used for documents of the target, whose pairs it never lacks.
    others = np.stack([pairs[0] - times, pairs[1], np.maximum(pairs[1] - times, 0)])
    return times * (np.log(words[[0, 1, 1]] + SMOOTHING) - np.log(others + SMOOTHING * words[0] / total))


def _unshared(times: np.ndarray) -> np.ndarray:
    """Occurrences of pairs that stand in no other document: in all documents, and in the target without this one."""
    return np.stack([times, np.zeros_like(times)])


def _deal(model: Broadcast[Frequencies], buckets: int, of_target: bool) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
    """Each document with its losses by frequent words, and the pairs to be counted by bucket; of the target, only these.

    Pairs that aren't counted in memory are taken to stand in no other document.
    """

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        known, ranks, singles, pairs, total = model.value
        width = pairs.shape[1]
        for part in _slices(batch):
            hashes, owners, places = _sequences(part["text"])
            size, n = len(hashes), 1 if of_target else part.num_rows
            keys, times = np.unique((places * size + _before(places)) * n + (0 if of_target else owners), return_counts=True)
            codes, doc = _ranks(hashes, known, ranks), keys % n
            word, before = codes[keys // n // size], codes[keys // n % size]
            held = _in_memory(before, word, width)
            first = 0
            if not of_target:
                numbers = part["number"].to_numpy()
                first = numbers[0]
                seen, frequent = _unshared(times), word >= 0
                seen[:, held] = pairs[:, before[held], word[held]]
                losses = _losses(times[frequent], seen[:, frequent], singles[:, word[frequent]], total)
                sums = dict(zip(SUMMED.names[2:], (np.bincount(doc[frequent], loss, n) for loss in losses)))
                yield _rows(DEALT, n, bucket=numbers % buckets, slice=np.full(n, first), doc=np.arange(n), doc_id=part["doc_id"], n=np.bincount(owners, minlength=n) - 1, **sums)

            # A rare word's pairs all go to one bucket, where the word is counted too.
            mixed = np.where(word < 0, word, before * 1_000_003 + word).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            bucket = np.where(held, -1, ((mixed >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64))
            order = np.lexsort((doc, bucket))[held.sum():]
            filled, starts = np.unique(bucket[order], return_index=True)
            packed = []
            for chosen in np.split(order, starts[1:]) if len(order) else []:
                v, w = before[chosen], word[chosen]
                packed.append(_packed(
                    ASKED, doc=doc[chosen], times=times[chosen], before=np.maximum(v + 1, 0), word=np.maximum(w + 1, 0), rare_before=v[v < 0], rare_word=w[w < 0],
                ))
            yield _rows(DEALT, len(filled), bucket=filled, slice=np.full(len(filled), first), of_target=np.full(len(filled), of_target), pairs=packed)

    return run


def _rows(schema: pa.Schema, rows: int, **columns: np.ndarray | pa.Array | list[bytes]) -> pa.RecordBatch:
    """``rows`` rows with the columns of ``schema``, null where not given."""
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in schema], schema=schema)


def _count(model: Broadcast[Frequencies]) -> Callable[[pa.Table], pa.Table]:
    """Counts a bucket's pairs and rare words, and returns the counts to each slice that has them; documents pass through.

    Pairs of frequent words that stand in one document only have been dealt with, so they aren't returned.
    """

    def run(table: pa.Table) -> pa.Table:
        singles = model.value.words
        documents, dealt = table.filter(pc.is_null(table["pairs"])), table.filter(pc.is_valid(table["pairs"]))
        whole = documents.select(COUNTED.names).cast(COUNTED)
        if not dealt.num_rows:
            return whole
        asked, sizes = _unpacked(ASKED, dealt["pairs"])
        before, word = (asked[name].astype(np.int64) - 1 for name in ("before", "word"))
        before[before < 0], word[word < 0] = asked["rare_before"], asked["rare_word"]
        of_target = np.repeat(dealt["of_target"].to_numpy(), sizes)
        order = np.lexsort((before, word))
        before, word, times, of_target = before[order], word[order], asked["times"][order].astype(np.int64), of_target[order]
        new_word = np.diff(word, prepend=word[0] - 1) != 0
        counts = np.stack([times * ~of_target, times * of_target])
        words, pairs = np.empty_like(counts), np.empty_like(counts)
        words[:, order] = np.where(word < 0, _totals(counts, new_word), singles[:, np.maximum(word, 0)])
        pairs[:, order] = _totals(counts, new_word | (np.diff(before, prepend=before[0]) != 0))
        shared = (pairs[0] != asked["times"]) | (asked["word"] == 0)
        slices, packed, ends = [], [], np.cumsum(sizes)
        for number, target, start, end in zip(dealt["slice"].to_pylist(), dealt["of_target"].to_pylist(), ends - sizes, ends):
            chosen = start + np.flatnonzero(shared[start:end])
            if len(chosen) and not target:
                every, of_wanted = pairs[:, chosen]
                rare_every, rare_target = words[:, chosen[asked["word"][chosen] == 0]]
                slices.append(number)
                packed.append(_packed(
                    ANSWERED, doc=asked["doc"][chosen], times=asked["times"][chosen], word=asked["word"][chosen],
                    every=every, target=of_wanted, rare_every=rare_every, rare_target=rare_target,
                ))
        return pa.concat_tables([whole, pa.Table.from_batches([_rows(COUNTED, len(slices), slice=slices, pairs=packed)])])

    return run


def _add(model: Broadcast[Frequencies]) -> Callable[[pa.Table], pa.Table]:
    """The documents of a slice with the losses by all their pairs."""

    def run(table: pa.Table) -> pa.Table:
        _, _, singles, _, total = model.value
        documents = table.filter(pc.is_null(table["pairs"])).sort_by("doc")
        found, _ = _unpacked(ANSWERED, table["pairs"].drop_null())
        times, word = found["times"].astype(np.int64), found["word"].astype(np.int64) - 1
        rare = word < 0
        words = singles[:, np.maximum(word, 0)]
        words[:, rare] = found["rare_every"], found["rare_target"]
        losses = _losses(times, np.stack([found["every"], found["target"]]).astype(np.int64), words, total)
        losses -= np.where(rare, 0, _losses(times, _unshared(times), words, total))
        sums = [documents[name].to_numpy() + np.bincount(found["doc"], loss, len(documents)) for name, loss in zip(SUMMED.names[2:], losses)]
        return pa.Table.from_arrays([documents["doc_id"], documents["n"], *map(pa.array, sums)], schema=SUMMED)

    return run


def _totals(counts: np.ndarray, new: np.ndarray) -> np.ndarray:
    """The sum of each run's counts, for each of its members; ``new`` is true where a run begins."""
    return np.add.reduceat(counts, np.flatnonzero(new), axis=1)[:, np.cumsum(new) - 1]


def _likely_in(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """``texts`` without most of those whose ``doc_id`` isn't in ``ids``, so that few are shuffled to be joined."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)) + 1
    bits = F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    blocks = np.zeros((SLOTS >> 15, 1 << 12), dtype=np.uint8)
    for row in ids.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("block")).agg(bits).collect():
        blocks[row["block"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    shared = texts.sparkSession.sparkContext.broadcast(blocks.ravel())

    @F.pandas_udf("boolean")
    def taken(slots: pd.Series) -> pd.Series:
        places = slots.to_numpy() - 1
        return pd.Series(shared.value[places >> 3] >> (places & 7) & 1 == 1)

    return texts.where(taken(slot))


def score(docs: DataFrame, target_ids: DataFrame, classes: int = CLASSES, frequent: int = FREQUENT) -> DataFrame:
    """Each document's loss per token under both models, and their difference.

    ``docs`` has ``doc_id`` and ``text``; ``target_ids`` has the ``doc_id`` of documents like those
    wanted. Returns ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score``, the
    background's loss less the target's: above 0 for documents that resemble the target more.
    Null texts and texts without a word have losses and score 0. Repeated rows are scored alike
    and count as often as they occur; other columns are ignored. ``classes`` and ``frequent`` only say
    which pairs and words are looked up in memory, and change no result.
    """
    texts = docs.select("doc_id", F.lower(F.coalesce("text", F.lit(""))).alias("text"), F.monotonically_increasing_id().alias("number"))
    # The target grows with the corpus, so it is never broadcast, however small it is here.
    wanted = target_ids.select("doc_id").distinct().hint("merge")
    target = checkpoint(_likely_in(texts.select("doc_id", "text"), wanted).join(wanted, "doc_id", "left_semi").select("text"))
    frequencies = _frequencies(texts, target, _frequent_words(texts, min(max(classes, frequent), MOST_FREQUENT)), classes)
    model = docs.sparkSession.sparkContext.broadcast(frequencies)
    buckets = int(frequencies.total - frequencies.pairs[0].sum()) // BUCKET + 1
    sums = "doc_id long, n long, background_loss double, other_loss double, own_loss double"
    counted = f"slice long, pairs binary, doc int, {sums}"
    deal = lambda rows, of_target: rows.mapInArrow(per_batch(_deal(model, buckets, of_target)), f"bucket long, of_target boolean, {counted}")
    parts = deal(texts, False).unionAll(deal(target, True)).groupBy("bucket").applyInArrow(_count(model), counted)
    summed = parts.groupBy("slice").applyInArrow(_add(model), sums)
    known = summed.join(wanted.withColumn("own", F.lit(True)), "doc_id", "left")
    per_token = lambda loss, name: F.coalesce(F.try_divide(loss, "n"), F.lit(0.0)).alias(name)
    return known.select(
        "doc_id", F.col("n").alias("n_tokens"), per_token(F.when(F.col("own"), F.col("own_loss")).otherwise(F.col("other_loss")), "target_loss"),
        per_token(F.col("background_loss"), "background_loss"),
    ).withColumn("score", F.col("background_loss") - F.col("target_loss"))
