"""Mine hard negatives: rows of another label that score almost as high as an anchor's positives.

A multiway tree parts the vectors. Every node has some split points, and a vector belongs to the
nearest one's subtree. The node also stores, for each split point and each sibling's subtree, the range
of distances between them. A search for scores within a window is one for distances within a ring
around the anchor; subtrees whose ranges can't meet the ring are passed over. Leaves that remain are
compared in full, so results are exact.

Inner products become distances by giving each vector one more entry that brings all of them to
the same length; an anchor's own is 0. The tree's split points come from a bounded sample, but all
vectors are routed to leaves and measured for the ranges. Each search first looks at the anchor's own leaf,
which narrows the window for the search of all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.common import checkpoint, per_batch

#: Vectors that split points are chosen from; split points of a node; vectors of a leaf, on average.
SAMPLE, SPLITS, LEAF_ROWS = 8_192, 8, 1_000
#: Vectors and anchors compared in one task at a time.
TILE_ROWS, TILE_ANCHORS = 4_000, 2_000
#: Squared lengths from here on would let scores outgrow a long.
LONGEST = 1e16
LEAST, MOST = -(2**62), 2**62


@dataclass
class Tree:
    """Split points of every node, and the distances from each to the rows of each subtree."""

    length: float  # that all vectors are brought to
    points: list[np.ndarray] = field(default_factory=list)
    children: list[np.ndarray] = field(default_factory=list)  # of nodes; leaves count down from -1
    near: np.ndarray | None = None
    far: np.ndarray | None = None
    leaves: int = 0
    root: int = 0

    def levelled(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.length**2 - np.square(vectors).sum(axis=1), 0)
        return np.column_stack([vectors, np.sqrt(rest)])

    def grow(self, sample: np.ndarray, leaf_size: float, rng: np.random.Generator) -> int:
        """Build the subtree of ``sample``; returns its number."""
        if len(sample) > leaf_size:
            # Split points lie far apart, among a few candidates, so that outliers don't take them all.
            candidates = sample[rng.choice(len(sample), min(len(sample), 3 * SPLITS), replace=False)]
            chosen, gap = [0], _distances(candidates, candidates[:1])[:, 0]
            while len(chosen) < SPLITS and gap.max() > self.slack:
                chosen.append(int(gap.argmax()))
                gap = np.minimum(gap, _distances(candidates, candidates[chosen[-1:]])[:, 0])
            if len(chosen) > 1:
                node, points = len(self.points), candidates[chosen]
                self.points.append(points)
                self.children.append(np.zeros(len(points), np.int64))
                side = _distances(sample, points).argmin(axis=1)
                for k in range(len(points)):
                    self.children[node][k] = self.grow(sample[side == k], leaf_size, rng)
                return node
        self.leaves += 1
        return -self.leaves

    @property
    def slack(self) -> float:
        """More than any rounding error of a distance."""
        return 1e-6 * self.length + 1e-9

    def route(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's leaf, and the ranges of distances met on the way."""
        x, leaf = self.levelled(vectors), np.full(len(vectors), self.root)
        near = np.full((len(self.points), SPLITS, SPLITS), np.inf)
        far = -near
        waiting = [(self.root, np.arange(len(x)))] if self.root >= 0 else []
        while waiting:
            node, rows = waiting.pop()
            away = _distances(x[rows], self.points[node])
            side = away.argmin(axis=1)
            for k in np.unique(side):
                mine, child = rows[side == k], self.children[node][k]
                near[node, : away.shape[1], k] = away[side == k].min(axis=0)
                far[node, : away.shape[1], k] = away[side == k].max(axis=0)
                leaf[mine] = child
                if child >= 0:
                    waiting.append((child, mine))
        return leaf, near, far

    def search(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of an anchor and a leaf that may hold a score within any of its windows."""
        q = np.column_stack([anchors, np.zeros(len(anchors))])
        both = np.square(anchors).sum(axis=1)[:, None] + self.length**2
        ring = [np.sqrt(np.maximum(both - 2.0 * s, 0)) + d for s, d in ((high, -self.slack), (low, self.slack))]
        found = [(np.arange(len(q)), np.full(len(q), self.root))] if self.root < 0 else []
        waiting = [(self.root, np.arange(len(q)))] if self.root >= 0 else []
        while waiting:
            node, rows = waiting.pop()
            away = _distances(q[rows], self.points[node])[:, :, None]
            near, far = (r[node, : away.shape[1], : away.shape[1]] for r in (self.near, self.far))
            least = np.maximum(near - away, away - far).max(axis=1)[:, :, None]
            most = (away + far).min(axis=1)[:, :, None]
            met = ((least <= ring[1][rows, None]) & (most >= ring[0][rows, None]) & (low <= high)[rows, None]).any(axis=2)
            for k, child in enumerate(self.children[node]):
                mine = rows[met[:, k]]
                if len(mine) and child >= 0:
                    waiting.append((child, mine))
                elif len(mine):
                    found.append((mine, np.full(len(mine), child)))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = np.square(a).sum(axis=1)[:, None] + np.square(b).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _windows(column: pa.Array | pa.ChunkedArray, fill: int) -> np.ndarray:
    """Lists as rows of a matrix, filled up with ``fill``."""
    lists = column.to_pylist()
    width = max(map(len, lists))
    return np.array([[*x, *[fill] * (width - len(x))] for x in lists], dtype=np.int64)


def build_tree(rows: DataFrame, leaf_rows: int) -> Tree:
    """A tree over ``vector`` of all ``rows``."""
    n, longest = rows.agg(F.count("*"), F.max("square")).first()
    share = F.shiftrightunsigned(F.xxhash64("vec_id"), 1) / 2.0**63 < SAMPLE / max(n, 1)
    sample = rows.where(share).select("vector").limit(2 * SAMPLE).toArrow().column(0)
    tree = Tree(float(np.sqrt(longest or 0.0)))
    if not len(sample):
        tree.leaves, tree.root = 1, -1
        return tree
    tree.root = tree.grow(tree.levelled(_matrix(sample).astype(np.float64)), max(8, leaf_rows * len(sample) / n), np.random.default_rng(0))
    if tree.root < 0:
        return tree
    shared = rows.sparkSession.sparkContext.broadcast(tree)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = np.full((len(shared.value.points), SPLITS, SPLITS), np.inf)
        far = -near
        for batch in batches:
            if batch.num_rows:
                _, a, b = shared.value.route(_matrix(batch.column(0)).astype(np.float64))
                near, far = np.minimum(near, a), np.maximum(far, b)
        met = np.nonzero(np.isfinite(near.ravel()))[0]
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(near.ravel()[met]), pa.array(far.ravel()[met])], ["place", "near", "far"])

    ranges = rows.select("vector").mapInArrow(measure, "place long, near double, far double")
    ranges = ranges.groupBy("place").agg(F.min("near").alias("near"), F.max("far").alias("far")).toPandas()
    tree.near, tree.far = (np.full(len(tree.points) * SPLITS**2, fill) for fill in (np.inf, -np.inf))
    tree.near[ranges["place"]], tree.far[ranges["place"]] = ranges["near"], ranges["far"]
    tree.near, tree.far = (r.reshape(-1, SPLITS, SPLITS) for r in (tree.near, tree.far))
    return tree


def _best_in_tile(k: int, same_label: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``k`` best vectors of a tile for each window of each anchor."""

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 4
        if rows.num_rows and anchors.num_rows:
            x, q = _matrix(rows["vector"]), _matrix(anchors["vector"])
            # Doubles multiply faster, and exactly while sums stay below 2^53.
            small = np.sqrt(float(np.square(x.astype(np.float64)).sum(1).max()) * float(np.square(q.astype(np.float64)).sum(1).max())) < 2**52
            scores = (q.astype(np.float64) @ x.T.astype(np.float64)).astype(np.int64) if small else q @ x.T
            ids, names = rows["vec_id"].to_numpy(), anchors["anchor_id"].to_numpy()
            fit = (anchors["label"].to_numpy()[:, None] == rows["label"].to_numpy()) == same_label
            fit &= names[:, None] != ids
            low, high = _windows(anchors["low"], 1), _windows(anchors["high"], 0)
            for slot in range(low.shape[1]):
                within = fit & (scores >= low[:, slot : slot + 1]) & (scores <= high[:, slot : slot + 1])
                if len(ids) > k:
                    met = np.where(within, scores, LEAST)
                    within &= met >= np.partition(met, len(ids) - k, axis=1)[:, len(ids) - k, None]
                a, b = np.nonzero(within)
                order = np.lexsort((ids[b], -scores[a, b], a))
                a, b = a[order], b[order]
                first = np.arange(len(a)) - np.searchsorted(a, a) < k  # places among those of the same anchor
                a, b = a[first], b[first]
                new = names[a], np.full(len(a), slot), ids[b], scores[a, b]
                found = [np.concatenate(both) for both in zip(found, new)]
        return pa.table(dict(zip(("anchor_id", "slot", "vec_id", "score"), map(pa.array, found))))

    return run


def _best(rows: DataFrame, anchors: DataFrame, tree: Tree, k: int, same_label: bool, own_leaf: bool) -> DataFrame:
    """The ``k`` best of ``rows`` within each window of ``anchors``: ``anchor_id``, ``slot``, ``vec_id``, ``score``, ``place``."""
    shared = rows.sparkSession.sparkContext.broadcast(tree)
    columns = ["anchor_id", "label", "vector", "low", "high"]

    def search(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            anchor, leaf = shared.value.search(_matrix(part.column(2)).astype(np.float64), _windows(part.column(3), 1), _windows(part.column(4), 0))
            yield pa.RecordBatch.from_arrays([*(c.take(pa.array(anchor)) for c in part.columns), pa.array(leaf)], [*columns, "leaf"])

    if own_leaf:
        sent = anchors.select(*columns, "leaf")
    else:
        kind = f"anchor_id long, label {anchors.schema['label'].dataType.simpleString()}, vector array<long>, low array<long>, high array<long>, leaf long"
        sent = checkpoint(anchors.select(*columns).mapInArrow(per_batch(search), kind))
    # A leaf's rows and anchors are dealt to tiles of bounded size. There are no more leaves than points in the sample.
    parts = lambda df, size, name: df.groupBy("leaf").agg(F.ceil(F.count("*") / size).alias(name))
    tiles = F.broadcast(parts(rows, TILE_ROWS, "across").join(parts(sent, TILE_ANCHORS, "down"), "leaf"))
    place = lambda column, n: F.pmod(F.xxhash64(column), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    left = rows.join(tiles, "leaf").select("vec_id", "label", "vector", "leaf", place("vec_id", "across").alias("row"), every("down").alias("column"))
    right = sent.join(tiles, "leaf").select(*columns, "leaf", every("across").alias("row"), place("anchor_id", "down").alias("column"))
    tile = ["leaf", "row", "column"]
    found = left.groupBy(*tile).cogroup(right.groupBy(*tile)).applyInArrow(_best_in_tile(k, same_label), "anchor_id long, slot long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def _narrowed(rows: DataFrame, anchors: DataFrame, tree: Tree, k: int, same_label: bool) -> DataFrame:
    """``anchors`` with windows that start at the ``k``-th best score of their own leaf."""
    reached = _best(rows, anchors, tree, k, same_label, own_leaf=True).where(F.col("place") == k)
    reached = reached.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("slot", "score"))).alias("reached"))
    low = F.transform("low", lambda x, i: F.greatest(x, F.try_element_at("reached", i.cast("long"))))
    return anchors.join(reached, "anchor_id", "left").withColumn("low", low).drop("reached")


def mine(
    vectors: DataFrame, is_anchor: F.Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, leaf_rows: int = LEAF_ROWS
) -> DataFrame:
    """The best-scoring negatives for each anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, an array of whole numbers; ``is_anchor`` picks the
    anchors among them. A score is a vector's inner product with the anchor; higher ones come first,
    ties by smaller ``vec_id``. An anchor's positives are its first ``positives`` other rows of the same label,
    and its negatives for a positive the first ``negatives`` rows of other labels that score from
    ``least`` to ``most`` percent of it. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null label or vector, a null entry, a length other than the most frequent one or
    entries too large for exact scores take no part. Rows with equal ``vec_id`` are one; other columns are ignored.
    """
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    whole = vectors.where("label is not null and vector is not null and size(vector) > 0").select("vec_id", "label", "vector", is_anchor.alias("anchor"))
    whole = whole.withColumn("square", square).where(F.col("square") < LONGEST).dropDuplicates(["vec_id"])
    usual = whole.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    whole = checkpoint(whole.where(F.size("vector") == (usual["size"] if usual else 0)))
    # Of equal vectors with one label, no result needs more than the first few; two hashes stand for the vector.
    # A task drops the rest before they are shuffled.
    alike = Window.partitionBy("label", F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")).orderBy("vec_id")
    rows = whole.withColumn("copy", F.row_number().over(alike)).where(F.col("copy") <= max(positives + 1, negatives)).drop("copy")
    rows = checkpoint(rows)
    tree = build_tree(rows, leaf_rows)
    shared = vectors.sparkSession.sparkContext.broadcast(tree)

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        leaf, *_ = shared.value.route(_matrix(batch.column(2)).astype(np.float64))
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], ["vec_id", "label", "vector", "leaf"])

    routed = lambda df: df.select("vec_id", "label", "vector").mapInArrow(
        per_batch(place), f"vec_id long, label {vectors.schema['label'].dataType.simpleString()}, vector array<long>, leaf long"
    )
    rows = checkpoint(routed(rows))
    anchors = checkpoint(routed(whole.where("anchor")).withColumnRenamed("vec_id", "anchor_id"))

    everything = anchors.withColumn("low", F.array(F.lit(LEAST))).withColumn("high", F.array(F.lit(MOST)))
    found = _best(rows, _narrowed(rows, everything, tree, positives, True), tree, positives, True, own_leaf=False)
    # Below 0, no score is both above one share of a positive's and below a greater one.
    found = checkpoint(found.where("score >= 0").select("anchor_id", "place", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    window = F.struct("place", F.expr(f"({least} * positive_score + 99) div 100").alias("low"), F.expr(f"({most} * positive_score) div 100").alias("high"))
    windows = found.groupBy("anchor_id").agg(F.array_sort(F.collect_list(window)).alias("windows"))
    asked = checkpoint(anchors.join(windows, "anchor_id").select("*", F.col("windows.low").alias("low"), F.col("windows.high").alias("high")).drop("windows"))
    hard = _best(rows, _narrowed(rows, asked, tree, negatives, False), tree, negatives, False, own_leaf=False)
    return hard.withColumnRenamed("place", "rank").join(found.withColumn("slot", F.col("place").cast("long") - 1), ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
