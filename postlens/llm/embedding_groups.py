"""Groups of near-duplicate vectors, found in sorted projection passes.

In each pass every vector gets a key of random hashes, the signs of its projections on
random directions, one after the other. Sorted by key, similar vectors stand close together,
so each is compared with a bounded window of neighbours; pairs that reach the threshold join
their groups. Equal vectors take part as one, so copies don't fill the window. Passes go on, in
rounds, until a whole round joins no groups. Within a group, links are then counted exactly. All vectors within half the
threshold's angle of the group's mean are linked to each other, which settles most of a large
group without comparing its pairs; only the others are compared with every member, in tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import checkpoint, per_batch
from postlens.llm.components import connected_components, merged_pairs

#: Passes in a round; neighbours compared on each side; hashes in a key.
PASSES, WINDOW, HASHES = 16, 32, 62
#: Vectors on a side of a tile when links are counted.
TILE = 1024


def _rows(column: pa.Array) -> np.ndarray:
    """Vectors of one length, scaled to length 1, as the rows of a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = values.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that no square overflows
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors that can be compared: each id once, with its length ``size``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (
        vectors.select("vec_id", "embedding").where("embedding is not null").where(finite & F.exists("embedding", lambda x: x != 0))
        .dropDuplicates(["vec_id"]).withColumn("size", F.size("embedding"))
    )


def _keys(passes: range):
    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = batch.column(2).to_numpy()
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            rows = _rows(part.column(1))
            for k in passes:
                directions = np.random.default_rng([k, size]).standard_normal((int(size), HASHES))
                key = (rows @ directions > 0) @ (1 << np.arange(HASHES - 1, -1, -1, dtype=np.int64))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.full(len(key), k, np.int32)), pa.array(key)], [*part.schema.names, "pass", "key"])

    return per_batch(run)


def _neighbour_links(threshold: float):
    """Links between neighbours in sorted rows; each batch starts with the end of the one before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            rows = pa.Table.from_batches([tail, batch] if tail is not None else [batch]).combine_chunks().to_batches()[0] if batch.num_rows else None
            if rows is None:
                continue
            tail = rows.slice(max(0, rows.num_rows - WINDOW))
            ids, sizes, passes = (rows.column(c).to_numpy() for c in (0, 2, 3))
            left, right = [], []
            for size in np.unique(sizes):
                at = np.nonzero(sizes == size)[0]
                units = _rows(rows.column(1).take(pa.array(at)))
                for step in range(1, min(WINDOW, len(at) - 1) + 1):
                    close = np.einsum("ij,ij->i", units[:-step], units[step:]) >= threshold
                    close &= passes[at[:-step]] == passes[at[step:]]
                    left.append(at[:-step][close])
                    right.append(at[step:][close])
            if left:
                first = merged_pairs(len(ids), np.concatenate(left), np.concatenate(right))
                linked = np.nonzero(first != np.arange(len(ids)))[0]
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[first[linked]])], ["a", "b"])

    return run


def _near_centre(threshold: float):
    """Whether each vector lies within half the threshold's angle of its group's mean."""
    half = math.cos(math.acos(threshold) / 2 - 1e-6)

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = batch.column(2).to_numpy()
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            near = np.einsum("ij,ij->i", _rows(part.column(1)), _rows(part.column(4))) >= half
            yield pa.RecordBatch.from_arrays([*part.columns[:4], pa.array(near)], ["vec_id", "embedding", "size", "component", "near"])

    return per_batch(run)


def _tile_links(threshold: float):
    """Counts of links in each tile, of outer vectors with all members."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0] if sum(b.num_rows for b in held) else None
            if rows is None:
                continue
            tile = rows.column(0).to_numpy()
            last = int(np.searchsorted(tile, tile[-1]))  # the last tile may go on in the next batch
            if last:
                yield from _count(rows.slice(0, last), threshold)
            held = [rows.slice(last)]
        if held and held[0].num_rows:
            yield from _count(held[0], threshold)

    return run


def _count(rows: pa.RecordBatch, threshold: float) -> Iterator[pa.RecordBatch]:
    tile, ids = rows.column(0).to_numpy(), rows.column(1).to_numpy()
    outer, near = (rows.column(c).to_numpy(zero_copy_only=False) for c in (3, 4))
    units = _rows(rows.column(2))
    links = np.zeros(len(ids), dtype=np.int64)
    bounds = np.append(np.nonzero(np.append(True, np.diff(tile) != 0))[0], len(tile))
    for low, high in zip(bounds, bounds[1:]):
        a, b = low + np.nonzero(outer[low:high])[0], low + np.nonzero(~outer[low:high])[0]
        linked = (units[a] @ units[b].T >= threshold) & (ids[a][:, None] != ids[b][None, :])
        links[a] += linked.sum(axis=1)
        links[b] += linked.sum(axis=0) * near[b]
    some = np.nonzero(links)[0]
    yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some])], ["vec_id", "links"])


def _links(members: DataFrame, threshold: float) -> DataFrame:
    """``vec_id`` and ``links``, to be added up, of the members of groups."""
    as_vector = array_to_vector(F.col("embedding").cast("array<double>"))
    centres = members.groupBy("component").agg(vector_to_array(Summarizer.mean(as_vector)).alias("centre"))
    placed = checkpoint(members.join(centres, "component").select("vec_id", "embedding", "size", "component", "centre").mapInArrow(
        _near_centre(threshold), f"vec_id long, embedding {members.schema['embedding'].dataType.simpleString()}, size int, component long, near boolean"
    ))
    groups = placed.groupBy("component").agg(F.count_if("near").alias("inner"), F.count("*").alias("members"))
    within = placed.where("near").join(groups, "component").select("vec_id", (F.col("inner") - 1).alias("links"))
    # Outer vectors meet every member: both are dealt to tiles, a row and a column each.
    sides = placed.join(groups.where("inner < members"), "component").select(
        "*", F.ceil((F.col("members") - F.col("inner")) / TILE).alias("rows"), F.ceil(F.col("members") / TILE).alias("columns")
    )
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    outer = sides.where("not near").select("*", place("rows").alias("row"), every("columns").alias("column"), F.lit(True).alias("outer"))
    inner = sides.select("*", every("rows").alias("row"), place("columns").alias("column"), F.lit(False).alias("outer"))
    tiles = outer.unionAll(inner).select(F.xxhash64("component", "row", "column").alias("tile"), "vec_id", "embedding", "outer", "near")
    return within.unionAll(tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(_tile_links(threshold), "vec_id long, links long"))


def _with_first(usable: DataFrame) -> DataFrame:
    """``usable`` with ``first``, the smallest id of an equal vector, and ``copies``, how many are equal."""
    # Two hashes of 64 bits with different seeds stand for the vector.
    hashed = usable.withColumns({"hash": F.xxhash64("embedding"), "other_hash": F.xxhash64(F.lit(1), "embedding")})
    equal = hashed.groupBy("hash", "other_hash").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    return checkpoint(hashed.join(equal, ["hash", "other_hash"]).drop("hash", "other_hash"))


def _groups(distinct: DataFrame, threshold: float, passes: int) -> DataFrame:
    """``node`` and ``component`` of all vectors linked to another."""
    kind = distinct.schema["embedding"].dataType.simpleString()
    groups, done = None, 0
    while True:
        keyed = distinct.mapInArrow(_keys(range(done, done + passes)), f"vec_id long, embedding {kind}, size int, pass int, key long")
        passed = keyed.repartitionByRange("pass", "key").sortWithinPartitions("pass", "key")
        links = passed.mapInArrow(_neighbour_links(threshold), "a long, b long").distinct()
        if groups is not None:
            for end in ("a", "b"):
                group = groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group"))
                links = links.join(group, end, "left").withColumn(end, F.coalesce(f"{end}_group", end)).drop(f"{end}_group")
            links = links.where("a != b").distinct()
        links = checkpoint(links)
        if links.isEmpty():
            return links.toDF("node", "component") if groups is None else groups
        groups = connected_components(links if groups is None else links.union(groups))
        done += passes


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, passes: int = PASSES) -> DataFrame:
    """Every vector with its number of links and its group.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of numbers. Two vectors of equal length
    are linked if their cosine, in double precision, is ``threshold`` or more. Returns ``vec_id``;
    ``n_links``, the other vectors linked directly; ``component_id``, the smallest ``vec_id`` reachable
    over links; and ``kept``, true for that one. A vector that is null, zero, or holds a null or
    non-finite number links with nothing. Rows with equal ``vec_id`` are one vector; other columns
    are ignored. The search ends after ``passes`` passes in a row that join no groups.
    """
    usable = _with_first(_usable(vectors))
    found = _groups(usable.where("vec_id = first").select("vec_id", "embedding", "size"), threshold, passes)
    members = usable.join(found.withColumnRenamed("node", "first"), "first", "left").withColumn(
        "component", F.coalesce("component", F.when(F.col("copies") > 1, F.col("first")))
    )
    members = members.where("component is not null").select("vec_id", "embedding", "size", "component")
    groups = members.select("vec_id", "component")
    links = _links(members, threshold).groupBy("vec_id").agg(F.sum("links").alias("links"))
    return (
        vectors.select("vec_id").distinct().join(groups, "vec_id", "left").join(links, "vec_id", "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
