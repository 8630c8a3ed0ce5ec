"""Whiten vectors along their leading principal components, found by Chebyshev-filtered subspace iteration.

The covariance matrix V is never built. Each step multiplies it with a narrow block Q, as the
sum of XᵀXQ over all blocks of centred vectors X, which Spark adds up. A Chebyshev polynomial of V
damps all directions whose eigenvalue lies below the block's smallest one; then the block is
made orthonormal (QR) and turned to its best approximations of eigenvectors (Rayleigh-Ritz).
This goes on until the residuals VQ - QE certify every wanted component to double precision.

Vectors hold whole numbers, so their mean is known exactly, and they are centred before anything is
multiplied: an offset common to all vectors costs no digits.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import checkpoint, per_batch

#: Largest residual of a certified component, as a share of the largest eigenvalue.
CERTIFIED = 2e-14
#: Most steps of a polynomial, how much more it may raise the first component than the last wanted
#: one (beyond that, rounding would drown the latter), and polynomials before the block is widened.
STEPS, UNEVEN, ROUNDS = 24, 1e11, 24
#: Eigenvalues below this share of the largest are rounding noise, and can't be whitened.
NOISE = 1e-11
LARGEST_LONG = 2**63 - 1


@dataclass
class Basis:
    """Means and leading components of the vectors a whitening was fitted on."""

    n: int
    sums: list[int]
    components: np.ndarray  # a column each
    eigenvalues: np.ndarray
    explained: np.ndarray  # shares of the total variance
    identity_error: float


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _exact(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """n * x - sums without rounding; Python's numbers step in where 64 bits are too few."""
    most = max(abs(int(x.max())), abs(int(x.min()))) * n + max(map(abs, sums))
    if most > LARGEST_LONG:
        return x.astype(object) * n - np.array(sums, dtype=object)
    return x * n - np.array(sums, dtype=np.int64)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of all rows that take part: those of the most frequent length, without nulls."""
    whole = vectors.select("vec_id", F.col("vector").cast("array<long>").alias("vector")).where("vector is not null and size(vector) > 0")
    whole = whole.where(~F.exists("vector", lambda x: x.isNull()))
    usual = whole.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(F.size("vector") == (usual["size"] if usual else 0))


def _sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors and the exact sum of each entry."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = _matrix(batch.column(0))
        places = np.arange(x.shape[1])
        # Halves of 32 bits, so that no sum overflows.
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (places, (x >> 32).sum(0), (x & 0xFFFFFFFF).sum(0), np.full(len(places), len(x)))], ["place", "high", "low", "n"])

    parts = vectors.select("vector").mapInArrow(per_batch(run), "place long, high long, low long, n long")
    whole = [F.sum(F.col(c).cast("decimal(28,0)")).alias(c) for c in ("high", "low", "n")]
    rows = parts.groupBy("place").agg(*whole).orderBy("place").collect()
    return int(rows[0]["n"]), [(int(r["high"]) << 32) + int(r["low"]) for r in rows]


def _blocks(vectors: DataFrame, n: int, sums: list[int]) -> DataFrame:
    """Centred vectors, many to a row, so that every later pass reads large blocks."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        centred = _exact(_matrix(batch.column(0)), n, sums).astype(np.float64) / n
        return pa.RecordBatch.from_arrays([pa.array([centred.tobytes()], pa.binary())], ["block"])

    return checkpoint(vectors.select("vector").mapInArrow(per_batch(run), "block binary"))


def _covariance_times(blocks: DataFrame, n: int) -> Callable[[np.ndarray], np.ndarray]:
    """A function that multiplies the covariance matrix with a narrow matrix, in one pass over the blocks."""

    def times(q: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(q.shape)
            for batch in batches:
                for block in batch.column(0):
                    x = np.frombuffer(block.as_buffer()).reshape(-1, len(q))
                    total += x.T @ (x @ q)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

        cells = blocks.mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
        made = np.zeros(q.size)
        made[cells["cell"]] = cells["value"]
        return made.reshape(q.shape) / n

    return times


def _damped(times: Callable, q: np.ndarray, cut: float, top: float, steps: int) -> np.ndarray:
    """A Chebyshev polynomial of the covariance matrix times ``q``: small on [0, cut], near 1 at ``top``."""
    half = cut / 2
    first = scale = half / (half - top)
    before, now = q, (times(q) - half * q) * (scale / half)
    for _ in range(steps - 1):
        new = 1 / (2 / first - scale)
        before, now = now, (times(now) - half * now) * (2 * new / half) - scale * new * before
        scale = new
    return now


def leading_components(times: Callable, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Eigenvalues, eigenvectors and their products with the matrix, for the ``wanted`` largest.

    The block has half as many columns again, whose only task is to keep the unwanted directions
    apart from the wanted ones. It is widened where the polynomials don't get there.
    """
    rng = np.random.default_rng(0)
    width, rounds = min(size, wanted + max(8, wanted // 2)), 0
    q = np.linalg.qr(rng.standard_normal((size, width)))[0]
    while True:
        product = times(q)
        inner = q.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, product = q @ turn, product @ turn
        top = max(values[0], 0.0)
        residual = np.linalg.norm(product - q * values, axis=0)[:wanted].max()
        # A block as wide as the matrix holds every eigenvector already.
        if residual <= CERTIFIED * top or width == size:
            return values[:wanted], q[:, :wanted], product[:, :wanted]
        rounds += 1
        cut = max(values[-1], NOISE * top)
        growth = math.acosh(max(2 * values[wanted - 1] / cut - 1, 1 + 1e-9))
        most = math.log(UNEVEN) / max(math.acosh(2 * top / cut - 1) - growth, 1e-9)
        steps = max(2, min(STEPS, int(most), math.ceil(math.log(residual / (CERTIFIED * top)) / growth) + 1))
        q = _damped(times, q, cut, top, steps)
        if rounds % ROUNDS == 0:
            width = min(size, 2 * width)
            q = np.hstack([q / np.linalg.norm(q, axis=0), rng.standard_normal((size, width - q.shape[1]))])
        q = np.linalg.qr(q / np.linalg.norm(q, axis=0))[0]


def fit(vectors: DataFrame, wanted: int = 32) -> Basis | None:
    """The leading ``wanted`` components of ``vectors``, as ``usable_vectors`` returns them; None without any.

    There are fewer where the vectors are shorter or lie in a smaller subspace, and none if all are equal.
    """
    if vectors.isEmpty():
        return None
    n, sums = _sums(vectors)
    blocks = _blocks(vectors, n, sums)
    times = _covariance_times(blocks, n)
    values, components, _ = leading_components(times, len(sums), min(wanted, len(sums)))
    real = values > NOISE * max(values[0], 0.0)
    values, components = values[real], components[:, real]
    # The covariance of the whitened vectors, from a pass of its own.
    whitened = components.T @ times(components) / np.sqrt(np.outer(values, values)) if len(values) else np.zeros((0, 0))
    error = float(np.abs(whitened - np.eye(len(values))).max(initial=0.0))
    spread = blocks.mapInArrow(per_batch(_squares), "squares double").agg(F.sum("squares")).first()[0] / n
    return Basis(n, sums, components, values, values / spread if spread else values, error)


def _squares(batch: pa.RecordBatch) -> pa.RecordBatch:
    squares = [float(np.square(np.frombuffer(b.as_buffer())).sum()) for b in batch.column(0)]
    return pa.RecordBatch.from_arrays([pa.array(squares)], ["squares"])


def whiten(vectors: DataFrame, basis: Basis) -> DataFrame:
    """Each vector's coordinates along the components of ``basis``, scaled to variance 1.

    Returns ``vec_id``; ``deviation``, the exact sum of (n * x - sum)² over its entries, null where a
    long can't hold it; and ``whitened``, an array with a number for each component.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(basis)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        b = shared.value
        exact = _exact(_matrix(batch.column(1)), b.n, b.sums)
        most = int(np.abs(exact).max()) ** 2 * len(b.sums)
        squares = np.square(exact if most <= LARGEST_LONG else exact.astype(object)).sum(axis=1)
        deviation = pa.array([int(s) if s <= LARGEST_LONG else None for s in squares], pa.int64())
        made = (exact.astype(np.float64) / b.n) @ (b.components / np.sqrt(b.eigenvalues))
        places = pa.array(np.arange(len(made) + 1, dtype=np.int32) * made.shape[1])
        return pa.RecordBatch.from_arrays([batch.column(0), deviation, pa.ListArray.from_arrays(places, pa.array(made.ravel()))], ["vec_id", "deviation", "whitened"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "vector").mapInArrow(per_batch(run), f"vec_id {kind}, deviation long, whitened array<double>")
