"""Mined negatives against a plain search of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>, score string"


def expected(rows, positives=5, negatives=3):
    found = set()
    for anchor, label, x, _ in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(x, y)), i, other) for i, other, y, _ in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            hard = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:negatives]
            found |= {(anchor, positive, k, i, -score, -s) for k, (s, i, _) in enumerate(hard, 1)}
    return found


def made(rng, n, size):
    """Clusters, many copies of one vector, and vectors of very different lengths."""
    centres = rng.integers(-40, 40, (6, size))
    x = centres[rng.integers(0, 6, n)] + rng.integers(-9, 9, (n, size))
    x[: n // 4] = x[0]
    x[-20:] *= 30
    x[-3:] = 0
    return [(i, int(rng.integers(0, 4)), x[i].tolist(), "x") for i in range(n)]


@pytest.mark.parametrize("leaf_rows, tile", [(20, 7), (2_000, 2_000)])
def test_equals_the_search_of_all_pairs(spark, leaf_rows, tile, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", tile)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", tile)
    rows = made(np.random.default_rng(4), 500, 5)
    odd = [(10_000, None, [1] * 5, "x"), (10_010, 1, None, "x"), (10_020, 1, [1, 2], "x"), (10_030, 1, [2**60] * 5, "x"), rows[3]]
    vectors = spark.createDataFrame([*rows, *odd], SCHEMA).repartition(4)
    found = hard_negatives.mine(vectors, F.col("vec_id") % 10 == 0, leaf_rows=leaf_rows).collect()
    assert len(found) > 100 and len(found) == len(set(found))
    assert {tuple(r) for r in found} == expected(rows)


def test_subtrees_are_passed_over(spark):
    """A search for near vectors visits few leaves, and still no row's leaf is missed."""
    rng = np.random.default_rng(7)
    x = np.concatenate([rng.integers(-1000, 1000, (1, 6)) + rng.integers(-5, 5, (60, 6)) for _ in range(20)])
    rows = spark.createDataFrame([(i, v.tolist(), float(np.square(v).sum())) for i, v in enumerate(x)], "vec_id long, vector array<long>, square double")
    tree = hard_negatives.build_tree(rows, 50)
    leaf, *_ = tree.route(x.astype(float))
    scores = x @ x.T
    low = np.sort(scores, axis=1)[:, -5:-4]
    anchor, visited = tree.search(x.astype(float), low, np.full_like(low, 2**62))
    pairs = set(zip(anchor.tolist(), visited.tolist()))
    assert all((a, leaf[b]) in pairs for a, b in zip(*np.nonzero(scores >= low)))
    assert len(pairs) < len(x) * tree.leaves / 2


def test_no_rows(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
