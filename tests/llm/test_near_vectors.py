"""The pivot-permutation index against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from turnstile.llm import near_vectors

SHAPE = "vec_id long, embedding array<float>, label int, pivot int"


def brute_force(rows: list[tuple], cosine: float) -> dict[int, tuple[int, int]]:
    """Number of links and smallest reachable id of every vector."""
    usable = [r for r in rows if r[1] and r[2] is not None and all(v is not None and np.isfinite(v) for v in r[1]) and any(r[1])]
    size = max(len(r[1]) for r in usable)
    unit = np.array([np.pad(np.float32(r[1]).astype(float), (0, size - len(r[1]))) for r in usable])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    ids, labels = np.array([r[0] for r in usable]), np.array([r[2] for r in usable])
    linked = (unit @ unit.T >= cosine) & (labels[:, None] == labels[None])
    np.fill_diagonal(linked, False)
    reached = ids.copy()
    while True:
        least = np.minimum(reached, np.where(linked, reached[None], ids.max()).min(axis=1))
        if (least == reached).all():
            break
        reached = least
    return {r[0]: (0, r[0]) for r in rows} | {int(i): (int(n), int(c)) for i, n, c in zip(ids, linked.sum(axis=1), reached, strict=True)}


def near(draw: np.random.Generator, base: np.ndarray, cosine: float) -> np.ndarray:
    """A vector with a given cosine to another one of length 1."""
    other = draw.normal(size=len(base))
    other -= other @ base * base
    return cosine * base + np.sqrt(1 - cosine**2) * other / np.linalg.norm(other)


def test_recall_against_brute_force(spark):
    """Random vectors, each tenth with partners just over and just under the bound, and one large group of equal and near ones."""
    draw = np.random.default_rng(5)
    base = draw.normal(size=(1500, 32))
    base /= np.linalg.norm(base, axis=1)[:, None]
    vectors = [*base, *(near(draw, b, c) for b in base[::10] for c in (0.981, 0.979, 0.999)), *(near(draw, base[7], 0.995) for _ in range(700)), *[base[7]] * 700]
    rows = [(int(i), [float(x) for x in v], int(i) % 2 if k < 1500 else 0, 1) for k, (i, v) in enumerate(zip(draw.permutation(len(vectors)), vectors, strict=True))]
    found = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, SHAPE).repartition(4), same=F.col("label")).collect()}
    expected = brute_force(rows, 0.98)
    assert set(found) == set(expected)
    assert all(found[i].n_links <= n for i, (n, _) in expected.items())
    assert sum(r.n_links for r in found.values()) >= 0.95 * sum(n for n, _ in expected.values())
    pairs = {i for i, (n, _) in expected.items() if 0 < n < 5}
    assert sum(found[i].component_id == expected[i][1] for i in pairs) >= 0.9 * len(pairs)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_odd_vectors(spark):
    """Vectors that can't be compared link with nothing, and long lists are compared in blocks."""
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, 0.0], [2.0, 0.0], [3.0, 0.0, 0.0], [-1.0, 0.0], [1e30, 0.0]]
    rows = [(i, v, 1, 0) for i, v in enumerate(odd)] + [(50, [1.0, 0.0], None, 0), (51, [1.0, 0.0], None, 0), (52, [1.0, 0.0], 2, 0)]
    many = [(1000 + i, [1.0, i / 1e6], 3, 0) for i in range(near_vectors.BLOCK + 300)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(spark.createDataFrame(rows + many, SHAPE), same=F.col("label")).collect()}
    assert found == brute_force(rows, 0.98) | {r[0]: (len(many) - 1, 1000) for r in many}
    assert near_vectors.near_vectors(spark.createDataFrame(rows[:3], SHAPE)).count() == 3
    assert near_vectors.near_vectors(spark.createDataFrame([], SHAPE)).count() == 0
