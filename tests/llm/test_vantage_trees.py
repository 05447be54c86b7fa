"""Nearest vectors through vantage-point trees against a full product."""

import math

import numpy as np
import pytest

from cyclefloor.llm import vantage_trees


def plain(rows, queries, k):
    """Every usable vector scored for every query."""

    def usable(x):
        return bool(x) and all(c is not None and math.isfinite(c) for c in x) and any(x)

    whole = {i: np.array([*x, *[0.0] * (16 - len(x))]) for i, x in rows if i is not None and usable(x)}
    out = []
    for q in sorted(q for q in queries if q in whole):
        scored = sorted((-float((whole[q] * x).sum()), i) for i, x in whole.items() if i != q)
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])]
    return out


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 0.2, (700, 16)).astype(np.float32)
    vectors[50:120] = vectors[50]  # many equal vectors
    vectors[120:160] = np.eye(16)[np.arange(40) % 16]  # many equal scores
    vectors[160:170] *= 30  # far longer than the others
    found = [(int(i), [float(c) for c in v]) for i, v in enumerate(vectors)]
    found += [(1000, None), (1100, []), (1200, [None] * 16), (1300, [float("nan")] * 16), (1400, [float("inf")] * 16)]
    return found + [(1500, [0.5, 0.25]), (1600, [0.0] * 16), (1700, [-0.0] * 15 + [1.0]), (None, [1.0] * 16)]


@pytest.mark.parametrize("shard, leaf", [(16_384, 256), (100, 8)])
def test_factor_one_is_exact(spark, monkeypatch, rows, shard, leaf):
    monkeypatch.setattr(vantage_trees, "SHARD_VECTORS", shard)
    monkeypatch.setattr(vantage_trees, "LEAF_VECTORS", leaf)
    monkeypatch.setattr(vantage_trees, "QUERIES_AT_ONCE", 13)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5)
    found = vantage_trees.nearest(table, table.filter("vec_id % 10 = 0"), factor=1.0)
    got = sorted(map(tuple, found.select("query_id", "rank", "vec_id", "score").collect()))
    expected = plain(rows, [i for i, _ in rows if i is not None and i % 10 == 0], 20)
    assert [r[:3] for r in got] == [r[:3] for r in expected]
    assert np.allclose([r[3] for r in got], [r[3] for r in expected], rtol=1e-12, atol=1e-15)


def test_default_factor_finds_nearly_all():
    rng = np.random.default_rng(7)
    centres = rng.normal(0, 1, (40, 32))
    vectors = centres[rng.integers(0, 40, 6000)] + rng.normal(0, 0.5, (6000, 32))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    ids = np.arange(len(vectors))
    tree = vantage_trees.VantageTree(ids, vectors, 21)
    query, vector, _ = tree.search(ids[:300], vectors[:300], 20, vantage_trees.FACTOR)
    product = vectors[:300] @ vectors.T
    product[ids[:300], ids[:300]] = -np.inf
    true = np.argsort(-product, axis=1)[:, :20]
    assert np.mean([v in true[q] for q, v in zip(query, vector)]) >= 0.9
    assert len(query) == 300 * 20


def test_repeated_ids_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (0, [0.5]), (1, [0.5])], "vec_id long, embedding array<double>")
    found = vantage_trees.nearest(table, table)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 0.25), (1, 1, 0, 0.25)]
    assert vantage_trees.nearest(table.limit(0), table.limit(0)).count() == 0
    assert vantage_trees.nearest(table.limit(0), table).count() == 0
