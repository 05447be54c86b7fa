"""Exact nearest vectors against a full product."""

import math

import numpy as np
import pytest

from cyclefloor.llm import topk


def plain(rows, queries, k=10):
    def usable(x):
        return bool(x) and all(c is not None and math.isfinite(c) for c in x)

    whole = {i: [math.floor(1024 * float(c)) for c in x] for i, x in rows if i is not None and usable(x)}
    out = []
    for q in sorted(q for q in queries if q in whole):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], x)), i) for i, x in whole.items() if i != q)
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])]
    return out


@pytest.mark.parametrize("block", [16, 8192])
def test_equals_full_product(spark, monkeypatch, block):
    monkeypatch.setattr(topk, "BLOCK_VECTORS", block)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 5)
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 0.2, (300, 16)).astype(np.float32)
    vectors[50:120] = vectors[50]  # many ties
    rows = [(int(i), [float(c) for c in v]) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1100, []), (1200, [None] * 16), (1300, [float("nan")] * 16), (1400, [float("inf")] * 16)]
    rows += [(1500, [0.5, 0.25]), (1600, [0.0] * 16), (1700, [900.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = topk.top_k(table, table.filter("vec_id % 10 = 0"))
    got = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found.collect())
    assert got == plain(rows, [i for i, _ in rows if i % 10 == 0])


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [0.5])], "vec_id long, embedding array<float>")
    assert topk.top_k(table, table).count() == 2
    assert topk.top_k(table.limit(0), table.limit(0)).count() == 0
