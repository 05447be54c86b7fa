"""SimHash fingerprints, bit-sliced comparison and classes against plain versions."""

import random

import numpy as np
import pytest
import xxhash

from cyclefloor.llm import simhash
from cyclefloor.llm.components import connected_components


def plain_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words, word = [], ""
    for c in lowered + " ":
        if c in " \t\n\x0b\x0c\r":
            words += [word] if word else []
            word = ""
        else:
            word += c
    if not words:
        return 0
    runs = [words[i : i + 3] for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(" ".join(r).encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_classes(prints, radius=2):
    """Smallest id reachable for each id of a {id: fingerprint} table."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for i in ids:
        for j in ids:
            if j < i and bin(prints[i] ^ prints[j]).count("1") <= radius:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("tile", [8, 4096])
def test_links_lose_no_class(spark, monkeypatch, tile):
    """Chains and clouds of near fingerprints, also where one key holds many and is cut into tiles."""
    monkeypatch.setattr(simhash, "TILE", tile)
    rng = random.Random(1)
    values = {0, 2**64 - 1}
    for _ in range(12):
        v = rng.getrandbits(64)
        for _ in range(25):
            values.add(v)
            v ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
        values |= {v ^ (1 << b) for b in range(0, 64, 3)}
    values |= {rng.getrandbits(64) for _ in range(100)}
    prints = {int(np.uint64(v).astype(np.int64)): v for v in values}
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = {r.node: r.root for r in connected_components(simhash.near_links(table)).collect()}
    expected = plain_classes(prints)
    for p in prints:
        assert found.get(p, p) == expected[p]


def test_components_of_a_long_chain_and_of_nothing(spark):
    chain = spark.createDataFrame([(i + 1, i) for i in range(200)] + [(900, 901)], "a long, b long")
    found = {r.node: r.root for r in connected_components(chain).collect()}
    assert found == {i: 0 for i in range(201)} | {900: 900, 901: 900}
    assert connected_components(chain.limit(0)).count() == 0
