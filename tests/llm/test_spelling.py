"""Spelling variants against a comparison of every two words."""

import random
from collections import Counter

import numpy as np

from cyclefloor.llm import spelling


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(short == long[:i] + long[i + 1 :] for i in range(len(long)))


def plain(occurrences):
    counts = {w: n for w, n in Counter(occurrences).items() if w is not None and len(w) >= 5 and n >= 3}
    neighbours = {w: [v for v in counts if near(w, v)] for w in counts}
    forms = {}
    for w, around in neighbours.items():
        best = min(around, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 2 * counts[w] else None
    out = []
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        out.append((w, forms[w], root, n, len(neighbours[w]), counts.get(forms[w])))
    return sorted(out, key=str)


def invented_words():
    """Words over few letters, so that many are near, with runs of equal letters and accents."""
    rng = random.Random(3)
    some = ["".join(rng.choices("abé", k=rng.randint(4, 7))) for _ in range(400)]
    some += ["aaaaa", "aaaaaa", "aaaaaaa", "baaaaa", "aaaaab", "ÿÿÿÿÿ", "x" * 3000, "x" * 3001, "y" + "x" * 2999]
    return [w for w in some for _ in range(rng.choice([1, 2, 3, 4, 7, 9, 20, 60]))] + [None] * 5


def test_equals_comparison_of_all_words(spark):
    occurrences = invented_words()
    found = spelling.spelling_variants(spark.createDataFrame([(w, 1) for w in occurrences], "word string, n int"))
    assert sorted(map(tuple, found.collect()), key=str) == plain(occurrences)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_clashing_node_numbers_are_noticed(spark):
    nodes = spark.createDataFrame([(5, 1, 97), (5, 1, 97), (6, 5, 98)], "node long, parent long, letter int")
    assert spelling.one_to_one(nodes)
    assert not spelling.one_to_one(nodes.union(spark.createDataFrame([(6, 4, 98)], nodes.schema)))


def test_a_node_has_the_same_number_in_every_batch():
    _, lengths, before, behind = spelling.both_tries(["abc", "b", "xbc"], 1)
    alone = spelling.both_tries(["xbc"], 1)
    assert lengths.tolist() == [3, 1, 3]
    assert np.array_equal(before[6:], alone[2]) and np.array_equal(behind[6:], alone[3])
    assert behind[1] == alone[3][1]
