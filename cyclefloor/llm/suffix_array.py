"""Suffix arrays by prefix doubling: ranks of short strings give the ranks of strings twice as long."""

from __future__ import annotations

import numpy as np

FIRST = 7  # characters in the first sort key, nine bits each


def suffix_array(text: bytes) -> np.ndarray:
    """Starts of the suffixes of ``text`` in lexicographic order, a shorter prefix first.

    Suffixes are sorted by their first characters. Those that are still equal are then sorted by the
    rank of what follows, which doubles the length compared in each round. Suffixes that have found
    their place are not sorted again.
    """
    size = len(text)
    codes = np.zeros(size + FIRST, dtype=np.int64)  # zero stands for the end of the text
    codes[:size] = np.frombuffer(text, dtype=np.uint8)
    codes[:size] += 1
    key = np.zeros(size, dtype=np.int64)
    for k in range(FIRST):
        key = (key << 9) | codes[k : k + size]
    order = np.empty(size, dtype=np.int64)
    rank = np.zeros(size + 1, dtype=np.int64)  # places from one on; zero for the empty suffix
    place, suffix, length = np.arange(size), np.arange(size), FIRST
    while len(place):
        by_key = np.argsort(key)
        suffix, key = suffix[by_key], key[by_key]
        order[place] = suffix
        new = np.append(True, key[1:] != key[:-1])
        rank[suffix] = place[np.flatnonzero(new)[np.cumsum(new) - 1]] + 1
        tied = ~(new & np.append(new[1:], True))
        place, suffix = place[tied], suffix[tied]
        key = rank[suffix] * (size + 1) + rank[np.minimum(suffix + length, size)]
        length *= 2
    return order
