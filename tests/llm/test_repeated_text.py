"""Removal of repeated passages against a table of all strings of 200 bytes."""

import random

import pytest

from cyclefloor.llm import repeated_text


def passages():
    """Made-up documents that share passages just under, at and over the length, with small changes."""
    rng = random.Random(11)
    letters = "abcdefgh é"
    words = lambda n: "".join(rng.choices(letters, k=n))
    shared = [words(n) for n in (120, 199, 201, 260, 900, 4000)]
    texts = [words(rng.randint(0, 500)) + rng.choice(shared) + words(rng.randint(0, 500)) for _ in range(60)]
    for _ in range(40):
        t = list(shared[5])
        for _ in range(rng.randint(1, 8)):
            t[rng.randrange(len(t))] = "X"
        texts.append("".join(t))
    once = words(300)
    return texts + ["z" * 700, "ab" * 99, "ab" * 100, "ab" * 101, once + "-" + once, once[:150], "y" * 200, "y" * 199]


def test_long_texts_are_read_in_parts(monkeypatch):
    """Every window lies in one segment, however the text is cut, and its anchor stays the same."""
    text = random.Random(1).randbytes(5000) + b"ab" * 300

    def anchors():
        return {s + i: a for found in repeated_text.segments(text) for s, n, a, _ in zip(*found) for i in range(n)}

    whole = anchors()
    assert sorted(whole) == list(range(len(text) - 199))
    monkeypatch.setattr(repeated_text, "STARTS_AT_ONCE", 700)
    assert anchors() == whole
