"""The suffix array against sorting all suffixes."""

import random
import time

from cyclefloor.llm.suffix_array import suffix_array


def test_equals_sorted_suffixes():
    rng = random.Random(7)
    texts = [b"", b"a", b"aaaa", b"abab", b"banana", b"mississippi", bytes(range(255, -1, -1)), b"\x00\x00\xff\x00"]
    texts += [bytes(rng.choices(range(97, 97 + k), k=rng.randint(1, 60))) for k in (1, 2, 3, 26) for _ in range(300)]
    texts += [b"the same words again " * 30, bytes(rng.choices(b"ab", k=3000))]
    for text in texts:
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:]), text


def test_near_copies_are_sorted_quickly():
    rng = random.Random(3)
    passage = bytes(rng.choices(range(97, 123), k=300))
    copies = [passage[:at] + b"-" + passage[at:] for at in (rng.randrange(300) for _ in range(435))]
    started = time.process_time()
    for _ in range(8):
        assert len(suffix_array(b"".join(copies))) == 435 * 301
    assert time.process_time() - started < 2
