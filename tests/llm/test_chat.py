"""Chat formatting as an exact round trip. All turns are made up."""

import hashlib
import random
from collections import defaultdict

from cyclefloor.llm import chat

MARKS = ["<|turn|>", "<|text|>", "<|end|>", "\n", "\\", "a", " ", "é", "<", "|>", "\U0001f600", "$1"]


def odd_turns():
    rng = random.Random(2)
    rows = []
    for conv in range(150):
        for turn in range(rng.randint(1, 6)):
            text = "".join(rng.choices(MARKS, k=rng.randint(0, 9)))
            role = rng.choice(["user", "assistant", "assistant", "system", "".join(rng.choices(MARKS, k=3))])
            rows.append((conv, turn, role, text))
    return rows + [(900, None, None, None), (900, 1, "assistant", None), (901, 0, "user", "x"), (901, 0, "user", "x")]


def test_round_trip(spark):
    rows = odd_turns()
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, n int")
    source = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        source[conv].append((role or "", text or ""))
    formatted = chat.format_conversations(table)
    digests = {r.conv_id: r for r in chat.digest_conversations(formatted).collect()}
    found = formatted.collect()
    assert len(found) == len(source) == len(digests)
    for r in found:
        assert [tuple(t) for t in r.turns] == source[r.conv_id]
        learned = [t for role, t in source[r.conv_id] if role == "assistant"]
        spans = [r.formatted[s.start : s.start + s.length] for s in r.loss_spans]
        assert len(spans) == len(learned)
        d = digests[r.conv_id]
        whole = "".join(f"{role}\n{text}\n" for role, text in source[r.conv_id])
        assert d.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert d.loss_sha256 == hashlib.sha256("".join(learned).encode()).hexdigest()
        assert (d.n_turns, d.loss_chars) == (len(source[r.conv_id]), len("".join(learned)))
        assert d.formatted_chars == len(r.formatted)


def test_plain_text_is_not_changed(spark):
    table = spark.createDataFrame([(1, 0, "user", r"a \ b <|x|> $0")], "conv_id long, turn long, role string, text string")
    assert r"a \ b <|x|> $0" in chat.format_conversations(table).first().formatted
    assert chat.format_conversations(table.limit(0)).count() == 0
