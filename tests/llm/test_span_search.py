"""Personal data and credentials against plain searches. All names, numbers and keys are made up."""

import random
import re
import string

from cyclefloor.llm import personal_data


def luhn(digits):
    values = [int(d) for d in digits[::-1]]
    return sum(v if i % 2 == 0 else sum(divmod(2 * v, 10)) for i, v in enumerate(values)) % 10 == 0


def plain_personal(text):
    text = text or ""
    out = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        out.append((0, *m.span()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        out += [(1, *m.span())] if all(int(p) <= 255 for p in m[0].split(".")) else []
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = re.sub(r"\D", "", m[0])
        out += [(2, *m.span())] if 16 <= len(d) <= 19 and luhn(d) else []
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        out += [(3, *m.span())] if 8 <= len(re.sub(r"\D", "", m[0])) <= 15 else []
    return out


def plain_secrets(text):
    text = text or ""
    out = []
    telling = "|".join("".join(f"[{c}{c.upper()}]" for c in w) for w in ("password", "passwd", "secret", "token"))
    telling += "|[aA][pP][iI]_?[kK][eE][yY]"
    for m in re.finditer(rf"""({telling})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        out += [(m.start(), 0, m.end())] if len(m[2]) >= 6 else []
    for m in re.finditer(r"AKIA[A-Z0-9]+", text):
        out += [(m.start(), 1, m.end())] if len(m[0]) >= 20 else []
    for m in re.finditer(r"[0-9a-f]+", text):
        out += [(m.start(), 2, m.end())] if len(m[0]) >= 24 else []
    return sorted(out)


def fuzz(parts, n=800, most=14):
    rng = random.Random(8)
    return ["".join(rng.choices(parts, k=rng.randint(1, most))) for _ in range(n)]


PERSONAL = ["a", "b.c", "@", "@", ".", "x1", " ", "-", "+", "+4", "(", ")", "255", "256", ".0", ".7", "4111", "1111", "é", "\n"]
SECRET = ["token", "Secret", "API_KEY", "apikey", "=", ":", " ", '"', "'", "abc", "de.f", "AKIA", "ABCDEFGH", "0123", "deadbeef", "é", "\n", "=="]


def test_labels_learned_from_known_data_find_other_identifiers(spark):
    rows = [(i, f"Dear reader, member contact: ann{i}@mail.example.org thanks") for i in range(12)]
    rows += [(100, "member contact: QX-7781-k and done"), (101, "room: QX-7782-k"), (102, "member contact: nobody")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(table).collect()}
    (span,) = found[100].spans
    assert rows[12][1][span.start : span.end] == "QX-7781-k" and personal_data.KINDS[span.kind] == "identifier"
    assert not found[101].spans and not found[102].spans
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(table).collect()}
    assert masked[100] == "member contact: [identifier] and done"
    assert masked[0] == "Dear reader, member contact: [email] thanks"
