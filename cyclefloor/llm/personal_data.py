"""Find and mask personal data: fixed forms first, then identifiers that stand where known ones stand."""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclefloor.llm.common import saved, slices

KINDS = ["email", "ip", "card", "phone", "identifier"]

# Fixed forms. A run that cannot begin a match is passed over at once, which gives the same matches as
# trying each of its characters in turn.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(?:(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|)")
ADDRESS = re.compile(r"[0-9]++(?:((?:\.[0-9]++){3})|)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# A labelled value: one to three words, a colon, equals or number sign, and what follows up to white
# space or a mark.
SEPARATOR = re.compile(r"[:=#]")
LABEL = re.compile(r" ?[^\W\d_]{1,30}(?:[ _-][^\W\d_]{1,30}){0,2}")  # read backwards from the mark
VALUE_START = re.compile(r" ?[\"']?(?=[^\s\"',;<>()])")
VALUE = re.compile(r"[^\s\"',;<>()]+")

# A run of characters that may hold a value in prose; the group is its first digit, if it has one.
RUN = re.compile(r"(?=[^\s\"',;<>()0-9]*+([0-9])?)[^\s\"',;<>()]++")
DIGIT = re.compile("[0-9]")
MARKS = string.punctuation + "\u00a1\u00bf\u00ab\u00bb\u2026\u2013\u2014\u2018\u2019\u201c\u201d\u3002\u3001"
CONTEXT_WORDS = 3
LONGEST_WORD = 100
WORD = re.compile(rf"\s*(\S{{1,{LONGEST_WORD + 1}}})")
GAP = "_"
PATTERNS_AT_ONCE = 500_000
SLICE_BYTES = 1 << 20  # what is found in a slice takes many times its size

# Trust and confidence are whole thousandths, so the scoring reaches a state that stays the same.
FULL_TRUST = 1000
LEAST_SUPPORT = 3
LEAST_CONFIDENCE = 600

SPAN = "struct<kind:int,start:int,end:int>"
SCAN = f"row long, doc_id long, text_hash long, base array<{SPAN}>, slots array<struct<pattern:string,value:binary,like:boolean,start:int,end:int,seed:boolean>>"
FILLERS = "pattern string, value binary"


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the fixed forms, by kind and start. Kinds may overlap each other."""
    found = []
    if "@" in text:
        found += [(0, *m.span()) for m in EMAIL.finditer(text) if m[1]]
    for m in ADDRESS.finditer(text):
        if m[1] and all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 8 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((3, *m.span()))
    return found


def value_keys(text: str, starts: list[int], end: int) -> list[bytes]:
    """A short key, taken from all of it, for each value that begins at one of ``starts`` and ends at ``end``.

    Values are hashed from their end, so those within one another are read once.
    """
    state, keys = hashlib.blake2b(digest_size=16), []
    for start in reversed(starts):
        state.update(text[start:end][::-1].encode("utf-8", "replace"))
        keys.append(state.copy().digest())
        end = start
    return keys[::-1]


def value_key(value: str) -> bytes:
    return value_keys(value, [0], len(value))[0]


def labelled_values(text: str, base: list[tuple[int, int, int]]) -> list[tuple[str, bytes, bool, int, int, bool]]:
    """(pattern, value, like, start, end, seed) of values behind a label; seeds are known personal data.

    The pattern is the label's words in lower case and the separator. ``value`` is the value's key, and
    ``like`` tells whether it can be an identifier: five or more characters with a digit among them.
    """
    places: dict[int, list[tuple[str, int, bool]]] = {}
    known = {start: end for _, start, end in base}
    run_end = end = 0
    mirrored = text[::-1]
    for m in SEPARATOR.finditer(text):
        label = LABEL.match(mirrored, len(text) - m.start())
        value = VALUE_START.match(text, m.end())
        if label and value:
            start = value.end()
            if start >= run_end:
                run_end = VALUE.match(text, start).end()
                end = start + len(text[start:run_end].rstrip("."))
            pattern = " ".join(re.split("[ _-]", label[0][::-1].lower().strip())) + m[0]
            places.setdefault(known.get(start, max(start, end)), []).append((pattern, start, start in known))
    found = []
    for end, values in places.items():
        starts = [start for _, start, _ in values]
        last_digit = max(text.rfind(d, starts[0], end) for d in string.digits)
        for (pattern, start, seed), key in zip(values, value_keys(text, starts, end)):
            found.append((pattern, key, end - start >= 5 and last_digit >= start, start, end, seed))
    return found


def words(text: str) -> list[str]:
    """Lower-case words between white space, without the marks around them."""
    return [w for t in text.lower().split() if (w := t.strip(MARKS))]


def words_behind(text: str, at: int) -> list[str]:
    """Up to three words from ``at`` on. They end at a word with a digit, which is a value itself, or a very long one."""
    near = []
    while len(near) < CONTEXT_WORDS and (m := WORD.match(text, at)):
        if len(m[1]) > LONGEST_WORD or DIGIT.search(m[1]):
            break
        near += [w] if (w := m[1].strip(MARKS)) else []
        at = m.end()
    return near


def surroundings(before: list[str], after: list[str]) -> list[str]:
    """The patterns of a place: one to three words before it, and one to three behind it.

    Both lists have the nearest word first.
    """
    return [" ".join([*before[:n][::-1], GAP]) for n in range(1, len(before) + 1)] + [
        " ".join([GAP, *after[:n]]) for n in range(1, len(after) + 1)
    ]


def values_in_prose(
    text: str, base: list[tuple[int, int, int]], labelled: list[tuple[str, bytes, bool, int, int, bool]]
) -> list[tuple[str, bytes, bool, int, int, bool]]:
    """Like ``labelled_values``, for the words around known personal data and every other value with a digit."""
    places: dict[tuple[int, int], tuple[bool, bytes | None, bool]] = {(start, end): (True, None, False) for _, start, end in base}
    digit = -1
    for _, key, like, start, end, seed in sorted(labelled, key=lambda v: v[3]):
        if digit < start:
            digit = m.start() if (m := DIGIT.search(text, start)) else len(text)
        if seed or digit < end:
            places[start, end] = seed, key, like
    if DIGIT.search(text):
        taken = sorted(places)
        i = reached = 0
        for m in RUN.finditer(text):
            if m[1]:
                while i < len(taken) and taken[i][0] < m.end():
                    reached = max(reached, taken[i][1])
                    i += 1
                if reached <= m.start():
                    places[m.start(), m.start() + len(m[0].rstrip(".!?:"))] = False, None, False
    found = []
    mirrored = text[::-1]
    for (start, end), (seed, key, like) in places.items():
        glued = start > 0 and text[start - 1] in ":=#"
        before = [] if glued else [w[::-1].lower() for w in words_behind(mirrored, len(text) - start)]
        patterns = surroundings(before, [w.lower() for w in words_behind(text, end)])
        if key is None:
            key, like = value_key(text[start:end]), end - start >= 5 and DIGIT.search(text, start, end) is not None
        found += [(pattern, key, like, start, end, seed) for pattern in patterns]
    return found


def as_lists(rows: list[tuple], ends: tuple[int, ...], kind: pa.ListType) -> pa.Array:
    """Tuples as lists of structs, with the rows up to each of ``ends`` in one list."""
    fields = list(kind.value_type)
    columns = zip(*rows) if rows else [[] for _ in fields]
    structs = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], fields=fields)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs)


def scan(docs: DataFrame) -> DataFrame:
    """The fixed spans and labelled values of each text, saved; one row, with a number of its own, for each."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [
                ("base", pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))),
                (
                    "slots",
                    pa.list_(
                        pa.struct(
                            [
                                ("pattern", pa.string()),
                                ("value", pa.binary()),
                                ("like", pa.bool_()),
                                ("start", pa.int32()),
                                ("end", pa.int32()),
                                ("seed", pa.bool_()),
                            ]
                        )
                    ),
                ),
            ]
        )
        for batch in batches:
            for part, raw in slices(batch, "text", SLICE_BYTES):
                base, slots, ends = [], [], [(0, 0)]
                for t in raw:
                    text = t.decode("utf-8", "replace")
                    spans = fixed_spans(text)
                    values = labelled_values(text, spans)
                    base += spans
                    slots += values
                    slots += values_in_prose(text, spans, values)
                    ends.append((len(base), len(slots)))
                columns = [as_lists(c, e, f.type) for c, e, f in zip((base, slots), zip(*ends), schema)]
                yield pa.record_batch(
                    [*(part.column(c) for c in ("row", "doc_id", "text_hash")), *columns],
                    names=["row", "doc_id", "text_hash", "base", "slots"],
                )

    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        "text",
    )
    return saved(rows.mapInArrow(read, SCAN), "personal-data")


def ordinary_words(docs: DataFrame, most: dict[str, int]) -> DataFrame:
    """Ordinary words (pattern, value) that stand where the given patterns of surrounding words have a value.

    ``most`` has the number of different ones with which a pattern can still be trusted. Once a task
    has seen more for a pattern, it returns these and looks for no others, as the pattern is out.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = defaultdict(set)
        nearest = {p: p.split(" ")[-2] if p.endswith(GAP) else p.split(" ")[1] for p in most}
        ahead = Counter(w for p, w in nearest.items() if p.endswith(GAP))
        behind = Counter(w for p, w in nearest.items() if not p.endswith(GAP))

        def add(patterns: list[str], word: str, sought: Counter) -> None:
            if DIGIT.search(word) or ("@" in word and any(m[1] for m in EMAIL.finditer(word))):
                return
            for p in patterns:
                if p in most and len(seen[p]) <= most[p]:
                    seen[p].add(word)
                    if len(seen[p]) > most[p]:
                        sought[nearest[p]] -= 1
                        if not sought[nearest[p]]:
                            del sought[nearest[p]]

        for batch in batches:
            for _, raw in slices(batch, "text", SLICE_BYTES):
                for t in raw:
                    w = words(t.decode("utf-8", "replace"))
                    for i, (a, b) in enumerate(zip(w, w[1:])):
                        if a in ahead:
                            add(surroundings(w[max(0, i + 1 - CONTEXT_WORDS) : i + 1][::-1], []), b, ahead)
                        if b in behind:
                            add(surroundings([], w[i + 1 : i + 1 + CONTEXT_WORDS]), a, behind)
        for p, found in seen.items():
            yield pa.record_batch(
                [pa.array([p] * len(found), pa.string()), pa.array(map(value_key, found), pa.binary())],
                names=["pattern", "value"],
            )

    return docs.select("text").mapInArrow(read, FILLERS)


def with_ordinary_words(docs: DataFrame, edges: DataFrame) -> DataFrame:
    """The edges of all patterns that may be trusted, and those to ordinary words in the same places.

    Behind labels all values are known. Around words only those with a digit are, so the texts are read
    again for the others, but only for patterns with enough values to be trusted at all.
    """
    support = F.count_if((F.col("trust") > 0) | F.col("like"))
    open_patterns = saved(
        edges.groupBy("pattern").agg(support.alias("support"), F.count("*").alias("n")).filter(
            (F.col("support") >= LEAST_SUPPORT) & (FULL_TRUST * F.col("support") >= LEAST_CONFIDENCE * F.col("n"))
        ),
        "open-patterns",
    )
    kept = edges.join(open_patterns.select("pattern"), "pattern", "left_semi")
    around = open_patterns.filter(F.col("pattern").startswith(f"{GAP} ") | F.col("pattern").endswith(f" {GAP}"))
    parts = -(-around.count() // PATTERNS_AT_ONCE)
    for part in range(parts):
        rows = around.filter(F.pmod(F.xxhash64("pattern"), F.lit(parts)) == part).collect()
        most = {r.pattern: r.support * FULL_TRUST // LEAST_CONFIDENCE - r.n for r in rows}
        ordinary = ordinary_words(docs, most).distinct()
        kept = kept.unionByName(ordinary.select("*", F.lit(False).alias("like"), F.lit(0).cast("long").alias("trust")))
    return saved(kept, "pattern-values")


def trusted_patterns(docs: DataFrame, slots: DataFrame) -> DataFrame:
    """Patterns (pattern) whose values are mostly personal data, learned from the seeds.

    A pattern is a label with its mark, or one to three words before or behind a value.

    Patterns and the distinct values they hold form a graph. A pattern's confidence is the mean
    confidence of its values, and a value with a digit takes that of its best trusted pattern, so
    identifiers found in one round support further patterns in the next. Confidence only grows, and
    the rounds end when none has grown. A pattern needs three values that are trusted. Counts are combined before the shuffle, so a pattern that holds a
    third of all values is no task of its own.
    """
    edges = saved(
        slots.groupBy("pattern", "value", "like").agg((F.max(F.col("seed").cast("long")) * FULL_TRUST).alias("trust")),
        "pattern-values",
    )
    edges = with_ordinary_words(docs, edges)
    reached = 0
    while True:
        scores = edges.groupBy("pattern").agg(
            F.expr("sum(trust) div count(*)").alias("confidence"),
            F.count_if(F.col("trust") >= LEAST_CONFIDENCE).alias("support"),
        )
        trusted = saved(
            scores.filter((F.col("confidence") >= LEAST_CONFIDENCE) & (F.col("support") >= LEAST_SUPPORT)),
            "trusted-patterns",
        )
        total = trusted.agg(F.sum("confidence")).first()[0] or 0
        if total == reached:
            break
        reached = total
        best = (
            edges.join(trusted, "pattern")
            .filter("like")
            .groupBy("value")
            .agg(F.max("confidence").alias("best"))
        )
        edges = saved(
            edges.join(best, "value", "left").select(
                "pattern", "value", "like", F.greatest("trust", F.coalesce("best", F.lit(0))).alias("trust")
            ),
            "pattern-values",
        )
    return trusted.select("pattern")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every document.

    Returns doc_id, text_hash (xxhash64 of the text), base (fixed forms) and spans (those and
    identifiers in trusted patterns that no fixed form touches): arrays of (kind, start, end) ordered
    by kind and start, in code points, end exclusive; kind is an index into ``KINDS``. One row for
    each input row. Null and empty texts have no spans.
    """
    scanned = scan(docs)
    slots = scanned.select("row", "base", F.explode("slots").alias("slot")).select("row", "base", "slot.*")
    free = ~F.exists("base", lambda b: (b["start"] < F.col("end")) & (F.col("start") < b["end"]))
    added = (
        slots.filter(F.col("like") & free)
        .join(trusted_patterns(docs, slots), "pattern")
        .groupBy("row")
        .agg(F.collect_set(F.struct(F.lit(4).alias("kind"), "start", "end")).alias("added"))
    )
    spans = F.array_sort(F.concat("base", F.coalesce("added", F.slice("base", 1, 0))))
    return scanned.join(added, "row", "left").select("doc_id", "text_hash", "base", spans.alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind in brackets.

    All columns and rows stay; n_chars, if there, is the new length. Overlapping spans are masked
    as one, under the kind that begins first.
    """

    @F.arrow_udf("string")
    def mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist()):
            pieces, at = [], 0
            for s in sorted(found or [], key=lambda s: (s["start"], -s["end"])):
                if s["start"] >= at:
                    pieces += [text[at : s["start"]], f"[{KINDS[s['kind']]}]"]
                at = max(at, s["end"])
            out.append(text if not pieces else "".join(pieces) + text[at:])
        return pa.array(out, pa.string())

    found = (
        find_personal_data(docs)
        .filter(F.size("spans") > 0)
        .dropDuplicates(["doc_id", "text_hash"])
        .select(F.col("doc_id").alias("found_id"), "text_hash", "spans")
        .alias("found")
    )
    source = docs.alias("source")
    key = (F.col("source.doc_id").cast("long").eqNullSafe(F.col("found.found_id"))) & (
        F.xxhash64("source.text") == F.col("found.text_hash")
    )
    masked = source.join(found, key, "left").select(
        *(F.col(f"source.`{c}`") for c in docs.columns if c != "text"),
        F.when(F.col("found.spans").isNull(), F.col("source.text"))
        .otherwise(mask("source.text", "found.spans"))
        .alias("text"),
    )
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ","
    )


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")
