"""Find credentials in texts: known forms by pattern, unknown ones by tests of randomness."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclefloor.llm.common import saved

# The known forms: an assignment to a telling name with a value of 6 or more characters, an access
# key id of 20 or more, and a run of 24 or more hexadecimal digits.
ASSIGNMENT = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGNED_LEAST = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"(?<![0-9a-f])[0-9a-f]{24,}"
# What may be random: 20 or more characters of the base-64 alphabets.
OPAQUE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"

# Alphabets of encodings in their order, the smallest first, with the values they can write. Those in
# lower case only stand for upper case too. Letters alone are what the larger ones write without a digit.
LOWER, UPPER = string.ascii_lowercase, string.ascii_uppercase
ALPHABETS = [
    (r"^(?:[0-9a-f]+|[0-9A-F]+)$", string.digits + "abcdef"),
    (r"^(?:[a-z]+|[A-Z]+)$", LOWER),
    (r"^(?:[a-z2-7]+|[A-Z2-7]+)$", LOWER + "234567"),
    (r"^(?:[0-9a-z]+|[0-9A-Z]+)$", string.digits + LOWER),
    (r"^[A-Za-z]+$", UPPER + LOWER),
    (r"^[0-9A-Za-z]+$", string.digits + UPPER + LOWER),
    (r"", UPPER + LOWER + string.digits + "+/"),
]
VOWEL_CHANGE = r"(?i)[aeiouy](?=[^aeiouy])|[^aeiouy](?=[aeiouy])"

KINDS = ["assign", "access", "hex", "random"]
FALSE_DISMISSALS = 0.01


def match_spans(text: Column, pattern: str, kind: int) -> Column:
    """Array of (start, kind, end, value) of the pattern's matches, in code points, end exclusive.

    The text between the matches comes from a split at the same pattern, so the lengths of both give
    the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern).alias("gap"), found.alias("value"))
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    positions = F.aggregate(F.slice(pairs, 1, F.size(found)), nothing, add, lambda d: d["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), positions).otherwise(empty)


def known_spans(text: Column) -> Column:
    """Spans of the known forms, by start and then kind."""
    assigned = F.filter(
        match_spans(text, ASSIGNMENT, 0),
        lambda s: F.length(F.regexp_extract(s["value"], ASSIGNMENT, 2)) >= ASSIGNED_LEAST,
    )
    return F.array_sort(F.concat(assigned, match_spans(text, ACCESS_KEY, 1), match_spans(text, HEX_RUN, 2)))


def by_alphabet(result) -> Column:
    """``result`` of the smallest alphabet that can write the value."""
    *smaller, (_, largest) = ALPHABETS
    return F.coalesce(
        *(F.when(F.regexp_like("value", F.lit(form)), F.lit(result(a))) for form, a in smaller), F.lit(result(largest))
    )


def upper_tail(z: Column) -> Column:
    """Approximate chance that a standard normal value exceeds ``z``."""
    a = F.abs(z)
    tail = 0.5 * F.exp(-0.717 * a - 0.416 * a * a)
    return F.when(z >= 0, tail).otherwise(1 - tail)


def randomness(candidates: DataFrame) -> DataFrame:
    """Add p, the chance of a value at least as odd if its characters were drawn at random.

    The encoding is the one with the smallest alphabet that has all the characters: random characters
    of a larger one that happen to lie in a smaller one are random there too. Three tests are made on
    the characters' places in its alphabet: chi-squared for equal use, the number of runs above and
    below the middle, and the correlation of neighbours. A fourth counts the changes between vowels and
    other characters, of which words have more. The smallest of their chances counts, times four.
    """
    one_case = F.when(F.col("k") <= 36, F.lower("value")).otherwise(F.translate("value", "-_", "+/"))
    codes = F.transform(F.split(one_case, ""), lambda c: F.instr(F.col("alphabet"), c) - 1)
    uses = F.aggregate(
        F.array_distinct("x"),
        F.lit(0.0),
        lambda s, v: s + F.pow(F.size(F.filter("x", lambda y: y == v)).cast("double"), F.lit(2)),
    )
    middle = (F.col("k") - 1) / 2
    neighbours = F.zip_with(
        F.slice("x", 1, F.size("x") - 1),
        F.slice("x", 2, F.size("x")),
        lambda a, b: F.struct((a - middle).alias("a"), (b - middle).alias("b")),
    )
    total = lambda column, term: F.aggregate(column, F.lit(0.0), lambda s, v: s + term(v))
    n, k = F.col("n"), F.col("k")
    spread = (k * k - 1) / 12
    vowel = F.col("vowels") / k
    mixed = vowel * (1 - vowel)
    vowel_spread = (n - 1) * 2 * mixed * (1 - 2 * mixed) + 2 * (n - 2) * mixed * (1 - 4 * mixed)
    return (
        candidates.withColumn("alphabet", by_alphabet(str))
        .withColumn("k", F.length("alphabet").cast("double"))
        .withColumn("vowels", by_alphabet(lambda a: sum(c in "aeiouy" for c in a.lower())))
        .withColumn("x", codes)
        .withColumn("n", F.size("x").cast("double"))
        .withColumn("chi", (k * uses / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (1 - 1 / n)))
        .withColumn("next", neighbours)
        .withColumn("changes", total("next", lambda v: F.when(v["a"] * v["b"] < 0, 1.0).otherwise(0.0)))
        .withColumn("runs", (F.col("changes") - (n - 1) / 2) / F.sqrt((n - 1) / 4))
        .withColumn("serial", total("next", lambda v: v["a"] * v["b"]) / (spread * F.sqrt(n - 1)))
        .withColumn(
            "words",
            (F.regexp_count("value", F.lit(VOWEL_CHANGE)) - 2 * mixed * (n - 1)) / F.sqrt(vowel_spread),
        )
        .withColumn(
            "p",
            F.least(
                F.lit(1.0),
                4 * F.least(*(upper_tail(F.col(c)) for c in ("chi", "words")), *(2 * upper_tail(F.abs(c)) for c in ("runs", "serial"))),
            ),
        )
        .drop("alphabet", "vowels", "x", "k", "n", "next", "changes", "chi", "runs", "serial", "words")
    )


def random_values(tested: DataFrame, rate: float = FALSE_DISMISSALS) -> DataFrame:
    """The rows of ``tested`` (value, p, ...) whose values pass as random.

    Values are dismissed as not random by the Benjamini-Hochberg rule, within classes of length that
    double, so short and long values are judged among their like and at most a share ``rate`` of the
    dismissed are random. The rule needs only how many values fall in each step of a decibel of p:
    at most 301 steps for each of at most 32 classes, which are counted before any shuffle.
    """
    length_class = F.floor(F.log2(F.length("value").cast("double"))).cast("int")
    step = F.least(F.lit(300), F.floor(-10 * F.log10(F.greatest("p", F.lit(1e-30))))).cast("int")
    classed = tested.withColumn("length_class", length_class).withColumn("step", step)
    steps = classed.groupBy("length_class", "step").count()
    whole = Window.partitionBy("length_class")
    up_to = whole.orderBy(F.desc("step"))
    passed = F.pow(F.lit(10.0), -F.col("step") / 10) <= rate * F.sum("count").over(up_to) / F.sum("count").over(whole)
    limits = (
        steps.withColumn("passed", passed)
        .groupBy("length_class")
        .agg(F.min(F.when(F.col("passed"), F.col("step"))).alias("limit"))
    )
    return (
        classed.join(F.broadcast(limits), "length_class")
        .filter("limit is null or step < limit")
        .drop("length_class", "step", "limit")
    )


def find_secrets(docs: DataFrame) -> DataFrame:
    """All credentials of every document.

    Returns doc_id, base (known forms) and spans (those and random values that no known form
    touches), arrays of (start, kind, end, value) ordered by start and kind; kind is an index into
    ``KINDS``. One row for each input row. A null or empty text has no spans. Only values of 20 or more
    characters are tested, as shorter ones tell too little, and they are tested in rows of their own,
    so a document with very many of them is spread over tasks.
    """
    text = F.coalesce("text", F.lit(""))
    scanned = saved(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            known_spans(text).alias("base"),
            match_spans(text, OPAQUE, 3).alias("opaque"),
        ),
        "secret-spans",
    )
    free = F.filter(
        "opaque", lambda o: ~F.exists("base", lambda b: (b["start"] < o["end"]) & (o["start"] < b["end"]))
    )
    candidates = scanned.select("row", F.explode(free).alias("span")).select("row", "span", "span.value")
    found = random_values(randomness(candidates)).groupBy("row").agg(F.collect_list("span").alias("added"))
    spans = F.array_sort(F.concat("base", F.coalesce("added", F.slice("base", 1, 0))))
    return scanned.join(found, "row", "left").select("doc_id", "base", spans.alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ","
    )


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")
