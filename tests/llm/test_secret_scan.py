"""Random values in several encodings. All keys are made up by a seeded generator."""

import random
import string

from pyspark.sql import functions as F

from cyclefloor.llm import secret_scan

ENCODINGS = {
    "base 16": string.digits + "abcdef",
    "base 32": string.ascii_uppercase + "234567",
    "base 36": string.digits + string.ascii_lowercase,
    "base 62": string.digits + string.ascii_letters,
    "base 64": string.ascii_letters + string.digits + "+/",
    "letters": string.ascii_letters,
}


def test_random_keys_of_every_encoding_look_random(spark):
    rng = random.Random(3)
    rows = [(f"{e} {n}", "".join(rng.choices(a, k=n))) for e, a in ENCODINGS.items() for n in (20, 40, 64) for _ in range(500)]
    tested = secret_scan.randomness(spark.createDataFrame(rows, "encoding string, value string"))
    low = {r.encoding: r.low for r in tested.groupBy("encoding").agg(F.avg((F.col("p") <= 0.005).cast("int")).alias("low")).collect()}
    assert len(low) == 18 and max(low.values()) <= 0.03, low


def test_keys_without_a_digit_are_found_and_words_are_not(spark):
    key = "".join(random.Random(8).choices(string.ascii_letters, k=40))
    words = ["internationalization-of-the-library", "/usr/share/documentation/examples", "_" * 40, "nospaces" * 9]
    docs = spark.createDataFrame(list(enumerate([f"use {key} here", *words])), "doc_id long, text string")
    found = {r.doc_id: [s.value for s in r.spans] for r in secret_scan.find_secrets(docs).collect()}
    assert found == {0: [key], 1: [], 2: [], 3: [], 4: []}
