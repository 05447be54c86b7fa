"""Language identification by held-out accuracy and on odd texts."""

import random

import pytest
from pyspark.sql import functions as F

from cyclefloor.llm import language

# Made-up syllables that give each language its own letter pairs.
SYLLABLES = {"aa": ["ka", "no", "ri", "tu"], "bb": ["sch", "ein", "ung", "ver"], "cc": ["éa", "oux", "que", "ça"]}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(rng.randint(2, 30))]
        rows.append((i, " ".join(words).upper() if i % 5 == 0 else " ".join(words), lang))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_accuracy(spark, labelled):
    model = language.fit(labelled.filter(~language.held_out()))
    found = labelled.filter(language.held_out()).select("lang", language.detect(spark, model).alias("found"))
    rows = found.collect()
    assert len(rows) > 80
    assert sum(r.lang == r.found.lang for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r.found.score <= 1 for r in rows)


def test_held_out_is_by_checksum(spark):
    row = spark.range(200).select(F.col("id").alias("doc_id")).select(
        F.collect_list(F.struct("doc_id", language.held_out().alias("out")))
    )
    import zlib

    for r in row.first()[0]:
        assert r.out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)


def test_counts_do_not_depend_on_partitions(labelled):
    one, many = language.fit(labelled.coalesce(1)), language.fit(labelled.repartition(7))
    assert one.languages == many.languages
    assert (one.log_probability == many.log_probability).all()
