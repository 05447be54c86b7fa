"""The corpus pipeline on a small table of made-up documents."""

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, scratch):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=80)) for _ in range(40)]
    passage = " ".join(f"item{i}" for i in range(20))
    rows = [*texts, texts[0], None, "123 !!", texts[1] + " " + passage, "write to bob@mail.example.com " + texts[2][::-1]]
    docs = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(rows)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet"
    )
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, left = kept.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == columns
        left.append({r.doc_id: r.text for r in kept.collect()})
    language, single, clean, masked = left
    assert set(range(45)) - set(language) == {41, 42}
    assert set(language) - set(single) == {40}
    assert set(single) - set(clean) == {43}
    assert masked[44].startswith("write to [email] ") and set(masked) == set(clean)
    assert all(masked[i] == texts[i] for i in range(40))

    pieces = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in pieces.collect()} == set(masked)


def test_texts_stay_when_no_language_is_labelled(spark, scratch):
    rows = [(1, "a river", None), (2, "日本", None), (3, "123 !!", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, scratch).collect()} == {1, 2}
