"""Turn a table of raw documents into training sequences, stage by stage.

Each stage takes the session, what the stage before it kept, and the folder of tables, and returns a
DataFrame. All but the last return the columns of documents. ``run`` stores each result as Parquet
before the next stage reads it, so a stage is never computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclefloor.llm import decontamination, language, packing, personal_data, simhash
from cyclefloor.llm.common import broadcast_if_small, documents, saved
from cyclefloor.llm.queries import tokenizer_file


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language: those without a text or without a letter.

    No document is dropped for the language it is taken for. Without any labelled document the model
    knows no language, and the letters are looked for directly.
    """
    model = language.fit(docs.filter(~language.held_out()))
    if not model.languages:
        return docs.filter(F.regexp_like("text", F.lit(r"\p{L}")))
    return docs.filter(language.detect(spark, model)["lang"] != language.UNDETERMINED)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class."""
    return without(docs, simhash.near_duplicates(docs).filter("doc_id <> component_id"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    found = decontamination.find_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return without(docs, found.filter(decontamination.contaminated()))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut and place what is left into training sequences of 2,048 tokens."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the documents of the given ids."""
    ids = saved(rejected.select("doc_id").distinct(), "rejected")
    return docs.join(broadcast_if_small(ids), "doc_id", "left_anti").select(docs.columns)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_text),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; returns the placed pieces of the last one."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"stage-{name}")
    return docs
