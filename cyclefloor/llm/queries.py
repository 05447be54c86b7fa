"""The text jobs over whole tables, each with its production parameters.

Every function takes the session and a folder of tables and returns one DataFrame. Tokenizer files are
read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclefloor.llm import decontamination, divergence, language, packing, personal_data, repeated_text, secret_scan
from cyclefloor.llm import simhash, token_counts, topk, vantage_trees
from cyclefloor.llm.common import documents


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, to plan training budgets and find documents beyond the context."""
    return token_counts.count_tokens(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text each document holds, and whether it must leave the training data."""
    found = decontamination.find_benchmark(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occur elsewhere, as sizes and a checksum."""
    found = repeated_text.remove_repeated(documents(spark, folder))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from three quarters of the labelled ones."""
    docs = documents(spark, folder)
    model = language.fit(docs.filter(~language.held_out()))
    return docs.select(
        "doc_id", language.held_out().alias("held_out"), language.detect(spark, model).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut and placed into training sequences of 2,048 tokens."""
    pieces = packing.pack(documents(spark, folder), tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    found = personal_data.find_personal_data(documents(spark, folder))
    return found.select(
        "doc_id",
        *(personal_data.count_kind("base", kind).alias(f"n_{kind}") for kind in personal_data.KINDS[:4]),
        F.sha2(personal_data.span_list(F.col("base")), 256).alias("base_sha256"),
        personal_data.span_list(F.col("spans")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate class of each document."""
    found = simhash.near_duplicates(documents(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return topk.top_k(vectors, vectors.filter("vec_id % 100 = 0"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials."""
    found = secret_scan.find_secrets(documents(spark, folder))
    return found.select(
        "doc_id",
        *(secret_scan.count_kind("base", kind).alias(f"n_{kind}") for kind in secret_scan.KINDS[:3]),
        F.sha2(secret_scan.span_list(F.col("base")), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("spans")).alias("spans"),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty vectors close to every twentieth vector, found through trees that may miss a few."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return vantage_trees.nearest(vectors, vectors.filter("vec_id % 20 = 0"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How much the sources of each language differ in their words, and by which words."""
    return divergence.source_divergence(documents(spark, folder))
