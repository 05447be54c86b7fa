"""Exact token counts of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclefloor.llm.common import slices
from cyclefloor.llm.pieces import length_encoder, read_definition


def count_tokens(docs: DataFrame, tokenizer_path: str, context: int = 512) -> DataFrame:
    """Token count of each text by a byte-level tokenizer, without added special tokens.

    Returns doc_id, n_bytes, n_tokens and over_limit (more than ``context`` tokens), one row for each
    input row, repeated rows included. A null text counts as empty: 0 bytes, 0 tokens. Long texts are
    split where no token can cross. Only the counts leave the Python workers. There is no shuffle.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    @F.arrow_udf("long")
    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = length_encoder(definition.value)
        for texts in batches:
            batch = pa.record_batch([texts], names=["text"])
            yield pa.array([n for _, raw in slices(batch, "text") for n in encoder.encode(raw)], pa.int64())

    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), lengths("text").alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > context)
