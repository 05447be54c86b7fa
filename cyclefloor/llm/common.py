"""Helpers shared by the text operators: saved tables, size-checked broadcasts and byte-balanced slices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclefloor.session import new_run_id, work_dir

SLICE_BYTES = 4 << 20
BROADCAST_ROWS = 200_000


def documents(spark, folder: str) -> DataFrame:
    """The documents table of a folder of tables."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the session's shared work folder, and read back.

    Used where several branches of a plan read one expensive frame. The rows are in shared
    storage, so a lost executor does not cause them to be computed again.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/{name}-{new_run_id()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for a broadcast join if it has at most ``most_rows`` rows, else as it is.

    The rows are counted first. ``df`` should be saved, or cheap to compute twice.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Parts of a batch with the UTF-8 bytes of their texts, each of about ``limit`` bytes.

    A null text is empty. A text is never divided between parts. Only one part's texts are copied at a time,
    and memory that Arrow no longer uses is given back behind the last one, so a worker stays small through
    a long job.
    """
    texts = batch.column(text).cast(pa.binary())
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(batch):
        done = ends[start - 1] if start else 0
        end = min(int(np.searchsorted(ends, done + limit)) + 1, len(batch))
        yield batch.slice(start, end - start), [t or b"" for t in texts.slice(start, end - start).to_pylist()]
        start = end
    pa.default_memory_pool().release_unused()
