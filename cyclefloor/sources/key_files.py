"""Writes the Parquet and CSV file of each key from inside the tasks, on a disk that they all see.

Hadoop starts a process for every file it creates on such a disk, to set its permissions. With one small
file for each of very many keys, that takes far longer than all other work. Here a task opens the files itself.

This module imports nothing from the rest of the package, so the function shipped to the executors
is self-contained.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext

# Characters that Spark writes as %XX in the name of a partition's folder.
ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def folder_name(key: str, value: str) -> str:
    """The folder of one value of ``key``, as Spark names and reads it."""
    return f"{key}={ESCAPED.sub(lambda c: f'%{ord(c[0]):02X}', value) or NO_VALUE}"


def _save(folder: str, name: str, write: Callable[[str], object]) -> None:
    """Write a file under another name first, so that a task that is stopped or run twice leaves no part of one.

    Readers skip names that start with an underscore."""
    os.makedirs(folder, exist_ok=True)
    draft = f"{folder}/_{uuid.uuid4().hex}"
    write(draft)
    os.replace(draft, f"{folder}/{name}")


def file_writer(parquet_folder: str, csv_folder: str, header: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` over rows of a key and the list of its ``rows``, in file order.

    Each row is a struct of the Parquet columns and ``line``, its CSV text. A key without rows gets a Parquet
    file without rows and a CSV file of the header alone. Returns the number of keys written.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = f"part-{TaskContext.get().partitionId():05d}"
        for batch in batches:
            key = batch.schema.names[0]
            rows = pa.Table.from_struct_array(batch["rows"].flatten())
            lines, columns = rows["line"], rows.drop_columns(["line"])
            ends = np.cumsum(pc.list_value_length(batch["rows"]).to_numpy())
            for value, start, end in zip(batch[key].to_pylist(), [0, *ends], ends):
                folder = folder_name(key, value)
                own = columns.slice(start, end - start)
                text = "\n".join([header, *lines.slice(start, end - start).to_pylist(), ""]).encode()
                _save(f"{parquet_folder}/{folder}", f"{part}.parquet", lambda path: pq.write_table(own, path, store_schema=False))
                _save(f"{csv_folder}/{folder}", f"{part}.csv", lambda path: _write_bytes(path, text))
            yield pa.RecordBatch.from_pydict({"keys": [batch.num_rows]})

    return write


def _write_bytes(path: str, text: bytes) -> None:
    with open(path, "wb") as file:
        file.write(text)
