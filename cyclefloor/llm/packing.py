"""Pack documents into training sequences of balanced attention cost, without padding."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclefloor.llm.common import slices
from cyclefloor.llm.pieces import id_encoder, read_definition

WINDOW_TOKENS = 1 << 21
SLICE_BYTES = 1 << 20
ROWS_AT_ONCE = 1000
PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("token_ids", pa.binary()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)


def sequence_sizes(total: int, capacity: int) -> list[int]:
    """Full sequences for ``total`` tokens, and powers of two for the rest, so nothing is padded."""
    full, rest = divmod(total, capacity)
    return [capacity] * full + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def assign(lengths: list[int], capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Place documents into sequences: (document, start, length, sequence, offset) of each piece.

    A piece of n tokens costs n + n²/capacity, the linear and the attention part. The longest
    remaining piece goes to the sequence of the lowest cost that has room for it. If none has, it is
    cut to fill the one with the most room, and the rest waits its turn.
    """
    size = np.array(sequence_sizes(sum(lengths), capacity), dtype=np.int64)
    room, cost = size.copy(), np.zeros(len(size))
    waiting = [(-n, i, 0) for i, n in enumerate(lengths) if n]
    heapq.heapify(waiting)
    while waiting:
        n, i, start = heapq.heappop(waiting)
        n = -n
        at = int(np.argmin(np.where(room >= n, cost, np.inf)))
        if room[at] < n:
            at = int(np.argmax(room))
            heapq.heappush(waiting, (int(room[at]) - n, i, start + int(room[at])))
            n = int(room[at])
        yield i, start, n, at, int(size[at] - room[at])
        room[at] -= n
        cost[at] += n + n * n / capacity


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = 2048) -> DataFrame:
    """Cut and place the tokens of all documents into sequences of at most ``capacity`` tokens.

    Each document is its token ids and then ``end_id``; a null text is empty and has that id alone.
    Returns one row for each piece: doc_id, start and length (within the document), token_ids
    (little-endian 32-bit), doc_tokens, sequence_id and offset (within the sequence). Every token is in
    exactly one piece and sequences have no gaps. Repeated rows are packed as documents of their own.

    Each task packs its own documents in windows of about two million tokens, so nothing is
    shuffled. All sequences are full but a few at the end of a window, whose sizes are powers of two.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = id_encoder(definition.value)
        next_id = TaskContext.get().partitionId() << 33
        ids: list[int | None] = []
        tokens: list[bytes] = []
        size = 0
        for batch in batches:
            for part, raw in slices(batch, "text", SLICE_BYTES):
                ids += part.column("doc_id").to_pylist()
                new = [t + end for t in encoder.encode(raw)]
                tokens += new
                size += sum(map(len, new)) // 4
                if size >= WINDOW_TOKENS:
                    yield from place(ids, tokens, next_id)
                    next_id += len(sequence_sizes(size, capacity))
                    ids, tokens, size = [], [], 0
        if ids:
            yield from place(ids, tokens, next_id)

    def place(ids: list[int | None], tokens: list[bytes], first: int) -> Iterator[pa.RecordBatch]:
        rows = (
            (ids[i], start, n, tokens[i][4 * start : 4 * (start + n)], len(tokens[i]) // 4, first + at, offset)
            for i, start, n, at, offset in assign([len(t) // 4 for t in tokens], capacity)
        )
        while some := list(islice(rows, ROWS_AT_ONCE)):
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*some), PIECES)], schema=PIECES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack_partition,
        "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long",
    )
