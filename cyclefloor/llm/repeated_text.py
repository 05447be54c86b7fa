"""Remove long passages that occur more than once anywhere in a corpus, found with suffix arrays.

Equal passages are brought together by content. Every window of ``LENGTH`` bytes has an anchor: the first
of its ``GRAM``-byte strings with the smallest hash. Equal windows have equal anchors. Neighbouring
windows mostly share theirs, and the text they cover together is a segment. Windows can only be equal
within one segment's copies or among the segments of one anchor, and the latter are compared exactly by
a suffix array over their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclefloor.llm.common import saved, slices
from cyclefloor.llm.suffix_array import suffix_array

LENGTH = 200
GRAM = 32
STARTS_AT_ONCE = 1 << 20
ARRAY_BYTES = 1 << 17
TILE = 512

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
LARGEST = np.uint64(0xFFFFFFFFFFFFFFFF)


@lru_cache(maxsize=1)
def hash_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte, and the powers of the base and of its inverse modulo 2**64."""
    powers = np.full((2, STARTS_AT_ONCE + LENGTH + 1), 1, dtype=np.uint64)
    powers[0, 1:], powers[1, 1:] = BASE, INVERSE
    powers = np.multiply.accumulate(powers, axis=1)
    return np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64), powers[0], powers[1]


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, from running minima within blocks of that width."""
    padded = np.full(-(-len(values) // width) * width, LARGEST, dtype=np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: len(values) - width + 1], ahead[width - 1 : len(values)])


def segments(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Start, number of windows, anchor and content hash of each segment of a text.

    Long texts are read in parts that overlap by a window. A segment cut there has another hash than
    its copies, but the same anchor, so it is still compared with them.
    """
    table, powers, inverse = hash_tables()
    for first in range(0, len(text) - LENGTH + 1, STARTS_AT_ONCE):
        codes = np.frombuffer(text, dtype=np.uint8)[first : first + STARTS_AT_ONCE + LENGTH - 1]
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(table[codes] * powers[: len(codes)], out=sums[1:])

        def content(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            h = (sums[end] - sums[start]) * inverse[start]
            h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            return h ^ (h >> np.uint64(32))

        at = np.arange(len(codes) - GRAM + 1)
        grams = content(at, at + GRAM)
        lowest = window_minimum(grams, LENGTH - GRAM + 1)
        new = np.ones(len(lowest), dtype=bool)  # the anchor left the window, or a lower one came in
        new[1:] = (lowest[1:] != lowest[:-1]) | (grams[: len(lowest) - 1] == lowest[:-1])
        start = np.flatnonzero(new)
        end = np.append(start[1:], len(lowest))
        yield start + first, end - start, lowest[start].view(np.int64), content(start, end + LENGTH - 1).view(np.int64)


def repeated_windows(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts of the pieces covered by windows that occur more than once among them.

    Returns the piece number, start and end of each part. The suffix array puts equal windows next to
    each other; neighbours are then compared over the whole length.
    """
    text = b"".join(pieces)
    sizes = np.array([len(p) for p in pieces])
    first = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(pieces)), sizes)
    whole = np.arange(len(text)) + LENGTH <= (first + sizes)[owner]
    order = suffix_array(text)
    order = order[whole[order]]
    codes = np.frombuffer(text + bytes(8), dtype=np.uint8).astype(np.uint64)
    words = sum(codes[k : k + len(text)] << np.uint64(8 * k) for k in range(8))
    a, b = order[:-1], order[1:]
    for offset in range(LENGTH - 8, -8, -8):
        same = words[a + max(0, offset)] == words[b + max(0, offset)]
        a, b = a[same], b[same]
    hit = np.union1d(a, b)
    breaks = np.flatnonzero((np.diff(hit) > 1) | (np.diff(owner[hit]) > 0))
    start, last = hit[np.append(0, breaks + 1)] if len(hit) else hit, hit[np.append(breaks, -1)] if len(hit) else hit
    piece = owner[start]
    return piece, start - first[piece], last - first[piece] + LENGTH


def _compare(groups: DataFrame) -> DataFrame:
    """Repeated parts (anchor, segment, from, to) within groups of segments that share an anchor.

    Small groups share a suffix array, but never two groups of one anchor, which may hold the same
    segment and would make it look repeated.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[tuple[int, int]] = []
        pieces: list[bytes] = []
        anchors: set[int] = set()
        size = 0
        for batch in batches:
            for anchor, members in zip(batch.column("anchor").to_pylist(), batch.column("members")):
                if size >= ARRAY_BYTES or anchor in anchors:
                    yield found(keys, pieces)
                    keys, pieces, anchors, size = [], [], set(), 0
                anchors.add(anchor)
                for m in members.as_py():
                    keys.append((anchor, m["segment"]))
                    pieces.append(m["piece"])
                    size += len(m["piece"])
        if pieces:
            yield found(keys, pieces)

    def found(keys: list[tuple[int, int]], pieces: list[bytes]) -> pa.RecordBatch:
        piece, start, end = repeated_windows(pieces)
        key = np.array(keys, dtype=np.int64)[piece]
        columns = [key[:, 0], key[:, 1], start.astype(np.int64), end.astype(np.int64)]
        return pa.record_batch([pa.array(c) for c in columns], names=["anchor", "segment", "from", "to"])

    return groups.mapInArrow(compare, "anchor long, segment long, from long, to long")


def remove_repeated(docs: DataFrame) -> DataFrame:
    """Every document without the bytes that any repeated string of 200 bytes covers.

    Returns doc_id, n_bytes, removed (maximal runs of removed bytes as start and end) and kept (the other
    bytes, joined), one row for each input row. Texts are taken as UTF-8 and null as empty. All
    occurrences of a repeated string go, the first one too, and strings are judged on the input. Rows
    that repeat a doc_id and text count as copies of each other.

    Copies of a segment are counted, not compared. Of the different segments of one anchor one
    example each is compared; where there are many they are cut into tiles, and each pair of tiles is
    a row of its own, so no task holds a whole frequent passage's surroundings.
    """
    text = F.coalesce("text", F.lit(""))
    source = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"), text.alias("text"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "text_hash", "start", "windows", "anchor", "segment"]
        for batch in batches:
            for part, raw in slices(batch, "text"):
                owner, columns = [], []
                for i, t in enumerate(raw):
                    for found in segments(t):
                        owner.append(np.full(len(found[0]), i))
                        columns.append(found)
                if columns:
                    at = pa.array(np.concatenate(owner))
                    ids = [part.column(c).take(at) for c in names[:2]]
                    yield pa.record_batch([*ids, *(pa.array(np.concatenate(c)) for c in zip(*columns))], names=names)

    schema = "doc_id long, text_hash long, start long, windows long, anchor long, segment long"
    marks = saved(source.mapInArrow(mark, schema), "segments")
    often = marks.groupBy("anchor").count().filter("count > 1").select("anchor")
    shared = saved(marks.join(often, "anchor"), "shared-segments")
    example = F.min(F.struct("doc_id", "text_hash", "start", "windows")).alias("example")
    kinds = saved(shared.groupBy("anchor", "segment").agg(F.count("*").alias("copies"), example), "segment-kinds")

    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    wanted = (
        kinds.join(several, "anchor")
        .select("anchor", "segment", F.ceil(F.col("kinds") / TILE).cast("int").alias("tiles"), "example.*")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_list(F.struct("anchor", "segment", "tiles", "start", "windows")).alias("wanted"))
    )
    cut = F.transform(
        "wanted",
        lambda w: F.struct(
            w["anchor"].alias("anchor"),
            w["segment"].alias("segment"),
            w["tiles"].alias("tiles"),
            F.substr(F.col("raw"), (w["start"] + 1).cast("int"), (w["windows"] + LENGTH - 1).cast("int")).alias("piece"),
        ),
    )
    pieces = _with_documents(source, wanted, "inner").select(F.col("text").cast("binary").alias("raw"), "wanted")
    tile, other = F.pmod("segment", "tiles"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    groups = (
        pieces.select(F.explode(cut).alias("cut"))
        .select("cut.*")
        .select("anchor", "segment", "piece", tile.alias("tile"), other.alias("other"))
        .groupBy("anchor", F.least("tile", "other"), F.greatest("tile", "other"))
        .agg(F.collect_list(F.struct("segment", "piece")).alias("members"))
        .select("anchor", "members")
    )
    whole = kinds.filter("copies > 1").select(
        "anchor", "segment", F.lit(0).cast("long").alias("from"), (F.col("example.windows") + LENGTH - 1).alias("to")
    )
    runs = (
        shared.join(whole.union(_compare(groups)), ["anchor", "segment"])
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_list(F.struct((F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("end"))).alias("runs"))
    )

    @F.arrow_udf("removed array<struct<start:long,end:long>>, kept binary")
    def remove(texts: pa.Array, runs: pa.Array) -> pa.Array:
        removed, kept = [], []
        for text, found in zip(texts.cast(pa.binary()).to_pylist(), runs):
            merged: list[list[int]] = []
            if found.is_valid:
                spans = found.values
                start = spans.field("start").to_numpy()
                end = spans.field("end").to_numpy()
                by_start = np.argsort(start)
                for a, b in zip(start[by_start].tolist(), end[by_start].tolist()):
                    if merged and a <= merged[-1][1]:
                        merged[-1][1] = max(b, merged[-1][1])
                    else:
                        merged.append([a, b])
            edges = [0, *(x for run in merged for x in run), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append([{"start": a, "end": b} for a, b in merged])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.StructArray.from_arrays([pa.array(removed, kind), pa.array(kept, pa.binary())], ["removed", "kept"])

    return (
        _with_documents(source, runs, "left")
        .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), remove("text", "runs").alias("found"))
        .select("doc_id", "n_bytes", "found.removed", "found.kept")
    )


def _with_documents(source: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join per-document results to the documents by doc_id, null too, and text hash."""
    named = found.withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})
    same = source["doc_id"].eqNullSafe(named["found_id"]) & (source["text_hash"] == named["found_hash"])
    return source.join(named, same, how).drop("found_id", "found_hash")
