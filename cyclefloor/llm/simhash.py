"""Near-duplicate documents by SimHash fingerprints, compared in bit-sliced blocks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclefloor.llm.common import saved, slices
from cyclefloor.llm.components import connected_components

SEED = 42
TILE = 4096
LANES = 64
ROWS_AT_ONCE = 1 << 18


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of the text's word shingles, repeats included; 0 for a text without words.

    ASCII letters are lowered and words are what ASCII white space divides. A bit is 1 if it is set
    in more than half of the shingles' hashes. Fewer words than a shingle form one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), SEED) for run in runs], dtype=">u8")
    ones = np.zeros(LANES, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and its 64-bit fingerprint as a signed long, one row for each input row."""

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            batch = pa.record_batch([texts], names=["text"])
            found = [fingerprint(t, shingle) for _, raw in slices(batch, "text") for t in raw]
            yield pa.array(np.array(found, dtype=np.uint64).view(np.int64))

    return docs.select("doc_id", simhash("text").alias("fingerprint"))


def bit_planes(values: np.ndarray, lane: np.ndarray, block: np.ndarray, blocks: int) -> np.ndarray:
    """The values turned on their side: plane b, block k holds bit b of the 64 values of that block."""
    grid = np.zeros((blocks, LANES), dtype=np.uint64)
    grid[block, lane] = values
    bits = np.unpackbits(grid.view(np.uint8).reshape(blocks, LANES, 8), axis=2, bitorder="little")
    packed = np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(packed).view(np.uint64)[:, :, 0]


def near_lanes(values: np.ndarray, planes: np.ndarray, block: np.ndarray, radius: int) -> np.ndarray:
    """For each value and its block, a word whose set bits are the lanes within ``radius`` bits.

    The distances to 64 lanes are counted together in vertical binary counters: a plane of
    differing bits is added with a chain of carries. A lane whose count passes the radius is marked,
    and a row is dropped from the work once all its lanes are.
    """
    over = np.zeros(len(values), dtype=np.uint64)
    alive = np.arange(len(values))
    width = (radius + 1).bit_length()
    start = (1 << width) - 1 - radius  # so that a carry out of the counters means radius + 1 differences
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    counters = [np.full(len(values), full if start >> k & 1 else 0, dtype=np.uint64) for k in range(width)]
    for b in range(LANES):
        own = np.uint64(0) - (values[alive] >> np.uint64(b) & np.uint64(1))
        carry = planes[b, block[alive]] ^ own
        for k in range(width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over[alive] |= carry
        if b % 8 == 7:
            keep = over[alive] != full
            alive, counters = alive[keep], [c[keep] for c in counters]
    return ~over


def star_links(groups: list[np.ndarray], radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join each group's near fingerprints: every one to the smallest of its class.

    Two fingerprints are in one class if a chain of others in the group joins them, each step within
    the radius. A class of n members gives n - 1 links, however many of them are near each other.
    """
    sizes = np.array([len(g) for g in groups])
    values = np.concatenate(groups).astype(np.int64).view(np.uint64)
    blocks_of = -(-sizes // LANES)
    first_block = np.concatenate([[0], np.cumsum(blocks_of)])
    first_value = np.concatenate([[0], np.cumsum(sizes)])
    group = np.repeat(np.arange(len(groups)), sizes)
    rank = np.arange(len(values)) - first_value[group]
    planes = bit_planes(values, rank % LANES, first_block[group] + rank // LANES, int(first_block[-1]))

    row = np.repeat(np.arange(len(values)), blocks_of[group])  # each value against each block of its group
    step = np.arange(len(row)) - np.repeat(np.cumsum(blocks_of[group]) - blocks_of[group], blocks_of[group])
    left, right = [], []
    for i in range(0, len(row), ROWS_AT_ONCE):
        r, s = row[i : i + ROWS_AT_ONCE], step[i : i + ROWS_AT_ONCE]
        near = near_lanes(values[r], planes, first_block[group[r]] + s, radius)
        lanes = np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        at, lane = np.nonzero(lanes)
        other = s[at] * LANES + lane
        real = other < sizes[group[r[at]]]
        a, b = r[at][real], (first_value[group[r[at]]] + other)[real]
        left.append(a[a > b])
        right.append(b[a > b])
    a, b = np.concatenate(left), np.concatenate(right)
    label = np.arange(len(values))
    while (label[a] != label[b]).any():  # each round every class takes the smallest label next to it
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label != label[label]).any():
            label = label[label]
    moved = np.flatnonzero(label != np.arange(len(values)))
    return values[moved].view(np.int64), values[label[moved]].view(np.int64)


def near_links(distinct: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within ``radius`` bits of each other.

    The 64 bits are cut into ``radius`` + 2 bands. Fingerprints that differ in ``radius`` bits agree in
    two bands at least, so they meet under the key of such a pair of bands. Keys of one fingerprint
    go. A key with many is cut into tiles, and each pair of tiles is compared as a row of its own, so
    no task holds more than two tiles of a key and no pair is left out.
    """
    bands = radius + 2
    edges = [LANES * i // bands for i in range(bands + 1)]
    value = F.col("fingerprint")

    def band(i: int):
        return F.shiftrightunsigned(value, edges[i]).bitwiseAND((1 << (edges[i + 1] - edges[i])) - 1)

    keys = F.array(
        *(
            F.struct(F.lit(n).alias("bands"), band(i).alias("low"), band(j).alias("high"))
            for n, (i, j) in enumerate(combinations(range(bands), 2))
        )
    )
    keyed = distinct.select(value, F.explode(keys).alias("key"))
    shared = keyed.groupBy("key").count().filter("count > 1")
    tiles = F.ceil(F.col("count") / TILE).cast("int")
    tile = F.pmod(F.xxhash64(value), tiles)
    other = F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other")
    tiled = keyed.join(shared, "key").select("key", value, tile.alias("tile"), other)
    groups = tiled.groupBy("key", F.least("tile", "other"), F.greatest("tile", "other")).agg(
        F.collect_list(value).alias("members")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            lists = [x.values.to_numpy(zero_copy_only=False) for x in members]
            at = 0
            while at < len(lists):  # a bounded number of fingerprints at once
                end, size = at, 0
                while end < len(lists) and (end == at or size + len(lists[end]) <= ROWS_AT_ONCE):
                    size += len(lists[end])
                    end += 1
                a, b = star_links(lists[at:end], radius)
                yield pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])
                at = end

    return groups.select("members").mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The near-duplicate class of every document.

    Returns doc_id, fingerprint (signed long) and component_id, the smallest doc_id that can be
    reached by steps of at most ``radius`` differing bits, the document's own included. One row for
    each input row. Texts that are null or have no words have fingerprint 0 and are linked like any
    other. Copies share a fingerprint and are compared as one.
    """
    marked = saved(fingerprints(docs, shingle), "fingerprints")
    distinct = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    classes = connected_components(near_links(distinct.select("fingerprint"), radius))
    own = distinct.join(classes, distinct.fingerprint == classes.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = own.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = own.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
