"""Approximate nearest vectors by inner product, with one vantage-point tree for each shard of the vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 16_384
LEAF_VECTORS = 256
QUERIES_AT_ONCE = 512
FACTOR = 4.0


class VantageTree:
    """A vantage-point tree over the distinct vectors of a shard.

    A tree needs distances that obey the triangle inequality, which inner products do not. Every vector
    therefore gets one more component that brings all to the same length, while a query gets a zero
    there and is scaled to that length. The nearest vector is then the one with the largest inner product.

    Each node parts its vectors at the median distance from one of them, down to leaves of up to
    ``LEAF_VECTORS``. ``ids`` must ascend; the first vector of an id counts. Equal vectors are stored once
    with their ``copies`` smallest ids.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, copies: int):
        first = np.diff(ids, prepend=ids[0] - 1) > 0
        ids, vectors = ids[first], vectors[first] + 0.0  # no negative zeros
        distinct, group = np.unique(vectors, axis=0, return_inverse=True)
        length = np.linalg.norm(distinct, axis=1)
        self.length = length.max()
        lifted = np.column_stack([distinct, np.sqrt(np.maximum(self.length**2 - length**2, 0))])
        self.nodes: list[tuple[int, int, int, float, float]] = []
        self.vantages: list[np.ndarray] = []
        self.leaves: list[np.ndarray] = []
        self._part(np.arange(len(distinct)), lifted)
        self.vectors = distinct
        by_group = np.argsort(group, kind="stable")
        start = np.searchsorted(group[by_group], np.arange(len(distinct)))
        count = np.minimum(np.bincount(group), copies)
        self.owners = [ids[by_group], start, count]

    def _part(self, members: np.ndarray, lifted: np.ndarray) -> None:
        if len(members) <= LEAF_VECTORS:
            self.leaves.append(members)
            return
        vantage = lifted[members[len(members) // 2]]
        distance = np.linalg.norm(lifted[members] - vantage, axis=1)
        half = len(members) // 2
        order = np.argpartition(distance, half)
        inner, outer = order[:half], order[half:]
        node, first = len(self.nodes), len(self.leaves)
        self.nodes.append(())
        self.vantages.append(vantage[:-1])
        self._part(members[inner], lifted)
        middle = len(self.leaves)
        self._part(members[outer], lifted)
        self.nodes[node] = (first, middle, len(self.leaves), distance[inner].max(), distance[outer].min())

    def least_distances(self, queries: np.ndarray) -> np.ndarray:
        """For each leaf and query, what the triangle inequality proves to be the least distance between them."""
        least = np.zeros((len(self.leaves), len(queries)))
        if self.nodes:
            products = np.array(self.vantages) @ queries.T
            for product, (first, middle, last, inner, outer) in zip(products, self.nodes):
                distance = self._distance(product)
                np.maximum(least[first:middle], distance - inner, out=least[first:middle])
                np.maximum(least[middle:last], outer - distance, out=least[middle:last])
        return least

    def _distance(self, product: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 * self.length**2 - 2 * product, 0))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> list[np.ndarray]:
        """Query id, vector id and inner product of each query's k nearest among the leaves it visits.

        Each query visits its leaves from the nearest on. It leaves out those whose least distance, times
        ``factor``, is beyond its k-th best so far.
        """
        scaled = queries * (self.length / np.linalg.norm(queries, axis=1))[:, None]
        least = self.least_distances(scaled)
        turns = np.argsort(least, axis=0, kind="stable")
        slack = 1e-9 * self.length**2
        top = np.full((len(queries), k + 1), -np.inf)
        seen: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for leaf_of in turns:
            reach = np.where(np.isfinite(top[:, 0]), self._distance(top[:, 0]), np.inf)
            visiting = factor * least[leaf_of, np.arange(len(queries))] <= reach + slack
            if not visiting.any():
                break
            for leaf in np.unique(leaf_of[visiting]):
                rows, members = np.flatnonzero(visiting & (leaf_of == leaf)), self.leaves[leaf]
                score = scaled[rows] @ self.vectors[members].T
                top[rows] = np.partition(np.hstack([top[rows], score]), -(k + 1), axis=1)[:, -(k + 1) :]
                q, v = np.nonzero(score >= top[rows, :1] - slack)
                seen.append((rows[q], members[v], score[q, v]))
        q, v, score = map(np.concatenate, zip(*seen))
        possible = score >= top[q, 0] - slack
        return self._nearest(query_ids, queries, q[possible], v[possible], k)

    def _nearest(self, query_ids: np.ndarray, queries: np.ndarray, q: np.ndarray, v: np.ndarray, k: int) -> list[np.ndarray]:
        score = np.empty(len(q))
        for i in range(0, len(q), 1 << 14):
            part = slice(i, i + (1 << 14))
            score[part] = (queries[q[part]] * self.vectors[v[part]]).sum(axis=1)
        ids, start, count = self.owners
        n = count[v]
        at = np.repeat(start[v] - np.cumsum(n) + n, n) + np.arange(n.sum())
        q, score, vec_id = np.repeat(q, n), np.repeat(score, n), ids[at]
        other = vec_id != query_ids[q]
        q, score, vec_id = q[other], score[other], vec_id[other]
        order = np.lexsort((vec_id, -score, q))
        place = np.arange(len(order)) - np.searchsorted(q[order], q[order])
        best = order[place < k]
        return [query_ids[q[best]], vec_id[best], score[best]]


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of doubles, filled up with zeros."""
    rows = np.zeros((len(lists), width))
    lengths = lists.value_lengths().to_numpy()
    rows[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return rows


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = FACTOR) -> DataFrame:
    """The k vectors found with the largest inner product for each query.

    Both tables have vec_id and embedding. Returns query_id, rank (from 1), vec_id and score, the inner
    product of the given vectors in double precision, ties to the smaller vec_id, and fewer rows where
    there are fewer vectors. ``factor`` sets how freely leaves are left out: 1 gives the exact answer, and
    larger ones visit fewer leaves and may miss some neighbours.

    A vector is no answer to the query of its own vec_id. Vectors and queries that are null, empty, all
    zeros or hold null or non-finite components take no part. Shorter vectors count as ending in zeros.
    Of several rows with one vec_id, the one with the smallest vector counts.

    Vectors are dealt into shards of bounded size by a hash of their id, so equal vectors are no hot key.
    Each shard is shuffled once and builds one tree. The queries follow it as a stream, so a task holds a
    shard and some hundred queries, however many there are.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    table, asked = (rows.filter(usable).select(F.col("vec_id").cast("long"), "embedding") for rows in (vectors, queries))
    extent = table.agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("width")).first()
    width = max(extent.width or 0, asked.agg(F.max(F.size("embedding"))).first()[0] or 0)
    shards = max(1, -(-extent.n // SHARD_VECTORS))
    own_shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    asked = asked.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    # Slot 2n has the vectors of shard n, and slot 2n + 1 the queries put to them.
    dealt = table.select((2 * own_shard).alias("slot"), "*").union(
        asked.select(F.explode(F.expr(f"sequence(1L, {2 * shards - 1}L, 2L)")), "*")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, gathered, tree = None, [], None
        for batch in batches:
            slots = batch.column("slot").to_numpy()
            edges = np.flatnonzero(np.diff(slots, prepend=-1, append=-1))
            for start, end in zip(edges, edges[1:]):
                part = batch.slice(start, end - start)
                ids, rows = part.column("vec_id").to_numpy(), matrix(part.column("embedding"), width)
                if slots[start] // 2 != shard:
                    shard, gathered, tree = slots[start] // 2, [], None
                if slots[start] % 2 == 0:
                    gathered.append((ids, rows))
                    continue
                if gathered:
                    tree, gathered = VantageTree(*map(np.concatenate, zip(*gathered)), k + 1), []
                for i in range(0, len(ids) if tree else 0, QUERIES_AT_ONCE):
                    some = slice(i, i + QUERIES_AT_ONCE)
                    found = tree.search(ids[some], rows[some], k, factor)
                    yield pa.record_batch([pa.array(c) for c in found], names=["query_id", "vec_id", "score"])

    ordered = dealt.repartition(shards, F.shiftright("slot", 1)).sortWithinPartitions("slot", "vec_id", "embedding")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        ordered.mapInArrow(search, "query_id long, vec_id long, score double")
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
