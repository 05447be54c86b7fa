"""Exact nearest vectors by inner product, with an impact-ordered index that stops on proof."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclefloor.llm.common import saved

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 512
SCALE = 1024
FEW = 4


class ImpactIndex:
    """Postings of a block of integer vectors, grouped by the size of their values.

    Segment i holds the components whose size is in the i-th band, each band half as high as the one
    before, rounded to an eighth of the band's top. ``rest`` has the length of what each vector still
    lacks after a segment, which bounds the score that is still to come.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        size = np.abs(vectors)
        top = 1 << max(1, int(size.max(initial=1)).bit_length())
        left = vectors.astype(np.float64)
        self.segments, self.rest = [], [np.linalg.norm(left, axis=1)]
        while top > 8:
            unit = max(1, top // 8)
            inside = (size < top) & (size >= top // 2)
            segment = np.where(inside, np.round(vectors / unit) * unit, 0.0)
            left = left - segment
            self.segments.append(segment)
            self.rest.append(np.linalg.norm(left, axis=1))
            top //= 2

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Possible members of each query's k best: query number, vector number, exact score.

        ``own`` marks pairs of a query and a vector that don't count. Segments are scored from the
        highest impact down. The k-th best lower bound is a score that the answer reaches, so vectors
        whose upper bound is below it are out. Scoring stops early only when few are left, and those
        left are scored exactly.
        """
        score = np.where(own, -np.inf, 0.0)
        length = np.linalg.norm(queries, axis=1)[:, None]
        possible = ~own
        for segment, rest in zip(self.segments, self.rest[1:]):
            score += queries @ segment.T
            slack = length * rest * (1 + 1e-9) + 1e-3
            if score.shape[1] > k:
                reached = np.partition(score - slack, -k, axis=1)[:, -k][:, None]
                possible = ~own & (score + slack >= reached)
                if possible.sum() <= FEW * k * len(queries):
                    break
        q, v = np.nonzero(possible)
        exact = np.empty(len(q), dtype=np.int64)
        whole = queries.astype(np.int64)
        for i in range(0, len(q), 1 << 16):
            part = slice(i, i + (1 << 16))
            exact[part] = np.einsum("ij,ij->i", whole[q[part]], self.vectors[v[part]])
        return q, v, exact


def best(query: np.ndarray, vector_id: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Row numbers of each query's k highest scores, ties to the smaller id."""
    order = np.lexsort((vector_id, -score, query))
    query = query[order]
    first = np.searchsorted(query, query)
    return order[np.arange(len(order)) - first < k]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k vectors with the highest inner product for each query.

    Both tables have vec_id and embedding; components are scaled by 1,024 and rounded down. Returns
    query_id, rank (from 1), vec_id and score, ties to the smaller vec_id, and fewer rows where there
    are fewer vectors. A vector is no answer to the query of its own vec_id. Vectors that are null,
    empty or hold null or non-finite components take no part. Shorter vectors count as ending in zeros.

    Vectors and queries are dealt into blocks of bounded size, and every pair of blocks is searched as
    a group of its own, so memory does not grow with the tables and equal vectors are no hot key.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")).cast("long"))

    def usable(rows: DataFrame, name: str) -> DataFrame:
        usable_rows = rows.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.coalesce(finite, F.lit(False)))
        return saved(usable_rows.select("vec_id", scaled.alias("x")), name)

    table, asked = usable(vectors, "vectors"), usable(queries, "queries")
    blocks = -(-table.count() // BLOCK_VECTORS) or 1
    query_blocks = -(-asked.count() // BLOCK_QUERIES) or 1

    def dealt(rows: DataFrame, own: int, own_name: str, other: int, other_name: str, asks: bool) -> DataFrame:
        return rows.select(
            F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int").alias(own_name),
            F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(other_name),
            F.lit(asks).alias("asks"),
            "vec_id",
            "x",
        )

    pairs = dealt(table, blocks, "block", query_blocks, "query_block", False).unionByName(
        dealt(asked, query_blocks, "query_block", blocks, "block", True)
    )

    def search(group: pa.Table) -> pa.Table:
        asks = group.column("asks").to_numpy()
        ids = group.column("vec_id").to_numpy()
        lists = group.column("x").to_pylist()
        matrix = np.zeros((len(lists), max(map(len, lists))), dtype=np.int64)
        for row, x in zip(matrix, lists):
            row[: len(x)] = x
        query_ids, vector_ids = ids[asks], ids[~asks]
        if len(query_ids) and len(vector_ids):
            own = query_ids[:, None] == vector_ids[None, :]
            q, v, score = ImpactIndex(matrix[~asks]).search(matrix[asks].astype(np.float64), own, k)
            keep = best(q, vector_ids[v], score, k)
            found = [query_ids[q[keep]], vector_ids[v[keep]], score[keep]]
        else:
            found = [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found))))

    found = pairs.groupBy("block", "query_block").applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
