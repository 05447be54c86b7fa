"""Connected components of a link table, by rounds of joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclefloor.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node (root) of each node's component, for the nodes in ``links`` (a, b).

    Each round links every node's larger neighbours to the smallest node around it, then every node's
    smaller neighbours, until only stars around the smallest nodes are left. The number of rounds grows
    with the logarithm of the longest chain. Minima are taken by aggregates that combine before the
    shuffle, so a node with very many links is no task of its own. Each round is saved, so its rows
    outlive executors. An empty link table gives an empty result.
    """
    edges = _changed(links.select("a", "b").filter("a <> b"))
    before = None
    while True:
        large = _link_to_smallest(edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), "b > a")
        edges = _changed(_link_to_smallest(large, "true"))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state


def _changed(edges: DataFrame) -> DataFrame:
    """Links from the larger to the smaller node, each once, saved."""
    return saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")


def _link_to_smallest(edges: DataFrame, moved: str) -> DataFrame:
    """Link each node a, and those neighbours b that ``moved`` selects, to the smallest node around a."""
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return (
        edges.filter(moved)
        .join(smallest, "a")
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
        .union(smallest.select("a", F.col("low").alias("b")))
        .filter("a <> b")
    )
