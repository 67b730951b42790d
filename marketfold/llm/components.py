"""Connected components of an edge table, without bringing the graph to one place."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.llm.scratch import Scratch

EDGE = "node bigint, root bigint"


def forest(edges: Iterator[tuple[int, int]]) -> dict[int, int]:
    """Each node of the edges with the smallest node that it reaches."""
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        top = x
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for a, b in edges:
        a, b = find(a), find(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of one partition by links from each node to its smallest known node."""
    roots = forest(pair for b in batches for pair in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
    links = [(x, r) for x, r in roots.items() if x != r]
    yield pa.RecordBatch.from_arrays(
        [pa.array([x for x, _ in links], pa.int64()), pa.array([r for _, r in links], pa.int64())], ["node", "root"]
    )


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, root) for every node with an edge to another one; root is the smallest node it reaches.

    `edges` has two bigint columns; order, repeats and loops don't matter. Every pass shortens all
    paths at once: each node's larger neighbours, then its smaller ones, move to its smallest
    neighbour. Partitions contract what they hold first. A node with very many edges is only ever
    the many side of a join with one row per key, which adaptive execution splits.
    """
    a, b = edges.columns
    links = edges.select(F.col(a).cast("bigint").alias("node"), F.col(b).cast("bigint").alias("root"))
    links = scratch.save(links.where("node != root").mapInArrow(_contract, EDGE).distinct())
    while True:
        both = links.union(links.select("root", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        wide = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        lowest = wide.groupBy("node").agg(F.min("root").alias("least"))
        narrow = wide.join(lowest, "node")
        moved = narrow.where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        after = scratch.save(moved.union(lowest).distinct())
        # a star forest maps every node once to a root that is nobody's child
        open_ends = after.join(after.select(F.col("node").alias("root")), "root", "left_semi")
        twice = after.groupBy("node").count().where("count > 1")
        done = open_ends.isEmpty() and twice.isEmpty()
        scratch.drop(links)
        links = after
        if done:
            return links
