"""Connected components of a graph given as an edge table, by alternating stars."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.sources.store import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the edges ``(a, b)`` with the smallest node that it can reach.

    Returns ``node`` and ``root``, one row per node of at least one edge whose
    ends differ. Null ends and loops are ignored; repeated edges change nothing.
    Each pass links the larger neighbours of a node, then its smaller ones, to
    the smallest neighbour, until no edge changes; the number of passes grows with the
    logarithm of the longest path. A node's neighbours are never gathered in
    one row: the smallest is a partial aggregation, and the join back to
    the edges can be split where a node has very many. Every pass is written
    as a table, so a lost executor repeats one pass at most.
    """
    links = stage(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    before = None
    while (state := _fingerprint(links)) != before:
        before = state
        links = stage(_small_star(_large_star(links)), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _fingerprint(links: DataFrame) -> tuple:
    code = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(code)).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours, linked to its smallest neighbour or itself."""
    lowest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    raised = links.select(F.col("b").alias("node"), F.col("a").alias("up"))
    return (
        raised.join(lowest, "node", "left")
        .select(F.col("up").alias("a"), F.coalesce("low", "node").alias("b"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours, linked to the smallest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    joined = links.join(lowest, "a")
    return (
        joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
        .unionByName(lowest.select("a", F.col("low").alias("b")))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def contracted(edges: DataFrame) -> DataFrame:
    """``edges`` between numbers with the same components, in which each node is linked to the smallest one that it reaches within its task.

    A path whose edges lie in one task becomes a star there, so the passes of :func:`connected_components` do not depend on
    the length of such paths.
    """

    def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict[int, int] = {}

        def top(node: int) -> int:
            path = []
            while (up := above.setdefault(node, node)) != node:
                path.append(node)
                node = up
            for passed in path:
                above[passed] = node
            return node

        for batch in batches:
            for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
                low, high = sorted((top(a), top(b)))
                above[high] = low
        nodes = list(above)
        for begin in range(0, len(nodes), 100_000):
            some = nodes[begin : begin + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(map(top, some), pa.int64())], names=["a", "b"])

    return edges.where("a is not null and b is not null").mapInArrow(stars, "a long, b long")
