"""Nearest vectors by a forest of hash prefixes."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREES, BITS = 24, 32
#: The chance that a true neighbour is found, by which the search decides how far to climb.
SURE = 0.97
#: Rows and queries that meet in one task.
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 4_096


def usable(vector: Column) -> Column:
    """True for vectors that can be compared: not null, not all zero, no null, infinite or NaN component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 6
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``, nearest first.

    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``, computed in double precision from the vectors as they are. Of
    equal scores the smaller id is nearer. A row is no neighbour of a query with its own id. Rows without id and vectors
    that are not :func:`usable` take no part, repeated rows count once, and vectors of
    different lengths are never compared. Other columns are not read.

    Rows and queries are dealt into blocks by a hash of their id, and every block of queries meets every block of rows, so no
    task grows with the tables. There, each tree orders the rows by the signs of random projections. A query
    goes down to its longest matching prefixes and climbs all trees together from there. The best
    rows met so far tell how far it must climb to have found a row as near as these with probability :data:`SURE`.
    """
    found = {name: _clean(frame, id_col, vector_col) for name, frame in (("rows", vectors), ("queries", queries))}
    parts = {
        "rows": max(1, math.ceil(found["rows"].count() / BLOCK_ROWS)),
        "queries": max(1, math.ceil(found["queries"].count() / BLOCK_QUERIES)),
    }

    def dealt(name: str, other: str) -> DataFrame:
        meets = F.explode(F.sequence(F.lit(0), F.lit(parts[other] - 1))).alias(other)
        own = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(parts[name])).cast("int").alias(name)
        return found[name].select("id", "vector", F.size("vector").alias("length"), own, meets).groupBy("length", "rows", "queries")

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        return _search(rows, asked, k, seed)

    kind = vectors.schema[id_col].dataType.simpleString()
    near = dealt("rows", "queries").cogroup(dealt("queries", "rows")).applyInArrow(search, f"query_id {kind}, id {kind}, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def _clean(frame: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    kept = frame.where(F.col(id_col).isNotNull() & usable(F.col(vector_col)))
    return kept.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).distinct()


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("vector").combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def _search(rows: pa.Table, asked: pa.Table, k: int, seed: int) -> pa.Table:
    if not rows.num_rows or not asked.num_rows:
        none = rows.column("id").slice(0, 0) if rows.num_rows else asked.column("id").slice(0, 0)
        return pa.table({"query_id": none, "id": none, "score": pa.array([], pa.float64())})
    ids, query_ids = rows.column("id").to_numpy(), asked.column("id").to_numpy()
    vectors, wanted = _matrix(rows), _matrix(asked)
    # One more component gives all rows the same length; then the angle alone orders inner products.
    lengths = np.linalg.norm(vectors, axis=1)
    longest = lengths.max()
    level = np.column_stack([vectors, np.sqrt(np.maximum(0, longest**2 - lengths**2))]) / longest
    planes = np.random.Generator(np.random.PCG64(seed)).standard_normal((TREES * BITS, level.shape[1]))
    weights = (1 << np.arange(BITS - 1, -1, -1)).astype(np.uint64)

    def hashes(points: np.ndarray) -> np.ndarray:
        signs = points @ planes[:, : points.shape[1]].T > 0
        return (signs.reshape(len(points), TREES, BITS) @ weights).T.astype(np.int64)

    keys = hashes(level)
    order = np.argsort(keys, axis=1, kind="stable")
    keys = np.take_along_axis(keys, order, axis=1)
    # Where each tree's prefix of each length begins and ends, for all queries at once.
    at = hashes(wanted)
    edges = np.empty((BITS + 1, 2, TREES, len(wanted)), np.int32)
    for depth in range(BITS + 1):
        low = at >> (BITS - depth) << (BITS - depth)
        for tree in range(TREES):
            edges[depth, 0, tree] = np.searchsorted(keys[tree], low[tree])
            edges[depth, 1, tree] = np.searchsorted(keys[tree], low[tree] + (1 << (BITS - depth)))
    sizes = (edges[:, 1] - edges[:, 0]).sum(axis=1)

    single = vectors.astype(np.float32)
    out_query, out_row, out_score = [], [], []
    for query in range(len(wanted)):
        vector, length = wanted[query], np.linalg.norm(wanted[query])
        depth = int(np.flatnonzero(sizes[:, query] >= min(4 * k * TREES // 8, sizes[0, query]))[-1])
        while True:
            met = np.zeros(len(ids), bool)
            for tree in range(TREES):
                met[order[tree, edges[depth, 0, tree, query] : edges[depth, 1, tree, query]]] = True
            met &= ids != query_ids[query]
            candidates = np.flatnonzero(met)
            rough = single[candidates] @ vector.astype(np.float32)
            if len(candidates) > k:
                last = np.partition(rough, len(rough) - k)[len(rough) - k]
                candidates = candidates[rough >= last - 1e-5 * longest * length]  # single precision may err by less
            else:
                last = -longest * length
            climb = _depth(float(last / (longest * length)), depth)
            if climb >= depth:
                break
            depth = climb
        scores = (vectors[candidates] * vector).sum(axis=1)
        best = np.lexsort((ids[candidates], -scores))[:k]
        out_query.append(np.full(len(best), query_ids[query]))
        out_row.append(ids[candidates[best]])
        out_score.append(scores[best])
    return pa.table({"query_id": np.concatenate(out_query), "id": np.concatenate(out_row), "score": np.concatenate(out_score)})


def _depth(cosine: float, depth: int) -> int:
    """The longest prefix, of at most ``depth``, that a row of this cosine shares in some tree with probability :data:`SURE`."""
    same = 1 - math.acos(max(-1.0, min(1.0, cosine))) / math.pi
    while depth and (1 - same**depth) ** TREES > 1 - SURE:
        depth -= 1
    return depth
