"""Ranked search by words for many queries at once, with a sketch of each document that bounds its scores.

A document's sketch has a fixed number of places. Each word that some query asks for belongs to one of them by its
hash, and the place holds the largest score that any of its words has in the document. Looking up a query's
words there gives at least its true score, so documents are scored in full from the highest bound down, until the bound
is below the scores already found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markbook.llm.words import slices, words
from markbook.sources.store import stage

#: Bytes that end a term: all of ASCII but letters and digits.
_ENDS_TERM = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
#: Places of a sketch.
PLACES = 512
#: Query text that is searched for in one pass over the documents. More queries take more passes.
BLOCK_BYTES = 4 << 20
#: Bounds held at a time, and documents that are scored in full before the next look at the bounds.
_CELLS, _STEP = 1 << 21, 32


def search(
    docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_col: str = "text"
) -> DataFrame:
    """The ``k`` best documents for each query: ``query_id``, ``rank`` (from 1), ``id`` and ``score``, best first, ties to the smaller id.

    Terms are runs of letters, digits and characters outside ASCII, with A-Z as a-z. The score is a sum over the query's terms,
    repeats included, of the term's weight times a saturated count, in whole numbers: with ``N`` documents that have terms, of ``L`` terms in
    all, and ``df`` documents with the term, the weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))``; a document of ``n`` terms
    that has it ``tf`` times gives ``10**9 * tf div (1000 * tf + 12 * m)`` with ``m = 75 + 25 * n * N div L``.

    Only scores above 0 count. Null and empty texts have no terms. Each row of ``docs`` is a document, repeated rows too, and null ids
    come last among equal scores. Queries equal in id and text are answered once. Other columns are not read.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    asked = stage(queries.select(F.col(query_id_col).alias("query_id"), F.coalesce(F.col(query_col), F.lit("")).alias("text")).distinct(), "queries")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("query_id", "text"), F.lit(blocks)) == block)
        part = _search_block(source, rows, k)
        found = part if found is None else found.unionByName(part)
    return found


class _Queries:
    """A block of queries, with their distinct terms as numbers from 0."""

    def __init__(self, queries: pa.Table):
        self.ids = queries.column("query_id").combine_chunks()
        found = words(queries.column("text").combine_chunks(), fold_case=True, breaks=_ENDS_TERM)
        self.terms, numbers = np.unique(found.hashes, return_inverse=True)
        self.own = [np.unique(numbers[a:b], return_counts=True) for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
        self.place = (self.terms >> np.uint64(20)).astype(np.int64) % PLACES

    def lookups(self) -> np.ndarray:
        """How often each query asks for each place."""
        table = np.zeros((PLACES, len(self.own)))
        for query, (terms, times) in enumerate(self.own):
            np.add.at(table[:, query], self.place[terms], times)
        return table


def _search_block(docs: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    queries = _Queries(rows.toArrow())  # no more than a block
    kind, query_kind = docs.schema["id"].dataType.simpleString(), rows.schema["query_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _counts(batches, queries.terms)

    counted = stage(docs.mapInArrow(count, f"id {kind}, n long, terms array<int>, times array<int>"), "term-counts")
    documents, length = counted.where("n > 0").agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = _weights(counted, len(queries.terms), documents)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _best(batches, queries, weights, documents, length, k)

    local = counted.where(F.size("terms") > 0).mapInArrow(best, f"query int, query_id {query_kind}, id {kind}, score long")
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
    return local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _counts(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and how often it has each of the wanted ones."""
    for batch in slices(batches, "text"):
        found = words(batch.column("text"), fold_case=True, breaks=_ENDS_TERM)
        lengths = np.diff(found.first)
        keys, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if len(wanted):
            term = np.minimum(np.searchsorted(wanted, found.hashes), len(wanted) - 1)
            known = wanted[term] == found.hashes
            row = np.repeat(np.arange(len(lengths)), lengths)
            keys, times = np.unique(row[known] * len(wanted) + term[known], return_counts=True)
        row, term = np.divmod(keys, max(1, len(wanted)))
        offsets = pa.array(np.searchsorted(row, np.arange(len(lengths) + 1)), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32())) for values in (term, times)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(lengths, pa.int64()), *lists], names=["id", "n", "terms", "times"])


def _weights(counted: DataFrame, terms: int, documents: int) -> np.ndarray:
    """The weight of each term, from the number of documents that have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(terms, np.int64)
        for batch in batches:
            held += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=terms)
        term = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(term, pa.int32()), pa.array(held[term])], names=["term", "held"])

    held = np.zeros(terms, np.int64)
    for row in counted.select("terms").mapInArrow(count, "term int, held long").groupBy("term").agg(F.sum("held").alias("held")).toLocalIterator():
        held[row["term"]] = row["held"]
    return np.floor(1000 * np.log((2 * documents + 2) / (2 * held + 1))).astype(np.int64)


def _best(batches: Iterator[pa.RecordBatch], queries: _Queries, weights: np.ndarray, documents: int, length: int, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best documents of a task for each query."""
    lookups = queries.lookups()
    best: list[list[tuple]] = [[] for _ in queries.own]  # (-score, id is null, id), best first
    least = np.ones(len(best), np.int64)  # what a document must reach to be among the best
    asked = np.zeros(len(weights), np.int64)
    for batch in batches:
        ids = batch.column("id")
        terms, times = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "times"))
        lengths = batch.column("terms").value_lengths().to_numpy()
        first = np.concatenate([[0], np.cumsum(lengths)])
        row = np.repeat(np.arange(len(lengths)), lengths)
        m = 75 + 25 * batch.column("n").to_numpy() * documents // length
        scores = weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * m[row]))
        step = max(1, _CELLS // max(PLACES, len(best)))
        for begin in range(0, len(lengths), step):
            end = min(begin + step, len(lengths))
            own = slice(first[begin], first[end])
            sketches = np.zeros((end - begin, PLACES))
            np.maximum.at(sketches, (row[own] - begin, queries.place[terms[own]]), scores[own])
            bounds = sketches @ lookups  # whole numbers below 2**53, so exact
            hopeful = bounds >= least
            for query in np.flatnonzero(hopeful.any(axis=0)):
                rows = np.flatnonzero(hopeful[:, query])
                rows = rows[np.argsort(-bounds[rows, query])]
                asked[queries.own[query][0]] = queries.own[query][1]
                for at in range(0, len(rows), _STEP):
                    some = rows[at : at + _STEP]
                    if bounds[some[0], query] < least[query]:
                        break
                    size = lengths[begin + some]
                    ends = np.cumsum(size)
                    places = np.arange(ends[-1]) + np.repeat(first[begin + some] - ends + size, size)
                    totals = np.add.reduceat(asked[terms[places]] * scores[places], ends - size)
                    good = totals >= least[query]
                    new = [(-total, name is None, name) for total, name in zip(totals[good].tolist(), ids.take(pa.array(begin + some[good])).to_pylist(), strict=True)]
                    best[query] = sorted(best[query] + new)[:k]
                    if len(best[query]) == k:
                        least[query] = -best[query][-1][0]
                asked[queries.own[query][0]] = 0
    rows = [(query, name, -score) for query, own in enumerate(best) for score, _, name in own]
    if rows:
        query, name, score = zip(*rows, strict=True)
        number = pa.array(query, pa.int32())
        yield pa.RecordBatch.from_arrays([number, queries.ids.take(number), pa.array(name, ids.type), pa.array(score, pa.int64())], names=["query", "query_id", "id", "score"])
