"""Shuffling rows into shards by a permutation that can be computed for any row alone."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.functions.ids import sequence_ids
from markbook.llm.words import mix

ROUNDS = 6


class Permutation:
    """A pseudo-random order of ``0 .. size - 1``, fixed by the seed, that needs no table.

    A Feistel network swaps and mixes the halves of a number's bits, which permutes the next power of four. Numbers
    that leave the range are permuted again until they are back (cycle walking); fewer
    than four rounds of that are needed on average, and the result is a permutation of the range itself.
    """

    def __init__(self, size: int, seed: int):
        self.size = size
        self._half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
        self._mask = np.uint64((1 << int(self._half)) - 1)
        self._keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed) * np.uint64(ROUNDS + 1))

    def place(self, rows: np.ndarray) -> np.ndarray:
        """Where each row number goes."""
        return self._walk(rows, self._forward)

    def row(self, places: np.ndarray) -> np.ndarray:
        """Which row number each place holds; undoes :meth:`place`."""
        return self._walk(places, self._backward)

    def _walk(self, numbers: np.ndarray, step) -> np.ndarray:
        out = step(numbers.astype(np.uint64))
        while (outside := np.flatnonzero(out >= self.size)).size:
            out[outside] = step(out[outside])
        return out.astype(np.int64)

    def _forward(self, x: np.ndarray) -> np.ndarray:
        left, right = x >> self._half, x & self._mask
        for key in self._keys:
            left, right = right, left ^ (mix(right + key) & self._mask)
        return left << self._half | right

    def _backward(self, x: np.ndarray) -> np.ndarray:
        left, right = x >> self._half, x & self._mask
        for key in self._keys[::-1]:
            left, right = right ^ (mix(left + key) & self._mask), left
        return left << self._half | right


def shuffle_into_shards(docs: DataFrame, shards: int = 16, seed: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard).

    Rows are numbered by id, then by text hash, whatever their partitions, and the number is permuted to a place:
    ``shard = place % shards`` and ``slot = place // shards``. So the counts of two shards differ by one at most, a
    rerun gives the same shuffle, and :meth:`Permutation.row` finds the row of any shard and slot.
    Rows with equal ids and texts may trade places; null ids come first. Columns named ``shard`` or ``slot`` are
    replaced. The numbered rows are written once under ``spark.checkpoint.dir``.
    """
    row = F.struct(*docs.drop("shard", "slot").columns)
    keyed = docs.select(row.alias("row"), F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text"))
    numbered = sequence_ids(keyed, ["id", "text"], start=-1, name="number")
    placed = numbered.select("row", permuted(F.col("number"), numbered.count(), seed).alias("place"))
    return placed.select(
        "row.*",
        F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
        F.expr(f"place div {shards}").alias("slot"),
    )


def permuted(rows: Column, size: int, seed: int) -> Column:
    """The place of each row number in the permutation of ``size`` rows."""

    @F.arrow_udf("long")
    def place(numbers: pa.Array) -> pa.Array:
        return pa.array(Permutation(size, seed).place(numbers.to_numpy(zero_copy_only=False)))

    return place(rows)
