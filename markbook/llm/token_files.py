"""Token ids of documents in compact files of patched frame-of-reference blocks.

A file holds segments, one in each row of a Parquet table. A segment has the ids of whole
documents in a row, in blocks of 1,024, and where each block starts, so any block can be read
alone. A block stores its ids less their minimum, packed at a width that suits 98 of 100;
the others are listed in full behind them:

    count uint16 | exceptions uint16 | width uint8 | minimum uint32 | packed ids | places uint16... | values uint32...
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from markbook.llm.words import slices

BLOCK_IDS = 1024
SEGMENT_IDS = 1 << 18
#: The share of a block's ids that its width must hold; listing more than one in fifty takes more room than wider ids.
PACKED_SHARE = 0.98
_HEADER = np.dtype([("count", "<u2"), ("exceptions", "<u2"), ("width", "u1"), ("minimum", "<u4")])
_WHOLE = {8: "u1", 16: "<u2", 32: "<u4"}
#: Words that a worker remembers before it starts anew, and the longest of them.
REMEMBERED, LONGEST = 1_200_000, 48
# Where small letters, or a blank before a comma or full stop that ends a word, could change the ids: signs that
# combine or lose their form, and a comma or full stop behind another sign.
_SPECIAL = re.compile(r"[^\x00-\u012F\u0131-\u02AF]")
_SIGNS = re.compile(r"[.,](?=\s)(?<=[^\w\s].|_.)")


def pack(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """The blocks of unsigned 32-bit ids, and the byte at which each starts."""
    blocks, starts, size = [], [], 0
    for begin in range(0, len(ids), BLOCK_IDS):
        block = ids[begin : begin + BLOCK_IDS].astype(np.uint32)
        minimum = block.min()
        above = block - minimum
        width = int(np.partition(above, k := int(PACKED_SHARE * (len(above) - 1)))[k]).bit_length()
        places = np.flatnonzero(above >> np.uint32(width)) if width < 32 else np.zeros(0, np.int64)
        header = np.array([(len(block), len(places), width, minimum)], _HEADER)
        if width in _WHOLE:  # the same bytes, without a detour over single bits
            packed = above.astype(_WHOLE[width]).tobytes()
        else:
            bits = np.unpackbits(above.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
            packed = np.packbits(bits.ravel(), bitorder="little").tobytes()
        blocks.append(header.tobytes() + packed + places.astype("<u2").tobytes() + block[places].astype("<u4").tobytes())
        starts.append(size)
        size += len(blocks[-1])
    return b"".join(blocks), starts


def unpack(data: bytes, start: int) -> np.ndarray:
    """The ids of the block at byte ``start``."""
    header = np.frombuffer(data, _HEADER, 1, start)[0]
    count, exceptions, width = int(header["count"]), int(header["exceptions"]), int(header["width"])
    at = start + _HEADER.itemsize
    size = (count * width + 7) // 8
    if width in _WHOLE:
        above = np.frombuffer(data, _WHOLE[width], count, at).astype("<u4")
    else:
        bits = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=count * width, bitorder="little")
        wide = np.zeros((count, 32), np.uint8)
        wide[:, :width] = bits.reshape(count, width)
        above = np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()
    ids = above + header["minimum"]
    places = np.frombuffer(data, "<u2", exceptions, at + size)
    ids[places] = np.frombuffer(data, "<u4", exceptions, at + size + 2 * exceptions)
    return ids


class WordCoder:
    """Encodes texts with a tokenizer that drops white space, so each word has the same ids wherever it stands."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._known: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as unsigned 32-bit integers, in the machine's order of bytes: little-endian wherever Spark runs."""
        parts = [self._parts(text.replace("\n", " ")) for text in texts]
        if len(self._known) > REMEMBERED:
            self._known = {"": b""}
        known = self._known
        new = set().union(*parts).difference(known)
        # Small letters a-z are neither normalized nor split, so the merges alone decide.
        plain = {word for word in new if word.isascii() and word.isalpha() and word.islower()}
        merge = self._tokenizer.model.tokenize
        fresh = {word: array("I", [token.id for token in merge(word)]).tobytes() for word in plain}
        other = list(new - plain)
        coded = self._tokenizer.encode_batch_fast(other, add_special_tokens=False)
        fresh |= {word: array("I", code.ids).tobytes() for word, code in zip(other, coded, strict=True)}
        known |= fresh
        rows = [b"".join(map(known.__getitem__, own)) for own in parts]
        for word in fresh:
            if len(word) > LONGEST:
                del known[word]
        return rows

    @staticmethod
    def _parts(text: str) -> list[str]:
        """Words, in small letters and without the punctuation at their end where that is safe, so that fewer are new."""
        if (text.isascii() or not _SPECIAL.search(text)) and not _SIGNS.search(text):
            text = text.lower().replace(", ", " , ").replace(". ", " . ")
        return text.split(" ")


@lru_cache(maxsize=1)
def word_coder(path: str) -> WordCoder:
    """The tokenizer of a file; loaded once in each worker."""
    return WordCoder(path)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode each whole text (null: empty), append ``end_id`` and write the files of ascending ids to the new folder ``path``.

    Null ids come first; rows of one id are in the order of their text's hash. Other columns are not read. The texts are sorted
    over all tasks, and a task holds one segment at a time. Every document has at least its end id.
    """
    keyed = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    keys = [F.col("id"), F.xxhash64("text")]
    ordered = keyed.repartitionByRange(*keys).sortWithinPartitions(*keys)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        ids: list[int | None] = []
        coded: list[bytes] = []
        held = 0
        for batch in slices(batches, "text", 1 << 20):
            for own, row in zip(batch.column("id").to_pylist(), word_coder(tokenizer_path).encode([text or "" for text in batch.column("text").to_pylist()]), strict=True):
                ids.append(own)
                coded.append(row + end)
                held += len(row) // 4 + 1
                if held >= SEGMENT_IDS:
                    yield _segment(part, before, ids, coded)
                    before, held, ids, coded = before + held, 0, [], []
        if ids:
            yield _segment(part, before, ids, coded)

    ordered.mapInArrow(segments, _SEGMENTS).write.option("compression", "uncompressed").parquet(path)


_SEGMENTS = "part int, before long, n long, ids array<long>, lengths array<long>, block_starts array<long>, blocks binary"


def _segment(part: int, before: int, ids: list[int | None], coded: list[bytes]) -> pa.RecordBatch:
    values = np.frombuffer(b"".join(coded), "<u4")
    blocks, starts = pack(values)
    longs = pa.list_(pa.int64())
    columns = [
        pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([len(values)], pa.int64()),
        pa.array([ids], longs), pa.array([[len(row) // 4 for row in coded]], longs), pa.array([starts], longs), pa.array([blocks], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["part", "before", "n", "ids", "lengths", "block_starts", "blocks"])


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row for each document of the files: its id, ``start`` (ids of all documents before it), ``n_tokens`` and ``token_ids``.

    ``token_ids`` are little-endian unsigned 32-bit integers. Each segment knows how many ids come before it in its part; the sums of whole
    parts, of which there are as many as tasks wrote files, are added here.
    """
    segments = spark.read.parquet(path)
    earlier = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = segments.groupBy("part").agg(F.sum("n").alias("total")).select("part", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    placed = segments.join(F.broadcast(parts), "part")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at].as_py() for name in batch.schema.names}
                ids = np.concatenate([unpack(row["blocks"], start) for start in row["block_starts"]])
                lengths = np.array(row["lengths"], np.int64)
                cuts = np.concatenate([[0], np.cumsum(lengths)])
                buffers = [None, pa.py_buffer((4 * cuts).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["ids"], pa.int64()),
                        pa.array(row["earlier"] + row["before"] + cuts[:-1]),
                        pa.array(lengths),
                        pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
                    ],
                    names=[id_col, "start", "n_tokens", "token_ids"],
                )

    wanted = placed.select("earlier", "before", "ids", "lengths", "block_starts", "blocks")
    return wanted.mapInArrow(documents, f"`{id_col}` long, start long, n_tokens long, token_ids binary")
