"""Words of whole texts as 64-bit hashes, computed over Arrow's UTF-8 buffers.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return. Hashing works on the buffer of a whole batch at once,
so its cost does not depend on how many words or rows there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BREAKS = b" \t\n\v\f\r"
_BREAK = np.zeros(256, dtype=bool)
_BREAK[list(BREAKS)] = True

#: Bytes hashed at a time; bounds the temporary arrays, not the texts.
SEGMENT = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUES_FOLDED = _VALUES.copy()
_VALUES_FOLDED[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]


class Words(NamedTuple):
    """The words of a batch: row ``i`` has words ``first[i]`` to ``first[i + 1]``, with their hashes and byte starts."""

    hashes: np.ndarray
    starts: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over the whole word (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the offset of each text (null: empty)."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _BASE_INVERSE):
        powers = np.full(length, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def words(texts: pa.Array, fold_case: bool = False, breaks: np.ndarray = _BREAK) -> Words:
    """Hash every word of every text; ``fold_case`` compares A-Z as a-z, ``breaks`` tells for each byte whether it ends a word."""
    raw, offsets = utf8(texts)
    size = len(raw)
    if not size:
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64))
    solid = ~breaks[raw]
    fresh = np.ones(size + 1, dtype=bool)  # where no word goes on from the byte before
    fresh[1:-1] = ~solid[:-1]
    fresh[offsets] = True
    starts = np.flatnonzero(solid & fresh[:-1])
    ends = np.flatnonzero(solid & (fresh[1:] | ~np.append(solid[1:], False))) + 1
    hashes = np.empty(len(starts), np.uint64)
    values = _VALUES_FOLDED if fold_case else _VALUES
    done = 0
    while done < len(starts):
        begin = int(starts[done])
        upto = max(done + 1, int(np.searchsorted(ends, begin + SEGMENT, side="right")))
        end = int(ends[upto - 1])
        power, inverse = _powers(SEGMENT if end - begin <= SEGMENT else end - begin)
        sums = np.zeros(end - begin + 1, np.uint64)
        np.cumsum(values[raw[begin:end]] * power[: end - begin], out=sums[1:])
        first = starts[done:upto] - begin
        hashes[done:upto] = (sums[ends[done:upto] - begin] - sums[first]) * inverse[first]
        done = upto
    return Words(mix(hashes), starts, np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` successive words."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:count].copy()
    for k in range(1, width):
        out = out * _BASE + hashes[k : k + count]
    return mix(out)


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``size`` bytes of text, so that work arrays stay small; a longer text stands alone."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < len(lengths):
            before = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
