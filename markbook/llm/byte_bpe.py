"""Byte-level byte-pair encoding by longest matches, and decoding.

The tokens of a vocabulary are byte strings with ranks. Encoding repeatedly
joins the adjacent pair whose union has the lowest rank. The same result
follows without any joining: a sequence of tokens is the encoding of its bytes
exactly if each two neighbours are the encoding of theirs. So the encoder takes the longest
token at each place, found with an Aho-Corasick automaton, and steps back to
shorter ones while the new token can't stand beside the last. Whether two
tokens can is worked out once and remembered.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.llm.rows import add_columns

#: Contractions, words, numbers and other signs, each with the blank before it, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The pattern always starts a new match at a blank before one of these signs.
_CUT = re.compile("(?= [!-~¡-ɏ])")
#: Entries that each of a worker's memories holds before it starts anew, and the longest text remembered.
REMEMBERED, LONGEST = 300_000, 48


class BytePairCoder:
    """Encodes and decodes with the ranks ``{token bytes: id}``, which must hold all 256 single bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self._ranks = ranks
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(pattern)
        self._cut = _CUT if pattern == PATTERN else None
        self._fits: dict[tuple[int, int], bool] = {}
        self._known: dict[str, bytes] = {}
        self._packed = {rank: np.int32(rank).tobytes() for rank in ranks.values()}
        #: The two tokens whose union a token was last, none for a single byte.
        self._halves: dict[int, tuple[int, int] | None] = {}
        for token, rank in ranks.items():
            if len(token) == 1:
                self._halves[rank] = None
            elif len(halves := self._joined(token, rank)) == 2:
                self._halves[rank] = (halves[0], halves[1])
        # Latin-1 maps each byte to one character, as the automaton takes text only. Tokens that joining never
        # makes, not even from their own bytes, stand only for a whole piece and are left out here.
        self._tokens = ahocorasick.Automaton()
        self._shorter: dict[int, int | None] = {}
        #: The longest token that each path in the automaton has passed.
        self._passed: dict[str, int] = {}
        for rank in sorted(self._halves, key=lambda rank: len(self._bytes[rank])):
            text, longest = self._bytes[rank].decode("latin-1"), None
            for n in range(1, len(text)):
                longest = self._passed.setdefault(text[:n], longest)
            self._shorter[rank], self._passed[text] = longest, rank
            self._tokens.add_word(text, rank)
        self._lengths = {rank: len(token) for token, rank in ranks.items()}
        self._reach = max(map(len, ranks))

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``; each match of the pattern is encoded on its own."""
        return self.encode_batch([text])[0].tolist()

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text. Parts between blanks that the texts share are encoded once."""
        parts = [self._parts(text) for text in texts]
        known = self._known
        if len(known) > REMEMBERED:  # what this batch uses outlives the change of generations
            wanted = set().union(*parts)
            known = self._known = {part: ids for part, ids in known.items() if part in wanted}
        long = []
        for own in parts:
            for part in own:
                if part not in known:
                    known[part] = self._coded(part)
                    if len(part) > LONGEST:
                        long.append(part)
        rows = [np.frombuffer(b"".join([known[part] for part in own]), np.int32) for own in parts]
        for part in set(long):
            del known[part]
        return rows

    def _coded(self, part: str) -> bytes:
        """The ids of a part as 32-bit integers; its matches are remembered too where it has several."""
        if part[1:].isalpha() and part[0] == " ":
            return b"".join(map(self._packed.__getitem__, self._piece(part.encode())))
        known, ids = self._known, []
        for piece in self._split.findall(part):
            if (found := known.get(piece)) is None:
                found = b"".join(map(self._packed.__getitem__, self._piece(piece.encode())))
                if len(piece) <= LONGEST:
                    known[piece] = found
            ids.append(found)
        return b"".join(ids)

    def _parts(self, text: str) -> list[str]:
        """``text`` cut before blanks, where a match always starts."""
        return self._cut.split(text) if self._cut else [text]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self._bytes.__getitem__, ids))

    def _piece(self, piece: bytes) -> list[int]:
        """Longest matches with steps back; ``dead`` marks places from which no encoding goes on."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        text, size = piece.decode("latin-1"), len(piece)
        dead = bytearray(size + 1)
        longest, passed, lengths, shorter, fits, beside = self._tokens.longest_prefix, self._passed, self._lengths, self._shorter, self._fits, self._beside
        reach = self._reach  # the automaton reads all that it is given
        found: list[int] = []
        last = None
        at = 0
        token: int | None = passed[text[: longest(text[:reach])]]
        while at < size:
            while token is not None:
                end = at + lengths[token]
                if not dead[end]:
                    if last is None:
                        break
                    if (fit := fits.get((last, token))) is None:
                        fit = beside(last, token)
                    if fit:
                        break
                token = shorter[token]
            if token is not None:
                found.append(token)
                last, at = token, end
                token = passed[text[at : at + longest(text[at : at + reach])]] if at < size else None
            else:
                dead[at] = 1
                back = found.pop()
                at -= lengths[back]
                last, token = found[-1] if found else None, shorter[back]
        return found

    def _beside(self, left: int, right: int) -> bool:
        if len(self._fits) >= 2 * REMEMBERED:
            self._fits.clear()
        known = self._fits[left, right] = self._apart(left, right)
        return known

    def _apart(self, left: int, right: int) -> bool:
        """Whether no join across the border comes before the joins that made the two tokens.

        The joins are undone from the last to the first. Of equal joins the one further left comes first.
        """
        ranks, data, halves = self._ranks, self._bytes, self._halves
        first_kept = len(ranks) + 1
        while True:
            if ranks.get(data[left] + data[right], first_kept) < first_kept:
                return False
            if halves[left] and (left > right or not halves[right]):
                first_kept, left = left, halves[left][1]
            elif halves[right]:
                first_kept, right = right + 1, halves[right][0]
            else:
                return True

    def _joined(self, data: bytes, below: int) -> list[int]:
        """``data`` after all joins of a rank lower than ``below``, as the definition has them."""
        ranks = self._ranks
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, i = min((ranks.get(parts[i] + parts[i + 1], below), i) for i in range(len(parts) - 1))
            if rank >= below:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [ranks[part] for part in parts]


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks in a file that has a token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def coder(path: str) -> BytePairCoder:
    """The coder of a file of ranks; made once in each worker."""
    return BytePairCoder(read_ranks(path))


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(path).items()}


def encode_texts(
    df: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "ids", decoded_col: str | None = None
) -> DataFrame:
    """``df`` with the token ids of each whole text in ``ids_col``, an array of int; a null text has none.

    With ``decoded_col``, the bytes that the ids decode to are added in the same pass, as
    a proof of the round trip. Columns of the new names are replaced. ``ranks_path`` must be readable in
    every worker. Memory does not grow with the table: what a worker remembers is bounded.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        rows = coder(ranks_path).encode_batch([text or "" for text in texts.to_pylist()])
        offsets = pa.array(np.cumsum([0, *map(len, rows)]), pa.int32())
        ids = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(rows)))
        decode = coder(ranks_path).decode
        return [ids, pa.array([decode(row.tolist()) for row in rows], pa.binary())] if decoded_col else [ids]

    fields = f"`{ids_col}` array<int>" + (f", `{decoded_col}` binary" if decoded_col else "")
    return add_columns(df, text_col, compute, fields, slice_bytes=1 << 20)


def decode_ids(ids: Column, ranks_path: str) -> Column:
    """The bytes of each array of ids (null: null); cast to string for text."""

    @F.arrow_udf("binary")
    def decoded(column: pa.Array) -> pa.Array:
        token = _token_bytes(ranks_path).__getitem__
        rows = (row.values for row in column)  # one at a time: numbers take much more room as Python objects
        return pa.array([None if row is None else b"".join(map(token, row.to_pylist())) for row in rows], pa.binary())

    return decoded(ids)
