"""Conversations as token ids with a loss mask, assembled from turns that are encoded one by one.

A turn is ``<|turn|> role <|text|> text <|end|>``. The three marks are reserved ids
above the vocabulary, put between ids that come from plain text alone, so no text can
make one. Strings in a text that look like marks are also escaped, for readers of the decoded text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from markbook.llm.byte_bpe import PATTERN, read_ranks
from markbook.llm.words import slices

MARKS = ("<|turn|>", "<|text|>", "<|end|>")
#: Strings that steer common chat models.
CONTROL = (*MARKS, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
ESCAPE = "\\"
_CONTROL = re.compile("|".join(f"{re.escape(word[0])}{re.escape(ESCAPE)}*{re.escape(word[1:])}" for word in CONTROL))
_ESCAPED = re.compile("|".join(f"{re.escape(word[0])}{re.escape(ESCAPE)}+{re.escape(word[1:])}" for word in CONTROL))


def escape(text: str) -> str:
    """``text`` with one more escape sign behind the first sign of each control string, so that none is left.

    Control strings that already hold escape signs get one more too, so :func:`unescape` gives back any text.
    """
    return _CONTROL.sub(lambda found: found[0][0] + ESCAPE + found[0][1:], text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED.sub(lambda found: found[0][0] + found[0][2:], text)


class ChatCoder:
    """Encodes turns with a file of byte-pair ranks; the marks get the ids after the last rank."""

    def __init__(self, ranks_path: str):
        ranks = read_ranks(ranks_path)
        self._plain = tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.turn, self.text, self.end = (max(ranks.values()) + 1 + k for k in range(len(MARKS)))

    def encode(self, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a turn and its loss mask, which covers an assistant's text alone."""
        head, body = (self._plain.encode_ordinary(escape(part)) for part in (role, text))
        ids = np.array([self.turn, *head, self.text, *body, self.end], np.int32)
        edges = np.zeros(len(ids) + 1, np.int8)
        if role == "assistant":
            edges[len(head) + 2] += 1
            edges[len(ids) - 1] -= 1
        return ids, np.cumsum(edges[:-1], dtype=np.int8)

    def decode(self, ids: np.ndarray) -> str:
        """The text that plain ids stand for, still escaped."""
        return self._plain.decode_bytes(ids.tolist()).decode()

    def parts(self, ids: np.ndarray) -> tuple[str, str]:
        """Role and text of a turn, still escaped."""
        cut = int(np.flatnonzero(ids == self.text)[0])
        return self.decode(ids[1:cut]), self.decode(ids[cut + 1 : -1])


@lru_cache(maxsize=1)
def chat_coder(ranks_path: str) -> ChatCoder:
    """The coder of a file of ranks; made once in each worker."""
    return ChatCoder(ranks_path)


def format_chats(turns: DataFrame, ranks_path: str) -> DataFrame:
    """One row for each turn of ``turns`` (``conv_id, turn, role, text``), in the order of its conversation.

    Returns ``conv_id``, ``start`` (ids of the conversation before this turn), ``ids`` (array of int) and
    ``loss_mask`` (1 where a model learns, as many as ids). The ids of a conversation are those of its rows in a row.
    Null roles and texts count as empty. Rows of one turn are in the order of role and text, and null
    turns come first; repeated rows are repeated. Rows without ``conv_id`` form one
    conversation. Other columns are dropped.

    Turns are encoded where they are read, before they meet the others of their conversation, so a very long conversation is
    encoded by many tasks. Its rows then lie together in one partition of the result, in order; sorting and adding up spill to disk.
    """
    read = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = chat_coder(ranks_path)
        for batch in slices(batches, "text", 1 << 21):
            made = [coder.encode(role, text) for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist(), strict=True)]
            offsets = pa.array(np.cumsum([0, *(len(ids) for ids, _ in made)]), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([row[k] for row in made]))) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists], names=[*batch.schema.names, "ids", "loss_mask"])

    fields = StructType.fromDDL("ids array<int>, loss_mask array<tinyint>").fields
    encoded = read.mapInArrow(encode, StructType([*read.schema.fields, *fields]))
    until = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = F.size("ids")
    return encoded.select("conv_id", (F.sum(size).over(until) - size).alias("start"), "ids", "loss_mask")


def summarize_chats(formatted: DataFrame, ranks_path: str) -> DataFrame:
    """What the ids from :func:`format_chats` say, one row for each conversation.

    ``n_turns``; ``turns_sha256`` of role, line feed, text, line feed for each turn; ``loss_chars`` and ``loss_sha256`` of
    the text under the loss mask; ``formatted_chars`` of the whole conversation with marks and escapes. ``formatted``
    must come from :func:`format_chats` without a shuffle in between, as it relies on the order of rows.
    """

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = chat_coder(ranks_path)
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [formatted_kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        held: list | None = None
        for batch in batches:
            done = []
            columns = [batch.column(name) for name in ("conv_id", "start", "ids", "loss_mask")]
            for conversation, start, ids, mask in zip(*columns, strict=True):
                if not start.as_py():
                    if held:
                        done.append(_closed(held))
                    held = [conversation.as_py(), 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                tokens, learnt = ids.values.to_numpy(), mask.values.to_numpy().astype(bool)
                role, text = coder.parts(tokens)
                loss = unescape(coder.decode(tokens[learnt]))
                held[1] += 1
                held[2].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                held[3] += len(loss)
                held[4].update(loss.encode())
                held[5] += len(role) + len(text) + sum(map(len, MARKS))
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*done), kinds, strict=True)], names=names)
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(_closed(held), kinds, strict=True)], names=names)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    formatted_kind = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
    return formatted.mapInArrow(
        read_back,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def _closed(held: list) -> list:
    return [x if isinstance(x, (int, str)) or x is None else x.hexdigest() for x in held]
