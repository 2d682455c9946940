"""The jobs' columns against plain Python and the tokenizers' own libraries, on odd texts."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from markbook.llm import jobs
from markbook.llm.byte_bpe import PATTERN, read_ranks
from markbook.session import new_folder
from tests.llm.conftest import DOCUMENTS
from tests.llm.test_personal_data import _plain_spans
from tests.llm.test_quality_rules import _plain_counts


def _sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module")
def texts(odd_texts):
    # All personal data is made up for the test.
    return [*odd_texts[:60], "mail jane@mail.example, 10.0.0.1 or +1 (212) 555-0100", "4111 1111 1111 1111", "same words again " * 20, "say it once more, then\nsay it"]


@pytest.fixture(scope="module")
def folder(spark, texts):
    path = new_folder(spark, "test-corpus")
    rows = [(i, text, "en", None if i % 3 == 2 else f"s{i % 3}", 0, "mine") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, f"{DOCUMENTS}, n_words string").repartition(4).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(0, 1)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def _found(df, texts):
    rows = {row.doc_id: row for row in df.collect()}
    assert set(rows) == set(range(len(texts)))
    return [(rows[i], text or "") for i, text in enumerate(texts)]


def test_encoded_documents(spark, folder, texts, tokenizers):
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=read_ranks(f"{tokenizers}/byte_bpe_multi_50k.tiktoken"), special_tokens={})
    for row, text in _found(jobs.encoded_documents(spark, folder), texts):
        ids = plain.encode_ordinary(text)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), _sha256(",".join(map(str, ids))), _sha256(text))


def test_tokenized_documents(spark, folder, texts, tokenizers):
    plain, start = Tokenizer.from_file(f"{tokenizers}/word_bpe_49k.json"), 0
    for row, text in _found(jobs.tokenized_documents(spark, folder), texts):
        ids = [*plain.encode(text, add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_personal_data(spark, folder, texts):
    kinds = ("email", "ip", "card", "phone")
    for row, text in _found(jobs.personal_data(spark, folder), texts):
        spans = _plain_spans(text)
        listed = ",".join(f"{kinds[kind]}:{start}:{end}" for kind, start, end in spans)
        assert [row[f"n_{kind}"] for kind in kinds] == [sum(kind == own for own, *_ in spans) for kind in range(4)]
        assert (row.base_sha256, row.spans) == (_sha256(listed), listed)


def test_sharded_documents(spark, folder, texts):
    slots = defaultdict(list)
    for row, text in _found(jobs.sharded_documents(spark, folder), texts):
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        slots[row.shard].append(row.slot)
    assert set(slots) == set(range(16)) and all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_document_quality(spark, folder, texts):
    for row, text in _found(jobs.document_quality(spark, folder), texts):
        n_words, chars, symbols, lines, repeated, *_ = _plain_counts(text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (n_words, chars, symbols, lines, repeated)
        assert row.base_failed == (n_words < 10 or 100 * repeated > 20 * n_words)
        assert row.kept == (not row.base_failed)  # one label proves no cutoff


def test_mixed_documents(spark):
    draw = random.Random(6)
    rows = [(i, "word " * draw.randint(0, 60), "en", [None, "a", "b"][min(i % 10, 2)], 0) for i in range(6000)]
    path = new_folder(spark, "test-mix")
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    sizes = {source: sum(len(text.split()) for _, text, _, own, _ in rows if own == source) for source in (None, "a", "b")}
    # Weights 5, 2 and 1 go to a, b and null; a and null, the small ones, stop at twice their size, and b gets the rest.
    targets = {"a": 2 * sizes["a"], None: 2 * sizes[None]}
    targets["b"] = 1.5 * sum(sizes.values()) - sum(targets.values())
    taken = defaultdict(int)
    for row in jobs.mixed_documents(spark, path).collect():
        _, text, _, source, _ = rows[row.doc_id]
        assert (row.size, row.source_size) == (len(re.findall(r"[^ \t-\r]+", text)), sizes[source])
        assert row.target == pytest.approx(targets[source])
        assert row.taken <= 2 * row.size
        taken[source] += row.taken
    assert all(taken[source] == pytest.approx(target, rel=0.05) for source, target in targets.items())
