"""Token files against the tokenizers library, and blocks packed and unpacked."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from markbook.llm.token_files import WordCoder, pack, read_token_files, unpack, write_token_files
from markbook.session import new_folder


@pytest.fixture(scope="module")
def path(tokenizers):
    return os.path.join(tokenizers, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_blocks_round_trip():
    draw = np.random.default_rng(1)
    cases = [[], [7], [2**32 - 1, 0], [5] * 3000, draw.integers(0, 2**32, 2500), draw.integers(5, 260, 1500), draw.integers(1, 49_000, 3000), np.where(draw.random(5000) < 0.05, 2**31, draw.integers(9, 90, 5000))]
    for case in cases:
        ids = np.array(case, np.uint32)
        data, starts = pack(ids)
        assert [x for start in starts for x in unpack(data, start)] == ids.tolist()


def test_words_give_the_ids_of_whole_texts(path, library, odd_texts):
    draw = random.Random(5)
    parts = ["The", "ǅ", "İ", "ΑΣ", "H̱", "e", "́", ".", ",", "...", "_", " ", " ", "\n", "'S", "don't", "²", "3.5", "<|endoftext|>", "É", "ß", "!"]
    texts = [text or "" for text in odd_texts] + ["".join(draw.choice(parts) for _ in range(draw.randint(1, 14))) for _ in range(5000)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in WordCoder(path).encode(texts)] == [library(text) for text in texts]


def test_files_hold_every_document_in_order(spark, path, library, odd_documents, no_documents):
    folder = new_folder(spark, "test-tokens")
    write_token_files(odd_documents, folder, path)
    rows = sorted(read_token_files(spark, folder).collect(), key=lambda row: row.start)
    assert [row.start for row in rows] == np.cumsum([0, *(row.n_tokens for row in rows)])[:-1].tolist()
    ids = [-1 if row.doc_id is None else row.doc_id for row in rows]
    assert ids == sorted(ids)
    found = sorted((str(row.doc_id), np.frombuffer(row.token_ids, "<u4").tolist()) for row in rows)
    assert found == sorted((str(row.doc_id), [*library(row.text), 2]) for row in odd_documents.collect())
    write_token_files(no_documents, empty := new_folder(spark, "test-tokens"), path)
    assert read_token_files(spark, empty).count() == 0
