"""The encoder against the tiktoken library, and exact round trips."""

import os

import pytest
import tiktoken

from markbook.llm.byte_bpe import PATTERN, coder, decode_ids, encode_texts, read_ranks


@pytest.fixture(scope="module")
def ranks(tokenizers):
    return os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")


def test_ids_equal_those_of_pair_joining(ranks, odd_texts):
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})
    texts = [text or "" for text in odd_texts]
    assert [ids.tolist() for ids in coder(ranks).encode_batch(texts)] == [library.encode_ordinary(text) for text in texts]


def test_texts_come_back_from_their_ids(odd_documents, no_documents, ranks):
    coded = encode_texts(odd_documents, ranks, ids_col="n_words", decoded_col="back")
    rows = coded.withColumn("again", decode_ids(coded["n_words"], ranks)).collect()
    assert len(rows) == odd_documents.count()
    assert all(row.back == row.again == (row.text or "").encode() for row in rows if "text" in row)
    assert encode_texts(no_documents, ranks).count() == 0
