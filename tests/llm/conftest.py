"""Small texts that the tests build, odd ones among them."""

from __future__ import annotations

import os
import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, rare white space, other scripts, one long word and one long text."""
    draw = random.Random(1)
    parts = ["a", "The", "the", " ", "  ", "\n", "\t", "é", "中文", "🙂", "'s", "12", "!!", "\x1c", "\x85", "　", "ing", "\r\n", "$$$", "\x00", "|"]
    mixed = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 30))) for _ in range(150)]
    return [None, "", " ", "\n \n", "x" * 50_000, " ".join(draw.choice("abcdefgh") * 3 for _ in range(30_000)), *mixed, *mixed[:20]]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """The odd texts with repeated and missing ids, and columns whose names the operators also use."""
    rows = [(None if i % 50 == 7 else i // 2 * 2 if i < 20 else i, text, "en" if i % 3 else None, None, 0, "kept as it is") for i, text in enumerate(odd_texts)]
    return spark.createDataFrame(rows, f"{DOCUMENTS}, n_words string").repartition(5).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
