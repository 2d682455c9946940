"""Ranked search against scores of every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from markbook.llm import lexical_search
from markbook.llm.jobs import ranked_documents
from markbook.llm.lexical_search import search
from markbook.session import new_folder


def _terms(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def _ranked(docs, queries, k):
    """``(query, rank, id, score)`` by the formula, scoring everything."""
    counts = [(name, Counter(_terms(text))) for name, text in docs]
    held = [(name, own, sum(own.values())) for name, own in counts if own]
    total = sum(n for *_, n in held)
    df = Counter(term for _, own, _ in held for term in own)
    out = []
    for query, text in {(query, text or "") for query, text in queries}:
        scores = []
        for name, own, n in held:
            m = 100 - 25 + 25 * n * len(held) // total
            weights = ((math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[term] + 1))), own[term]) for term in _terms(text) if own[term])
            if score := sum(w * (1_000_000_000 * tf // (1000 * tf + 12 * m)) for w, tf in weights):
                scores.append((-score, name is None, name or 0, name))
        out += [(query, rank, name, -score) for rank, (score, _, _, name) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def _found(spark, docs, queries, k):
    frames = spark.createDataFrame(docs, "doc_id long, text string").repartition(5), spark.createDataFrame(queries, "item_id long, text string")
    return sorted(((r.query_id, r["rank"], r.id, r.score) for r in search(*frames, k=k).collect()), key=str)


@pytest.mark.parametrize("places", [3, 512])
def test_best_documents_equal_those_of_full_scoring(spark, monkeypatch, places):
    monkeypatch.setattr(lexical_search, "PLACES", places)  # loose bounds cost time, not results
    draw = random.Random(4)
    vocabulary = [f"{draw.choice(['é', 'A', 'b', '7'])}{int(draw.paretovariate(0.5)) % 400}" for _ in range(3000)]

    def text(size):
        return "".join(draw.choice(vocabulary) + draw.choice([" ", ", ", "\n", "_", "\x00"]) for _ in range(size))

    docs = [(i, text(draw.choice([1, 5, 40, 300]))) for i in range(400)]
    docs += [(i + 1000, own) for i, own in docs[:60]] + [(7, docs[7][1]), (None, docs[8][1]), (2000, None), (2001, ""), (2002, " .,_ ")]
    queries = [(i, text(draw.randint(1, 30))) for i in range(25)] + [(3, "other"), (0, None), (50, ""), (51, "unheard-of")]
    queries += queries[:2] + [(60, docs[5][1]), (None, "A1 b1")]
    assert _found(spark, docs, queries, 20) == _ranked(docs, queries, 20)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 500)  # several passes
    assert _found(spark, docs, queries, 3) == _ranked(docs, queries, 3)


def test_odd_texts_and_empty_tables(spark, odd_documents, odd_texts, no_documents):
    docs = [(row.doc_id, row.text) for row in odd_documents.select("doc_id", "text").collect()]
    queries = [(i, text) for i, text in enumerate(odd_texts[6:40])]
    assert _found(spark, docs, queries, 20) == _ranked(docs, queries, 20)
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(no_documents, items).count() == search(odd_documents, items.limit(0)).count() == 0


def test_job_names_its_columns(spark):
    folder = new_folder(spark, "test-search")
    spark.createDataFrame([(1, "a b"), (2, "b c"), (3, "b")], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(9, "C?")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    (row,) = ranked_documents(spark, folder).collect()
    assert (row.item_id, row["rank"], row.doc_id) == (9, 1, 2)
