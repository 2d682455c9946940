"""Held-out accuracy of the secret scan. All credentials are made up for the test."""

import random

from markbook.llm.secrets import describe, find_candidates, judge_candidates, letter_triples


def test_unlabelled_findings_are_told_apart(spark, odd_documents, no_documents):
    draw = random.Random(10)

    def word():
        return "".join(draw.choice(["tion", "ing", "the", "er", "an", "re", "st"]) for _ in range(draw.randint(1, 3)))

    rows, secret = [], {}
    for i in range(600):
        secret[i] = i % 3 == 0
        value = "".join(draw.choice("0123456789abcdef") for _ in range(32)) if secret[i] else "".join(word() for _ in range(9))[:40].ljust(16, "s")
        rows.append((i, " ".join([word(), word(), f"{'key=' if secret[i] else ''}{value}", word()]), "src"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    candidates = describe(find_candidates(docs), letter_triples(docs)).cache()
    labelled = spark.createDataFrame([(i, 0, int(secret[i])) for i in range(300)], "id long, n int, is_secret int")
    held = [row for row in judge_candidates(candidates, labelled).collect() if row.id >= 300]
    assert len(held) == 300
    assert sum((row.score >= 0.5) == secret[row.id] for row in held) >= 0.98 * len(held)
    assert {row.score for row in judge_candidates(candidates, labelled.limit(0)).collect()} == {0.5}
    assert describe(find_candidates(odd_documents), letter_triples(odd_documents)).count() == 1
    assert describe(find_candidates(no_documents), letter_triples(no_documents)).count() == 0


def test_every_value_of_a_word_is_found(spark):
    key = "0a1b2c3d4e" * 4
    texts = [
        f'{{"session_description":"none","user":"bob","token":"{key}"}}',
        f"see https://host.example/docs/getting-started?token={key} there",
        f"password = {key},{key[::-1]} then token = {key}",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' as source")
    found = {(row.id, row.n): (row.word, row.value) for row in find_candidates(docs).collect()}
    assert found == {
        (0, 0): ("", "session_description"),
        (0, 1): ("token", key),
        (1, 0): ("host", "example/docs/getting-started"),
        (1, 1): ("token", key),
        (2, 0): ("password", key),
        (2, 1): ("", key[::-1]),
        (2, 2): ("token", key),
    }
