"""Counts against plain Python, and the promise that few good documents are rejected."""

import re
from collections import Counter

import numpy as np

from markbook.llm.quality_rules import COUNTS, _cutoff, binomial_tail, certified_cutoffs, judge, measure


def _plain_counts(text):
    text = text or ""
    words = re.findall(r"[^ \t\n\v\f\r]+", text)
    runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    marks = len(re.findall(r"[!-/:-@\[-`{-~]", text))
    symbols, capitals = len(re.findall(r"[#*$%&|<>]", text)), len(re.findall("[A-Z]", text))
    return (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), marks, capitals, len(lines))


def test_counts_equal_plain_ones(odd_documents, odd_texts):
    rows = measure(odd_documents).select(*COUNTS).collect()
    assert Counter(map(tuple, rows)) == Counter(map(_plain_counts, odd_texts))


def test_exact_tail():
    assert abs(binomial_tail(0, 10, 0.1) - 0.9**10) < 1e-12
    assert abs(binomial_tail(1, 3, 0.5) - 0.5) < 1e-12


def test_cutoffs_rarely_break_their_promise():
    """Good documents drawn again and again: the chosen cutoff may reject over a twentieth of them in a tenth of the draws."""
    draw = np.random.default_rng(4)
    shares = np.array([0.9**i for i in range(101)]) / sum(0.9**i for i in range(101))
    broken = 0
    for _ in range(300):
        good, bad = draw.multinomial(2000, shares), draw.multinomial(2000, shares[::-1])
        broken += shares[_cutoff(good, bad, 0.05, 0.1) + 1 :].sum() > 0.05
    assert broken <= 45
    assert _cutoff(np.bincount([0] * 20, minlength=101), np.bincount([90] * 20, minlength=101), 0.01, 0.01) == 100


def test_rules_part_good_from_bad(spark, no_documents):
    good = [(i, " ".join(f"word{((i + 1) * k) % 997}" for k in range(1, 40)), "en") for i in range(900)]
    bad = [(1000 + i, " ".join(f"%%%{(i * k) % 997}###" for k in range(1, 40)), "en") for i in range(100)]
    odd = [(5000, None, "en"), (None, "%%% " * 30, None), (5001, " ".join(f"%{k}%" for k in range(30)), "xx")]
    docs = spark.createDataFrame([*good, *bad, *odd], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([*((i, int(i < 1000)) for i, _, _ in good + bad), (3, 0), (4, None)], "doc_id long, quality int")
    kept = {row.doc_id for row in judge(measure(docs), certified_cutoffs(measure(docs), labels)).where("kept").collect()}
    assert kept == {*range(900), 5001}
    assert judge(measure(no_documents), certified_cutoffs(measure(no_documents), labels)).count() == 0
