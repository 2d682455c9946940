"""Students who were probably entered twice."""

import re

from markbook.operators.doubles import alike_pairs
from markbook.sources.store import stage


def test_keys_of_alike_texts_are_not_broadcast(spark):
    rows = [(1, "ada lovelace"), (2, "ada lovelaca"), (3, "alan turing"), (4, None)]
    texts = stage(spark.createDataFrame(rows, "student_id long, text string"), "texts")
    pairs = alike_pairs(texts, texts)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[key#", plan), plan
    assert [tuple(row) for row in pairs.collect()] == [(1, 2)]
