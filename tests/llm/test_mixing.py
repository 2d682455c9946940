"""Target sizes against sharing the excess again and again, and copies near the targets."""

import random

from markbook.llm.mixing import mix, plan_copies, source_targets


def _shared(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    full = {}
    while True:
        rest = {name: weights[name] for name in names if name not in full}
        left = 1.5 * sum(sizes.values()) - sum(full.values())
        targets = full | {name: left * weight / sum(rest.values()) for name, weight in rest.items()}
        above = {name: 2.0 * sizes[name] for name in rest if targets[name] > 2 * sizes[name]}
        if not above:
            return targets
        full |= above


def test_targets(spark):
    draw = random.Random(6)
    for count in (1, 2, 7, 30):
        sizes = {f"s{i}é" if i % 5 else f"S{i}": draw.choice([0, 5, 100, 10_000]) + draw.randrange(9) for i in range(count)} | ({None: 50} if count > 2 else {})
        found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        wanted = _shared(sizes)
        assert {row.source for row in found} == set(sizes)
        assert all(abs(row.target - wanted[row.source]) < 1e-6 * max(1, wanted[row.source]) for row in found)


def test_copies_follow_targets(spark, odd_documents, no_documents):
    rows = [(i, "word " * (i % 9 + 1), f"s{i % 4}" if i % 4 else None) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned = plan_copies(docs).collect()
    taken = {}
    for row in planned:
        assert 0 <= row.copies <= 2
        taken[row.source] = taken.get(row.source, 0) + row.copies * row["size"]
    assert all(abs(taken[row.source] / row.target - 1) < 0.06 for row in planned)
    assert sorted(planned, key=str) == sorted(plan_copies(docs.repartition(7)).collect(), key=str)
    assert mix(docs).count() == sum(row.copies for row in planned)
    assert mix(odd_documents).columns == odd_documents.columns
    assert mix(no_documents).count() == 0
