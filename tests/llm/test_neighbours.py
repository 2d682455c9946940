"""The forest's recall against comparing all vectors."""

import numpy as np

from markbook.llm import neighbours
from markbook.llm.neighbours import nearest


def test_recall_scores_and_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 700)  # several blocks
    draw = np.random.default_rng(9)
    centres = draw.normal(size=(20, 16))
    vectors = np.concatenate([centres.repeat(60, axis=0) + 0.2 * draw.normal(size=(1200, 16)), draw.normal(size=(800, 16)), np.tile(centres[:1], (50, 1))])
    rows = [(i, vector.tolist(), "x") for i, vector in enumerate(vectors)]
    odd = [(9000, None, "x"), (9001, [0.0] * 16, "x"), (9002, [float("nan")] * 16, "x"), (9003, [None] + [1.0] * 15, "x"), (9004, [float("inf")] * 16, "x"), (None, [1.0] * 16, "x"), (9005, [1.0, 2.0], "x"), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    asked = table.where("vec_id % 20 = 0")
    found: dict = {}
    for row in nearest(table, asked, 20).collect():
        found.setdefault(row.query_id, {})[row.rank] = (row.vec_id, row.score)
    hits = 0
    for query, near in found.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(len(scores)), -scores)) if i != query][:20]
        assert sorted(near) == list(range(1, 21))
        assert all(abs(score - scores[i]) < 1e-9 for i, score in near.values())
        assert [near[r] for r in sorted(near)] == sorted(near.values(), key=lambda x: (-x[1], x[0]))
        hits += len(set(order) & {i for i, _ in near.values()})
    assert set(found) == set(range(0, len(vectors), 20))
    assert hits >= 0.95 * 20 * len(found)
    assert nearest(table.limit(0), asked).count() == nearest(table, asked.limit(0)).count() == 0
