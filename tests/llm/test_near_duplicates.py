"""Near-duplicate groups against all pairs."""

import random
import re

import pyarrow as pa

from markbook.llm import near_duplicates as operator
from markbook.llm.near_duplicates import near_duplicates
from markbook.operators.components import connected_components


def _groups(rows, width, percent):
    """The smallest id that each row reaches, by comparing every pair."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^ \t\n\v\f\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            shared = len(one & sets[j])
            if shared and 100 * shared >= percent * len(one | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    lowest = {g: min((rows[i][0] for i, h in enumerate(group) if h == g and rows[i][0] is not None), default=None) for g in group}
    return sorted(((rows[i][0], len(sets[i]), lowest[group[i]]) for i in range(len(rows))), key=str)


def _edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.random()}"
    return " ".join(words)


def _check(spark, rows, **options):
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), **options).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == _groups(rows, options.get("shingle_words", 4), 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    draw = random.Random(2)
    texts = []
    for _ in range(12):
        words = [f"w{draw.randrange(3000)}" for _ in range(draw.randint(30, 150))]
        texts += [_edited(draw, words, draw.randrange(5)) for _ in range(draw.randint(1, 12))]
    texts += ["One two", "one TWO", "one", "", " \n", None, texts[0], texts[0].upper()]
    rows = [(i + 10 if i % 17 else None, text) for i, text in enumerate(texts)] + [(11, texts[30]), (11, texts[31])]
    _check(spark, rows)
    _check(spark, rows, shingle_words=5)
    monkeypatch.setattr(operator, "PART_SHINGLES", 150)  # large groups are cut into parts
    _check(spark, rows)


def test_empty_table_and_clashing_columns(no_documents, odd_documents):
    assert near_duplicates(no_documents).count() == 0
    assert near_duplicates(odd_documents).count() == odd_documents.count()


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted((r.node, r.root) for r in found) == [*((i, 0) for i in range(61)), (100, 100), (101, 100)]


def test_short_texts_do_not_depend_on_bands(spark):
    rows = []
    for i in range(100):
        words = [f"w{i}x{k}" for k in range(13)]
        rows += [(4 * i, " ".join(words[:8])), (4 * i + 1, " ".join(words[:7]))]  # 4 of 5 shingles shared
        words = [f"v{i}x{k}" for k in range(13)]
        rows += [(4 * i + 2, " ".join(words)), (4 * i + 3, " ".join(words[1:12]))]  # 8 of 10
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates(docs, bands=1).collect()
    assert {row.doc_id: row.component_id for row in found} == {i: i // 2 * 2 for i in range(400)}


def test_common_passages_cost_in_proportion(monkeypatch):
    """Texts that share two fifths of their words, but no two of which are alike, are never compared in full."""
    compared = []
    ranges = operator._ranges
    monkeypatch.setattr(operator, "_ranges", lambda begins, ends: compared.append(len(begins)) or ranges(begins, ends))
    common = " ".join(f"licence{i}" for i in range(80))
    for count in (200, 400):
        texts = [" ".join([common, *(f"own{i}x{k}" for k in range(100))]) for i in range(count)]
        table = pa.table({"class": [operator._digest(own) for own in operator._sets(pa.array(texts), 4)], "text": texts})
        compared.clear()
        assert operator._links(table, 4, 80).num_rows == 0
        assert len(compared) == count  # one look at the rarest shingles each
