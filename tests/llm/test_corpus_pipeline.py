"""The pipeline's stages on documents that the test makes up, with columns whose names the stages use themselves."""

import random

import pytest

import corpus_pipeline
from markbook.session import new_folder

NAMES = ["n_words", "kept", "base_failed", "_key", "key", "_learned", "learned", "text_key", "_text", "size", "copies", "component_id"]


def _prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(5000)}" for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    whole = {i: _prose(i, 60) for i in range(40)}
    whole |= {100 + i: whole[i] for i in range(5)}  # copies
    whole |= {200 + i: f"{whole[i]} more" for i in range(5)}  # near copies
    whole |= {300: None, 301: "", 302: "too short", 303: "again and again and again " * 10, 304: f"{_prose(304, 40)} jane@mail.example"}
    return whole


@pytest.fixture(scope="module")
def docs(spark, texts):
    schema = ", ".join(["doc_id long, text string, lang string, source string, n_chars long", *(f"{name} string" for name in NAMES)])
    return spark.createDataFrame([(i, text, "en", "s", len(text or ""), *(["mine"] * len(NAMES))) for i, text in texts.items()], schema)


@pytest.fixture(scope="module")
def folder(spark, docs):
    path = new_folder(spark, "test-pipeline")
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def _stage(name, spark, docs, folder):
    rows = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert rows.schema == docs.schema
    found = rows.collect()
    assert all(row[name] == "mine" for row in found for name in NAMES)
    return found


def test_bad_documents_go(spark, docs, folder, texts):
    assert {row.doc_id for row in _stage("quality rules", spark, docs, folder)} == set(texts) - {300, 301, 302, 303}


def test_one_of_each_group_stays(spark, docs, folder, texts):
    found = _stage("near duplicates", spark, docs, folder)
    assert sorted(row.doc_id for row in found) == sorted(i for i in texts if not 100 <= i < 300)
    assert all(row.text == texts[row.doc_id] for row in found)


def test_personal_data_is_masked(spark, docs, folder, texts):
    found = {row.doc_id: row for row in _stage("personal data", spark, docs, folder)}
    assert found[304].text == texts[304].replace("jane@mail.example", "[EMAIL]") and found[304].n_chars == len(found[304].text)
    assert all(row.text == texts[i] for i, row in found.items() if i != 304)


def test_mixing_repeats_whole_rows(spark, docs, folder, texts):
    found = _stage("source mix", spark, docs, folder)
    assert len(found) > len(texts) and all(row.text == texts[row.doc_id] for row in found)


def test_all_stages_in_a_row(spark, folder):
    found = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id for row in found} <= {*range(40), 304}
    assert all(row.n_tokens == len(row.ids) > 60 for row in found)


def test_empty_tables(spark, docs, folder):
    for name, work in corpus_pipeline.STAGES:
        assert work(spark, docs.limit(0), folder).count() == 0, name
