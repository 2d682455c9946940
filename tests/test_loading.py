"""Loading a raw book under every rule, and saving a book, against plain statements."""

import os

import pytest

from markbook.operators import components, loading
from markbook.plans import lifecycle
from markbook.session import new_folder
from markbook.sources import store
from markbook.sources.book import read_book
from markbook.sources.schema import BOOK_TABLES, SCHEMAS
from tests import brute


@pytest.mark.parametrize("folder_name", ["sf0001", "odd"])
def test_load_book_matches_sequential_admission(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    out = new_folder(spark, "test-load")
    summary = {r.table_name: (r.rows_read, r.rows_loaded, r.rows_rejected)
               for r in lifecycle.load_book(spark, folder, out).collect()}
    want, ids = brute.load_book(folder)
    assert summary == want
    loaded = read_book(spark, out)
    for table, expected in ids.items():
        key = loaded.table(table).columns[0]
        assert {r[0] for r in loaded.table(table).select(key).collect()} == expected
    assert os.path.exists(os.path.join(out, "quarantine.parquet"))


def test_save_book_round_trip_and_reset(spark, sf0001):
    saved = {r.table_name: r for r in lifecycle.save_book(spark, sf0001).collect()}
    assert len(saved) == 6
    for name, r in saved.items():
        assert r.same and r.rows_written == r.rows_read_back == read_book(spark, sf0001).table(name).count()
    reset = lifecycle.save_book(spark, sf0001, empty=True).collect()
    assert all(r.same and r.rows_written == 0 and r.rows_read_back == 0 for r in reset)


def test_load_book_frees_an_id_whose_first_row_is_refused(spark):
    """A refused row holds neither its id nor its key, so later rows with that id or key can still load.

    The emails are made up for the test. Ana loads; Bo's first row repeats Ana's email (ignoring case) and is
    refused, so Bo's second row takes id 2. Cy loads as id 5; the first id-6 row repeats Cy's email and is refused,
    so the second id-6 row loads with the email ``q``, and Di's row is refused for it in a second admission round.
    """
    students = [
        (1, "Ana", "Ng", "k@example.edu"),
        (2, "Bo", "Li", "K@example.edu"),
        (2, "Bo", "Li", "m@example.edu"),
        (5, "Cy", "Wu", "p@example.edu"),
        (6, "Cy", "Wu", "P@example.edu"),
        (6, "Cy", "Wu", "q@example.edu"),
        (7, "Di", "Xu", "q@example.edu"),
        (7, "Di", "Xu", "q@example.edu"),
    ]
    folder = new_folder(spark, "test-chain-book")
    for table in BOOK_TABLES:
        rows = students if table == "students" else []
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    out = new_folder(spark, "test-chain-load")
    summary = {r.table_name: (r.rows_read, r.rows_loaded, r.rows_rejected)
               for r in lifecycle.load_book(spark, folder, out).collect()}
    assert summary["students"] == (8, 4, 3)
    loaded = sorted((r.student_id, r.email) for r in read_book(spark, out).students.collect())
    assert loaded == [(1, "k@example.edu"), (2, "m@example.edu"), (5, "p@example.edu"), (6, "q@example.edu")]
    want, _ = brute.load_book(folder)
    assert summary == want


def test_long_chain_of_conflicts_takes_no_more_steps(spark, monkeypatch):
    """Each student made up here shares an id with the one before and an email with the one after, so every decision depends on the last."""
    written = []
    monkeypatch.setattr(loading, "stage", lambda df, label: written.append(label) or store.stage(df, label))
    monkeypatch.setattr(components, "stage", lambda df, label: written.append(label) or store.stage(df, label))
    steps = []
    for length in (8, 1000):
        folder = new_folder(spark, "test-long-chain")
        students = [((i + 1) // 2, f"Name {i:04d}", "Li", f"{i // 2}@example.edu") for i in range(length)]
        for table in BOOK_TABLES:
            rows = students if table == "students" else []
            spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
        out = new_folder(spark, "test-long-chain-load")
        written.clear()
        summary = {r.table_name: (r.rows_read, r.rows_loaded, r.rows_rejected) for r in lifecycle.load_book(spark, folder, out).collect()}
        steps.append(len(written))
        want, ids = brute.load_book(folder)
        assert summary == want
        assert {r.student_id for r in read_book(spark, out).students.collect()} == ids["students"]
    assert steps[0] == steps[1]


def test_refused_rows_tell_whether_they_are_contested(spark):
    """So that only these are looked up among the admitted rows, not all refused ones."""
    rows = [(1, "A", "B", "x@x.org"), (2, "A", "B", "X@x.org"), (3, None, "B", "y@x.org")]
    refused = loading.load_table("students", spark.createDataFrame(rows, SCHEMAS["students"]), {}).refused
    assert {row.student_id: row.contested for row in refused.collect()} == {2: True, 3: False}
