"""The audit of changes equals full audits of the book before and after, whatever was changed."""

import pytest
from pyspark.sql import functions as F

from markbook.operators.checks import audit
from markbook.operators.rechecks import audit_changes, touched_rows
from markbook.sources.book import read_book
from markbook.sources.schema import PRIMARY_KEY
from markbook.sources.store import stage

# What each table's changed rows get, so that keys, references and ranges all break or mend somewhere.
ALTERED = {
    "students": {"email": "'same@school.example'"},
    "courses": {"course_id": "course_id + 1"},
    "enrollments": {"course_id": "1L"},
    "categories": {"weight_percentage": "cast(60 as decimal(5,2))", "category_name": "'Exams'"},
    "assignments": {"max_points": "cast(5 as decimal(7,2))"},
    "scores": {"assignment_id": "3L", "score": "cast(null as decimal(7,2))"},
}


@pytest.fixture(scope="module")
def book(spark, sf0001):
    return read_book(spark, sf0001)


@pytest.fixture(scope="module")
def report(book):
    return stage(audit(book), "test-report")


@pytest.mark.parametrize("table", ALTERED)
def test_changes_of_each_table(book, report, table):
    """A seventh of the rows is removed, another altered."""
    pk, rows = PRIMARY_KEY[table], book.table(table)
    altered = rows.where(F.col(pk) % 7 == 1).withColumns({name: F.expr(value) for name, value in ALTERED[table].items()})
    after = book.with_tables(**{table: stage(rows.where(F.col(pk) % 7 > 1).unionByName(altered), "test-changed")})
    changed = rows.where(F.col(pk) % 7 < 2).select(pk).unionByName(altered.select(pk)).distinct()
    was, now = ({(r.table_name, r.rule, r.row_key) for r in found.collect()} for found in (report, audit(after)))
    want = {(*fault, "solved" if fault not in now else "standing" if fault in was else "new") for fault in was | now}
    found = [tuple(row) for row in audit_changes(book, after, {table: changed}, report).collect()]
    assert len(found) == len(want) and set(found) == want
    assert {status for *_, status in want} > {"standing"}


def test_new_weights_touch_no_scores(book):
    categories = book.categories.withColumn("weight_percentage", F.lit("20").cast("decimal(5,2)"))
    changed = {"categories": book.categories.select("category_id")}
    assert set(touched_rows(book, book.with_tables(categories=categories), changed)) == {"categories"}


def test_no_change_leaves_the_report(book, report):
    assert {row.status for row in audit_changes(book, book, {}, report).collect()} == {"standing"}
