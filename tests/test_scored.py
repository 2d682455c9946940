"""Grades from scores that are stored in buckets by student."""

import uuid

import pytest

from markbook.operators import grades
from markbook.session import new_folder
from markbook.sources.book import read_book, within
from markbook.sources.scored import open_scored, store_scored


@pytest.fixture(scope="module")
def stored(spark, sf0001):
    """The plain book, the one with stored scores, and where these are."""
    book, path = read_book(spark, sf0001), new_folder(spark, "test-scored")
    return book, store_scored(book, f"scored_{uuid.uuid4().hex}", path, buckets=8), path


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("report", [grades.category_averages, grades.category_averages_drop_lowest, grades.ranked_scores])
def test_reports_move_no_scores(stored, report):
    plain, book, _ = stored
    found = report(book)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in report(plain)._jdf.queryExecution().executedPlan().toString()
    assert _rows(found) == _rows(report(plain))


def test_grades_and_parts_of_them_are_the_same(stored):
    plain, book, _ = stored
    assert _rows(grades.both_grades(book)) == _rows(grades.both_grades(plain))
    some = [row.course_id for row in grades.final_grades(plain).select("course_id").distinct().limit(2).collect()]
    assert _rows(grades.final_grades(within(book, courses=some))) == _rows(grades.final_grades(within(plain, courses=some)))


def test_another_session_opens_the_buckets(spark, stored):
    _, book, path = stored
    again = open_scored(spark, f"scored_{uuid.uuid4().hex}", path, buckets=8)
    found = grades.category_averages(book.with_tables(scored=again))
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert _rows(found) == _rows(grades.category_averages(book))


def test_new_scores_replace_the_stored_ones(stored):
    _, book, _ = stored
    assert book.with_tables(scores=book.scores.limit(0)).scored is None
