"""Merged students and late work, on small books made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from markbook.operators.merging import merge_students, same_email
from markbook.operators.penalties import late_penalties, late_scores
from markbook.sources.book import empty_book
from markbook.sources.schema import SCHEMAS


def book_of(spark, **tables):
    return empty_book(spark).with_tables(**{name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in tables.items()})


def test_linked_students_become_one(spark):
    book = book_of(
        spark,
        students=[(1, "Ana", "Ruiz", None), (2, "Ana", "Ruis", "b@x.org"), (3, "Anna", "Ruiz", "c@x.org"), (4, "Bo", "Li", "d@x.org"), (5, "Bo", "Li", None)],
        enrollments=[(10, 2, 1), (11, 1, 1), (12, 3, 2), (13, 4, 1), (14, 4, 1)],
        scores=[
            (20, 7, 1, 1, Decimal(50)), (21, 7, 2, 1, Decimal(80)), (22, 7, 3, 1, Decimal(80)), (22, 7, 3, 1, Decimal(80)),
            (23, 8, 3, 1, None), (24, 9, 1, 1, None), (25, 9, 2, 1, Decimal(0)), (26, 7, 4, 1, Decimal(5)), (27, 7, 4, 1, Decimal(6)),
        ],
    )
    pairs = spark.createDataFrame([(2, 3), (1, 2), (2, 2), (4, 99), (None, 5)], "student_id_1 long, student_id_2 long")
    merged = merge_students(book, pairs)
    assert sorted(map(tuple, merged.rows.collect())) == [(1, 1, 1, 1, 2, 2), (2, 1, 1, 0, 2, 0), (3, 1, 1, 0, 2, 1)]
    assert sorted(tuple(row)[::3] for row in merged.students.collect() if row.email) == [(1, "b@x.org"), (4, "d@x.org")]
    assert {row.student_id for row in merged.students.collect()} == {1, 4, 5}
    assert sorted(map(tuple, merged.enrollments.collect())) == [(10, 1, 1), (12, 1, 2), (13, 4, 1), (14, 4, 1)]
    assert {(row.score_id, row.student_id) for row in merged.scores.collect()} == {(21, 1), (23, 1), (25, 1), (26, 4), (27, 4)}
    assert {(row.score_id, row.student_id, row.kept_id) for row in merged.dropped_scores.collect()} == {(20, 1, 21), (22, 3, 21), (24, 1, 25)}
    assert [tuple(row) for row in merged.dropped_enrollments.collect()] == [(11, 1, 1, 10)]


def test_same_email_ignores_case_and_accents(spark):
    emails = ["José@x.org", "jose@X.org", None, None, "JOSE@x.org", "jose@x.orgs"]
    students = spark.createDataFrame([(i, "A", "B", email) for i, email in enumerate(emails)], SCHEMAS["students"])
    assert {tuple(row) for row in same_email(students).collect()} == {(0, 1), (0, 4)}
    assert merge_students(empty_book(spark), same_email(students.limit(0))).rows.count() == 0


def test_late_days_and_what_they_cost(spark):
    due = dt.date(2026, 3, 1)
    handed_in = [dt.datetime(2026, 3, 1, 23, 59, 59), dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 4, 12), dt.datetime(2027, 3, 1), dt.datetime(2026, 2, 1)]
    rows = [(i, 1, i, 1, Decimal("33.35"), when.replace(tzinfo=dt.UTC)) for i, when in enumerate(handed_in)]
    rows.append((9, 2, 1, 1, Decimal(50), dt.datetime(2030, 1, 1, tzinfo=dt.UTC)))
    graded = spark.createDataFrame(rows, "score_id long, assignment_id long, student_id long, course_id long, score decimal(7,2), submitted_at timestamp")
    book = book_of(
        spark,
        students=[(i, "A", "B", None) for i in range(5)],
        categories=[(1, 1, "Work", Decimal(100))],
        assignments=[(1, 1, 1, "Essay", Decimal(100), due), (2, 1, 1, "Talk", Decimal(100), None)],
    ).with_tables(scores=graded.drop("submitted_at"))
    late = {row.student_id: (row.days_late, row.reduced_score) for row in late_scores(graded, book.assignments).collect()}
    assert late == {1: (1, Decimal("30.02")), 2: (3, Decimal("23.35")), 3: (365, Decimal("0.00"))}
    grades = {row.student_id: tuple(row)[2:] for row in late_penalties(book, graded).collect()}
    assert grades[0] == grades[4] == (0, 0, Decimal("33.35"), Decimal("33.35"))
    assert grades[1] == (1, 1, Decimal("41.68"), Decimal("40.01"))
    assert grades[3] == (1, 365, Decimal("33.35"), Decimal("0.00"))
    with pytest.raises(ValueError, match="percent"):
        late_scores(graded, book.assignments, 101)
