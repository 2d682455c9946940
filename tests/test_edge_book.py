"""Edge cases: mixed maxima, ties, sole scores, zero scores, accents, partial weight sets."""

import pytest

from markbook.operators import changes, checks, grades
from tests.fixtures import D, edge_book, frame


def _by_student(df, column):
    return {r.student_id: r[column] for r in df.where("course_id = 1").collect()}


def test_weighted_grades(spark):
    got = _by_student(grades.final_grades(edge_book(spark)), "final_grade")
    assert got == {1: D(72), 2: D(60), 4: D(20)}


def test_drop_lowest_grades(spark):
    got = _by_student(grades.final_grades_drop_lowest(edge_book(spark)), "final_grade_with_drop")
    assert got == {1: D(79), 2: D(60), 4: D(40)}


def test_half_cent_tie_rounds_up(spark):
    row = grades.final_grades(edge_book(spark)).where("course_id = 2").collect()[0]
    assert row.final_grade == D("0.93")


def test_ranked_scores_tie_and_count(spark):
    ranked = grades.ranked_scores(edge_book(spark)).where("student_id = 2 AND category_id = 1").collect()
    assert [(r.assignment_id, r.score_rank, r.assignment_count) for r in ranked] == [(101, 1, 3), (102, 2, 3),
                                                                                     (103, 3, 3)]


def test_add_points_caps_and_creates_no_rows(spark):
    book = edge_book(spark)
    result = changes.add_points(book, "2.00", [101])
    changed = result.rows.where("changed").collect()
    assert [(r.student_id, r.new_score) for r in changed] == [(1, D(10))]
    assert result.table.count() == book.scores.count()


def test_name_bonus_accents(spark):
    book = edge_book(spark)
    first = changes.add_points_by_name(book, "2.00", "Q", [103])
    assert [(r.student_id, r.new_score) for r in first.rows.collect()] == [(1, D(42))]
    second = changes.add_points_by_name(book.with_tables(scores=first.table), "2.00", "NUN", [103])
    assert [(r.student_id, r.changed) for r in second.rows.collect()] == [(2, False)]


def _weights(change):
    return {r.category_id: (r.new_weight, r.accepted) for r in change.rows.where("course_id = 1").collect()}


def test_replace_weights_zeroes_unlisted(spark):
    book = edge_book(spark)
    out = changes.apply_weight_changes(book.categories, frame(spark, "weight_changes", [(1, 1, 1, "A", D(100))]))
    assert _weights(out) == {1: (D(100), True), 2: (D(0), True)}


def test_replace_weights_refuses_partial_total(spark):
    book = edge_book(spark)
    out = changes.apply_weight_changes(book.categories, frame(spark, "weight_changes", [(1, 1, 1, "A", D(60))]))
    assert _weights(out) == {1: (D(60), False), 2: (D(40), False)}
    assert [r.rule for r in out.refused.collect()] == ["weights_not_100"]


def test_remap_by_name_keeps_unlisted(spark):
    book = edge_book(spark)
    out = changes.remap_weights_by_name(book.categories, frame(spark, "weight_changes", [(1, 1, 99, "a", D(50))]))
    assert _weights(out) == {1: (D(50), True), 2: (D(40), True)}


def test_category_move_is_refused(spark):
    book = edge_book(spark)
    moving = frame(spark, "weight_changes", [(1, 2, 2, "B", D(10))])
    assert [r.rule for r in checks.check_category_moves(book.categories, moving).collect()] == ["category_moved"]
    out = changes.update_weights(book.categories, moving)
    assert "category_moved" in [r.rule for r in out.refused.collect()]


def test_gate_reports_course_without_categories(spark):
    totals = {r.course_id: r.status for r in checks.weight_totals(edge_book(spark)).collect()}
    assert totals == {1: "ok", 2: "ok", 3: "no_categories"}
    with pytest.raises(checks.IntegrityError):
        checks.require_weights_100(edge_book(spark))


def test_emails_differing_in_case_share_a_key(spark):
    book = edge_book(spark)
    students = book.students.unionByName(frame(spark, "students", [(6, "Ana", "Other", "ANA@Example.edu")]))
    found = checks.check_unique_keys(book.with_tables(students=students)).collect()
    assert sorted((r.rule, r.row_key) for r in found) == [("uq_student_email", "1"), ("uq_student_email", "6")]
