"""Jobs against plain-Python statements of their semantics (exact fractions, sequential loops)."""

import pytest

from markbook.plans import changing, grading
from tests import brute


@pytest.mark.parametrize("folder_name", ["sf0001", "odd"])
def test_final_grades_exact(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = {(r.course_id, r.student_id): r.final_grade for r in grading.final_grades(spark, folder).collect()}
    assert got == brute.final_grades(folder, drop_lowest=False)


@pytest.mark.parametrize("folder_name", ["sf0001", "odd"])
def test_drop_lowest_exact(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = {(r.course_id, r.student_id): r.final_grade_with_drop
           for r in grading.final_grades_drop_lowest(spark, folder).collect()}
    assert got == brute.final_grades(folder, drop_lowest=True)


@pytest.mark.parametrize("folder_name", ["sf0001", "odd"])
def test_adjustments_in_sequence(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    changed, affected = brute.apply_adjustments(folder)
    got = {r.score_id: (r.old_score, r.new_score) for r in changing.apply_point_adjustments(spark, folder).collect()}
    assert got == changed
    counts = {r.adjustment_id: (r.rows_matched, r.rows_changed)
              for r in changing.adjustment_rows_affected(spark, folder).collect()}
    assert counts == affected
