"""The grading tasks on the sample book: each task alone, and the whole sequence."""

from decimal import Decimal

from pyspark.sql import functions as F

from markbook.operators import changes, checks, grades
from tests.fixtures import D, frame, sample_book


def _grade(df, course, student, column):
    rows = df.where((F.col("course_id") == course) & (F.col("student_id") == student)).collect()
    assert len(rows) == 1
    return rows[0][column]


def test_table_sizes(spark):
    book = sample_book(spark)
    sizes = [book.table(t).count() for t in ("students", "courses", "enrollments", "categories", "assignments",
                                               "scores")]
    assert sizes == [10, 3, 14, 10, 15, 84]


def test_grades_alone(spark):
    book = sample_book(spark)
    assert _grade(grades.final_grades(book), 1, 3, "final_grade") == D("97.18")
    assert _grade(grades.final_grades_drop_lowest(book), 1, 3, "final_grade_with_drop") == D("98.30")


def test_name_bonus_alone_changes_one_row(spark):
    bonus = changes.add_points_by_name(sample_book(spark), "2.00", "Q", [9])
    changed = bonus.rows.where("changed").collect()
    assert [(r.student_id, r.old_score, r.new_score) for r in changed] == [(6, D(98), D(100))]


def test_integrity_cases(spark):
    book = sample_book(spark)
    extra = frame(spark, "category_requests", [(1, 1, "Extra", D(5))])
    assert [r.rule for r in checks.check_weight_insert(book.categories, extra).collect()] == ["weights_exceed_100"]

    lowered = changes.update_weights(book.categories, frame(spark, "weight_changes", [(1, 1, 4, "Projects", D(10))]))
    assert lowered.refused.count() == 0
    gate = checks.weight_totals(book.with_tables(categories=lowered.table)).where("course_id = 1").collect()[0]
    assert (gate.status, gate.total_weight) == ("weights_not_100", D(90))

    def rules_for(score_row):
        scores = book.scores.unionByName(frame(spark, "scores", [score_row]))
        report = checks.audit(book.with_tables(scores=scores)).where(F.col("row_key") == str(score_row[0]))
        return sorted(r.rule for r in report.collect())

    assert rules_for((85, 1, 8, 1, D(90))) == ["fk_score_enrollment"]
    assert rules_for((86, 1, 1, 2, D(90))) == [
        "fk_score_assignment_course", "fk_score_enrollment", "score_course_mismatch", "uq_student_assignment",
    ]
    assert rules_for((87, 1, 1, 1, D(105))) == ["score_above_max", "uq_student_assignment"]
    assert checks.audit(book).count() == 0


def test_bonus_cap(spark):
    bonus = changes.add_points(sample_book(spark), "2.00", [9]).rows
    by_student = {r.student_id: r.new_score for r in bonus.collect()}
    assert by_student[3] == D(100)
    assert by_student[6] == D(100)
    assert all(v <= Decimal(100) for v in by_student.values())
