"""Statements, filters, re-weighting, roll-over, students and the nightly run, by the laws they keep and the tables they write."""

import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from markbook.operators.changes import append_new_assignments
from markbook.plans import changing, checking, grading, lifecycle, reporting
from markbook.session import new_folder
from markbook.sources.book import read_book, read_table
from markbook.sources.schema import BOOK_TABLES, SCHEMAS
from markbook.sources.store import stage
from markbook.streaming import submissions


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("job", [grading.final_grades, grading.category_averages, grading.ranked_scores, grading.grade_statement])
def test_filtered_reports_equal_the_filtered_full_report(spark, sf001, job):
    full = job(spark, sf001)
    courses = [row.course_id for row in full.select("course_id").distinct().orderBy("course_id").limit(3).collect()]
    students = [row.student_id for row in full.where(full.course_id == courses[0]).select("student_id").distinct().limit(20).collect()]
    assert _rows(job(spark, sf001, courses=courses)) == _rows(full.where(full.course_id.isin(courses)))
    both = _rows(job(spark, sf001, courses=courses, students=students))
    assert both and both == _rows(full.where(full.course_id.isin(courses) & full.student_id.isin(students)))


REPORTS = [
    (reporting.assignment_stats, "assignments"),
    (reporting.course_roster, "courses students"),
    (reporting.score_sheet, "courses students assignments"),
    (reporting.course_assignments, "courses"),
    (reporting.course_weights, "courses"),
    (reporting.assignment_scores, "students assignments"),
    (reporting.assignment_scores_named, "students assignments"),
    (reporting.weight_change_preview, "courses"),
    (reporting.student_transcripts, "courses students"),
    (reporting.missing_scores, "courses students assignments"),
    (reporting.ungraded_enrollments, "courses students"),
    (checking.weight_totals, "courses"),
]


@pytest.mark.parametrize(("job", "choices"), REPORTS)
def test_chosen_part_of_a_report_equals_that_part_of_the_full_one(spark, sf0001, sf001, job, choices):
    folder = sf001 if job is reporting.ungraded_enrollments else sf0001  # in the smaller book everyone is graded
    full = stage(job(spark, folder), "test-report")
    for choice in choices.split():
        column = f"{choice[:-1]}_id"
        ids = [row[0] for row in full.select(column).distinct().orderBy(column).limit(4).collect()][-3:]
        part = _rows(full.where(F.col(column).isin(ids)))
        assert part and _rows(job(spark, folder, **{choice: ids})) == part
    assert _rows(job(spark, folder, **{choice: spark.createDataFrame([(i,) for i in ids], f"{column} long")})) == part


def test_contributions_add_up_to_grades(spark, sf001):
    sums = defaultdict(float)
    for row in grading.grade_statement(spark, sf001).collect():
        sums[row.course_id, row.student_id] += row.contribution
    for row in grading.final_grades(spark, sf001).collect():
        if row.final_grade is not None:
            total = Decimal(repr(round(sums[row.course_id, row.student_id], 9))).quantize(Decimal("0.01"), ROUND_HALF_UP)
            assert total == row.final_grade


def test_reweighting_equals_grading_the_changed_book(spark, sf001):
    out = new_folder(spark, "test-weights")
    changed = changing.apply_weight_changes(spark, sf001, out=out).where("accepted").select("course_id").distinct()
    accepted = {row.course_id for row in changed.collect()}
    new = read_table(spark, out, "categories")
    after = {(r.course_id, r.student_id): r.final_grade for r in grading.grades.final_grades(read_book(spark, sf001).with_tables(categories=new)).collect()}
    before = {(r.course_id, r.student_id): r.final_grade for r in grading.final_grades(spark, sf001).collect()}
    found = grading.reweighting_impact(spark, sf001).collect()
    assert {(r.course_id, r.student_id) for r in found} == {key for key in after if key[0] in accepted}
    for row in found:
        key = (row.course_id, row.student_id)
        assert (row.grade_before, row.grade_after) == (before.get(key), after[key])
        assert row.grade_change == (None if None in (before.get(key), after[key]) else after[key] - before[key])


def test_students_are_appended_once(spark):
    stored = spark.createDataFrame([(7, "Ana", "Old", "ana@a.example")], "student_id long, first_name string, last_name string, email string")
    asked = [(3, "Bo", "New", "BO@a.example"), (1, "Cy", "New", "Ána@A.example"), (5, "Di", "New", "bo@a.example"), (4, None, "New", "x@a.example"), (9, "E" * 51, "New", "e@a.example"), (8, "Fe", "New", "f@a.example")]
    requests = spark.createDataFrame([*asked, asked[0]], "request_id long, first_name string, last_name string, email string")
    out = new_folder(spark, "test-students")
    assert [tuple(r)[:2] for r in sorted(changing.append_students(spark, stored, requests, out=out).collect())] == [(8, 3), (9, 8)]
    assert read_table(spark, out, "students").count() == 3
    refused = spark.read.parquet(os.path.join(out, "quarantine_students.parquet")).collect()
    assert {(r.row_key, r.rule) for r in refused} == {("1", "uq_student_email"), ("5", "uq_student_email"), ("4", "nn_students_first_name"), ("9", "type_students_first_name")}


def test_updated_scores_keep_their_rows(spark, odd):
    out = new_folder(spark, "test-update")
    rows = {row.score_id: row for row in changing.update_scores(spark, odd, out=out).collect()}
    old, new = read_table(spark, odd, "scores"), read_table(spark, out, "scores")
    kept = defaultdict(set)
    for row in old.collect():
        kept[row.score_id].add(row.score)
    assert rows and old.count() == new.count()
    for row in new.collect():
        assert row.score in ({rows[row.score_id].new_score} if row.score_id in rows else kept[row.score_id])


def test_rolled_over_courses_are_complete(spark, sf001):
    out = new_folder(spark, "test-rollover")
    works = lifecycle.course_rollover(spark, sf001, out=out).collect()
    weights = defaultdict(Decimal)
    for row in read_table(spark, out, "categories").collect():
        weights[row.course_id] += row.weight_percentage
    assert works and {weights[row.course_id] for row in works} == {Decimal("100.00")}
    stored = {row.assignment_id for row in read_table(spark, sf001, "assignments").collect()}
    assert sorted(row.assignment_id for row in works) == list(range(max(stored) + 1, max(stored) + 1 + len(works)))
    assert len(read_table(spark, out, "assignments").select("assignment_id").distinct().collect()) == read_table(spark, out, "assignments").count()


def test_nightly_grades_are_fit_to_publish(spark, sf0001):
    out = new_folder(spark, "test-nightly")
    rows = submissions.nightly_grade_run(spark, sf0001, out=out).collect()
    enrolled = {(row.course_id, row.student_id) for row in read_table(spark, os.path.join(out, "book"), "enrollments").collect()}
    scored = read_table(spark, os.path.join(out, "merged"), "scores")
    assert rows and sum(row.scores_counted for row in rows) == scored.count()
    for row in rows:
        assert 0 <= row.final_grade <= row.final_grade_with_drop <= 100
        assert (row.course_id, row.student_id) in enrolled


def test_quarantine_counts_equal_the_load_report(spark, odd):
    wanted = {row.table_name: row.rows_rejected for row in lifecycle.load_book(spark, odd).collect() if row.rows_rejected}
    found = defaultdict(int)
    for row in lifecycle.load_book_quarantine(spark, odd).collect():
        found[row.table_name] += 1
    assert found == wanted


def test_misfits_are_reported_and_the_rest_comes_back(spark, odd):
    out = new_folder(spark, "test-conform")
    typed = {name: read_table(spark, odd, name) for name in BOOK_TABLES}
    texts = {name: table.select(*(F.col(c).cast("string").alias(c) for c in table.columns)) for name, table in typed.items()}
    texts["assignments"] = texts["assignments"].withColumn("due_date", F.when(F.col("assignment_id") == "3", "2025-02-30").otherwise(F.col("due_date")))
    chosen = str(typed["scores"].agg(F.max("score_id")).first()[0])
    texts["scores"] = texts["scores"].withColumn("score", F.when(F.col("score_id") == chosen, "100000.00").otherwise(F.col("score")))
    report = {tuple(row) for row in lifecycle.conform_book(spark, texts, out=out).collect() if row.rule.split("_")[-1] in ("date", "score")}
    assert report == {("assignments", "type_assignments_due_date", "3", "2025-02-30"), ("scores", "type_scores_score", chosen, "100000.00")}
    for name in ("students", "courses", "enrollments", "categories"):
        assert _rows(spark.read.parquet(os.path.join(out, f"{name}.parquet"))) == _rows(typed[name])


def test_every_rule_of_a_refused_assignment_is_reported(spark, sf0001):
    """The requests are made up: the second repeats the first one's name and has an impossible date, the third comes too late for the name only."""
    book = read_book(spark, sf0001)
    course, category = grading.grades.weight_gate(book).join(book.categories, "course_id").select("course_id", "category_id").first()
    asked = [(1, "2026-03-01"), (2, "2026-02-30"), (3, None)]
    requests = spark.createDataFrame([(i, course, category, f"New {'WORK' if i > 1 else 'work'}", None, day) for i, day in asked], SCHEMAS["new_assignments"])
    refused = append_new_assignments(book, requests).refused.collect()
    name = "uq_assignment_name_in_course"
    assert sorted((row.row_key, row.rule) for row in refused) == [("2", "invalid_due_date"), ("2", name), ("3", name)]
