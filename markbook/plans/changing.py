"""Bulk-change jobs: each validates a change set against the book and writes the result.

A job writes the changed table, the refusals (``quarantine_*``) and its report
rows under ``out`` (a new folder under the shared folder when omitted) and
returns the report rows as written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from markbook.operators import changes, merging, registration, weights
from markbook.plans.output import commit_change, output_folder, persist
from markbook.sources.book import read_book, read_table
from markbook.sources.store import write_table


def conform_new_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Requested assignments with declared types, default points and a due date flag."""
    return changes.conform_new_assignments(read_table(spark, folder, "new_assignments"))


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """New assignment ids for every request, above the current maximum."""
    return changes.assign_ids(read_table(spark, folder, "new_assignments"), read_table(spark, folder, "assignments"))


def append_new_assignments(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Validated append of requested assignments."""
    change = changes.append_new_assignments(read_book(spark, folder), read_table(spark, folder, "new_assignments"))
    return commit_change(spark, change, out, "append_new_assignments", "assignments", "quarantine_new_assignments")


def append_enrollment_requests(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Validated append of enrollment requests."""
    change = changes.append_enrollment_requests(
        read_book(spark, folder), read_table(spark, folder, "enrollment_requests")
    )
    return commit_change(spark, change, out, "append_enrollment_requests", "enrollments",
                         "quarantine_enrollment_requests")


def append_category_requests(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Validated append of grading categories."""
    change = changes.append_category_requests(read_book(spark, folder), read_table(spark, folder, "category_requests"))
    return commit_change(spark, change, out, "append_category_requests", "categories", "quarantine_category_requests")


def add_scores(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append scores from valid submissions of unscored pairs."""
    change = changes.add_scores(read_book(spark, folder), read_table(spark, folder, "score_submissions"))
    return commit_change(spark, change, out, "add_scores", "scores", "quarantine_score_submissions")


def add_points(
    spark: SparkSession, folder: str, points: str = "2.00", assignment_ids: Sequence[int] | None = None,
    out: str | None = None,
) -> DataFrame:
    """Add capped bonus points to the chosen assignments' scores."""
    change = changes.add_points(read_book(spark, folder), points, assignment_ids)
    return commit_change(spark, change, out, "add_points", "scores")


def add_points_by_name(
    spark: SparkSession, folder: str, points: str = "2.00", needle: str = "Q",
    assignment_ids: Sequence[int] | None = None, out: str | None = None,
) -> DataFrame:
    """Add capped bonus points for students whose last name contains ``needle``."""
    change = changes.add_points_by_name(read_book(spark, folder), points, needle, assignment_ids)
    return commit_change(spark, change, out, "add_points_by_name", "scores")


def add_points_fixed_cap(
    spark: SparkSession, folder: str, points: str = "2.00", cap: str = "100.00",
    assignment_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Preview of bonus points capped at a constant, flagging results above the own maximum."""
    return changes.add_points_fixed_cap(read_book(spark, folder), points, cap, assignment_ids).rows


def apply_point_adjustments(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply every bonus request in order; report the changed scores."""
    change = changes.apply_point_adjustments(read_book(spark, folder), read_table(spark, folder, "point_adjustments"))
    return commit_change(spark, change, out, "apply_point_adjustments", "scores", "quarantine_point_adjustments")


def adjustment_rows_affected(spark: SparkSession, folder: str) -> DataFrame:
    """Rows matched and changed by each bonus adjustment in sequence."""
    return changes.adjustment_rows_affected(read_book(spark, folder), read_table(spark, folder, "point_adjustments"))


def apply_weight_changes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Replace listed courses' weight distributions (unlisted become 0, total exactly 100)."""
    change = changes.apply_weight_changes(read_table(spark, folder, "categories"),
                                          read_table(spark, folder, "weight_changes"))
    return commit_change(spark, change, out, "apply_weight_changes", "categories", "quarantine_weight_changes")


def remap_weights_by_name(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Set weights by category name; unlisted categories keep theirs."""
    change = changes.remap_weights_by_name(read_table(spark, folder, "categories"),
                                           read_table(spark, folder, "weight_changes"))
    return commit_change(spark, change, out, "remap_weights_by_name", "categories", "quarantine_weight_changes")


def update_weights(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply weight updates by category id under the update rules."""
    change = changes.update_weights(read_table(spark, folder, "categories"),
                                    read_table(spark, folder, "weight_changes"))
    return commit_change(spark, change, out, "update_weights", "categories", "quarantine_weight_changes")


def append_students(spark: SparkSession, students: DataFrame, requests: DataFrame, out: str | None = None) -> DataFrame:
    """Validated append of requested students to the stored ones."""
    change = changes.append_students(students, requests)
    return commit_change(spark, change, out, "append_students", "students", "quarantine_students")


def update_scores(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Set recorded scores from the score submissions, creating no rows."""
    tables = (read_table(spark, folder, name) for name in ("scores", "assignments", "score_submissions"))
    return commit_change(spark, changes.update_scores(*tables), out, "update_scores", "scores", "quarantine_score_submissions")


def append_courses(spark: SparkSession, courses: DataFrame, requests: DataFrame, out: str | None = None) -> DataFrame:
    """Validated append of requested courses to the stored ones."""
    return commit_change(spark, changes.append_courses(courses, requests), out, "append_courses", "courses", "quarantine_courses")


def repair_weights(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Weights that total exactly 100.00 for courses whose wanted ones don't; courses beyond repair are reported."""
    change = weights.repair_weights(read_table(spark, folder, "categories"), read_table(spark, folder, "weight_changes"))
    return commit_change(spark, change, out, "repair_weights", "categories", "quarantine_courses")


def _commit_departure(spark: SparkSession, change: registration.Departure, out: str | None, label: str) -> DataFrame:
    folder = output_folder(spark, out, label)
    tables = {"enrollments": change.enrollments, "scores": change.scores, "archived_scores": change.archived, "quarantine_requests": change.refused}
    for name, rows in tables.items():
        write_table(rows, folder, name)
    return persist(spark, change.rows, folder, f"{label}_rows")


def withdraw_enrollments(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Take students out of courses on request, and move their scores there to ``archived_scores``."""
    change = registration.withdraw_enrollments(read_book(spark, folder), read_table(spark, folder, "withdrawal_requests"))
    return _commit_departure(spark, change, out, "withdraw_enrollments")


def registration_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """From requests to rosters: enrollments and withdrawals in the order they were asked for."""
    requests = (read_table(spark, folder, name) for name in ("enrollment_requests", "withdrawal_requests"))
    return _commit_departure(spark, registration.registration_run(read_book(spark, folder), *requests), out, "registration_run")


def merge_students(spark: SparkSession, folder: str, pairs: DataFrame | None = None, out: str | None = None) -> DataFrame:
    """Merge students who were entered more than once, with their enrollments and scores.

    ``pairs`` are the confirmed ones, such as chosen rows of ``double_students``; by default all who share an email. Writes ``students``, ``enrollments`` and
    ``scores``, and the rows that gave way to another as ``dropped_enrollments`` and ``dropped_scores``.
    """
    book = read_book(spark, folder)
    change = merging.merge_students(book, merging.same_email(book.students) if pairs is None else pairs)
    target = output_folder(spark, out, "merge_students")
    for name in ("students", "enrollments", "scores", "dropped_enrollments", "dropped_scores"):
        write_table(getattr(change, name), target, name)
    return persist(spark, change.rows, target, "merge_students_rows")
