"""Grade jobs over a folder holding the six book tables.

``courses`` and ``students`` limit a job to chosen ids, before the scores are de-duplicated.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from markbook.operators import changes, checks, grades, standings
from markbook.plans.output import output_folder
from markbook.sources.book import Ids, read_book, read_table, table_path, within
from markbook.sources.scored import store_scored
from markbook.sources.store import stage, write_table


def final_grades(
    spark: SparkSession, folder: str, out: str | None = None, courses: Ids | None = None, students: Ids | None = None
) -> DataFrame:
    """Weighted final grade per (course, student) of every course passing the weight gate.

    Writes ``refused_courses`` (each refused course with its rule) under ``out``.
    """
    book = within(read_book(spark, folder), courses, students)
    write_table(checks.refused_courses(book), output_folder(spark, out, "final_grades"), "refused_courses")
    return grades.final_grades(book)


def final_grades_drop_lowest(
    spark: SparkSession, folder: str, out: str | None = None, courses: Ids | None = None, students: Ids | None = None
) -> DataFrame:
    """Weighted final grade after dropping the lowest score of each category; refused courses as in :func:`final_grades`."""
    book = within(read_book(spark, folder), courses, students)
    write_table(checks.refused_courses(book), output_folder(spark, out, "final_grades_drop_lowest"), "refused_courses")
    return grades.final_grades_drop_lowest(book)


def category_averages(
    spark: SparkSession, folder: str, courses: Ids | None = None, students: Ids | None = None
) -> DataFrame:
    """Mean score ratio per (course, student, category)."""
    return grades.category_averages(within(read_book(spark, folder), courses, students))


def category_averages_drop_lowest(
    spark: SparkSession, folder: str, courses: Ids | None = None, students: Ids | None = None
) -> DataFrame:
    """Category averages after dropping the single lowest score."""
    return grades.category_averages_drop_lowest(within(read_book(spark, folder), courses, students))


def ranked_scores(
    spark: SparkSession, folder: str, courses: Ids | None = None, students: Ids | None = None
) -> DataFrame:
    """Each score's rank within its student's category, lowest ratio first."""
    return grades.ranked_scores(within(read_book(spark, folder), courses, students))


def grade_comparison(
    spark: SparkSession, folder: str, courses: Ids | None = None, students: Ids | None = None
) -> DataFrame:
    """Weighted and drop-lowest grades side by side with the gain."""
    return grades.grade_comparison(within(read_book(spark, folder), courses, students))


def graded_weight_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the course weight carrying at least one score, per graded student."""
    return grades.graded_weight_share(read_book(spark, folder))


def course_grade_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per gated course: graded students, mean, lowest and highest grade."""
    return grades.course_grade_summary(read_book(spark, folder))


def approx_grade_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of final grades per gated course."""
    return grades.approx_grade_quantiles(read_book(spark, folder))


def grade_statement(
    spark: SparkSession, folder: str, courses: Ids | None = None, students: Ids | None = None
) -> DataFrame:
    """What each category contributes to each final grade, for every student or for chosen courses and students."""
    return grades.grade_statement(within(read_book(spark, folder), courses, students))


def reweighting_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How the requested category weights would change each final grade of the courses whose change set is accepted."""
    book = read_book(spark, folder)
    change = changes.apply_weight_changes(book.categories, read_table(spark, folder, "weight_changes"))
    courses = stage(change.rows.where("accepted").select("course_id").distinct(), "reweighted-courses")
    return grades.reweighting_impact(book, stage(change.table, "reweighted-categories"), courses)


def class_ranks(spark: SparkSession, folder: str, courses: Ids | None = None) -> DataFrame:
    """Each graded student's place in the course."""
    return standings.class_ranks(stage(grades.final_grades(within(read_book(spark, folder), courses)), "grades"))


def grade_cutoff_report(
    spark: SparkSession, folder: str, letters: Mapping[str, str] | None = None, reach: str = "0.50", courses: Ids | None = None
) -> DataFrame:
    """How many students of each course lie near the limit of each letter grade."""
    graded = stage(grades.final_grades(within(read_book(spark, folder), courses)), "grades")
    return standings.grade_cutoff_report(graded, letters, reach)


def stored_category_averages(spark: SparkSession, folder: str, out: str | None = None, bucket_rows: int = 5_000_000) -> DataFrame:
    """Store the scores for grading once, in a catalog table of buckets by student, and compute category averages from it.

    Any further report on the returned table's book reads the scores without a shuffle; see :mod:`markbook.sources.scored`.
    """
    book = read_book(spark, folder)
    path = table_path(output_folder(spark, out, "stored_category_averages"), "scored")
    buckets = max(16, book.scores.count() // bucket_rows)
    return grades.category_averages(store_scored(book, f"scored_{uuid.uuid4().hex}", path, buckets))


def reachable_grades(spark: SparkSession, folder: str, courses: Ids | None = None, students: Ids | None = None) -> DataFrame:
    """The lowest and the highest final grade each student can end with, depending on the work not yet scored."""
    return grades.reachable_grades(within(read_book(spark, folder), courses, students))
