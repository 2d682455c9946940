"""Report jobs over a folder of book tables (and feeds).

``courses``, ``students`` and ``assignments`` limit a job to chosen ids; the result is that part of the full report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from markbook.operators import doubles, grades, reports, stats
from markbook.plans.output import output_folder, persist
from markbook.sources.book import Ids, among, read_book, read_table, within


def assignment_stats(spark: SparkSession, folder: str, courses: Ids | None = None, assignments: Ids | None = None) -> DataFrame:
    """Average, highest and lowest raw score of every scored assignment."""
    return reports.assignment_stats(within(read_book(spark, folder), courses=courses, assignments=assignments))


def course_roster(spark: SparkSession, folder: str, courses: Ids | None = None, students: Ids | None = None) -> DataFrame:
    """Enrolled students of every course, by last then first name."""
    return reports.course_roster(within(read_book(spark, folder), courses=courses, students=students))


def score_sheet(
    spark: SparkSession, folder: str, courses: Ids | None = None, students: Ids | None = None, assignments: Ids | None = None
) -> DataFrame:
    """Every enrolled student against every assignment of the course, in long format."""
    return reports.score_sheet(within(read_book(spark, folder), courses=courses, students=students, assignments=assignments))


def course_assignments(spark: SparkSession, folder: str, courses: Ids | None = None) -> DataFrame:
    """The assignments of every course, in id order."""
    return reports.course_assignments(within(read_book(spark, folder), courses=courses))


def course_weights(spark: SparkSession, folder: str, courses: Ids | None = None) -> DataFrame:
    """Category weights of every course, in category id order."""
    book = read_book(spark, folder)
    return reports.course_weights(book.with_tables(categories=among(book.categories, "course_id", courses)))


def assignment_scores(
    spark: SparkSession, folder: str, courses: Ids | None = None, students: Ids | None = None, assignments: Ids | None = None
) -> DataFrame:
    """Scores of every assignment, in student order."""
    return reports.assignment_scores(within(read_book(spark, folder), courses=courses, students=students, assignments=assignments))


def assignment_scores_named(
    spark: SparkSession, folder: str, courses: Ids | None = None, students: Ids | None = None, assignments: Ids | None = None
) -> DataFrame:
    """Scores of every assignment with the student's last name."""
    return reports.assignment_scores_named(within(read_book(spark, folder), courses=courses, students=students, assignments=assignments))


def scan_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored score row in primary-key order."""
    return reports.scan_table(read_book(spark, folder), "scores")


def scan_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Every stored row of any book table in primary-key order."""
    return reports.scan_table(read_book(spark, folder), table)


def dedupe_scores(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the scores table with copies of a score_id collapsed, and return it."""
    unique = reports.dedupe_scores(read_book(spark, folder))
    return persist(spark, unique, output_folder(spark, out, "dedupe_scores"), "scores")


def weight_change_preview(spark: SparkSession, folder: str, courses: Ids | None = None) -> DataFrame:
    """Size and total weight of each course's change set."""
    return reports.weight_change_preview(among(read_table(spark, folder, "weight_changes"), "course_id", courses))


def course_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per course: enrolled students, assignments, score rows and scored students."""
    return reports.course_sizes(read_book(spark, folder))


def late_submission_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per assignment with a due date: submissions and late submissions."""
    return stats.late_submission_report(
        read_table(spark, folder, "score_submissions"), read_table(spark, folder, "assignments")
    )


def bonus_preview(spark: SparkSession, folder: str, points: str = "2.00") -> DataFrame:
    """What a bonus would do per assignment, before it is applied."""
    return stats.bonus_preview(read_book(spark, folder), points)


def student_transcripts(spark: SparkSession, folder: str, courses: Ids | None = None, students: Ids | None = None) -> DataFrame:
    """Every student's graded courses with both final grades, in term order."""
    book = within(read_book(spark, folder), courses=courses, students=students)
    return reports.student_transcripts(book, grades.both_grades(book))


def missing_scores(
    spark: SparkSession, folder: str, courses: Ids | None = None, students: Ids | None = None, assignments: Ids | None = None
) -> DataFrame:
    """Each enrolled student's assignments with no recorded score."""
    return reports.missing_scores(within(read_book(spark, folder), courses=courses, students=students, assignments=assignments))


def ungraded_enrollments(spark: SparkSession, folder: str, courses: Ids | None = None, students: Ids | None = None) -> DataFrame:
    """Enrolled students without any score in their course."""
    return reports.ungraded_enrollments(within(read_book(spark, folder), courses=courses, students=students))


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Score ratio distribution per assignment in ten-percent buckets."""
    return stats.score_histogram(read_book(spark, folder))


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of the score ratio per assignment."""
    return stats.approx_score_quantiles(read_book(spark, folder))


def approx_distinct_scorers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct scored students per department."""
    return stats.approx_distinct_scorers(read_book(spark, folder))


def bonus_for_target_mean(spark: SparkSession, folder: str, target: str = "80") -> DataFrame:
    """The smallest bonus that lifts each assignment's mean to ``target`` percent."""
    return stats.bonus_for_target_mean(read_book(spark, folder), target)


def double_students(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of students who were probably entered twice."""
    return doubles.double_students(read_book(spark, folder))
