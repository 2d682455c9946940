"""Integrity-check jobs over a folder of book tables and change sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from markbook.operators import changes, checks
from markbook.sources.book import Ids, read_book, read_table, within


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls in required columns of the six book tables."""
    return checks.check_not_null(read_book(spark, folder))


def check_types(spark: SparkSession, folder: str) -> DataFrame:
    """Text longer than its declared limit."""
    return checks.check_types(read_book(spark, folder))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Ids found in more than one row of their table."""
    return checks.check_primary_keys(read_book(spark, folder))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Rows sharing a declared unique key (text ignoring case and accents)."""
    return checks.check_unique_keys(read_book(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Orphans under the single-column references."""
    return checks.check_foreign_keys(read_book(spark, folder))


def check_composite_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Category in course, student enrolled, assignment in course."""
    return checks.check_composite_keys(read_book(spark, folder))


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Weights, maximum points, scores and staged weights outside their ranges."""
    return checks.check_ranges(read_book(spark, folder), read_table(spark, folder, "weight_changes"))


def check_score_course(spark: SparkSession, folder: str) -> DataFrame:
    """Scores whose assignment is not in the score's course."""
    return checks.check_score_course(read_book(spark, folder))


def check_score_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Scores above their assignment's max_points."""
    return checks.check_score_cap(read_book(spark, folder))


def check_fixed_scale(spark: SparkSession, folder: str) -> DataFrame:
    """The looser rule set: a fixed 0-100 scale and direct score references."""
    return checks.check_fixed_scale(read_book(spark, folder))


def audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every standing rule in one violation report (see :func:`require_valid_book` for the raising form)."""
    return checks.audit(read_book(spark, folder))


def require_valid_book(spark: SparkSession, folder: str, sample: int = 20) -> None:
    """Raise with a bounded sample of violations when the book in ``folder`` breaks any rule."""
    checks.require_valid(read_book(spark, folder), sample)


def weight_totals(spark: SparkSession, folder: str, required: bool = False, courses: Ids | None = None) -> DataFrame:
    """Per course, or for chosen ``courses``: category count, weight total and gate status; with ``required``, raise if any fails, naming all."""
    book = within(read_book(spark, folder), courses=courses)
    if required:
        checks.require_weights_100(book)
    return checks.weight_totals(book)


def check_weight_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Courses whose requested categories would take the total above 100."""
    return checks.check_weight_insert(read_table(spark, folder, "categories"),
                                      read_table(spark, folder, "category_requests"))


def check_weight_update(spark: SparkSession, folder: str) -> DataFrame:
    """Courses whose listed updates would take the total above 100."""
    return checks.check_weight_update(read_table(spark, folder, "categories"),
                                      read_table(spark, folder, "weight_changes"))


def check_category_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Weight change rows that would move a category to another course."""
    return checks.check_category_moves(read_table(spark, folder, "categories"),
                                       read_table(spark, folder, "weight_changes"))


def stage_weight_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the staged weight change set."""
    return checks.stage_weight_changes(read_table(spark, folder, "weight_changes"))


def validate_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine report of the score submission feed."""
    return changes.validate_submissions(
        read_table(spark, folder, "score_submissions"),
        read_table(spark, folder, "assignments"),
        read_table(spark, folder, "enrollments"),
    )
