"""The grading book: six DataFrames read with their declared schemas."""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from markbook.sources.schema import BOOK_TABLES, SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of a table in a folder: ``<folder>/<name>.parquet`` (a file or a directory)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference, so pruning and pushdown apply)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass(frozen=True)
class Book:
    """The six tables of a grading book. Immutable: changes return a new Book.

    ``scored`` may hold the scores as :mod:`markbook.sources.scored` stores them; grades are then made from it.
    """

    students: DataFrame
    courses: DataFrame
    enrollments: DataFrame
    categories: DataFrame
    assignments: DataFrame
    scores: DataFrame
    scored: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in BOOK_TABLES}

    def with_tables(self, **changed: DataFrame | None) -> "Book":
        """The book with other tables; new scores or assignments make ``scored`` obsolete, unless it is given too."""
        stale = {"scored": None} if {"scores", "assignments"} & set(changed) else {}
        return replace(self, **(stale | changed))


def read_book(spark: SparkSession, folder: str) -> Book:
    """Read the six book tables of a folder."""
    return Book(**{name: read_table(spark, folder, name) for name in BOOK_TABLES})


Ids = Sequence[int] | DataFrame


def among(df: DataFrame, column: str, ids: Ids | None) -> DataFrame:
    """The rows of ``df`` with one of the ids in ``column``; None means all rows."""
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        return df.join(ids.select(column).distinct(), column, "left_semi").select(*df.columns)
    return df.where(F.col(column).isin(list(ids)))


def within(book: Book, courses: Ids | None = None, students: Ids | None = None, assignments: Ids | None = None) -> Book:
    """The part of a book that a report on the chosen courses, students and assignments needs; None means all.

    Each choice is a list of ids or a table with the id column. Scores are cut down before any report
    de-duplicates them, and belong to their assignment's course. Categories stay whole: a score may
    belong to a category of another course.
    """
    wanted = among(among(book.assignments, "course_id", courses), "assignment_id", assignments)
    scores = among(book.scores, "student_id", students)
    if courses is not None or assignments is not None:
        scores = among(scores, "assignment_id", wanted)
    return book.with_tables(
        courses=among(book.courses, "course_id", courses),
        students=among(book.students, "student_id", students),
        enrollments=among(among(book.enrollments, "course_id", courses), "student_id", students),
        assignments=wanted,
        scores=scores,
        scored=book.scored and among(among(among(book.scored, "course_id", courses), "student_id", students), "assignment_id", assignments),
    )


def empty_book(spark: SparkSession) -> Book:
    """A book of six empty tables with the declared schemas (the reset state)."""
    return Book(**{name: spark.createDataFrame([], SCHEMAS[name]) for name in BOOK_TABLES})


def unique_scores(scores: DataFrame, *by: str) -> DataFrame:
    """Scores with copies of a score_id collapsed to one row.

    Copies of a score_id are equal in every column, so they meet wherever rows are
    dealt out ``by`` student (the default), assignment, score or several of them. Choose what the next step joins or groups by: it then
    needs no shuffle of its own. Copies are few, so a task that looked for them with a hash table would hold
    nearly all its rows twice over. They are sorted instead, which takes less memory and can go to disk.
    """
    return _once(scores, "score_id", by or ("student_id",))


def unique_submissions(submissions: DataFrame) -> DataFrame:
    """Submissions with resent copies collapsed to one row, dealt out by assignment, as their check needs them first.

    Copies of a submission_id are equal in every column.
    """
    return _once(submissions, "submission_id", ("assignment_id",))


def _once(rows: DataFrame, key: str, by: tuple[str, ...]) -> DataFrame:
    copies = Window.partitionBy(*dict.fromkeys((*by, key))).orderBy(key)
    return rows.repartition(*by).withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")
