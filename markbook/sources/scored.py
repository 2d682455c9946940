"""Scores stored for grading: with what their assignment says about them, in buckets by student.

Every grade report groups by student. From this table Spark does so without moving any score between tasks, however many
reports follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from markbook.sources.book import Book, unique_scores

COLUMNS = "score_id bigint, student_id bigint, assignment_id bigint, course_id bigint, category_id bigint, max_points decimal(7,2), score decimal(7,2)"


def store_scored(book: Book, table: str, path: str, buckets: int = 200) -> Book:
    """Write the scores of ``book`` as the catalog table ``table`` under the new folder ``path``; returns the book with them.

    Choose ``buckets`` so that one holds what a task can sort, about 128 MB. Copies of a score are dropped on the way.
    """
    assignments = book.assignments.select("assignment_id", "course_id", "category_id", "max_points")
    scores = unique_scores(book.scores.select("score_id", "assignment_id", "student_id", "score"))
    rows = scores.join(assignments, "assignment_id").select(*(column.split()[0] for column in COLUMNS.split(", ")))
    # Tasks take students as buckets do, so each writes one file.
    placed = rows.repartition(buckets, "student_id")
    placed.write.bucketBy(buckets, "student_id").sortBy("student_id").option("path", path).format("parquet").saveAsTable(table)
    return book.with_tables(scored=book.scores.sparkSession.table(table))


def open_scored(spark: SparkSession, table: str, path: str, buckets: int = 200) -> DataFrame:
    """The stored scores in a session whose catalog does not know them yet; ``buckets`` must be as they were written."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({COLUMNS}) USING parquet CLUSTERED BY (student_id) SORTED BY (student_id) INTO {int(buckets)} BUCKETS LOCATION '{path}'")
    return spark.table(table)
