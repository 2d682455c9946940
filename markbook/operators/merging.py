"""Merging the records of students who were entered more than once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markbook.functions.text import ci
from markbook.operators.components import connected_components
from markbook.sources.book import Book, unique_scores
from markbook.sources.schema import SCHEMAS
from markbook.sources.store import stage


@dataclass(frozen=True)
class Merger:
    """What a merge leaves: its report, the three changed tables, and the rows that gave way to another one."""

    rows: DataFrame
    students: DataFrame
    enrollments: DataFrame
    scores: DataFrame
    dropped_enrollments: DataFrame
    dropped_scores: DataFrame


def same_email(students: DataFrame) -> DataFrame:
    """Pairs ``student_id_1, student_id_2`` of each student with the smallest id that has the same email, ignoring case and accents."""
    keyed = students.where("email is not null").select("student_id", ci("email").alias("email"))
    first = keyed.groupBy("email").agg(F.min("student_id").alias("student_id_1"), F.max("student_id").alias("last")).where("student_id_1 < last")
    return keyed.join(first, "email").where("student_id > student_id_1").select("student_id_1", F.col("student_id").alias("student_id_2"))


def merge_students(book: Book, pairs: DataFrame) -> Merger:
    """Make one student of all that ``pairs`` (``student_id_1, student_id_2``) link, directly or through others: the one with the smallest id.

    That student takes over all enrollments and scores, and an email if it has none. Of several enrollments in a course the one with the
    smallest id stays. Of several scores on an assignment the highest stays, or the one with the smallest id
    if they are equal; a missing score is the lowest. Rows that give way are returned with the id of the one
    that stays, as ``kept_id``, so that they can be reviewed. Students without a pair keep all their rows as they are, and pairs with an unknown student are ignored.

    ``rows`` has each linked student with ``merged_into``, the enrollments and scores it had, and how many of them gave way.
    """
    known = book.students.select("student_id")
    links = pairs.select(F.col("student_id_1").alias("a"), F.col("student_id_2").alias("b"))
    for end in ("a", "b"):
        links = links.join(known.withColumnRenamed("student_id", end), end, "left_semi")
    linked = connected_components(links)
    groups = stage(linked.select(F.col("node").alias("student_id"), F.col("root").alias("merged_into")), "linked-students")

    def joined(rows: DataFrame, name: str, id_col: str, one_each: str, *order) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The table after the merge, the rows that gave way, and the counts for each linked student."""
        place = Window.partitionBy("merged_into", one_each).orderBy(*order, id_col)  # no more rows than one person was entered times
        moved = rows.join(groups, "student_id").withColumn("kept_id", F.first(id_col).over(place))
        moved = stage(moved.withColumn("stays", F.row_number().over(place) == 1), f"linked-{name}")
        columns = SCHEMAS[name].names
        after = moved.where("stays").withColumn("student_id", F.col("merged_into")).select(*columns)
        counts = moved.groupBy("student_id").agg(F.count(F.lit(1)).alias(name), F.count_if(~F.col("stays")).alias(f"{name}_dropped"))
        untouched = rows.join(groups, "student_id", "left_anti").select(*columns)
        return untouched.unionByName(after), moved.where("not stays").select(*columns, "kept_id"), counts

    enrollments, dropped_enrollments, enrolled = joined(book.enrollments, "enrollments", "enrollment_id", "course_id")
    scores, dropped_scores, scored = joined(unique_scores(book.scores), "scores", "score_id", "assignment_id", F.desc_nulls_last("score"))
    numbers = ("enrollments", "enrollments_dropped", "scores", "scores_dropped")
    rows = groups.join(enrolled, "student_id", "left").join(scored, "student_id", "left")

    emails = book.students.where("email is not null").join(groups, "student_id").groupBy("merged_into").agg(F.min_by("email", "student_id").alias("_email"))
    kept = book.students.join(groups.where("student_id <> merged_into"), "student_id", "left_anti")
    students = kept.join(emails, kept["student_id"] == emails["merged_into"], "left").withColumn("email", F.coalesce("email", "_email"))
    return Merger(
        rows.select("student_id", "merged_into", *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in numbers)),
        students.select(*SCHEMAS["students"].names),
        enrollments,
        scores,
        dropped_enrollments,
        dropped_scores,
    )
