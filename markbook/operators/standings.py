"""Where students stand in their course: places, and who is near the limit of a letter grade.

Grades have two places, so a course of any size has few different ones. Both reports count the students of each grade first and
work on these counts; only :func:`class_ranks` goes back to the students, by a join on course and grade.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The lowest grade of each letter.
LETTERS = {"A": "90", "B": "80", "C": "70", "D": "60"}


def _counted(grades: DataFrame) -> DataFrame:
    """How many students of a course have each grade."""
    return grades.where("final_grade is not null").groupBy("course_id", "final_grade").agg(F.count(F.lit(1)).alias("n"))


def class_ranks(grades: DataFrame) -> DataFrame:
    """Each graded student's place in the course: 1 and the number of students with a higher grade, so equal grades share a place.

    ``grades`` has ``course_id``, ``student_id`` and ``final_grade``. The window sees one row for each different grade, never the students.
    """
    higher = Window.partitionBy("course_id").orderBy(F.desc("final_grade")).rowsBetween(Window.unboundedPreceding, -1)
    places = _counted(grades).select(
        "course_id",
        "final_grade",
        (F.coalesce(F.sum("n").over(higher), F.lit(0)) + 1).alias("class_rank"),
        F.sum("n").over(Window.partitionBy("course_id")).alias("class_size"),
    )
    return grades.join(places, ["course_id", "final_grade"]).select("course_id", "student_id", "final_grade", "class_rank", "class_size")


def grade_cutoff_report(grades: DataFrame, letters: Mapping[str, str] | None = None, reach: str = "0.50") -> DataFrame:
    """For each course and letter, how many students are within ``reach`` of the letter's lowest grade, below it and from it up.

    Grades and limits meet in bins as wide as the reach: a limit lies in reach of three bins at most, and a grade is
    compared with the limits of its own bin only, however many there are.
    """
    letters = LETTERS if letters is None else letters
    wide = Decimal(reach)
    width = max(wide, Decimal("0.01"))
    rows = []
    for letter, lowest in letters.items():
        cutoff = Decimal(lowest)
        bins = range(math.floor((cutoff - wide) / width), math.floor((cutoff + wide) / width) + 1)
        rows += [(letter, cutoff, at) for at in bins]
    spark = grades.sparkSession
    limits = spark.createDataFrame(rows, "letter string, cutoff decimal(5,2), bin long")
    counts = _counted(grades)
    grade, cutoff = F.col("final_grade"), F.col("cutoff")
    near = counts.withColumn("bin", F.floor(grade / F.lit(width))).join(limits, "bin").where(F.abs(grade - cutoff) <= F.lit(wide))
    sides = near.groupBy("course_id", "letter").agg(
        F.sum(F.when(grade < cutoff, F.col("n"))).alias("below"), F.sum(F.when(grade >= cutoff, F.col("n"))).alias("above")
    )
    courses = counts.groupBy("course_id").agg(F.sum("n").alias("graded_students"))
    every = F.inline(F.array(*(F.struct(F.lit(letter).alias("letter"), F.lit(lowest).cast("decimal(5,2)").alias("cutoff")) for letter, lowest in letters.items())))
    below, above = (F.coalesce(name, F.lit(0)).cast("long") for name in ("below", "above"))
    return courses.select("course_id", "graded_students", every).join(sides, ["course_id", "letter"], "left").select(
        "course_id", "letter", "cutoff", "graded_students", below.alias("just_below"), above.alias("just_above"), (below + above).alias("students_near")
    )
