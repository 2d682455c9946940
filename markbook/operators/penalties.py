"""Points taken off for work that was handed in late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions.numeric import pct_ratio
from markbook.operators.grades import grades_of_sums, scored_rows
from markbook.sources.book import Book


def late_scores(scores: DataFrame, assignments: DataFrame, percent: int = 10) -> DataFrame:
    """The ``scores`` with a ``submitted_at`` after their assignment's due date, with ``days_late`` and ``reduced_score``.

    The due date itself is on time, in UTC. Each day after it takes ``percent`` of the score off until nothing is
    left; the rest is rounded half up to two places. Assignments without a due date are never late.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must be from 0 to 100, not {percent}")
    due = assignments.where("due_date is not null").select("assignment_id", F.unix_date("due_date").alias("_due"))
    days = F.expr("cast(floor(unix_micros(submitted_at) / 86400000000) as int) - _due")
    late = scores.join(due, "assignment_id").withColumn("days_late", days).where("days_late > 0").drop("_due")
    left = F.greatest(F.lit(0), F.lit(100) - F.least(F.col("days_late"), F.lit(100)) * percent)
    return late.withColumn("reduced_score", F.round(F.col("score") * left / F.lit(100), 2).cast("decimal(7,2)"))


def late_penalties(book: Book, graded: DataFrame, percent: int = 10) -> DataFrame:
    """Final grades without and with the penalties of :func:`late_scores`.

    ``graded`` has those of the book's scores of which the time of submission is known, as ``submitted_at``; the others lose nothing.
    What a late score loses is one more row beside it, so both grades come from one sum over all scores.
    """
    homes = book.assignments.select("assignment_id", "course_id", "category_id", "max_points")
    late = late_scores(graded, book.assignments, percent).select("assignment_id", "student_id", "score", "reduced_score", "days_late")
    scores = scored_rows(book, by="assignment_id").drop("pct", "score_id")
    # Dealt out by student once, for everything below.
    rows = scores.unionByName(late.join(homes, "assignment_id"), allowMissingColumns=True).repartition("student_id")
    pct, whole = pct_ratio("score", "max_points"), F.col("days_late").isNull()
    loss = (pct_ratio("reduced_score", "max_points") - pct).cast("decimal(33,24)")
    sums = rows.groupBy("course_id", "student_id", "category_id").agg(
        F.count(F.when(whole, pct)).alias("n_scored"),
        F.sum(F.when(whole, pct)).alias("pct_sum"),
        F.sum(F.when(whole, pct).otherwise(loss)).alias("reduced_sum"),
        F.count("days_late").alias("late_scores"),
        F.coalesce(F.sum("days_late"), F.lit(0)).alias("days_late"),
    )
    columns = ["course_id", "student_id", "late_scores", "days_late", "final_grade", "reduced_grade"]
    return grades_of_sums(book, sums, "late_scores", "days_late", reduced_grade="reduced_sum").select(*columns)
