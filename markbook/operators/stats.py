"""Distribution statistics: histograms, approximate quantiles and distinct counts.

The approximate statistics keep a bounded sketch per group (quantile summaries,
HyperLogLog++) that Spark merges map-side, so a hot assignment or department
costs the same memory as a small one.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markbook.sources.book import Book, unique_scores


def _scored(book: Book) -> DataFrame:
    """Unique non-null scores joined to their assignment's maximum."""
    scores = unique_scores(book.scores.select("score_id", "student_id", "assignment_id", "score")).where(
        F.col("score").isNotNull()
    )
    return scores.join(book.assignments.select("assignment_id", "max_points"), "assignment_id")


def ratio_bucket(score: Column, max_points: Column) -> Column:
    """Ten-percent bucket of ``score / max_points``: -1 below 0, 0-9 up to and including 1, 10 above.

    The ratio is an exact decimal, so a score that is exactly a multiple of ten
    percent lands in its own bucket.
    """
    ratio = score / max_points
    return (
        F.when(ratio < 0, F.lit(-1))
        .when(ratio > 1, F.lit(10))
        .when(ratio == 1, F.lit(9))
        .otherwise(F.floor(ratio * F.lit(10)).cast("int"))
        .cast("int")
    )


def score_histogram(book: Book) -> DataFrame:
    """Scores per assignment and ten-percent bucket; null scores and zero maxima are left out."""
    rows = _scored(book).where(F.col("max_points") != 0)
    return rows.groupBy("assignment_id", ratio_bucket(F.col("score"), F.col("max_points")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("scores")
    )


def approx_score_quantiles(book: Book, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the score ratio in percent for every scored assignment."""
    rows = _scored(book).where(F.col("max_points") > 0)
    pct = (F.col("score") * F.lit(100) / F.col("max_points")).cast("double")
    return rows.groupBy("assignment_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(pct, 0.25, accuracy).alias("p25"),
        F.percentile_approx(pct, 0.5, accuracy).alias("p50"),
        F.percentile_approx(pct, 0.75, accuracy).alias("p75"),
    )


def approx_distinct_scorers(book: Book, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct students with a non-null score per department (trimmed, upper case)."""
    scores = book.scores.where(F.col("score").isNotNull()).select("assignment_id", "student_id")
    courses = book.courses.select("course_id", F.upper(F.trim("department")).alias("department"))
    rows = scores.join(book.assignments.select("assignment_id", "course_id"), "assignment_id").join(courses, "course_id")
    return rows.groupBy("department").agg(F.approx_count_distinct("student_id", rsd).alias("students"))


def late_submission_report(submissions: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per assignment with a due date: submissions, those at or after the end of the due day, latest time.

    The due day ends at the next midnight UTC, computed from epoch days so the
    result does not depend on the session time zone.
    """
    subs = submissions.select("submission_id", "assignment_id", "submitted_at").dropDuplicates(["submission_id"])
    due = assignments.where(F.col("due_date").isNotNull()).select(
        "assignment_id", "course_id", "due_date",
        F.timestamp_seconds((F.unix_date("due_date") + 1).cast("bigint") * 86400).alias("due_end"),
    )
    rows = subs.join(due, "assignment_id")
    return rows.groupBy("assignment_id", "course_id", "due_date").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count(F.when(F.col("submitted_at") >= F.col("due_end"), 1)).alias("late_submissions"),
        F.max("submitted_at").alias("last_submitted_at"),
    )


def bonus_preview(book: Book, points: str = "2.00") -> DataFrame:
    """Per assignment: non-null scores, scores at the cap, scores the bonus would cap, points it would add."""
    p = F.lit(points).cast("decimal(7,2)")
    rows = _scored(book)
    raised = F.least(F.col("score") + p, F.col("max_points")) - F.col("score")
    return rows.groupBy("assignment_id").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count(F.when(F.col("score") == F.col("max_points"), 1)).alias("at_cap"),
        F.count(F.when((F.col("score") < F.col("max_points")) & (F.col("score") + p > F.col("max_points")), 1)).alias(
            "capped"
        ),
        F.coalesce(F.sum(F.when(raised > 0, raised)), F.lit(0)).cast("decimal(17,2)").alias("points_added"),
    )


def bonus_for_target_mean(book: Book, target: str = "80") -> DataFrame:
    """The smallest bonus, the same for all and capped at full marks, that lifts an assignment's mean to ``target`` percent.

    A bonus gives each student the smaller of itself and the gap to full marks. So the points it adds grow on a line between one gap and the
    next, and the bonus is computed on the first line that reaches the missing points. The window sees one row for each
    different gap of an assignment, whatever the number of students, and all amounts are whole hundredths.
    """
    percent = Decimal(target)
    if not 0 < percent <= 100:
        raise ValueError("the target must be above 0 and at most 100 percent")
    full, score = ((F.col(name) * 100).cast("long") for name in ("max_points", "score"))
    gaps = _scored(book).where("max_points > 0").groupBy("assignment_id", full.alias("full"), F.greatest(F.lit(0), full - score).alias("gap")).agg(
        F.count(F.lit(1)).alias("n")
    )
    every = Window.partitionBy("assignment_id")
    smaller = every.orderBy("gap").rowsBetween(Window.unboundedPreceding, -1)
    lines = gaps.withColumns(
        {
            "scored": F.sum("n").over(every),
            "missing": F.sum(F.col("gap") * F.col("n")).over(every),
            "filled": F.coalesce(F.sum(F.col("gap") * F.col("n")).over(smaller), F.lit(0)),
            "full_already": F.coalesce(F.sum("n").over(smaller), F.lit(0)),
        }
    ).withColumn("rising", F.col("scored") - F.col("full_already"))
    # The points to add: what all together miss to full marks, less what the target lets them miss.
    allowed = F.expr(f"cast({10_000 - int(percent * 100)} * cast(full as decimal(19,0)) * scored as decimal(38,0)) div 10000")
    needed = lines.withColumn("needed", F.greatest(F.lit(0), F.col("missing") - allowed))
    bonus = F.greatest(F.lit(0), F.expr("(needed - filled + rising - 1) div rising"))
    reached = needed.withColumn("bonus", bonus).where("bonus <= gap")
    first = reached.groupBy("assignment_id").agg(F.min_by(F.struct("full", "scored", "missing", "filled", "rising", "bonus"), "gap").alias("line"))
    total = first.select("assignment_id", "line.*").withColumn("total", F.expr("full * scored - missing + filled + bonus * rising"))
    mean = F.expr("sign(total) * ((abs(total) * 2 + scored) div (scored * 2))")
    return total.select(
        "assignment_id", "scored", (F.col("bonus") / F.lit(100)).cast("decimal(10,2)").alias("bonus"), (mean / 100).cast("decimal(10,2)").alias("mean_after")
    )
