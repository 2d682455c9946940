"""Weighted final grades, with and without dropping each category's lowest score.

A grade is a mean of ratios: within a category every scored assignment counts
equally whatever its maximum, a missing score is skipped (a recorded 0 counts),
and category weights are not renormalised when a category has no score.

Everything here is expressed as aggregations rather than per-group Python or
windows, so each step is combined map-side before its shuffle and a hot course,
student or category never lands whole in one task. Only :func:`ranked_scores`,
whose output is the rank itself, uses a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markbook.functions.numeric import mean_half_up, pct_ratio, round_half_up, weighted
from markbook.sources.book import Book, unique_scores, within
from markbook.sources.store import stage

GRADE = "decimal(10,2)"


def scored_rows(book: Book, assignments: DataFrame | None = None, by: str = "student_id") -> DataFrame:
    """Unique score rows with the course, category and maximum of their assignment.

    ``assignments`` limits the assignments, or adds columns to them, before the scores are joined. Rows are dealt out
    by assignment for that join, and then ``by`` student or assignment, so that what follows can group them where they are.

    A score belongs to its assignment's course and category whatever its own
    ``course_id``; enrollment is not checked. ``pct`` is the score ratio in percent.
    """
    if assignments is None and book.scored is not None:
        return book.scored.withColumn("pct", pct_ratio("score", "max_points"))
    scores = unique_scores(book.scores.select("score_id", "assignment_id", "student_id", "score"), "assignment_id")
    if assignments is None:
        assignments = book.assignments.select("assignment_id", "course_id", "category_id", "max_points")
    rows = scores.join(assignments, "assignment_id")
    placed = rows if by == "assignment_id" else rows.repartition(by)
    return placed.withColumn("pct", pct_ratio("score", "max_points"))


def weight_gate(book: Book) -> DataFrame:
    """Courses of ``categories`` with at least one category and weights totalling exactly 100.00."""
    totals = book.categories.groupBy("course_id").agg(F.sum("weight_percentage").alias("total"))
    return totals.where(F.col("total") == F.lit(100).cast("decimal(5,2)")).select("course_id")


def _category_stats(book: Book) -> DataFrame:
    """Per (course, student, category): row count, non-null ratio count, sum and minimum of ratios."""
    return _statistics(scored_rows(book))


def _statistics(rows: DataFrame, *more: str) -> DataFrame:
    """The statistics of :func:`_category_stats`; ``more`` columns depend on the category and are kept."""
    return rows.groupBy("course_id", "student_id", "category_id", *more).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("pct").alias("n_scored"),
        F.sum("pct").alias("pct_sum"),
        F.min("pct").alias("pct_min"),
    )


def _mean(total: Column, count: Column) -> Column:
    return F.when(count > 0, total / count)


def _average() -> Column:
    return _mean(F.col("pct_sum"), F.col("n_scored"))


def _average_after_drop() -> Column:
    """Mean ratio after dropping the first row in (ratio, nulls first) order, keeping a sole row.

    With a null ratio in the group the dropped row is a null one and the mean of
    the non-null ratios is unchanged; otherwise the minimum ratio is removed once,
    even when several rows tie for it.
    """
    n, n_scored, total, low = F.col("n"), F.col("n_scored"), F.col("pct_sum"), F.col("pct_min")
    return (
        F.when(n == 1, total)
        .when(n_scored < n, _mean(total, n_scored))
        .otherwise(_mean(total - low, n_scored - 1))
    )


def category_averages(book: Book) -> DataFrame:
    """Each student's mean score ratio (percent) per category; no weight gate."""
    return _category_stats(book).select(
        "course_id", "student_id", "category_id", _average().cast("double").alias("category_average")
    )


def category_averages_drop_lowest(book: Book) -> DataFrame:
    """Each student's category average after dropping the single lowest score."""
    return _category_stats(book).select(
        "course_id",
        "student_id",
        "category_id",
        _average_after_drop().cast("double").alias("category_average_after_drop"),
    )


def ranked_scores(book: Book) -> DataFrame:
    """Rank each student's scores within a category from the lowest ratio up.

    Ties are broken by assignment_id then score_id; ``assignment_count`` counts
    every row of the group, null ratios included.
    """
    rows = scored_rows(book)
    group = ["course_id", "student_id", "category_id"]
    ordered = Window.partitionBy(*group).orderBy(
        F.col("pct").asc_nulls_first(), F.col("assignment_id"), F.col("score_id")
    )
    return rows.select(
        *group,
        "assignment_id",
        "score_id",
        "score",
        "max_points",
        F.row_number().over(ordered).alias("score_rank"),
        F.count(F.lit(1)).over(Window.partitionBy(*group)).alias("assignment_count"),
    )


def _weighted(book: Book, averages: dict[str, Column], *totals: str) -> DataFrame:
    """Roll category averages up to grades per (course, student) of a gated course, one column per average.

    All grades share one category aggregation and one roll-up, so asking for
    several costs one pass over the scores. The gate and the weights are joined to the
    assignments, a small table, so the scores take part in one join only; scores stored for grading take part in none.
    """
    if book.scored is not None:
        return _roll_up(_with_weights(book, _category_stats(book)), book.students, averages, *totals)
    weights = book.categories.select("category_id", "weight_percentage")
    assignments = (
        book.assignments.select("assignment_id", "course_id", "category_id", "max_points")
        .join(weight_gate(book), "course_id", "left_semi")
        .join(weights, "category_id", "left")
    )
    return _roll_up(_statistics(scored_rows(book, assignments), "weight_percentage"), book.students, averages, *totals)


def _with_weights(book: Book, stats: DataFrame) -> DataFrame:
    """Category statistics of the gated courses, with each category's weight."""
    weights = book.categories.select("category_id", "weight_percentage")
    return stats.join(weight_gate(book), "course_id", "left_semi").join(weights, "category_id", "left")


def _roll_up(stats: DataFrame, students: DataFrame, averages: dict[str, Column], *totals: str) -> DataFrame:
    """Grades per (course, student) from category statistics with the category's weight, and the sums of ``totals``."""
    terms = stats.select("*", *[avg.alias(f"_avg_{name}") for name, avg in averages.items()])
    grade = terms.groupBy("course_id", "student_id").agg(
        *[
            F.sum(weighted(F.col(f"_avg_{name}"), F.col("weight_percentage"))).alias(f"_raw_{name}")
            for name in averages
        ],
        *[F.sum(name).alias(name) for name in totals],
    )
    return grade.join(students.select("student_id", "first_name", "last_name"), "student_id").select(
        "course_id", "student_id", "first_name", "last_name", *totals,
        *[round_half_up(f"_raw_{name}").cast(GRADE).alias(name) for name in averages],
    )


def category_sums(book: Book) -> DataFrame:
    """What final grades are made of: per (course, student, category) the scores ``n``, those with a ratio ``n_scored``, and their ``pct_sum``."""
    return _category_stats(book).select("course_id", "student_id", "category_id", "n", "n_scored", "pct_sum")


def grades_of_sums(book: Book, sums: DataFrame, *totals: str, **others: str) -> DataFrame:
    """The final grades that :func:`final_grades` gives, from the sums of the scores; ``book.scores`` is not read.

    ``others`` may name more grades, each with the column of ratio sums that it is made of, and ``totals`` numbers to add up beside them.
    """
    ratios = {"final_grade": "pct_sum", **others}
    averages = {name: _mean(F.col(column), F.col("n_scored")) for name, column in ratios.items()}
    return _roll_up(_with_weights(book, sums), book.students, averages, *totals)


def final_grades(book: Book) -> DataFrame:
    """Weighted final grade of every student in every course passing the exact-100 weight gate."""
    return _weighted(book, {"final_grade": _average()})


def final_grades_drop_lowest(book: Book) -> DataFrame:
    """Weighted final grade after dropping each category's lowest score."""
    return _weighted(book, {"final_grade_with_drop": _average_after_drop()})


def both_grades(book: Book, *totals: str) -> DataFrame:
    """The plain and the drop-lowest grade of every gated (course, student), from one pass over the scores.

    ``totals`` may name numbers of the category statistics to add up beside them, such as ``n``, the scores.
    """
    return _weighted(book, {"final_grade": _average(), "final_grade_with_drop": _average_after_drop()}, *totals)


def grade_comparison(book: Book) -> DataFrame:
    """Both grades side by side per gated (course, student), with the gain from dropping."""
    return both_grades(book).select(
        "course_id",
        "student_id",
        "final_grade",
        "final_grade_with_drop",
        (F.col("final_grade_with_drop") - F.col("final_grade")).cast("decimal(11,2)").alias("gain"),
    )


def grade_statement(book: Book) -> DataFrame:
    """What each category adds to each final grade: one row per graded (course, student) and category.

    Lists every category of the course, scored or not, and any other category that the student's scores in the
    course belong to. The contributions of a pair add up to its final grade. The statistics of the scores are written
    once, since the listed categories and their numbers both come from them.
    """
    keys = ["course_id", "student_id", "category_id"]
    rows = scored_rows(book).join(weight_gate(book), "course_id", "left_semi").join(
        book.students.select("student_id"), "student_id", "left_semi"
    )
    stats = rows.groupBy(*keys).agg(
        F.count_distinct(F.when(F.col("pct").isNotNull(), F.col("assignment_id"))).alias("scored_assignments"),
        _mean(F.sum("pct"), F.count("pct")).alias("_average"),
    )
    stats = stage(stats, "category-statistics")
    pairs = stats.select("course_id", "student_id").distinct()
    of_course = pairs.join(book.categories.select("course_id", "category_id"), "course_id").select(*keys)
    named = book.categories.select("category_id", "category_name", "weight_percentage")
    listed = of_course.unionByName(stats.select(*keys)).distinct().join(named, "category_id")
    part = F.col("_average") * F.col("weight_percentage") / F.lit(100)
    return listed.join(stats, keys, "left").select(
        *keys,
        "category_name",
        "weight_percentage",
        F.coalesce("scored_assignments", F.lit(0)).cast("bigint").alias("scored_assignments"),
        F.col("_average").cast("double").alias("category_average"),
        F.coalesce(part.cast("double"), F.lit(0.0)).alias("contribution"),
    )


def reweighting_impact(book: Book, new_categories: DataFrame, courses: DataFrame) -> DataFrame:
    """Final grades of ``courses`` before and after their categories get the weights of ``new_categories``."""
    pair = ["course_id", "student_id"]
    scope = within(book, courses=courses)
    before = final_grades(scope).select(*pair, F.col("final_grade").alias("grade_before"))
    after = final_grades(scope.with_tables(categories=new_categories)).select(*pair, F.col("final_grade").alias("grade_after"))
    change = (F.col("grade_after") - F.col("grade_before")).cast(GRADE)
    return after.join(before, pair, "left").select(*pair, "grade_before", "grade_after", change.alias("grade_change"))


def graded_weight_share(book: Book) -> DataFrame:
    """Per graded (course, student), the weight share carrying a score: the ceiling of the grade."""
    stats = _category_stats(book).join(weight_gate(book), "course_id", "left_semi")
    weights = book.categories.select("category_id", "weight_percentage")
    scored = stats.join(weights, "category_id", "left").withColumn("has_score", F.col("n_scored") > 0)
    return scored.groupBy("course_id", "student_id").agg(
        F.coalesce(
            F.sum(F.when(F.col("has_score"), F.col("weight_percentage"))), F.lit(0).cast("decimal(9,2)")
        ).cast("decimal(9,2)").alias("weighted_share"),
        F.count(F.when(F.col("has_score") & F.col("weight_percentage").isNotNull(), 1)).alias("categories_scored"),
    )


def course_grade_summary(book: Book) -> DataFrame:
    """Per gated course: graded students and the mean, lowest and highest final grade."""
    grades = final_grades(book)
    return grades.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("graded_students"),
        mean_half_up("final_grade").cast(GRADE).alias("mean_grade"),
        F.min("final_grade").alias("min_grade"),
        F.max("final_grade").alias("max_grade"),
    )


def approx_grade_quantiles(book: Book, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the final grades of each gated course.

    ``percentile_approx`` keeps a bounded sketch per course, merged map-side, so
    a large course costs no more memory than a small one.
    """
    grades = final_grades(book).where(F.col("final_grade").isNotNull())
    value = F.col("final_grade").cast("double")
    return grades.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, 0.5, accuracy).alias("p50"),
        F.percentile_approx(value, 0.9, accuracy).alias("p90"),
    )


def reachable_grades(book: Book) -> DataFrame:
    """The lowest and the highest final grade that each enrolled student can still end with.

    Open work counts as 0 or as full marks. How much of it a category holds is the number of its assignments less those scored, so no
    table of all students and assignments is made, only one of students and categories.
    """
    pair, keys = ["course_id", "student_id"], ["course_id", "student_id", "category_id"]
    real = F.col("max_points") != 0  # other assignments have no ratio, whatever the score
    # An assignment may have several scores of a student, so they are added up by assignment first.
    each = scored_rows(book).groupBy(*keys, "assignment_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("pct").alias("n_scored"), F.sum("pct").alias("pct_sum"), F.count("score").alias("recorded")
    )
    scored = each.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("n", "n_scored", "pct_sum")),
        F.count(F.when(F.col("recorded") > 0, 1)).alias("done"),
        F.count(F.when(F.col("n_scored") > 0, 1)).alias("done_real"),
    )
    work = book.assignments.groupBy("course_id", "category_id").agg(F.count(F.lit(1)).alias("work"), F.count(F.when(real, 1)).alias("work_real"))
    offered = book.courses.select("course_id").distinct().withColumn("offered", F.lit(True))
    enrolled = book.enrollments.select(*pair).distinct().join(weight_gate(book), "course_id", "left_semi").join(offered, "course_id", "left")
    grid = enrolled.join(work, "course_id").join(scored, keys, "left")

    def missing(all_of: str, done: str) -> Column:
        return F.when(F.col("offered"), F.col(all_of) - F.coalesce(done, F.lit(0))).otherwise(0)

    open_ = grid.withColumns({"open_assignments": missing("work", "done"), "open_real": missing("work_real", "done_real")})
    weights = book.categories.select("category_id", "weight_percentage")
    stats = open_.where("n > 0 or open_assignments > 0").join(weights, "category_id", "left")
    total, count = F.coalesce("pct_sum", F.lit(0).cast("decimal(38,24)")), F.coalesce("n_scored", F.lit(0)) + F.col("open_real")
    averages = {
        "final_grade": _average(),
        "lowest_grade": _mean(total, count),
        "highest_grade": _mean(total + (F.col("open_real") * F.lit(100)).cast("decimal(13,0)"), count),
    }
    return _roll_up(stats, book.students, averages, "open_assignments").select(*pair, "open_assignments", *averages)
