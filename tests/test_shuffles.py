"""Steps over all scores move them no more often, and hold no more of them in memory, than they need to."""

import re

from pyspark.sql import functions as F

from markbook.operators import changes, grades, loading, penalties, rechecks
from markbook.sources.book import read_book, unique_scores
from markbook.streaming.submissions import placed_scores


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reachable_grades_do_not_multiply_scores(spark, sf0001):
    assert "Expand" not in _plan(grades.reachable_grades(read_book(spark, sf0001)))


def test_copies_are_dropped_without_a_hash_table(spark):
    scores = spark.createDataFrame([(1, 5, 7), (1, 5, 7), (2, 5, 7), (None, 5, 7), (None, 5, 7)], "score_id long, student_id long, assignment_id long")
    for by in ("student_id", "assignment_id", "score_id"):
        once = unique_scores(scores, by)
        assert sorted(once.collect(), key=str) == sorted(scores.distinct().collect(), key=str)
        assert "Aggregate" not in _plan(once)


def test_scores_and_submissions_meet_in_one_shuffle(spark):
    pair = "student_id long, assignment_id long, course_id long, score decimal(7,2)"
    stored = spark.createDataFrame([], f"score_id long, {pair}")
    winners = spark.createDataFrame([], f"{pair}, submission_id long")
    assert _plan(placed_scores(stored.union(stored), winners.union(winners))).count("Exchange") == 1


def test_few_shared_keys_do_not_shuffle_all_rows(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 20_000)
    try:
        rows = spark.range(5000).select(F.greatest("id", F.lit(2)).alias("score_id"))
        found = loading._with_contested(rows, "score_id", [("pk_scores", ["score_id"])])
        assert "SortMergeJoin" not in _plan(found)
        assert found.where("_contested").count() == 3
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_scores_are_not_repeated_for_each_adjustment(spark, sf0001):
    """Forty scores with twenty adjustments, half of them for some last names only: both grow by themselves, not by each other."""
    students = spark.range(40).selectExpr("id AS student_id", "'A' AS first_name", "IF(id % 2 = 0, 'Quist', 'Berg') AS last_name", "'' AS email")
    scores = spark.range(40).selectExpr("id AS score_id", "7L AS assignment_id", "id AS student_id", "1L AS course_id", "CAST(id AS decimal(7,2)) AS score")
    assignments = spark.sql("SELECT 7L AS assignment_id, 1L AS course_id, 1L AS category_id, 'a' AS assignment_name, CAST(50 AS decimal(7,2)) AS max_points, NULL AS due_date")
    book = read_book(spark, sf0001).with_tables(students=students, scores=scores, assignments=assignments)
    bonus = spark.range(20).selectExpr("id AS adjustment_id", "7L AS assignment_id", "CAST(id % 3 AS decimal(7,2)) AS points", "IF(id % 2 = 0, 'Q', NULL) AS last_name_contains")
    hit, sums = changes._adjusted_scores(book, bonus)
    assert (hit.count(), sums.count()) == (40, 20 + 10)

    value, expected = {i: i for i in range(40)}, []
    for k in range(20):
        matched = [i for i in value if k % 2 or i % 2 == 0]
        after = {i: min(value[i] + k % 3, 50) for i in matched}
        expected.append((k, len(matched), sum(after[i] != value[i] for i in matched)))
        value |= after
    assert sorted(map(tuple, changes.adjustment_rows_affected(book, bonus).collect())) == expected
    stored = {row.score_id: int(row.score) for row in changes.apply_point_adjustments(book, bonus).table.collect()}
    assert stored == value


def test_changed_scores_are_not_looked_for_in_the_whole_table(spark, sf0001):
    """They are made from the adjusted scores alone; copies of a score stay one row in the table."""
    book = read_book(spark, sf0001)
    bonus = book.assignments.selectExpr("assignment_id AS adjustment_id", "assignment_id", "CAST(1 AS decimal(7,2)) AS points", "CAST(NULL AS string) AS last_name_contains")
    change = changes.apply_point_adjustments(book.with_tables(scores=book.scores.union(book.scores)), bonus)
    assert not set(change.rows.inputFiles()) & set(change.table.inputFiles())
    assert change.table.count() == book.scores.select("score_id").distinct().count()


def test_an_audit_of_some_rows_finds_them_once(spark, sf0001):
    """Once found, neither the chosen scores nor those beside them are looked for in the whole table again."""
    found = rechecks.audit_rows(read_book(spark, sf0001), {"scores": spark.range(1, 9).withColumnRenamed("id", "score_id")})
    assert not [path for path in found.inputFiles() if path.endswith("/scores.parquet")]


def test_penalties_are_added_up_with_the_scores(spark, sf0001):
    """Neither late scores nor sums are written in between."""
    book = read_book(spark, sf0001)
    graded = book.scores.withColumn("submitted_at", F.lit("2030-01-01").cast("timestamp"))
    assert all(path.startswith(f"file://{sf0001}/") for path in penalties.late_penalties(book, graded).inputFiles())
