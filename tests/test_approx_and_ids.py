"""Approximate statistics within their allowed error, and id numbering independent of partitioning."""

from collections import defaultdict

from pyspark.sql import functions as F

from markbook.functions.ids import sequence_ids
from markbook.plans import changing, grading, reporting
from tests import brute


def _rank_ok(values, q, reported):
    """The reported value equals some x_r whose rank r is within 0.01 n + 1 of q n."""
    xs = sorted(values)
    n = len(xs)
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in range(1, n + 1) if abs(xs[r - 1] - reported) < 1e-9)


def test_score_quantiles_within_rank_error(spark, sf001):
    assignments = {a["assignment_id"]: a["max_points"] for a in brute.rows(sf001, "assignments")}
    values = defaultdict(list)
    for s in brute.unique_by(brute.rows(sf001, "scores"), "score_id"):
        m = assignments.get(s["assignment_id"])
        if s["score"] is not None and m is not None and m > 0:
            values[s["assignment_id"]].append(float(s["score"] * 100 / m))
    got = reporting.approx_score_quantiles(spark, sf001).collect()
    assert {r.assignment_id for r in got} == set(values)
    for r in got:
        xs = values[r.assignment_id]
        assert r.n == len(xs)
        assert r.p25 <= r.p50 <= r.p75
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(xs, q, v)


def test_grade_quantiles_within_rank_error(spark, sf001):
    grades = defaultdict(list)
    for r in grading.final_grades(spark, sf001).where(F.col("final_grade").isNotNull()).collect():
        grades[r.course_id].append(float(r.final_grade))
    for r in grading.approx_grade_quantiles(spark, sf001).collect():
        xs = grades[r.course_id]
        assert r.n == len(xs) and r.p50 <= r.p90
        assert _rank_ok(xs, 0.5, r.p50) and _rank_ok(xs, 0.9, r.p90)


def test_distinct_scorers_within_five_percent(spark, sf001):
    assignments = {a["assignment_id"]: a["course_id"] for a in brute.rows(sf001, "assignments")}
    departments = {c["course_id"]: c["department"].strip().upper() for c in brute.rows(sf001, "courses")}
    exact = defaultdict(set)
    for s in brute.rows(sf001, "scores"):
        course = assignments.get(s["assignment_id"])
        if s["score"] is not None and course in departments:
            exact[departments[course]].add(s["student_id"])
    got = {r.department: r.students for r in reporting.approx_distinct_scorers(spark, sf001).collect()}
    assert set(got) == set(exact)
    for dept, students in exact.items():
        assert abs(got[dept] - len(students)) <= 0.05 * len(students)


def test_sequence_ids_ignore_partitioning(spark):
    # made-up keys with a hot leading value, numbered under two different input partitionings
    rows = [(k % 3 if k % 4 else 0, k) for k in range(1, 400)]
    df = spark.createDataFrame(rows, "course_id long, request_id long")
    one = {r.request_id: r.new_id for r in sequence_ids(df.coalesce(1), ["course_id", "request_id"], 50,
                                                         "new_id").collect()}
    many = {r.request_id: r.new_id for r in sequence_ids(df.repartition(7), ["course_id", "request_id"], 50,
                                                          "new_id").collect()}
    assert one == many
    expected = {rid: 51 + i for i, (_, rid) in enumerate(sorted(rows))}
    assert one == expected


def test_assign_ids_contiguous_above_max(spark, sf001):
    top = max(a["assignment_id"] for a in brute.rows(sf001, "assignments"))
    ids = sorted(r.assignment_id for r in changing.assign_ids(spark, sf001).collect())
    assert ids == list(range(top + 1, top + 1 + len(brute.rows(sf001, "new_assignments"))))
