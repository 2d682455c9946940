"""The exact-100 weight gate names every course that it refuses."""

import os
from decimal import Decimal

import pytest

from markbook.operators import checks
from markbook.operators.checks import IntegrityError, require_weights_100
from markbook.plans import grading
from markbook.session import new_folder
from markbook.sources.book import empty_book, read_book
from markbook.sources.schema import SCHEMAS


def _failing(spark, count):
    courses = [(i, "CS", str(i), "Course", "Fall", 2025) for i in range(count)]
    categories = [(i, i, "Exams", Decimal("99.99")) for i in range(0, count, 2)]
    tables = {"courses": courses, "categories": categories}
    return empty_book(spark).with_tables(**{name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in tables.items()})


def test_every_failing_course_is_named(spark, monkeypatch):
    with pytest.raises(IntegrityError) as error:
        require_weights_100(_failing(spark, 45))
    assert {course for course, _ in error.value.sample} == set(range(45))
    monkeypatch.setattr(checks, "NAMED_COURSES", 10)
    with pytest.raises(IntegrityError, match="^45 courses .* listed in ") as error:
        require_weights_100(_failing(spark, 45))
    path = str(error.value).split("listed in ")[1].split(":  ")[0].removesuffix(": []")
    assert spark.read.parquet(path).count() == 45


@pytest.mark.parametrize("job", [grading.final_grades, grading.final_grades_drop_lowest])
def test_grading_reports_refused_courses(spark, sf001, job):
    out = new_folder(spark, "test-grades")
    graded = {row.course_id for row in job(spark, sf001, out=out).select("course_id").distinct().collect()}
    refused = {row.course_id: row.rule for row in spark.read.parquet(os.path.join(out, "refused_courses.parquet")).collect()}
    assert refused and not graded & set(refused)
    totals = checks.weight_totals(read_book(spark, sf001)).where("status <> 'ok'").collect()
    assert refused == {row.course_id: row.status for row in totals}
