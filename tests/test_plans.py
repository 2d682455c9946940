"""Plan shape: no Python evaluation and no Cartesian or nested-loop joins in any job."""

import pytest

from markbook.operators import changes, grades
from markbook.sources.book import read_book, read_table
from tests.jobs import JOBS

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_is_jvm_only(spark, sf0001, name):
    df = JOBS[name](spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_grades_read_only_needed_columns(spark, sf0001):
    plan = JOBS["final_grades"](spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<score_id:bigint,assignment_id:bigint,student_id:bigint,score:decimal(7,2)>" in plan
    assert "email" not in plan


def test_copies_of_scores_collapse_after_the_only_shuffle(spark, sf0001):
    plan = grades.final_grades_drop_lowest(read_book(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    scan = next(at for at, line in enumerate(lines) if "score_id:bigint" in line)
    shuffle = next(at for at in range(scan, 0, -1) if " Exchange " in lines[at])
    assert not [line for line in lines[shuffle:scan] if "Aggregate" in line], plan
    assert plan.count("Exchange hashpartitioning(student_id") == 1, plan


def test_adjusted_scores_are_computed_once(spark, sf0001):
    book = read_book(spark, sf0001)
    change = changes.apply_point_adjustments(book, read_table(spark, sf0001, "point_adjustments"))
    for rows in (change.rows, change.table):
        assert not [path for path in rows.inputFiles() if path.endswith("/scores.parquet")]


def test_category_statistics_are_computed_once(spark, sf0001):
    statement = grades.grade_statement(read_book(spark, sf0001))
    assert not [path for path in statement.inputFiles() if path.endswith("/scores.parquet")]
