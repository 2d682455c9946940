"""Limits of letter grades, bonuses and repaired weights at their edges."""

from decimal import Decimal

import pytest

from markbook.operators import standings
from markbook.operators.stats import bonus_for_target_mean
from markbook.operators.weights import repair_weights
from markbook.sources.book import empty_book
from markbook.sources.schema import SCHEMAS

GRADES = "course_id long, student_id long, final_grade decimal(10,2)"


def test_limits_close_together_and_in_any_order(spark):
    values = ["89.49", "89.50", "89.99", "90.00", "90.50", "90.51", "0.00", "12345.00", None]
    grades = spark.createDataFrame([(1, i, value and Decimal(value)) for i, value in enumerate(values)] + [(2, 1, None)], GRADES)
    letters = {"A": "90.00", "A-": "89.60", "F": "0"}
    reports = [standings.grade_cutoff_report(grades, dict(order)).collect() for order in (letters.items(), reversed(letters.items()))]
    assert sorted(reports[0]) == sorted(reports[1])
    assert {row.letter: (row.graded_students, row.just_below, row.just_above) for row in reports[0]} == {"A": (8, 2, 2), "A-": (8, 2, 2), "F": (8, 0, 1)}
    below_zero = spark.createDataFrame([(1, 1, Decimal("-0.10"))], GRADES)
    assert standings.grade_cutoff_report(below_zero, {"F": "0.10"}, reach="0.30").first().just_below == 1
    exact = standings.grade_cutoff_report(grades, {"A": "90"}, reach="0").collect()
    assert [(row.just_below, row.just_above) for row in exact] == [(0, 1)]


def test_ranks_of_equal_grades(spark):
    grades = spark.createDataFrame([(1, i, value and Decimal(value)) for i, value in enumerate(["70", "90", "80", "80", None])], GRADES)
    assert {row.student_id: (row.class_rank, row.class_size) for row in standings.class_ranks(grades).collect()} == {1: (1, 4), 2: (2, 4), 3: (2, 4), 0: (4, 4)}


@pytest.mark.parametrize("target", ["80", "100", "33.33", "0.01"])
def test_bonus_is_the_smallest_that_reaches_the_target(spark, target):
    scores = [["50", "100", "0", "99.99"], ["120", "-5", "3"], ["7"], [None]]
    rows = {
        "assignments": [(i, 1, 1, f"Work {i}", Decimal(100), None) for i in range(len(scores))],
        "scores": [(10 * i + k, i, k, 1, value and Decimal(value)) for i, own in enumerate(scores) for k, value in enumerate(own)],
    }
    book = empty_book(spark).with_tables(**{name: spark.createDataFrame(own, SCHEMAS[name]) for name, own in rows.items()})
    found = {row.assignment_id: row for row in bonus_for_target_mean(book, target).collect()}
    assert set(found) == {0, 1, 2}
    for i, row in found.items():

        def total(bonus):
            return sum(min(Decimal(value) + bonus, Decimal(100)) for value in scores[i])

        needed = Decimal(target) * len(scores[i])
        assert total(row.bonus) >= needed
        assert row.bonus == 0 or total(row.bonus - Decimal("0.01")) < needed
        assert abs(row.mean_after - total(row.bonus) / len(scores[i])) <= Decimal("0.005")


def test_impossible_target_is_an_error(spark):
    with pytest.raises(ValueError, match="target"):
        bonus_for_target_mean(empty_book(spark), "100.5")


def test_weights_beyond_repair_are_reported(spark):
    stored = [(1, 1, "A", "33"), (2, 1, "B", "33"), (3, 1, "C", "33"), (4, 2, "A", "0"), (5, 3, "A", "-1"), (6, 3, "B", "5"), (7, 4, "A", "100")]
    categories = spark.createDataFrame([(*row, Decimal(weight)) for *row, weight in stored], SCHEMAS["categories"])
    change = repair_weights(categories, spark.createDataFrame([], SCHEMAS["weight_changes"]))
    assert {row.category_id: str(row.repaired_weight) for row in change.rows.collect()} == {1: "33.34", 2: "33.33", 3: "33.33"}
    assert {(row.row_key, row.rule) for row in change.refused.collect()} == {("2", "weights_total_0"), ("3", "chk_category_weight")}
    assert {row.category_id: str(row.weight_percentage) for row in change.table.collect()}[7] == "100.00"
