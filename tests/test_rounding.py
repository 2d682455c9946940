"""Means and grades are rounded once, from exact values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from markbook.functions.numeric import mean_half_up
from markbook.operators import grades
from markbook.sources.book import empty_book
from markbook.sources.schema import SCHEMAS


def test_mean_just_below_half_a_cent(spark):
    """20,001 scores with a mean of 10.00499975, and ties of both signs."""
    high = spark.range(10_000).select(F.lit("near").alias("k"), F.lit("10.01").cast("decimal(7,2)").alias("v"))
    low = spark.range(10_001).select(F.lit("near").alias("k"), F.lit("10.00").cast("decimal(7,2)").alias("v"))
    ties = [("up", "0.01"), ("up", "0.02"), ("down", "-0.01"), ("down", "-0.02"), ("none", None)]
    few = spark.createDataFrame(ties, "k string, v string").select("k", F.col("v").cast("decimal(7,2)"))
    rows = high.unionByName(low).unionByName(few).groupBy("k").agg(mean_half_up("v").alias("m")).collect()
    assert {row.k: row.m for row in rows} == {"near": Decimal("10.00"), "up": Decimal("0.02"), "down": Decimal("-0.02"), "none": None}


@pytest.mark.parametrize(
    ("scores", "maxima", "grade"),
    [
        ([30, 64, 65], [83, 89, 97], "58.35"),  # 58.35499998
        ([80, 78, 74, 3, 53, 74, 2], [83, 89, 97, 101, 103, 107, 109], "55.10"),  # 55.1049999999999997
        ([1, 1, 1], [3, 3, 3], "33.33"),
        ([1, 2, 1, 197], [3, 3, 100, 200], "49.88"),  # 49.875, a tie made of repeating fractions
        ([99999, 0], ["0.01", 7], "499995000.00"),
    ],
)
def test_grades_around_half_a_cent(spark, scores, maxima, grade):
    rows = {
        "students": [(1, "Ana", "Test", "ana@school.example")],
        "categories": [(1, 1, "All", Decimal("100.00"))],
        "assignments": [(i, 1, 1, f"Work {i}", Decimal(most), None) for i, most in enumerate(maxima)],
        "scores": [(i, i, 1, 1, Decimal(score)) for i, score in enumerate(scores)],
    }
    book = empty_book(spark).with_tables(**{name: spark.createDataFrame(own, SCHEMAS[name]) for name, own in rows.items()})
    found = grades.grade_comparison(book) if len(grade) < 7 else grades.category_averages(book).withColumn("final_grade", F.col("category_average").cast("decimal(12,2)"))
    assert [row.final_grade for row in found.collect()] == [Decimal(grade)]
