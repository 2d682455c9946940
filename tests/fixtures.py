"""Small books built in the tests: the sample book of the grading tasks and an edge-case book."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from markbook.sources.book import Book
from markbook.sources.schema import SCHEMAS


def frame(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[table])


def D(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


NAMES = [
    ("Alice", "Anderson"), ("Brian", "Brown"), ("Carla", "Quinn"), ("David", "Diaz"), ("Evelyn", "Edwards"),
    ("Farah", "Qureshi"), ("Grace", "Green"), ("Henry", "Hall"), ("Iris", "Iverson"), ("Jason", "Jones"),
]
COURSE_STUDENTS = {1: [1, 2, 3, 4, 5, 6, 7], 2: [8, 9, 10], 3: [1, 3, 5, 7]}
CATEGORIES = [
    (1, 1, "Participation", 10), (2, 1, "Homework", 20), (3, 1, "Tests", 50), (4, 1, "Projects", 20),
    (5, 2, "Homework", 30), (6, 2, "Tests", 40), (7, 2, "Projects", 30),
    (8, 3, "Homework", 35), (9, 3, "Quizzes", 25), (10, 3, "Exams", 40),
]
# (assignment_id, course_id, category_id, name, due date, scores in the course's student order)
ASSIGNMENTS = [
    (1, 1, 1, "Participation Week 1", "2025-09-05", [95, 88, 100, 84, 92, 97, 89]),
    (2, 1, 1, "Participation Week 2", "2025-09-12", [96, 90, 98, 86, 94, 99, 91]),
    (3, 1, 2, "Homework 1", "2025-09-15", [87, 76, 94, 83, 90, 88, 79]),
    (4, 1, 2, "Homework 2", "2025-09-22", [93, 81, 97, 78, 88, 92, 85]),
    (5, 1, 2, "Homework 3", "2025-09-29", [84, 74, 96, 82, 87, 91, 80]),
    (6, 1, 3, "Test 1", "2025-10-10", [91, 68, 98, 85, 93, 89, 77]),
    (7, 1, 3, "Test 2", "2025-11-07", [89, 72, 95, 80, 90, 86, 75]),
    (8, 1, 4, "Project 1", "2025-10-25", [94, 82, 99, 88, 91, 93, 84]),
    (9, 1, 4, "Project 2", "2025-11-20", [97, 85, 100, 87, 94, 98, 86]),
    (10, 2, 5, "DS Homework 1", "2026-02-10", [88, 91, 84]),
    (11, 2, 6, "DS Test 1", "2026-03-01", [79, 93, 81]),
    (12, 2, 7, "DS Project", "2026-04-10", [90, 95, 87]),
    (13, 3, 8, "DM Homework 1", "2025-09-18", [92, 96, 89, 85]),
    (14, 3, 9, "DM Quiz 1", "2025-09-25", [88, 94, 91, 83]),
    (15, 3, 10, "DM Midterm", "2025-10-30", [90, 97, 93, 86]),
]


def sample_book(spark: SparkSession) -> Book:
    """The ten-student, three-course sample book (136 rows)."""
    students = [(i + 1, f, l, f"{f.lower()}.{l.lower()}@example.edu") for i, (f, l) in enumerate(NAMES)]
    courses = [
        (1, "CS", "101", "Introduction to Databases", "Fall", 2025),
        (2, "CS", "240", "Data Structures", "Spring", 2026),
        (3, "MATH", "201", "Discrete Mathematics", "Fall", 2025),
    ]
    enrollments, eid = [], 0
    for course, members in COURSE_STUDENTS.items():
        for s in members:
            eid += 1
            enrollments.append((eid, s, course))
    categories = [(i, c, n, D(w)) for i, c, n, w in CATEGORIES]
    assignments = [(i, c, k, n, D(100), dt.date.fromisoformat(d)) for i, c, k, n, d, _ in ASSIGNMENTS]
    scores, sid = [], 0
    for aid, course, _, _, _, points in ASSIGNMENTS:
        for student, p in zip(COURSE_STUDENTS[course], points):
            sid += 1
            scores.append((sid, aid, student, course, D(p)))
    return Book(
        students=frame(spark, "students", students),
        courses=frame(spark, "courses", courses),
        enrollments=frame(spark, "enrollments", enrollments),
        categories=frame(spark, "categories", categories),
        assignments=frame(spark, "assignments", assignments),
        scores=frame(spark, "scores", scores),
    )


def edge_book(spark: SparkSession) -> Book:
    """One course with categories A (60) and B (40) and awkward scores, plus a 15/85 course with a rounding tie.

    Student 3 has no score; student 4 has only B scores, one of them 0.
    """
    students = [
        (1, "Ana", "Marquez", "ana@example.edu"),
        (2, "Bea", "Núñez", "bea@example.edu"),
        (3, "Cy", "de Luca", "cy@example.edu"),
        (4, "Di", "Évora", "di@example.edu"),
        (5, "Ed", "Lee", "ed@example.edu"),
    ]
    courses = [(1, "CS", "300", "Edges", "Fall", 2025), (2, "CS", "301", "Ties", "Fall", 2025),
               (3, "CS", "302", "Empty", "Fall", 2025)]
    enrollments = [(1, 1, 1), (2, 2, 1), (3, 3, 1), (4, 4, 1), (5, 5, 2)]
    categories = [(1, 1, "A", D(60)), (2, 1, "B", D(40)), (3, 2, "Small", D(15)), (4, 2, "Large", D(85))]
    assignments = [
        (101, 1, 1, "A1", D(10), None), (102, 1, 1, "A2", D(200), None), (103, 1, 1, "A3", D(50), None),
        (104, 1, 2, "B1", D(100), None), (105, 1, 2, "B2", D(100), None),
        (201, 2, 3, "S1", D(30), None), (202, 2, 4, "L1", D(100), None),
    ]
    scores = [
        (1, 101, 1, 1, D(9)), (2, 102, 1, 1, D(100)), (3, 103, 1, 1, D(40)), (4, 104, 1, 1, D(70)),
        (5, 101, 2, 1, D(10)), (6, 102, 2, 1, D(200)), (7, 103, 2, 1, D(50)),
        (8, 104, 4, 1, D(0)), (9, 105, 4, 1, D(100)),
        (10, 201, 5, 2, D(1)), (11, 202, 5, 2, D("0.5")),
    ]
    return Book(
        students=frame(spark, "students", students),
        courses=frame(spark, "courses", courses),
        enrollments=frame(spark, "enrollments", enrollments),
        categories=frame(spark, "categories", categories),
        assignments=frame(spark, "assignments", assignments),
        scores=frame(spark, "scores", scores),
    )
