"""Declared schemas and rules of the grading book.

Every table has a fixed Spark schema; nothing is inferred. Ids are 64-bit,
points and weights are exact decimals. The text limits and required columns
are the book's declared constraints; Spark enforces none of them, so the
integrity checks in :mod:`markbook.operators.checks` test them as data.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
WEIGHT = T.DecimalType(5, 2)
POINTS = T.DecimalType(7, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "students": _struct(("student_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S)),
    "courses": _struct(
        ("course_id", _L), ("department", _S), ("course_number", _S), ("course_name", _S),
        ("semester", _S), ("year", T.IntegerType()),
    ),
    "enrollments": _struct(("enrollment_id", _L), ("student_id", _L), ("course_id", _L)),
    "categories": _struct(
        ("category_id", _L), ("course_id", _L), ("category_name", _S), ("weight_percentage", WEIGHT),
    ),
    "assignments": _struct(
        ("assignment_id", _L), ("course_id", _L), ("category_id", _L), ("assignment_name", _S),
        ("max_points", POINTS), ("due_date", T.DateType()),
    ),
    "scores": _struct(
        ("score_id", _L), ("assignment_id", _L), ("student_id", _L), ("course_id", _L), ("score", POINTS),
    ),
    # Feeds and change sets consumed by the bulk-change and streaming jobs.
    "score_submissions": _struct(
        ("submission_id", _L), ("assignment_id", _L), ("student_id", _L), ("course_id", _L),
        ("score", POINTS), ("submitted_at", T.TimestampType()), ("recorded_at", T.TimestampType()),
    ),
    "enrollment_requests": _struct(
        ("request_id", _L), ("student_id", _L), ("course_id", _L), ("requested_at", T.TimestampType()),
    ),
    "withdrawal_requests": _struct(
        ("request_id", _L), ("student_id", _L), ("course_id", _L), ("requested_at", T.TimestampType()),
    ),
    "category_requests": _struct(
        ("request_id", _L), ("course_id", _L), ("category_name", _S), ("weight_percentage", WEIGHT),
    ),
    "weight_changes": _struct(
        ("change_id", _L), ("course_id", _L), ("category_id", _L), ("category_name", _S),
        ("new_weight_percentage", WEIGHT),
    ),
    "point_adjustments": _struct(
        ("adjustment_id", _L), ("assignment_id", _L), ("points", POINTS), ("last_name_contains", _S),
        ("requested_at", T.TimestampType()),
    ),
    "new_assignments": _struct(
        ("request_id", _L), ("course_id", _L), ("category_id", _L), ("assignment_name", _S),
        ("max_points", POINTS), ("due_date", _S),
    ),
}

# The six tables of the book, in load order (parents before children).
BOOK_TABLES: tuple[str, ...] = ("students", "courses", "enrollments", "categories", "assignments", "scores")

# Primary key of every table: its first column.
PRIMARY_KEY: dict[str, str] = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# Declared text limits in characters (VARCHAR lengths of the book's schema).
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "students": {"first_name": 50, "last_name": 50, "email": 100},
    "courses": {"department": 10, "course_number": 10, "course_name": 100, "semester": 20},
    "categories": {"category_name": 50},
    "assignments": {"assignment_name": 100},
}

# Every column of the book is required except assignments.due_date.
NULLABLE: dict[str, frozenset[str]] = {"assignments": frozenset({"due_date"})}


def required_columns(table: str) -> list[str]:
    """Columns of a book table that may not be null."""
    optional = NULLABLE.get(table, frozenset())
    return [f.name for f in SCHEMAS[table].fields if f.name not in optional]


# Unique keys of the book: rule name -> (table, key columns, text columns compared
# ignoring case and accents).
UNIQUE_KEYS: dict[str, tuple[str, tuple[str, ...]]] = {
    "uq_student_email": ("students", ("email",)),
    "uq_course_offering": ("courses", ("department", "course_number", "semester", "year")),
    "uq_enrollment": ("enrollments", ("student_id", "course_id")),
    "uq_course_category_name": ("categories", ("course_id", "category_name")),
    "uq_assignment_name_in_course": ("assignments", ("course_id", "assignment_name")),
    "uq_student_assignment": ("scores", ("student_id", "assignment_id")),
}

# Default maximum points of an assignment when a request omits it.
DEFAULT_MAX_POINTS = "100.00"
