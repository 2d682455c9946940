"""The audit of a changed book, from the last report and the rows that the changes can affect."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.functions.text import ci, id_text
from markbook.operators import checks
from markbook.sources.book import Book
from markbook.sources.schema import BOOK_TABLES, PRIMARY_KEY, UNIQUE_KEYS
from markbook.sources.store import stage

#: What the rules of other tables' rows read from a table, besides its own rules.
READ_BY_OTHERS = {
    "students": ["student_id"],
    "courses": ["course_id"],
    "enrollments": ["student_id", "course_id"],
    "categories": ["course_id", "category_id"],
    "assignments": ["assignment_id", "course_id", "max_points"],
}
#: Which rows read it: child table, parent table and the columns that lead from one to the other.
REFERENCES = [
    ("enrollments", "students", ["student_id"]),
    ("enrollments", "courses", ["course_id"]),
    ("categories", "courses", ["course_id"]),
    ("assignments", "courses", ["course_id"]),
    ("assignments", "categories", ["course_id", "category_id"]),
    ("scores", "assignments", ["assignment_id", "course_id"]),
    ("scores", "enrollments", ["student_id", "course_id"]),
]
#: The one rule that is reported for a course and not for a row.
BY_COURSE = "weights_exceed_100"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames).distinct()


def _key(df: DataFrame, columns: tuple[str, ...], *more: str) -> DataFrame:
    """The rows that have a unique key, with its columns compared as the key is, and ``more`` columns as they are."""
    kinds = dict(df.dtypes)
    parts = [(ci(c) if kinds[c] == "string" else F.col(c)).alias(f"_{c}") for c in columns]
    return df.select(df.columns[0], *more, *parts).dropna(subset=[f"_{c}" for c in columns])


def touched_rows(before: Book, after: Book, changed: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """For each table, the ids of rows whose faults the changes can affect; tables without such rows are left out.

    These are the changed rows, those that share a unique key with them as it was or as it is, and those that refer to
    a changed row, unless nothing that they read from it is different: new weights, say, touch no assignment.
    """

    def versions(table: str, columns: list[str]) -> list[DataFrame]:
        ids = changed[table].select(PRIMARY_KEY[table])
        return [book.table(table).join(ids, PRIMARY_KEY[table], "left_semi").select(*columns) for book in (before, after)]

    different = {}
    for table, columns in READ_BY_OTHERS.items():
        if table in changed:
            was, now = versions(table, columns)
            rows = stage(_union([was.subtract(now), now.subtract(was)]), "changed-references")
            if not rows.isEmpty():
                different[table] = rows
    touched = {}
    for table in BOOK_TABLES:
        pk, rows = PRIMARY_KEY[table], after.table(table)
        parts = [changed[table].select(pk)] if table in changed else []
        parts += [rows.join(different[parent].select(*by).distinct(), by, "left_semi").select(pk) for child, parent, by in REFERENCES if child == table and parent in different]
        for owner, columns in UNIQUE_KEYS.values():
            if owner == table and table in changed:
                keys = [f"_{c}" for c in columns]
                held = _union([_key(version, columns).select(*keys) for version in versions(table, rows.columns)])
                parts.append(_key(rows, columns).join(held, keys, "left_semi").select(pk))
        if parts:
            touched[table] = stage(_union(parts), "touched-rows")
    return touched


def audit_rows(book: Book, ids: Mapping[str, DataFrame], courses: DataFrame | None = None) -> DataFrame:
    """The rows of :func:`markbook.operators.checks.audit` for the given ids of each table, and for the weight totals of ``courses``."""

    def chosen(table: str) -> DataFrame:
        rows = book.table(table)
        if table not in ids:
            return rows.where(F.lit(False))
        return stage(rows.join(ids[table], PRIMARY_KEY[table], "left_semi").select(*rows.columns), "audited-rows")

    # Several rules read the chosen rows, and those beside them, so both are written once instead of found anew in the whole table.
    part = Book(**{table: chosen(table) for table in BOOK_TABLES})
    frames = [checks.check_primary_keys(part), *checks.row_rules(part, book)]
    sharing = {}
    for table, columns in UNIQUE_KEYS.values():
        if table in ids:  # whether a row shares its key shows only beside the others that have it
            keys = [f"_{c}" for c in columns]
            held = _key(part.table(table), columns).select(*keys).distinct()
            others = _key(book.table(table), columns, *columns).join(held, keys, "left_semi")
            sharing[table] = stage(others.select(PRIMARY_KEY[table], *columns), "rows-sharing-keys")
    found = checks.check_unique_keys(part.with_tables(**sharing))
    wanted = _union([rows.select(F.lit(table).alias("table_name"), id_text(PRIMARY_KEY[table]).alias("row_key")) for table, rows in ids.items()])
    frames.append(found.join(wanted, ["table_name", "row_key"], "left_semi").select(*found.columns))
    if courses is not None:
        frames.append(checks.course_totals_above_100(book.categories.join(courses, "course_id", "left_semi")))
    return checks.distinct_violations(checks.union_all(frames))


def audit_changes(before: Book, after: Book, changed: Mapping[str, DataFrame], report: DataFrame) -> DataFrame:
    """Which faults a change of the book brought in (``new``), which it ``solved``, and which are ``standing``.

    ``changed`` has the ids of all rows that were added, removed or altered, by table; ``report`` is the last audit, that of ``before``.
    Only the rows that the changes can affect are audited again. Returns ``table_name``, ``rule``, ``row_key`` and ``status``; new and
    standing rows together are a full audit of ``after``.
    """
    if not changed:
        return report.select("table_name", "rule", "row_key", F.lit("standing").alias("status"))
    touched = touched_rows(before, after, changed)
    courses = None
    if "categories" in changed:
        ids = changed["categories"].select("category_id")
        courses = stage(_union([book.categories.join(ids, "category_id", "left_semi").select("course_id") for book in (before, after)]), "touched-courses")
    found = audit_rows(after, touched, courses)
    keys = [rows.select(F.lit(table).alias("table_name"), id_text(PRIMARY_KEY[table]).alias("row_key"), F.lit(False).alias("by_course")) for table, rows in touched.items()]
    if courses is not None:
        keys.append(courses.select(F.lit("categories").alias("table_name"), id_text("course_id").alias("row_key"), F.lit(True).alias("by_course")))
    again = _union(keys).withColumn("again", F.lit(True))
    old = report.withColumn("by_course", F.col("rule") == BY_COURSE).join(again, ["table_name", "row_key", "by_course"], "left")
    fault = ["table_name", "rule", "row_key"]
    was = old.select(*fault, F.lit(True).alias("was"), F.col("again").isNull().alias("still"))
    both = was.join(found.select(*fault, F.lit(True).alias("found")), fault, "full")
    status: Column = F.when(F.col("was").isNull(), "new").when(F.col("still") | F.col("found"), "standing").otherwise("solved")
    return both.select(*fault, status.alias("status"))
