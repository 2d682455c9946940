"""Integrity checks of the grading book as distributed data-quality jobs.

Spark enforces none of the book's keys, references, ranges or weight rules, so
each rule is a set-based job that returns one row per violation:
``(table_name, rule, row_key, detail)``, all text. Keys and references are
checked with aggregations and anti-joins (one batch join, never a lookup per
row). The raising forms run one bounded action and raise with a sample, so no
violation table is ever collected whole.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.functions.text import ci, id_text
from markbook.session import new_folder
from markbook.sources.book import Book, table_path
from markbook.sources.schema import BOOK_TABLES, PRIMARY_KEY, SCHEMAS, TEXT_LIMITS, UNIQUE_KEYS, required_columns
from markbook.sources.store import stage

VIOLATION_COLUMNS = ["table_name", "rule", "row_key", "detail"]
def hundred() -> Column:
    """The weight total a gated course must reach, as a decimal(5,2) literal."""
    return F.lit(100).cast("decimal(5,2)")


class IntegrityError(ValueError):
    """A book or change set breaks a rule; ``sample`` holds a bounded list of violations."""

    def __init__(self, message: str, sample: list):
        super().__init__(f"{message}: {sample}")
        self.sample = sample


# Fixed description of each rule, used as the ``detail`` of its violations. Rules
# named by family (nn_, type_, pk_, uq_, fk_, chk_) share the family's text.
RULE_FAMILY_DETAILS: dict[str, str] = {
    "nn": "required value is null",
    "type": "text longer than its declared limit",
    "pk": "id occurs in more than one row",
    "uq": "unique key shared with another row",
    "fk": "referenced row does not exist",
    "chk": "value outside its declared range",
}
RULE_DETAILS: dict[str, str] = {
    "no_categories": "course has no category",
    "weights_not_100": "course weights do not total 100",
    "weights_exceed_100": "course weights would total above 100",
    "category_moved": "category would move to another course",
    "score_course_mismatch": "assignment is not in the score's course",
    "score_above_max": "score above the assignment's max_points",
    "unknown_assignment": "assignment does not exist",
    "invalid_due_date": "due date is not a valid yyyy-mm-dd date",
}


def detail_of(rule: Column) -> Column:
    """The fixed description of a rule name column."""
    out = F.lit(None).cast("string")
    for family, text in RULE_FAMILY_DETAILS.items():
        out = F.when(rule.startswith(f"{family}_"), F.lit(text)).otherwise(out)
    for name, text in RULE_DETAILS.items():
        out = F.when(rule == name, F.lit(text)).otherwise(out)
    return F.coalesce(out, rule)


def violations(df: DataFrame, table: str, rule: str | Column, key: str | Column) -> DataFrame:
    """Violation rows of ``df``: one per row, keyed by ``key`` rendered as text."""
    rule_col = F.lit(rule) if isinstance(rule, str) else rule
    return df.select(
        F.lit(table).alias("table_name"),
        rule_col.alias("rule"),
        id_text(key).alias("row_key"),
    ).withColumn("detail", detail_of(F.col("rule")))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def distinct_violations(df: DataFrame) -> DataFrame:
    """One row per (table_name, rule, row_key): copies of a row report once."""
    return df.dropDuplicates(["table_name", "rule", "row_key"])


def _not_null_one(df: DataFrame, table: str) -> DataFrame:
    """One pass over a table: the names of the null required columns of each row, exploded."""
    key = df.columns[0]
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(f"nn_{table}_{c}")) for c in required_columns(table)])
    hits = df.select(F.col(key), F.explode(F.filter(flags, lambda r: r.isNotNull())).alias("rule"))
    return violations(hits, table, F.col("rule"), key)


def check_not_null(book: Book) -> DataFrame:
    """Nulls in the required columns of the six book tables."""
    return distinct_violations(union_all(_not_null_one(book.table(t), t) for t in BOOK_TABLES))


def check_types(book: Book) -> DataFrame:
    """Non-null text longer than its declared limit (characters, blanks counted)."""
    frames = []
    for table, limits in TEXT_LIMITS.items():
        df = book.table(table)
        key = df.columns[0]
        flags = F.array(
            *[F.when(F.char_length(c) > n, F.lit(f"type_{table}_{c}")) for c, n in limits.items()]
        )
        hits = df.select(F.col(key), F.explode(F.filter(flags, lambda r: r.isNotNull())).alias("rule"))
        frames.append(violations(hits, table, F.col("rule"), key))
    return distinct_violations(union_all(frames))


def check_primary_keys(book: Book) -> DataFrame:
    """Ids found in two or more rows of their table, exact copies included."""
    frames = []
    for table in BOOK_TABLES:
        key = PRIMARY_KEY[table]
        repeated = book.table(table).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        frames.append(
            violations(repeated, table, f"pk_{table}", key)
        )
    return union_all(frames)


def _key_expr(df: DataFrame, column: str) -> Column:
    dtype = dict(df.dtypes)[column]
    return (ci(column) if dtype == "string" else F.col(column)).alias(column)


def check_unique_keys(book: Book) -> DataFrame:
    """Rows sharing a declared unique key under two or more distinct ids.

    Text is compared ignoring case and accents. Groups are found with a
    partial aggregation (min and max id per key), so a hot key costs one small
    row per partition before its shuffle. They are few and written first, so
    that Spark knows their number and need not shuffle all rows to find those of
    such groups with a semi-join.
    """
    frames = []
    for rule, (table, columns) in UNIQUE_KEYS.items():
        df = book.table(table)
        key = df.columns[0]
        keyed = df.select(F.col(key), *[_key_expr(df, c) for c in columns]).where(
            reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
        )
        shared = (
            keyed.groupBy(*columns)
            .agg(F.min(key).alias("lo"), F.max(key).alias("hi"))
            .where(F.col("lo") < F.col("hi"))
            .select(*columns)
        )
        hits = keyed.join(stage(shared, "shared-keys"), list(columns), "left_semi").select(key).dropDuplicates()
        frames.append(violations(hits, table, rule, key))
    return union_all(frames)


def _orphans(child: DataFrame, parent: DataFrame, columns: list[str]) -> DataFrame:
    present = child.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))
    return present.join(parent.select(*columns).dropDuplicates(), columns, "left_anti")


def check_foreign_keys(book: Book) -> DataFrame:
    """Orphans under the four single-column references of the book."""
    rules = [
        ("enrollments", "fk_enrollment_student", book.students, "student_id"),
        ("enrollments", "fk_enrollment_course", book.courses, "course_id"),
        ("categories", "fk_category_course", book.courses, "course_id"),
        ("assignments", "fk_assignment_course", book.courses, "course_id"),
    ]
    frames = []
    for table, rule, parent, column in rules:
        child = book.table(table)
        hits = _orphans(child.select(child.columns[0], column), parent, [column])
        frames.append(violations(hits, table, rule, child.columns[0]))
    return distinct_violations(union_all(frames))


def _category_orphans(book: Book) -> DataFrame:
    a = book.assignments.select("assignment_id", "course_id", "category_id")
    return violations(
        _orphans(a, book.categories, ["course_id", "category_id"]),
        "assignments", "fk_assignment_course_category", "assignment_id",
    )


def check_composite_keys(book: Book) -> DataFrame:
    """Assignment's category in its course; score's student enrolled; score's assignment in its course."""
    s = book.scores.select("score_id", "assignment_id", "student_id", "course_id")
    frames = [
        _category_orphans(book),
        violations(
            _orphans(s, book.enrollments, ["student_id", "course_id"]),
            "scores", "fk_score_enrollment", "score_id",
        ),
        violations(
            _orphans(s, book.assignments, ["assignment_id", "course_id"]),
            "scores", "fk_score_assignment_course", "score_id",
        ),
    ]
    return distinct_violations(union_all(frames))


def _outside(c: str, low: Column | None, high: Column | None) -> Column:
    cond = F.lit(False)
    if low is not None:
        cond = cond | (F.col(c) < low)
    if high is not None:
        cond = cond | (F.col(c) > high)
    return F.col(c).isNotNull() & cond


def _range_rules(book: Book, scores: bool = True) -> list[DataFrame]:
    zero = F.lit(0)
    frames = [
        violations(
            book.categories.where(_outside("weight_percentage", zero, hundred())),
            "categories", "chk_category_weight", "category_id",
        ),
        violations(
            book.assignments.where(F.col("max_points").isNotNull() & (F.col("max_points") <= 0)),
            "assignments", "chk_assignment_max_points", "assignment_id",
        ),
    ]
    if scores:
        frames.append(
            violations(book.scores.where(_outside("score", zero, None)), "scores", "chk_score_nonnegative", "score_id")
        )
    return frames


def staged_weight_range(changes: DataFrame) -> DataFrame:
    """Staged new weights outside 0-100."""
    return violations(
        changes.where(_outside("new_weight_percentage", F.lit(0), hundred())),
        "weight_changes", "chk_task8_weight", "change_id",
    )


def check_ranges(book: Book, changes: DataFrame | None = None) -> DataFrame:
    """Weights, maximum points, scores and staged new weights outside their declared ranges."""
    frames = _range_rules(book)
    if changes is not None:
        frames.append(staged_weight_range(changes))
    return distinct_violations(union_all(frames))


def _score_assignment(book: Book) -> DataFrame:
    a = book.assignments.select("assignment_id", "course_id", "max_points").dropDuplicates(
        ["assignment_id", "course_id"]
    )
    return book.scores.select("score_id", "assignment_id", "course_id", "score").join(
        a, ["assignment_id", "course_id"], "left"
    )


def check_score_course(book: Book) -> DataFrame:
    """Scores whose assignment does not exist in the score's own course."""
    s = book.scores.select("score_id", "assignment_id", "course_id")
    hits = s.join(book.assignments.select("assignment_id", "course_id"), ["assignment_id", "course_id"], "left_anti")
    return distinct_violations(
        violations(
            hits, "scores", "score_course_mismatch", "score_id",
        )
    )


def check_score_cap(book: Book) -> DataFrame:
    """Scores above their assignment's max_points (equal passes)."""
    joined = _score_assignment(book).where(F.col("score") > F.col("max_points"))
    return distinct_violations(
        violations(
            joined, "scores", "score_above_max", "score_id",
        )
    )


def check_fixed_scale(book: Book) -> DataFrame:
    """The looser rule set: points on a fixed 0-100 scale and direct score references."""
    hundred = F.lit(100)
    s = book.scores.select("score_id", "assignment_id", "student_id", "score")
    frames = [
        violations(
            book.assignments.where(_outside("max_points", None, hundred) | (F.col("max_points") <= 0)),
            "assignments", "chk_fixed_max_points", "assignment_id",
        ),
        violations(
            s.where(_outside("score", F.lit(0), hundred)),
            "scores", "chk_fixed_score", "score_id",
        ),
        violations(
            _orphans(s, book.students, ["student_id"]),
            "scores", "fk_score_student", "score_id",
        ),
        violations(
            _orphans(s, book.assignments, ["assignment_id"]),
            "scores", "fk_score_assignment", "score_id",
        ),
    ]
    return distinct_violations(union_all(frames))


def weight_totals(book: Book) -> DataFrame:
    """Per course: category count, weight total and the exact-100 gate status."""
    totals = book.categories.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("category_count"), F.sum("weight_percentage").alias("total_weight")
    )
    rows = book.courses.select("course_id").dropDuplicates().join(totals, "course_id", "left")
    count = F.coalesce(F.col("category_count"), F.lit(0)).cast("bigint")
    total = F.coalesce(F.col("total_weight"), F.lit(0)).cast("decimal(9,2)")
    return rows.select(
        "course_id",
        count.alias("category_count"),
        total.alias("total_weight"),
        F.when(count == 0, "no_categories").when(total != hundred(), "weights_not_100").otherwise("ok").alias("status"),
    )


def refused_courses(book: Book) -> DataFrame:
    """``course_id`` and ``rule`` of every course that the exact-100 gate refuses."""
    return weight_totals(book).where("status <> 'ok'").select("course_id", F.col("status").alias("rule"))


#: Failing courses that an error names itself; a longer list is written as a table that the error names.
NAMED_COURSES = 1000


def require_weights_100(book: Book, course_ids: DataFrame | None = None) -> None:
    """Raise, naming every failing course, when any course in scope fails the exact-100 gate.

    ``course_ids`` (a one-column DataFrame) limits the scope; an id unknown to
    ``courses`` counts as having no categories.
    """
    totals = weight_totals(book)
    if course_ids is not None:
        scope = course_ids.select("course_id").dropDuplicates()
        totals = scope.join(totals, "course_id", "left").select(
            "course_id", F.coalesce("status", F.lit("no_categories")).alias("status")
        )
    failing = totals.where(F.col("status") != "ok").select("course_id", "status")
    named = failing.limit(NAMED_COURSES + 1).collect()
    if len(named) > NAMED_COURSES:
        path = table_path(new_folder(failing.sparkSession, "refused-courses"), "refused_courses")
        failing.write.parquet(path)
        count = failing.sparkSession.read.parquet(path).count()
        raise IntegrityError(f"{count} courses fail the exact-100 weight gate; all are listed in {path}", [])
    if named:
        raise IntegrityError("courses fail the exact-100 weight gate", [tuple(r) for r in named])


def course_totals_above_100(categories: DataFrame) -> DataFrame:
    """Courses of ``categories`` whose weights total above 100.00."""
    over = categories.groupBy("course_id").agg(F.sum("weight_percentage").alias("total")).where(
        F.col("total") > hundred()
    )
    return violations(over, "categories", "weights_exceed_100", "course_id")


def check_weight_insert(categories: DataFrame, requests: DataFrame) -> DataFrame:
    """Courses whose stored weights plus requested categories would total above 100."""
    requested = requests.groupBy("course_id").agg(F.sum("weight_percentage").alias("requested"))
    stored = categories.groupBy("course_id").agg(F.sum("weight_percentage").alias("stored"))
    projected = requested.join(stored, "course_id", "left").withColumn(
        "projected", F.coalesce("stored", F.lit(0)) + F.coalesce("requested", F.lit(0))
    )
    return violations(
        projected.where(F.col("projected") > hundred()),
        "category_requests", "weights_exceed_100", "course_id",
    )


def _latest_per_category(changes: DataFrame) -> DataFrame:
    """For a category listed twice in a course's change set, the row with the larger change_id."""
    latest = changes.groupBy("course_id", "category_id").agg(
        F.max(F.struct("change_id", "new_weight_percentage")).alias("w")
    )
    return latest.select("course_id", "category_id", F.col("w.change_id"), F.col("w.new_weight_percentage"))


def check_weight_update(categories: DataFrame, changes: DataFrame) -> DataFrame:
    """Courses whose stored weights with the listed updates applied would total above 100."""
    own = categories.select("category_id", "course_id")
    updates = _latest_per_category(
        changes.where(F.col("new_weight_percentage").isNotNull()).join(own, ["category_id", "course_id"], "left_semi")
    ).select("category_id", "new_weight_percentage")
    course_ids = changes.select("course_id").dropDuplicates()
    cats = categories.join(course_ids, "course_id", "left_semi").join(updates, "category_id", "left")
    projected = cats.groupBy("course_id").agg(
        F.sum(F.coalesce("new_weight_percentage", "weight_percentage")).alias("projected")
    )
    return violations(
        projected.where(F.col("projected") > hundred()),
        "weight_changes", "weights_exceed_100", "course_id",
    )


def check_category_moves(categories: DataFrame, changes: DataFrame) -> DataFrame:
    """Change rows that would move their category to another course."""
    owners = categories.select("category_id", F.col("course_id").alias("owner")).dropDuplicates()
    moved = changes.select("change_id", "category_id", "course_id").join(owners, "category_id").where(
        F.col("owner") != F.col("course_id")
    )
    return distinct_violations(
        violations(
            moved, "weight_changes", "category_moved", "change_id",
        )
    )


def stage_weight_changes(changes: DataFrame) -> DataFrame:
    """Validate a staged change set: a category once per course, weights present and in 0-100."""
    repeated = changes.groupBy("course_id", "category_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    frames = [
        violations(
            changes.join(repeated.select("course_id", "category_id"), ["course_id", "category_id"], "left_semi"),
            "weight_changes", "pk_weight_changes", "change_id",
        ),
        violations(
            changes.where(F.col("new_weight_percentage").isNull()),
            "weight_changes", "nn_weight_changes_new_weight_percentage", "change_id",
        ),
        staged_weight_range(changes),
    ]
    return distinct_violations(union_all(frames))


def _present(*columns: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def score_row_rules(book: Book) -> DataFrame:
    """The rules of each score row in one pass over scores.

    Required values, the range, enrollment, the assignment in the score's
    course, and the cap. Scores meet two small keyed tables: assignments by
    (assignment_id, course_id) with the smallest max_points, since a score breaks
    the cap when it exceeds any matching maximum, and the distinct enrolled
    pairs. Each table is one row per key, so the joins add no rows, and the
    largest table is shuffled twice at most instead of once per rule.
    """
    s = book.scores.select(*SCHEMAS["scores"].names)
    targets = (
        book.assignments.where(_present("assignment_id", "course_id"))
        .groupBy("assignment_id", "course_id")
        .agg(F.min("max_points").alias("_cap"))
        .withColumn("_target", F.lit(True))
    )
    enrolled = (
        book.enrollments.where(_present("student_id", "course_id"))
        .select("student_id", "course_id")
        .dropDuplicates()
        .withColumn("_enrolled", F.lit(True))
    )
    joined = s.join(targets, ["assignment_id", "course_id"], "left").join(enrolled, ["student_id", "course_id"], "left")
    no_target = F.col("_target").isNull()
    checks = [(F.col(c).isNull(), f"nn_scores_{c}") for c in required_columns("scores")] + [
        (_outside("score", F.lit(0), None), "chk_score_nonnegative"),
        (_present("student_id", "course_id") & F.col("_enrolled").isNull(), "fk_score_enrollment"),
        (_present("assignment_id", "course_id") & no_target, "fk_score_assignment_course"),
        (no_target, "score_course_mismatch"),
        (F.col("score") > F.col("_cap"), "score_above_max"),
    ]
    flags = F.array(*[F.when(failed, F.lit(rule)) for failed, rule in checks])
    hits = joined.select("score_id", F.explode(F.filter(flags, lambda r: r.isNotNull())).alias("rule"))
    return violations(hits, "scores", F.col("rule"), "score_id")


def row_rules(rows: Book, book: Book) -> list[DataFrame]:
    """The rules that tell whether a row of ``rows`` is sound by itself and by the rows of ``book`` that it refers to.

    The row rules of scores, the largest table, are checked in one pass
    (:func:`score_row_rules`); the other tables are small and checked rule by rule.
    """
    return [
        *[_not_null_one(rows.table(t), t) for t in BOOK_TABLES if t != "scores"],
        score_row_rules(book.with_tables(scores=rows.scores)),
        check_foreign_keys(rows.with_tables(students=book.students, courses=book.courses)),
        _category_orphans(rows.with_tables(categories=book.categories)),
        *_range_rules(rows, scores=False),
    ]


def audit(book: Book) -> DataFrame:
    """Every standing rule of the book in one violation report; a clean book gives no row."""
    frames = [*row_rules(book, book), check_primary_keys(book), check_unique_keys(book), course_totals_above_100(book.categories)]
    return distinct_violations(union_all(frames))


def require_valid(book: Book, sample: int = 20) -> None:
    """Raise with a bounded sample of violations when the book breaks any standing rule."""
    found = audit(book).limit(sample).collect()
    if found:
        raise IntegrityError("the book breaks its rules", [tuple(r) for r in found])
