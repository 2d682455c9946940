"""Validated bulk changes: appends, re-weighting and capped score adjustments.

Parquet tables have no UPDATE or MERGE, so every change is a join and a
projection that yields a new table; the input book is never modified. Each
operator returns a :class:`Change`: the rows the change produces (its report),
the changed table, and the refused items with the rule each breaks. Requests
are validated as a batch with joins and aggregations, so a change set of any
size costs a few shuffles rather than a lookup per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markbook.functions.ids import max_id, sequence_ids
from markbook.functions.text import ci, contains_ci
from markbook.operators.checks import hundred, union_all, violations
from markbook.sources.book import Book, unique_scores
from markbook.sources.schema import DEFAULT_MAX_POINTS, PRIMARY_KEY, SCHEMAS, TEXT_LIMITS
from markbook.sources.store import stage

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


@dataclass(frozen=True)
class Change:
    """Outcome of a bulk change: its report rows, the changed table and the refusals."""

    rows: DataFrame
    table: DataFrame
    refused: DataFrame | None = None


def _rules(*checks: tuple[Column, str]) -> Column:
    """The names of the failed checks of a row, as an array (empty when the row passes)."""
    flags = F.array(*[F.when(failed, F.lit(name)) for failed, name in checks])
    return F.filter(flags, lambda r: r.isNotNull())


def _refusals(df: DataFrame, table: str, key: str) -> DataFrame:
    """Violation rows for each rule in the ``rules`` array column of ``df``."""
    exploded = df.select(F.col(key), F.explode("rules").alias("rule"))
    return violations(exploded, table, F.col("rule"), key)


def _flag(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """Distinct key rows of ``df`` with a true ``name`` column, for a left join that marks existence."""
    return df.select(*columns).dropDuplicates().withColumn(name, F.lit(True))


def _present(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(False))


def _in_range(c: str) -> Column:
    return (F.col(c) >= 0) & (F.col(c) <= hundred())


# ---------------------------------------------------------------------------
# New assignments
# ---------------------------------------------------------------------------


def parse_iso_date(text: Column) -> Column:
    """The date written by ``text`` after trimming blanks when it is a valid yyyy-mm-dd date, else null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(ISO_DATE), F.try_to_date(trimmed, "yyyy-MM-dd"))


def conform_table(texts: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """A book table read as text, in its declared types, and the values that do not fit them.

    The report has ``table_name``, ``rule``, ``row_key`` and ``raw_value``, once for repeated rows.
    """
    typed, misfits = [], []
    for field in SCHEMAS[table].fields:
        text, kind = F.col(field.name), field.dataType.simpleString()
        value = parse_iso_date(text) if kind == "date" else text.try_cast(field.dataType)
        limit = TEXT_LIMITS.get(table, {}).get(field.name)
        wrong = F.char_length(text) > limit if limit else text.isNotNull() & value.isNull()
        typed.append(value.alias(field.name))
        misfits.append(F.when(wrong, F.struct(F.lit(f"type_{table}_{field.name}").alias("rule"), text.alias("raw_value"))))
    found = F.filter(F.array(*misfits), lambda misfit: misfit.isNotNull())
    report = texts.select(F.col(PRIMARY_KEY[table]).alias("row_key"), F.inline(found))
    return texts.select(*typed), report.select(F.lit(table).alias("table_name"), "rule", "row_key", "raw_value").distinct()


def conform_new_assignments(requests: DataFrame) -> DataFrame:
    """Give requested assignments the declared types: parsed due date, default 100 points, date flag."""
    parsed = parse_iso_date(F.col("due_date"))
    return requests.select(
        "request_id",
        "course_id",
        "category_id",
        "assignment_name",
        F.coalesce(F.col("max_points"), F.lit(DEFAULT_MAX_POINTS).cast("decimal(7,2)")).cast("decimal(7,2)").alias(
            "max_points"
        ),
        parsed.alias("due_date"),
        (F.col("due_date").isNull() | parsed.isNotNull()).alias("due_date_ok"),
    )


def course_gate(categories: DataFrame) -> DataFrame:
    """Per course of ``categories``: the exact-100 gate status (``ok`` or ``weights_not_100``)."""
    totals = categories.groupBy("course_id").agg(F.sum("weight_percentage").alias("_total"))
    return totals.select(
        "course_id", F.when(F.col("_total") == hundred(), "ok").otherwise("weights_not_100").alias("_gate")
    )


def assign_ids(requests: DataFrame, assignments: DataFrame) -> DataFrame:
    """New assignment ids for every request, above the current maximum, in (course_id, request_id) order."""
    start = max_id(assignments, "assignment_id")
    numbered = sequence_ids(requests.select("request_id", "course_id"), ["course_id", "request_id"], start,
                            "assignment_id")
    return numbered.select("request_id", "assignment_id")


def append_new_assignments(book: Book, requests: DataFrame) -> Change:
    """Validated append of requested assignments.

    A request needs its course to total exactly 100, its category in the course,
    a name of at most 100 characters unused in the course (ignoring case and
    accents, also among earlier accepted requests), positive points (100 when
    omitted) and a missing or valid ISO due date.
    """
    req = conform_new_assignments(requests)
    existing_names = book.assignments.select("course_id", ci("assignment_name").alias("_name"))
    checked = (
        req.withColumn("_name", ci("assignment_name"))
        .join(course_gate(book.categories), "course_id", "left")
        .join(_flag(book.categories, ["course_id", "category_id"], "_has_category"), ["course_id", "category_id"],
              "left")
        .join(_flag(existing_names, ["course_id", "_name"], "_name_used"), ["course_id", "_name"], "left")
    )
    checked = checked.withColumn(
        "rules",
        _rules(
            (F.col("_gate").isNull(), "no_categories"),
            (F.col("_gate") == "weights_not_100", "weights_not_100"),
            (~_present("_has_category"), "fk_assignment_course_category"),
            (F.char_length("assignment_name") > 100, "type_assignments_assignment_name"),
            (_present("_name_used"), "uq_assignment_name_in_course"),
            (F.col("max_points") <= 0, "chk_assignment_max_points"),
            (~F.col("due_date_ok"), "invalid_due_date"),
        ),
    )
    # The first sound request for a name gets it, and every later one has that fault too, whatever else is wrong with it.
    sound = checked.where(F.size("rules") == 0)
    holders = sound.groupBy("course_id", "_name").agg(F.min("request_id").alias("_holder"))
    name_taken = (F.col("_holder") < F.col("request_id")) & ~_present("_name_used")
    judged = checked.join(holders, ["course_id", "_name"], "left").withColumn(
        "rules", F.when(name_taken, F.array_append("rules", F.lit("uq_assignment_name_in_course"))).otherwise(F.col("rules"))
    )
    winners = judged.where(F.size("rules") == 0)
    start = max_id(book.assignments, "assignment_id")
    accepted = sequence_ids(winners, ["course_id", "request_id"], start, "assignment_id")
    rows = accepted.select(
        "assignment_id", "request_id", "course_id", "category_id", "assignment_name", "max_points", "due_date"
    )
    table = book.assignments.unionByName(rows.drop("request_id"))
    return Change(rows, table, _refusals(judged.where(F.size("rules") > 0), "new_assignments", "request_id"))


# ---------------------------------------------------------------------------
# Students
# ---------------------------------------------------------------------------


def append_students(students: DataFrame, requests: DataFrame) -> Change:
    """Validated append of students (``request_id``, names and email), taken in ``request_id`` order.

    Names and email must be present and within their limits, and the email, ignoring case and accents, be that of
    no stored student and no earlier accepted request.
    """
    limits = {"first_name": 50, "last_name": 50, "email": 100}
    stored = students.select(ci("email").alias("_email"))
    checked = requests.dropDuplicates(["request_id"]).withColumn("_email", ci("email"))
    checked = checked.join(_flag(stored, ["_email"], "_used"), "_email", "left").withColumn(
        "rules",
        _rules(
            *((F.col(c).isNull(), f"nn_students_{c}") for c in limits),
            *((F.char_length(c) > most, f"type_students_{c}") for c, most in limits.items()),
            (_present("_used"), "uq_student_email"),
        ),
    )
    candidates = checked.where(F.size("rules") == 0)
    first = candidates.groupBy("_email").agg(F.min("request_id").alias("request_id")).select("request_id")
    repeats = candidates.join(first, "request_id", "left_anti").withColumn("rules", F.array(F.lit("uq_student_email")))
    accepted = candidates.join(first, "request_id", "left_semi").select("request_id", *limits)
    rows = sequence_ids(accepted, ["request_id"], max_id(students, "student_id"), "student_id").select(
        "student_id", "request_id", *limits
    )
    refused = checked.where(F.size("rules") > 0).select("request_id", "rules").unionByName(repeats.select("request_id", "rules"))
    return Change(rows, students.unionByName(rows.drop("request_id")), _refusals(refused, "students", "request_id"))


def append_courses(courses: DataFrame, requests: DataFrame) -> Change:
    """Validated append of courses (``request_id`` and the columns of courses but the id), taken in ``request_id`` order.

    Every column must be present and within its limit, and no stored course and no earlier accepted request may be
    the same offering, with text compared ignoring case and accents.
    """
    columns = SCHEMAS["courses"].names[1:]
    offering = ["_department", "_course_number", "_semester", "year"]

    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumns({f"_{name}": ci(name) for name in ("department", "course_number", "semester")})

    checked = keyed(requests.dropDuplicates(["request_id"])).join(_flag(keyed(courses), offering, "_offered"), offering, "left").withColumn(
        "rules",
        _rules(
            *((F.col(name).isNull(), f"nn_courses_{name}") for name in columns),
            *((F.char_length(name) > most, f"type_courses_{name}") for name, most in TEXT_LIMITS["courses"].items()),
            (_present("_offered"), "uq_course_offering"),
        ),
    )
    holders = checked.where(F.size("rules") == 0).groupBy(*offering).agg(F.min("request_id").alias("_holder"))
    repeated = (F.col("_holder") < F.col("request_id")) & ~_present("_offered")
    judged = checked.join(holders, offering, "left").withColumn(
        "rules", F.when(repeated, F.array_append("rules", F.lit("uq_course_offering"))).otherwise(F.col("rules"))
    )
    accepted = judged.where(F.size("rules") == 0).select("request_id", *columns)
    rows = sequence_ids(accepted, ["request_id"], max_id(courses, "course_id"), "course_id").select("course_id", "request_id", *columns)
    return Change(rows, courses.unionByName(rows.drop("request_id")), _refusals(judged.where(F.size("rules") > 0), "courses", "request_id"))


# ---------------------------------------------------------------------------
# Enrollment and category requests
# ---------------------------------------------------------------------------


def append_enrollment_requests(book: Book, requests: DataFrame) -> Change:
    """Validated append of enrollment requests, taken in (requested_at, request_id) order."""
    req = requests.dropDuplicates(["request_id"])
    pairs = ["student_id", "course_id"]
    checked = (
        req.join(_flag(book.students, ["student_id"], "_student"), "student_id", "left")
        .join(_flag(book.courses, ["course_id"], "_course"), "course_id", "left")
        .join(_flag(book.enrollments, pairs, "_enrolled"), pairs, "left")
        .withColumn(
            "rules",
            _rules(
                (~_present("_student"), "fk_enrollment_student"),
                (~_present("_course"), "fk_enrollment_course"),
                (_present("_enrolled"), "uq_enrollment"),
            ),
        )
    )
    candidates = checked.where(F.size("rules") == 0)
    first = candidates.groupBy(*pairs).agg(F.min(F.struct("requested_at", "request_id")).alias("_first"))
    winner_ids = first.select(F.col("_first.request_id").alias("request_id"))
    winners = candidates.join(winner_ids, "request_id", "left_semi")
    repeats = candidates.join(winner_ids, "request_id", "left_anti").withColumn(
        "rules", F.array(F.lit("uq_enrollment"))
    )
    start = max_id(book.enrollments, "enrollment_id")
    accepted = sequence_ids(winners, ["requested_at", "request_id"], start, "enrollment_id")
    rows = accepted.select("enrollment_id", "request_id", "student_id", "course_id")
    table = book.enrollments.unionByName(rows.drop("request_id"))
    refused = _refusals(checked.where(F.size("rules") > 0), "enrollment_requests", "request_id").unionByName(
        _refusals(repeats, "enrollment_requests", "request_id")
    )
    return Change(rows, table, refused)


def append_category_requests(book: Book, requests: DataFrame) -> Change:
    """Validated append of grading categories; a course's requests are accepted or refused together."""
    req = requests.withColumn("_name", ci("category_name"))
    existing = book.categories.select("course_id", ci("category_name").alias("_name"))
    repeated = req.groupBy("course_id", "_name").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    checked = (
        req.join(_flag(book.courses, ["course_id"], "_course"), "course_id", "left")
        .join(_flag(existing, ["course_id", "_name"], "_name_used"), ["course_id", "_name"], "left")
        .join(_flag(repeated, ["course_id", "_name"], "_name_repeated"), ["course_id", "_name"], "left")
        .withColumn(
            "rules",
            _rules(
                (~_present("_course"), "fk_category_course"),
                (~_in_range("weight_percentage"), "chk_category_weight"),
                (F.char_length("category_name") > 50, "type_categories_category_name"),
                (_present("_name_used") | _present("_name_repeated"), "uq_course_category_name"),
            ),
        )
    )
    row_rules = checked.select("course_id", F.explode("rules").alias("rule"))
    requested = req.groupBy("course_id").agg(F.sum("weight_percentage").alias("_requested"))
    stored = book.categories.groupBy("course_id").agg(F.sum("weight_percentage").alias("_stored"))
    over = (
        requested.join(stored, "course_id", "left")
        .where(F.coalesce("_stored", F.lit(0)) + F.col("_requested") > hundred())
        .select("course_id", F.lit("weights_exceed_100").alias("rule"))
    )
    course_rules = row_rules.unionByName(over).dropDuplicates()
    winners = checked.join(course_rules.select("course_id"), "course_id", "left_anti")
    start = max_id(book.categories, "category_id")
    accepted = sequence_ids(winners, ["course_id", "request_id"], start, "category_id")
    rows = accepted.select("category_id", "request_id", "course_id", "category_name", "weight_percentage")
    table = book.categories.unionByName(rows.drop("request_id"))
    refused = violations(course_rules, "category_requests", F.col("rule"), "course_id")
    return Change(rows, table, refused)


# ---------------------------------------------------------------------------
# Score submissions
# ---------------------------------------------------------------------------


def check_submissions(submissions: DataFrame, assignments: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Submissions with ``max_points`` of their (assignment, course) and the array of ``rules`` they break.

    Works on batch and streaming submissions alike (stream-static left joins). They meet the courses of an assignment all at once,
    so one join tells whether the assignment is known and whether it is of the submission's course.
    """
    offers = assignments.select("assignment_id", "course_id", "max_points").dropDuplicates(["assignment_id", "course_id"])
    offers = offers.groupBy("assignment_id").agg(F.collect_list(F.struct("course_id", "max_points")).alias("_offers"))
    enrolled = _flag(enrollments, ["student_id", "course_id"], "_enrolled")
    offer = F.get(F.filter("_offers", lambda offer: offer["course_id"] == F.col("course_id")), F.lit(0))
    joined = submissions.join(offers, "assignment_id", "left").withColumns(
        {"_known": F.col("_offers").isNotNull(), "_target": offer.isNotNull(), "max_points": offer["max_points"]}
    ).drop("_offers").join(enrolled, ["student_id", "course_id"], "left")
    score = F.col("score")
    return joined.withColumn(
        "rules",
        _rules(
            (~_present("_known"), "unknown_assignment"),
            (_present("_known") & ~_present("_target"), "score_course_mismatch"),
            (~_present("_enrolled"), "fk_score_enrollment"),
            (score.isNull(), "nn_score"),
            (score < 0, "chk_score_nonnegative"),
            (_present("_target") & (score > F.col("max_points")), "score_above_max"),
        ),
    ).drop("_known", "_target", "_enrolled")


def validate_submissions(submissions: DataFrame, assignments: DataFrame, enrollments: DataFrame) -> DataFrame:
    """One row per (submission, broken rule) of the submission feed; resent copies count once."""
    checked = check_submissions(submissions.dropDuplicates(["submission_id"]), assignments, enrollments)
    return checked.select("submission_id", F.explode("rules").alias("rule"), "recorded_at")


def add_scores(book: Book, submissions: DataFrame) -> Change:
    """Append scores for valid submissions of pairs that have no score yet; the earliest submission wins.

    The checked submissions are written once, since the new rows and the refusals both read them.
    """
    checked = check_submissions(submissions.dropDuplicates(["submission_id"]), book.assignments, book.enrollments)
    pair = ["student_id", "assignment_id"]
    checked = checked.join(_flag(book.scores, pair, "_recorded"), pair, "left").withColumn(
        "rules", F.when(_present("_recorded"), F.array_append("rules", F.lit("uq_student_assignment"))).otherwise(
            F.col("rules")
        )
    )
    checked = stage(checked, "add-scores")
    candidates = checked.where(F.size("rules") == 0)
    first = candidates.groupBy(*pair).agg(F.min(F.struct("submitted_at", "submission_id")).alias("_first"))
    winner_ids = first.select(F.col("_first.submission_id").alias("submission_id"))
    winners = candidates.join(winner_ids, "submission_id", "left_semi")
    repeats = candidates.join(winner_ids, "submission_id", "left_anti").withColumn(
        "rules", F.array(F.lit("uq_student_assignment"))
    )
    start = max_id(book.scores, "score_id")
    accepted = sequence_ids(winners, ["submitted_at", "submission_id"], start, "score_id")
    rows = accepted.select("score_id", "submission_id", "assignment_id", "student_id", "course_id", "score")
    table = unique_scores(book.scores).unionByName(rows.drop("submission_id"))
    refused = _refusals(checked.where(F.size("rules") > 0), "score_submissions", "submission_id").unionByName(
        _refusals(repeats, "score_submissions", "submission_id")
    )
    return Change(rows, table, refused)


# ---------------------------------------------------------------------------
# Bonus points
# ---------------------------------------------------------------------------


def update_scores(scores: DataFrame, assignments: DataFrame, submissions: DataFrame) -> Change:
    """Set recorded scores from submissions; no score row is added or removed.

    A submission hits the scores of its student, assignment and course. Of those not refused, the latest
    by (submitted_at, submission_id) stands. Refusals are reported only for submissions that hit a row.
    """
    target = ["student_id", "assignment_id", "course_id"]
    caps = assignments.groupBy("assignment_id", "course_id").agg(F.max("max_points").alias("_cap"))
    hitting = submissions.dropDuplicates(["submission_id"]).join(scores.select(*target).distinct(), target, "left_semi")
    checked = hitting.join(caps.withColumn("_known", F.lit(True)), ["assignment_id", "course_id"], "left").withColumn(
        "rules",
        _rules(
            (~_present("_known"), "score_course_mismatch"),
            (F.col("score").isNull(), "nn_scores_score"),
            (F.col("score") < 0, "chk_score_nonnegative"),
            (F.col("score") > F.col("_cap"), "score_above_max"),
        ),
    )
    last = F.max(F.struct("submitted_at", "submission_id", "score")).alias("_last")
    standing = checked.where(F.size("rules") == 0).groupBy(*target).agg(last).select(
        *target, F.col("_last.score").alias("new_score"), F.col("_last.submission_id").alias("submission_id")
    )
    changed = scores.join(standing, target, "left")
    rows = unique_scores(changed.where(F.col("submission_id").isNotNull())).select(
        "score_id", "assignment_id", "student_id", "course_id", F.col("score").alias("old_score"), "new_score", "submission_id"
    )
    table = changed.withColumn("score", F.when(F.col("submission_id").isNull(), F.col("score")).otherwise(F.col("new_score")))
    refused = _refusals(checked.where(F.size("rules") > 0), "score_submissions", "submission_id")
    return Change(rows, table.select(*SCHEMAS["scores"].names), refused)


def _points(value: str | float) -> Column:
    return F.lit(str(value)).cast("decimal(7,2)")


def _bonus_base(book: Book, assignment_ids: Sequence[int] | None) -> DataFrame:
    """Unique scores with ``_hit`` (assignment chosen and known) and its ``max_points``."""
    targets = book.assignments.select("assignment_id", "max_points").dropDuplicates(["assignment_id"])
    if assignment_ids is not None:
        targets = targets.where(F.col("assignment_id").isin(list(assignment_ids)))
    scores = unique_scores(book.scores, "assignment_id")
    return scores.join(targets.withColumn("_hit", F.lit(True)), "assignment_id", "left").withColumn(
        "_hit", _present("_hit")
    )


def _bonus_change(marked: DataFrame, new_value: Column, extra: Sequence[Column] = ()) -> Change:
    old = F.col("score")
    new = F.when(F.col("_hit") & old.isNotNull(), new_value.cast("decimal(7,2)")).otherwise(old)
    marked = marked.withColumn("_new", new)
    rows = marked.where("_hit").select(
        "score_id",
        "assignment_id",
        "student_id",
        old.alias("old_score"),
        F.col("_new").alias("new_score"),
        F.coalesce(F.col("_new") != old, F.lit(False)).alias("changed"),
        *extra,
    )
    table = marked.select(*[F.col("_new").alias("score") if c == "score" else F.col(c) for c in SCHEMAS["scores"].names])
    return Change(rows, table)


def add_points(book: Book, points: str = "2.00", assignment_ids: Sequence[int] | None = None) -> Change:
    """Add points to every recorded score of the chosen assignments, capped at max_points; creates no rows."""
    base = _bonus_base(book, assignment_ids)
    return _bonus_change(base, F.least(F.col("score") + _points(points), F.col("max_points")))


def add_points_by_name(
    book: Book, points: str = "2.00", needle: str = "Q", assignment_ids: Sequence[int] | None = None
) -> Change:
    """Add capped points only for students whose last name contains ``needle`` (ignoring case and accents)."""
    named = book.students.where(contains_ci("last_name", F.lit(needle))).select("student_id").dropDuplicates()
    base = _bonus_base(book, assignment_ids).join(named.withColumn("_named", F.lit(True)), "student_id", "left")
    base = base.withColumn("_hit", F.col("_hit") & _present("_named"))
    return _bonus_change(base, F.least(F.col("score") + _points(points), F.col("max_points")))


def add_points_fixed_cap(
    book: Book, points: str = "2.00", cap: str = "100.00", assignment_ids: Sequence[int] | None = None
) -> Change:
    """Add points capped at a constant, flagging results above the assignment's own maximum."""
    own = book.assignments.select(
        "assignment_id", "course_id", F.col("max_points").alias("_own_max")
    ).dropDuplicates(["assignment_id", "course_id"])
    base = _bonus_base(book, assignment_ids).join(own, ["assignment_id", "course_id"], "left")
    new_value = F.least(F.col("score") + _points(points), _points(cap))
    above = F.coalesce(F.col("_new") > F.col("_own_max"), F.lit(False)) & F.col("score").isNotNull()
    return _bonus_change(base, new_value, [above.alias("above_max")])


def _adjusted_scores(book: Book, adjustments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The scores that adjustments may hit, and what every adjustment has added up to when its turn comes.

    Adjustment k maps x to min(x + p_k, M). Composing them in adjustment_id
    order gives the closed form x_k = P_k + min(s, M - max_{j<=k} P_j), where P
    is the running sum of the points that hit the score. These depend on the assignment and on which of its texts the
    last name contains (``_named``), so they are worked out once for all scores that have both in common, and
    no score is repeated for each of its adjustments. Both tables are written once, as the second is made from the first.
    """
    targets = book.assignments.select("assignment_id", "max_points").dropDuplicates(["assignment_id"])
    adj = adjustments.select("adjustment_id", "assignment_id", "points", "last_name_contains").join(targets, "assignment_id")
    adj = stage(adj, "adjustments")
    texts = adj.groupBy("assignment_id").agg(F.sort_array(F.collect_set("last_name_contains")).alias("_texts"))
    adjusted = book.scores.join(adj.select("assignment_id").distinct(), "assignment_id", "left_semi")
    scores = unique_scores(adjusted.select("score_id", "assignment_id", "student_id", "score")).where(
        F.col("score").isNotNull()
    )
    names = book.students.select("student_id", "last_name")
    named = F.filter("_texts", lambda text: contains_ci("last_name", text))
    scores = scores.join(names, "student_id", "left").join(texts, "assignment_id").select(
        "score_id", "assignment_id", "student_id", "score", named.alias("_named")
    )
    scores = stage(scores, "adjusted-scores")
    group = ["assignment_id", "_named"]
    hits = scores.select(*group).distinct().join(adj, "assignment_id").where(
        F.col("last_name_contains").isNull() | F.array_contains("_named", F.col("last_name_contains"))
    )
    ordered = Window.partitionBy(*group).orderBy("adjustment_id")
    run = ordered.rowsBetween(Window.unboundedPreceding, 0)
    sums = hits.withColumn("_sum", F.sum("points").over(run)).withColumn("_peak", F.max("_sum").over(run)).withColumns(
        {"_sum_before": F.lag("_sum").over(ordered), "_peak_before": F.lag("_peak").over(ordered)}
    )
    return scores, stage(sums.drop("points", "last_name_contains"), "adjustment-sums")


def _adjusted(total: str, peak: str) -> Column:
    return F.col(total) + F.least(F.col("score"), F.col("max_points") - F.col(peak))


def adjustment_rows_affected(book: Book, adjustments: DataFrame) -> DataFrame:
    """Per adjustment applied in sequence: score rows it matched and rows it really changed."""
    scores, sums = _adjusted_scores(book, adjustments)
    group = ["assignment_id", "_named"]
    alike = scores.groupBy(*group, "score").agg(F.count(F.lit(1)).alias("_n"))
    changed = _adjusted("_sum", "_peak") != F.coalesce(_adjusted("_sum_before", "_peak_before"), F.col("score"))
    counts = alike.join(sums, group).groupBy("adjustment_id").agg(
        F.sum("_n").alias("rows_matched"), F.sum(F.when(changed, F.col("_n"))).alias("rows_changed")
    )
    return adjustments.select("adjustment_id").dropDuplicates().join(counts, "adjustment_id", "left").select(
        "adjustment_id",
        F.coalesce("rows_matched", F.lit(0)).cast("bigint").alias("rows_matched"),
        F.coalesce("rows_changed", F.lit(0)).cast("bigint").alias("rows_changed"),
    )


def apply_point_adjustments(book: Book, adjustments: DataFrame) -> Change:
    """Apply every bonus request in adjustment_id order, each capped at max_points.

    Rows: the scores whose final value differs from the stored one. Refused:
    adjustments whose assignment is unknown. New values meet the stored scores where copies of those are dropped, so all scores are
    dealt out and worked out once, and the rows are made from the adjusted scores alone.
    """
    adjusted, sums = _adjusted_scores(book, adjustments)
    group = ["assignment_id", "_named"]
    last = sums.groupBy(*group, "max_points").agg(F.max_by(F.struct("_sum", "_peak"), "adjustment_id").alias("_last"))
    new = _adjusted("_sum", "_peak").cast("decimal(7,2)").alias("new_score")
    final = adjusted.join(last.select(*group, "max_points", "_last.*"), group).select(
        "score_id", "assignment_id", "student_id", F.col("score").alias("old_score"), new
    )
    values = final.select("score_id", "assignment_id", "new_score", F.lit(False).alias("_stored"))
    every = book.scores.withColumn("_stored", F.lit(True)).unionByName(values, allowMissingColumns=True).repartition("assignment_id")
    # Of the rows of a score its new value comes first, if it has one, then the stored row and its copies.
    rows_of_score = Window.partitionBy("assignment_id", "score_id").orderBy("_stored")
    before = every.withColumns({"_after_stored": F.lag("_stored", 1, False).over(rows_of_score), "_new": F.lag("new_score").over(rows_of_score)})
    merged = before.where("_stored and not _after_stored").withColumn("score", F.coalesce("_new", "score"))
    table = stage(merged.select(*SCHEMAS["scores"].names), "adjusted-scores")
    rows = final.where("new_score <> old_score")
    unknown = adjustments.join(book.assignments.select("assignment_id"), "assignment_id", "left_anti")
    refused = violations(unknown, "point_adjustments", "unknown_assignment", "adjustment_id")
    return Change(rows, table, refused)


# ---------------------------------------------------------------------------
# Weights
# ---------------------------------------------------------------------------


def _set_rules(changes: DataFrame) -> DataFrame:
    """(course_id, rule) for change sets with a null or out-of-range new weight."""
    rows = changes.select(
        "course_id",
        F.explode(
            _rules(
                (F.col("new_weight_percentage").isNull(), "nn_weight_changes_new_weight_percentage"),
                (~_in_range("new_weight_percentage"), "chk_task8_weight"),
            )
        ).alias("rule"),
    )
    return rows.dropDuplicates()


def _weight_change(
    categories: DataFrame, changes: DataFrame, proposed: DataFrame, course_rules: DataFrame
) -> Change:
    """Finish a re-weighting: ``proposed`` has (category_id, course_id, old_weight, _new) per category in scope."""
    course_rules = course_rules.dropDuplicates()
    refused_courses = course_rules.select("course_id").dropDuplicates().withColumn("_refused", F.lit(True))
    decided = proposed.join(refused_courses, "course_id", "left").withColumn("accepted", ~_present("_refused"))
    rows = decided.select(
        "category_id",
        "course_id",
        "old_weight",
        F.when(F.col("accepted"), F.col("_new")).otherwise(F.col("old_weight")).cast("decimal(5,2)").alias(
            "new_weight"
        ),
        "accepted",
    )
    updates = rows.where("accepted").select("category_id", "course_id", F.col("new_weight").alias("_w"))
    table = categories.join(updates, ["category_id", "course_id"], "left").select(
        "category_id", "course_id", "category_name",
        F.coalesce("_w", "weight_percentage").cast("decimal(5,2)").alias("weight_percentage"),
    )
    refused = violations(course_rules, "weight_changes", F.col("rule"), "course_id")
    return Change(rows, table, refused)


def _in_scope(categories: DataFrame, changes: DataFrame) -> DataFrame:
    courses = changes.select("course_id").dropDuplicates()
    return categories.join(courses, "course_id", "left_semi").select(
        "category_id", "course_id", "category_name", F.col("weight_percentage").alias("old_weight")
    )


def _total_rule(proposed: DataFrame, failed: Column, rule: str) -> DataFrame:
    totals = proposed.groupBy("course_id").agg(F.sum("_new").alias("_total"))
    return totals.where(failed).select("course_id", F.lit(rule).alias("rule"))


def apply_weight_changes(categories: DataFrame, changes: DataFrame) -> Change:
    """Replace each listed course's whole weight distribution; unlisted categories become 0.

    A change set is refused when it lists a category twice or has a null or
    out-of-range weight, and the course keeps its weights when the result does
    not total exactly 100 or it has no category. Ids of other courses are ignored.
    """
    repeated = (
        changes.groupBy("course_id", "category_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        .select("course_id", F.lit("pk_weight_changes").alias("rule"))
    )
    listed = changes.select("course_id", "category_id", "new_weight_percentage").dropDuplicates(
        ["course_id", "category_id"]
    )
    proposed = _in_scope(categories, changes).join(listed, ["course_id", "category_id"], "left").withColumn(
        "_new", F.coalesce("new_weight_percentage", F.lit(0).cast("decimal(5,2)"))
    )
    no_categories = changes.select("course_id").dropDuplicates().join(
        categories.select("course_id"), "course_id", "left_anti"
    ).select("course_id", F.lit("no_categories").alias("rule"))
    not_100 = _total_rule(proposed, F.col("_total") != hundred(), "weights_not_100")
    rules = union_all([repeated, _set_rules(changes), no_categories, not_100])
    return _weight_change(categories, changes, proposed, rules)


def remap_weights_by_name(categories: DataFrame, changes: DataFrame) -> Change:
    """Set weights by category name (ignoring case and accents); unlisted categories keep theirs.

    A course is refused when a weight is null or out of range, two rows match
    one category, or the resulting total is above 100.
    """
    scope = _in_scope(categories, changes).withColumn("_name", ci("category_name"))
    named = changes.select("course_id", ci("category_name").alias("_name"), "change_id", "new_weight_percentage")
    matches = scope.join(named, ["course_id", "_name"])
    per_category = matches.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("_matches"), F.first("new_weight_percentage").alias("_w")
    )
    twice = per_category.where("_matches > 1").join(scope.select("category_id", "course_id"), "category_id").select(
        "course_id", F.lit("pk_weight_changes").alias("rule")
    )
    proposed = scope.join(per_category, "category_id", "left").withColumn(
        "_new", F.when(F.col("_matches").isNotNull(), F.col("_w")).otherwise(F.col("old_weight"))
    )
    over = _total_rule(proposed, F.col("_total") > hundred(), "weights_exceed_100")
    rules = union_all([_set_rules(changes), twice, over])
    return _weight_change(categories, changes, proposed.drop("_name"), rules)


def update_weights(categories: DataFrame, changes: DataFrame) -> Change:
    """Apply weight updates by category id under the update rules (no move, total at most 100).

    For a category listed twice the larger change_id applies; unknown ids are
    ignored; a total below 100 is allowed.
    """
    owners = categories.select("category_id", F.col("course_id").alias("_owner")).dropDuplicates()
    moved = changes.join(owners, "category_id").where(F.col("_owner") != F.col("course_id")).select(
        "course_id", F.lit("category_moved").alias("rule")
    )
    latest = changes.groupBy("course_id", "category_id").agg(
        F.max_by("new_weight_percentage", "change_id").alias("_w")
    )
    proposed = _in_scope(categories, changes).join(latest, ["course_id", "category_id"], "left").withColumn(
        "_new", F.when(F.col("_w").isNotNull(), F.col("_w")).otherwise(F.col("old_weight"))
    )
    over = _total_rule(proposed, F.col("_total") > hundred(), "weights_exceed_100")
    rules = union_all([moved, _set_rules(changes), over])
    return _weight_change(categories, changes, proposed, rules)
