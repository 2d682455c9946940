"""Whole-book jobs: loading raw tables, saving a book, and the term grade run."""

from __future__ import annotations

import os
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.functions.ids import max_id, sequence_ids
from markbook.functions.text import ci
from markbook.operators import changes, checks, grades
from markbook.operators.loading import PARENTS, load_summary, load_table, quarantine_rows
from markbook.plans.output import output_folder, persist
from markbook.sources.book import Book, empty_book, read_book, read_table, table_path, unique_scores, within
from markbook.sources.schema import BOOK_TABLES, PRIMARY_KEY, SCHEMAS, UNIQUE_KEYS
from markbook.sources.paths import exists
from markbook.sources.store import compare_multisets, stage, write_table


def load_book(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Admit the raw tables of ``folder`` under every standing rule.

    Writes the six loaded tables and ``quarantine`` (refused rows with a rule)
    to a new folder; each loaded table is written before its children are
    checked against it, which cuts the plan at every step. Tables that don't
    refer to each other load side by side. The input folder is
    only read. Returns per table: rows read, loaded and refused.
    """
    target = output_folder(spark, out, "load_book")
    loads: dict[str, Future] = {}

    def load(name: str) -> tuple[DataFrame, DataFrame]:
        parents = {parent: loads[parent].result()[0] for parent in PARENTS[name]}
        result = load_table(name, read_table(spark, folder, name), parents)
        return persist(spark, result.table, target, name), persist(spark, result.refused, target, f"refused_{name}")

    with ThreadPoolExecutor(len(BOOK_TABLES)) as pool:  # one thread a table, as some wait for others
        for name in BOOK_TABLES:
            loads[name] = pool.submit(inheritable_thread_target(spark)(load), name)
    outcome = {name: future.result() for name, future in loads.items()}
    write_table(checks.union_all([quarantine_rows(name, refused) for name, (_, refused) in outcome.items()]), target, "quarantine")
    return checks.union_all([load_summary(name, read_table(spark, folder, name), *tables) for name, tables in outcome.items()])


def save_book(spark: SparkSession, folder: str, out: str | None = None, empty: bool = False) -> DataFrame:
    """Write the six tables (copies kept) to a new folder, read them back and compare.

    With ``empty=True`` an empty book with the declared schemas is written: the reset.
    Returns per table: rows written, rows read back, and whether the read-back
    table equals the source as a multiset with the declared types.
    """
    target = output_folder(spark, out, "save_book")
    source: Book = empty_book(spark) if empty else read_book(spark, folder)
    if exists(spark, target):
        raise FileExistsError(f"{target} already exists")
    frames = []
    for name in BOOK_TABLES:
        src = source.table(name).select(*SCHEMAS[name].names)
        write_table(src, target, name)
        back = spark.read.parquet(table_path(target, name))
        typed = [f.dataType for f in back.schema] == [f.dataType for f in SCHEMAS[name]]
        compared = compare_multisets(src, back)
        frames.append(
            compared.select(
                F.lit(name).alias("table_name"),
                F.col("left_rows").alias("rows_written"),
                F.col("right_rows").alias("rows_read_back"),
                (F.col("same") & F.lit(typed)).alias("same"),
            )
        )
    return checks.union_all(frames)


def term_grade_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The term's whole change sequence, then both grades on the changed book.

    In order: append the requested assignments, replace the listed courses'
    weights, apply the bonus point requests; each step sees the one before and
    its changed table is written (with its refusals) before the next reads it.
    Returns one row per graded (course, student) with the weighted and the
    drop-lowest grade.
    """
    target = output_folder(spark, out, "term_grade_run")
    book = read_book(spark, folder)

    added = changes.append_new_assignments(book, read_table(spark, folder, "new_assignments"))
    write_table(added.refused, target, "quarantine_new_assignments")
    book = book.with_tables(assignments=persist(spark, added.table, target, "assignments"))

    weights = changes.apply_weight_changes(book.categories, read_table(spark, folder, "weight_changes"))
    write_table(weights.refused, target, "quarantine_weight_changes")
    book = book.with_tables(categories=persist(spark, weights.table, target, "categories"))

    bonus = changes.apply_point_adjustments(book, read_table(spark, folder, "point_adjustments"))
    write_table(bonus.refused, target, "quarantine_point_adjustments")
    book = book.with_tables(scores=persist(spark, bonus.table, target, "scores"))

    return grades.both_grades(book)


def term_grade_run_refusals(spark: SparkSession, folder: str) -> DataFrame:
    """The new assignments and weight change sets that a term run refuses, with every rule each breaks.

    The weight total of a change set is judged only if its rows are sound.
    """
    book = read_book(spark, folder)
    added = changes.append_new_assignments(book, read_table(spark, folder, "new_assignments")).refused
    weights = changes.apply_weight_changes(book.categories, read_table(spark, folder, "weight_changes")).refused
    columns = ["table_name", "row_key", "rule"]
    due_date = F.when(F.col("rule") == "invalid_due_date", "type_assignments_due_date").otherwise(F.col("rule"))
    total = F.col("rule").isin("no_categories", "weights_not_100")
    unsound = weights.where(~total).select("row_key").distinct()
    judged = weights.where(~total).unionByName(weights.where(total).join(unsound, "row_key", "left_anti").select(*weights.columns))
    return added.withColumn("rule", due_date).select(*columns).unionByName(judged.select(*columns)).distinct()


def course_rollover(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Open next year's offering of every valid course, with its categories and assignments under new ids.

    Writes ``courses``, ``categories`` and ``assignments`` (the admitted rows and the copies) and ``not_offered``, the courses whose
    next offering exists. Returns one row per copied assignment.
    """
    target = output_folder(spark, out, "course_rollover")
    raw = {name: read_table(spark, folder, name) for name in ("courses", "categories", "assignments")}
    source: dict[str, DataFrame] = {}
    for name, rows in raw.items():
        source[name] = load_table(name, rows, source).table

    offering = [ci("department").alias("_d"), ci("course_number").alias("_n"), ci("semester").alias("_s")]
    existing = source["courses"].select(*offering, F.col("year").alias("_year"))
    coming = source["courses"].withColumn("year", (F.col("year") + 1).cast("int")).select("*", *offering, F.col("year").alias("_year"))
    key = ["_d", "_n", "_s", "_year"]
    write_table(coming.join(existing, key, "left_semi").select("course_id", F.lit("uq_course_offering").alias("rule")), target, "not_offered")

    def copied(name: str, rows: DataFrame, id_col: str) -> DataFrame:
        """The rows under new ids, which also stay known as ``_<id_col>``."""
        old = rows.withColumn(f"_{id_col}", F.col(id_col)).drop(id_col)
        made = sequence_ids(old, [f"_{id_col}"], max_id(raw[name], id_col), id_col)
        return persist(spark, made.select(*SCHEMAS[name].names, f"_{id_col}"), target, f"new_{name}")

    courses = copied("courses", coming.join(existing, key, "left_anti").drop(*key), "course_id")
    new_course = courses.select(F.col("_course_id").alias("course_id"), F.col("course_id").alias("_new_course"))

    def moved(rows: DataFrame) -> DataFrame:
        return rows.join(new_course, "course_id").withColumn("course_id", F.col("_new_course")).drop("_new_course")

    categories = copied("categories", moved(source["categories"]), "category_id")
    new_category = categories.select(F.col("_category_id").alias("category_id"), F.col("category_id").alias("_new_category"))
    works = moved(source["assignments"]).join(new_category, "category_id").withColumn("category_id", F.col("_new_category"))
    undated = works.drop("_new_category").withColumn("due_date", F.lit(None).cast("date"))
    assignments = copied("assignments", undated, "assignment_id")
    for name, new in (("courses", courses), ("categories", categories), ("assignments", assignments)):
        write_table(source[name].unionByName(new.select(*SCHEMAS[name].names)), target, name)
    return assignments.select(
        "assignment_id", F.col("_assignment_id").alias("source_assignment_id"), "course_id", "category_id", "assignment_name", "max_points"
    )


def load_book_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The rows that loading the book refuses, each with the first rule it breaks.

    Row rules come first, then keys held by an admitted row with a smaller id, then references.
    """
    target = output_folder(spark, out, "load_book_quarantine")
    load_book(spark, folder, out=target)
    frames = []
    for name in BOOK_TABLES:
        row_id = F.col(PRIMARY_KEY[name])
        refused = spark.read.parquet(table_path(target, f"refused_{name}"))
        over = refused.where("rule = 'weights_exceed_100'").drop("rule", "contested")
        held = read_table(spark, target, name).unionByName(over)
        by_reference = F.col("rule").rlike("^(fk_|no_categories|weights_not_100|score_above_max)")
        held_by = F.lit(None).cast("string")
        for rule, (owner, columns) in UNIQUE_KEYS.items():
            if owner == name:
                texts = {c for c, kind in held.dtypes if kind == "string"}
                key = [(ci(c) if c in texts else F.col(c)).alias(f"_{c}") for c in columns]
                names = [f"_{c}" for c in columns]
                # Only contested rows can have the key of another. They are few and written first, so that not all held rows are shuffled.
                asked = stage(refused.where(by_reference & F.col("contested")).select(*key).distinct(), "asked-keys")
                first = held.select(row_id, *key).join(asked, names, "left_semi").groupBy(*names).agg(F.min(row_id).alias("_first"))
                refused = refused.select("*", *key).join(first, names, "left").drop(*names).withColumnRenamed("_first", f"_{rule}")
                held_by = F.coalesce(held_by, F.when(F.col(f"_{rule}") < row_id, rule))
        first_rule = F.when(by_reference, F.coalesce(held_by, "rule")).otherwise(F.col("rule"))
        frames.append(refused.select(F.lit(name).alias("table_name"), row_id.alias("row_id"), first_rule.alias("rule")).distinct())
    return checks.union_all(frames)


def conform_book(spark: SparkSession, texts: dict[str, DataFrame], out: str | None = None) -> DataFrame:
    """Give all-text extracts of the six tables their declared types and report every value that does not fit.

    Writes the six typed tables under ``out``. A number or date that does not fit becomes null; text over its limit is kept.
    """
    target = output_folder(spark, out, "conform_book")
    frames = []
    for name in BOOK_TABLES:
        typed, misfits = changes.conform_table(texts[name], name)
        write_table(typed, target, name)
        frames.append(misfits)
    return checks.union_all(frames)


def close_term(spark: SparkSession, folder: str, out: str | None = None, semester: str = "Fall", year: int = 2025) -> DataFrame:
    """Freeze the final grades of a term and move its courses, with all that belongs to them, from the live book to an archive.

    Writes the books ``live`` and ``archive`` (the latter without students), ``grades``, and ``refused_courses`` under ``out``. Every stored row is in one of
    the two books, copies of a score once. Returns the frozen grades, one row for each student who was enrolled or has scores.
    """
    target = output_folder(spark, out, "close_term")
    book = read_book(spark, folder)
    book = book.with_tables(scores=unique_scores(book.scores).select(*SCHEMAS["scores"].names))
    of_term = (F.lower(F.trim("semester")) == semester.strip().lower()) & (F.col("year") == year)
    courses = stage(book.courses.where(of_term).select("course_id").distinct(), "closed-courses")
    write_table(checks.refused_courses(within(book, courses=courses)), target, "refused_courses")

    archive, live = os.path.join(target, "archive"), os.path.join(target, "live")
    write_table(book.students, live, "students")
    archived = {}
    for name in BOOK_TABLES[1:]:
        rows, moved = book.table(name), courses
        if name == "scores":  # a score belongs to its assignment's course
            moved = archived["assignments"].select("assignment_id").distinct()
        key = moved.columns[0]
        archived[name] = persist(spark, rows.join(moved, key, "left_semi").select(*rows.columns), archive, name)
        write_table(rows.join(moved, key, "left_anti").select(*rows.columns), live, name)

    pair = ["course_id", "student_id"]
    homes = archived["assignments"].select("assignment_id", "course_id")
    scored = archived["scores"].drop("course_id").join(homes, "assignment_id").groupBy(*pair).agg(F.count(F.lit(1)).alias("scores_archived"))
    frozen = grades.both_grades(within(book, courses=courses)).select(*pair, "final_grade", "final_grade_with_drop")
    rows = archived["enrollments"].select(*pair).distinct().join(scored, pair, "full").join(frozen, pair, "left")
    count = F.coalesce("scores_archived", F.lit(0)).cast("long").alias("scores_archived")
    return persist(spark, rows.select(*pair, "final_grade", "final_grade_with_drop", count), target, "grades")
