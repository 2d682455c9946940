"""Score submissions as a stream: upsert into scores, live grades, rolling statistics, daily counts.

The feed is read with ``readStream`` and its declared schema. Each micro-batch
is validated against the static assignments and enrollments inside
``foreachBatch`` and written once, with a record of its own when the write has
finished. A batch replayed after a restart is skipped if it has one: together with
the checkpointed offsets nothing is lost or applied twice.

The winner of a (student, assignment) pair is the valid submission with the
latest ``submitted_at`` (then the larger ``submission_id``): a maximum of a
struct, which ignores resent copies and arrival order, so late rows can never
override newer ones and batches can be combined in any order.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from markbook.functions.ids import max_id, sequence_ids
from markbook.functions.numeric import round_half_up
from markbook.operators import grades, penalties, reports
from markbook.operators.changes import check_submissions
from markbook.plans.lifecycle import load_book
from markbook.plans.output import output_folder, persist
from markbook.sources.book import Book, read_book, read_table, table_path, unique_scores, unique_submissions
from markbook.sources.schema import SCHEMAS
from markbook.sources.paths import child_names, is_file, make_dir
from markbook.sources.store import stage, write_table
from markbook.streaming.state import START, BucketedState, Draft

PAIR = ["student_id", "assignment_id"]
WINNER_FIELDS = ("submitted_at", "submission_id", "score", "course_id")


def submission_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The score submission feed of ``folder`` as a stream with its declared schema.

    ``<folder>/score_submissions.parquet`` may be a folder of feed files (new
    files are picked up as they arrive) or a single file.
    """
    path = table_path(folder, "score_submissions")
    reader = spark.readStream.schema(SCHEMAS["score_submissions"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _records(root: str, part: str) -> str:
    return os.path.join(root, "_finished", part)


def _attempts(spark: SparkSession, root: str, part: str) -> dict[int, str]:
    """The folder of every finished batch, by batch id, as its record names it."""
    found = {}
    for record in child_names(spark, _records(root, part)):
        batch_id, attempt = record.split("_")
        found.setdefault(int(batch_id), os.path.join(root, part, f"batch={batch_id}", f"attempt={attempt}"))
    return found


def _write_batch(df: DataFrame, root: str, part: str, batch_id: int) -> None:
    """Write one micro-batch's output once: a replayed batch whose write finished is skipped.

    Each attempt writes to its own ``attempt=<uuid>`` folder and leaves a record named after batch and attempt when it has
    finished. An attempt cut short by a failure has no record, so it is never read or overwritten; a
    batch's content is the same in every attempt because it is computed from the same
    checkpointed offsets. Nothing depends on the markers that Hadoop's committers may or may not leave.
    """
    spark = df.sparkSession
    if batch_id in _attempts(spark, root, part):
        return
    attempt = uuid.uuid4().hex
    df.write.parquet(os.path.join(root, part, f"batch={batch_id}", f"attempt={attempt}"))
    make_dir(spark, os.path.join(_records(root, part), f"{batch_id}_{attempt}"))


def _passed(spark: SparkSession, root: str, query: str) -> set[int]:
    """The batches that the stream's checkpoint has passed."""
    return {int(name) for name in child_names(spark, os.path.join(root, "_checkpoints", query, "commits")) if name.isdigit()}


def _require_finished(spark: SparkSession, root: str, query: str, parts: tuple[str, ...]) -> None:
    """Raise when the stream's checkpoint has passed a batch whose output has no record."""
    for part in parts:
        if missing := _passed(spark, root, query) - set(_attempts(spark, root, part)):
            raise RuntimeError(f"{part} of batches {sorted(missing)} under {root} were never finished, but the stream has passed them")


def _read_parts(spark: SparkSession, root: str, part: str, schema) -> DataFrame:
    """Every finished batch written under ``root/part``."""
    paths = list(_attempts(spark, root, part).values())
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def _run_folder(root: str) -> str:
    """A new folder for the tables one run of a job writes after its stream."""
    return os.path.join(root, "runs", uuid.uuid4().hex)


def batch_winners(valid: DataFrame) -> DataFrame:
    """Per (student, assignment): the winning valid submission, as a struct column ``w``."""
    return valid.groupBy(*PAIR).agg(F.max(F.struct(*WINNER_FIELDS)).alias("w"))


def winners_of(parts: DataFrame) -> DataFrame:
    """Combine per-batch winners into the overall winner of every pair."""
    best = parts.groupBy(*PAIR).agg(F.max("w").alias("w"))
    return best.select(
        *PAIR,
        F.col("w.course_id").alias("course_id"),
        F.col("w.score").alias("score"),
        F.col("w.submission_id").alias("submission_id"),
        F.col("w.submitted_at").alias("submitted_at"),
    )


_WINNER_PARTS = (
    "student_id bigint, assignment_id bigint, "
    "w struct<submitted_at: timestamp, submission_id: bigint, score: decimal(7,2), course_id: bigint>"
)


def placed_scores(scores: DataFrame, winners: DataFrame) -> DataFrame:
    """Stored scores with every pair that has a winner replaced by one row carrying the winner and its ``submission_id``.

    A replaced pair keeps its smallest stored score_id, a new pair has none yet. Scores and winners are dealt out together, once, by
    assignment, and copies of a stored score collapse in the same place.
    """
    columns = [*PAIR, "score_id", "course_id", "score", "submission_id"]
    none = F.lit(None).cast("bigint")
    stored = scores.withColumn("submission_id", none).select(*columns, F.lit(False).alias("_new"))
    won = winners.withColumn("score_id", none).select(*columns, F.lit(True).alias("_new"))
    pair = Window.partitionBy(*PAIR)
    copies = Window.partitionBy(*PAIR, "score_id", "_new").orderBy("score_id")
    once = stored.unionByName(won).repartition("assignment_id").withColumn("_copy", F.row_number().over(copies)).where("_copy = 1")
    met = once.withColumns({"_won": F.max("_new").over(pair), "_first": F.min("score_id").over(pair)}).where("_new = _won")
    return met.withColumn("score_id", F.when(F.col("_new"), F.col("_first")).otherwise(F.col("score_id"))).select(*columns)


def merged_scores(placed: DataFrame, first_id: int | None = None) -> DataFrame:
    """The scores table made of :func:`placed_scores`.

    New pairs get ids above ``first_id``, the largest stored one, in submission_id order, or ``-submission_id`` as a unique stand-in
    where only grades are needed.
    """
    cols = SCHEMAS["scores"].names
    if first_id is None:
        return placed.withColumn("score_id", F.coalesce("score_id", -F.col("submission_id"))).select(*cols)
    fresh = sequence_ids(placed.where("score_id is null").drop("score_id"), ["submission_id"], first_id, "score_id")
    return placed.where("score_id is not null").select(*cols).unionByName(fresh.select(*cols))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(stream: DataFrame, root: str, name: str, handler):
    return (
        stream.writeStream.option("checkpointLocation", os.path.join(root, "_checkpoints", name))
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )


def _merge_stream(spark: SparkSession, folder: str, root: str, on_batch=None, book_folder: str | None = None) -> None:
    """Run the submission stream to the end of the available data, writing winners and quarantine per batch.

    Submissions are checked against the book in ``book_folder``, by default ``folder`` itself.
    """
    assignments = read_table(spark, book_folder or folder, "assignments")
    enrollments = read_table(spark, book_folder or folder, "enrollments")

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = stage(check_submissions(unique_submissions(batch), assignments, enrollments), "checked-submissions")
        valid = checked.where(F.size("rules") == 0)
        _write_batch(batch_winners(valid), root, "winners", batch_id)
        invalid = checked.where(F.size("rules") > 0).select(
            "submission_id", F.explode("rules").alias("rule"), "recorded_at"
        )
        _write_batch(invalid, root, "quarantine", batch_id)
        if on_batch is not None:
            on_batch(batch_id)

    _run(_start(submission_stream(spark, folder), root, "merge", handle))
    _require_finished(spark, root, "merge", ("winners", "quarantine"))


def merge_score_submissions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Upsert the submission stream into scores: latest valid submission per pair wins.

    Writes ``scores`` (the merged table) and the per-batch ``winners`` and
    ``quarantine`` under ``out``; running again with the same ``out`` resumes
    from the checkpoint. Returns one row per pair with a valid submission.
    """
    root = output_folder(spark, out, "merge_score_submissions")
    _merge_stream(spark, folder, root)
    book = read_book(spark, folder)
    winners = winners_of(_read_parts(spark, root, "winners", _WINNER_PARTS))
    run = _run_folder(root)
    placed = stage(placed_scores(book.scores, winners), "placed-scores")
    write_table(merged_scores(placed, max_id(book.scores, "score_id")), run, "scores")
    result = placed.where("submission_id is not null").select(*PAIR, "course_id", "score", "submission_id", "score_id")
    return persist(spark, result, run, "merge_result")


def current_scores(scores: DataFrame) -> DataFrame:
    """Per (student, assignment) the score submitted last, or all stored ones if none was submitted.

    A submission that is ``_new`` gives way to the same one if it is known already.
    """
    latest = Window.partitionBy(*PAIR).orderBy(F.desc_nulls_last("submitted_at"), F.desc_nulls_last("submission_id"), "_new")
    # A submission without a time still replaces a stored score.
    return scores.withColumn("_place", F.rank().over(latest)).where("_place = 1").drop("_place", "_new")


def _live_table(spark: SparkSession, folder: str, out: str | None, label: str, column: str, detailed, change) -> DataFrame:
    """Keep a table current over the stream, in buckets by ``column``; every batch changes only the buckets that its winners touch.

    The state holds all current ``scores``, the ``table``, and what else it is made of. ``detailed(book, scores)`` adds to scores what the
    table needs to know of them, once, before they are kept; ``change(draft, book, scores)`` writes the table for the touched buckets, given all
    their scores. The first batch meets the stored scores as they are dealt out to the buckets, so they are written once.
    """
    root = output_folder(spark, out, label)
    book = read_book(spark, folder)
    state = BucketedState(spark, os.path.join(root, "state"), column)

    def refresh(batch_id: int) -> None:
        if batch_id in state.versions():
            return
        attempt = _attempts(spark, root, "winners").get(batch_id)
        batch = spark.read.schema(_WINNER_PARTS).parquet(attempt) if attempt else spark.createDataFrame([], _WINNER_PARTS)
        won = detailed(book, batch.select(*PAIR, "w.score", "w.submitted_at", "w.submission_id"))
        if state.versions():
            draft = state.next(batch_id, batch)
            before = draft.before("scores")
        else:
            draft = state.start(batch_id, book.scores.count())
            stored = unique_scores(book.scores.select("score_id", *PAIR, "score"), "assignment_id").drop("score_id")
            none = {"submitted_at": F.lit(None).cast("timestamp"), "submission_id": F.lit(None).cast("bigint")}
            before = detailed(book, stored).withColumns(none)
        every = before.withColumn("_new", F.lit(False)).unionByName(won.withColumn("_new", F.lit(True)))
        change(draft, book, draft.write("scores", current_scores(draft.dealt(every))))
        draft.finish()

    _merge_stream(spark, folder, root, on_batch=refresh)
    if missing := _passed(spark, root, "merge") - set(state.versions()):
        raise RuntimeError(f"{label} of batches {sorted(missing)} under {root} was never finished, but the stream has passed them")
    if not state.versions():
        refresh(START)
    return state.read("table")


def live_final_grades(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Weighted final grades kept current while submissions stream in.

    Scores are kept with the course, category and maximum of their assignment, so a batch adds up and grades the students of the
    touched buckets without looking up assignments again. After the stream, the table equals a full regrade of the merged book.
    """

    def detailed(book: Book, scores: DataFrame) -> DataFrame:
        return scores.join(book.assignments.select("assignment_id", "course_id", "category_id", "max_points"), "assignment_id")

    def change(draft: Draft, book: Book, scores: DataFrame) -> None:
        sums = draft.write("sums", grades.category_sums(book.with_tables(scored=draft.dealt(scores))))
        draft.write("table", grades.grades_of_sums(book, sums))

    return _live_table(spark, folder, out, "live_final_grades", "student_id", detailed, change)


def rolling_assignment_stats(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Assignment statistics kept current over the submission stream.

    A lowest or highest score that is replaced can't be taken out of a statistic, so the assignments of the touched buckets are computed anew.
    """

    def change(draft: Draft, book: Book, scores: DataFrame) -> None:
        draft.write("table", reports.stats_of_scores(scores, book.assignments))

    return _live_table(spark, folder, out, "rolling_assignment_stats", "assignment_id", lambda _, scores: scores, change)


def score_drift(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per assignment, how the mean score ratio moves when the submission stream is merged into the stored scores."""
    root = output_folder(spark, out, "score_drift")
    _merge_stream(spark, folder, root)
    book = read_book(spark, folder)
    merged = merged_scores(placed_scores(book.scores, winners_of(_read_parts(spark, root, "winners", _WINNER_PARTS))))

    def means(scores: DataFrame, name: str) -> DataFrame:
        rows = grades.scored_rows(book.with_tables(scores=scores), by="assignment_id").groupBy("assignment_id")
        mean = F.when(F.count("pct") > 0, F.sum("pct") / F.count("pct"))
        return rows.agg(round_half_up(mean).cast("decimal(12,2)").alias(name))

    # One row an assignment, written so that no task holds both versions of its scores at once.
    joined = stage(means(merged, "merged_mean"), "merged-means").join(means(book.scores, "stored_mean"), "assignment_id", "left")
    drift = (F.col("merged_mean") - F.col("stored_mean")).cast("decimal(12,2)").alias("drift")
    return joined.select("assignment_id", "stored_mean", "merged_mean", drift)


def score_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every value a student's score on an assignment has had, with the period in which it held.

    Version 0 is the stored score, if there is one; valid submissions follow by the time they were submitted.
    """
    book = read_book(spark, folder)
    feed = unique_submissions(read_table(spark, folder, "score_submissions"))
    valid = check_submissions(feed, book.assignments, book.enrollments).where(F.size("rules") == 0)
    order = Window.partitionBy(*PAIR).orderBy("submitted_at", "submission_id")
    submitted = valid.select(
        *PAIR, F.row_number().over(order).cast("bigint").alias("version"), "score", "submission_id", F.col("submitted_at").alias("valid_from")
    )
    first = book.scores.groupBy(*PAIR).agg(F.min(F.struct("score_id", "score")).alias("_first"))
    stored = first.select(
        *PAIR, F.lit(0).cast("bigint").alias("version"), F.col("_first.score").alias("score"),
        F.lit(None).cast("bigint").alias("submission_id"), F.lit(None).cast("timestamp").alias("valid_from"),
    )
    until = F.lead("valid_from").over(Window.partitionBy(*PAIR).orderBy("version"))
    return stored.unionByName(submitted).withColumn("valid_to", until)


def late_penalties(spark: SparkSession, folder: str, percent: int = 10) -> DataFrame:
    """Final grades on the scores merged with the submission feed, without and with ``percent`` off for each day that graded work came late."""
    book = read_book(spark, folder)
    feed = unique_submissions(read_table(spark, folder, "score_submissions"))
    valid = check_submissions(feed, book.assignments, book.enrollments).where(F.size("rules") == 0)
    winners = stage(winners_of(batch_winners(valid)), "winners")
    merged = book.with_tables(scores=merged_scores(placed_scores(book.scores, winners)))
    return penalties.late_penalties(merged, winners.withColumn("score_id", -F.col("submission_id")), percent)


def nightly_grade_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """From raw tables and the submission feed to grades fit to publish.

    Admits the valid rows of the six tables, merges the submissions that are valid against them, and computes both final
    grades. Writes the loaded book with its quarantine, the stream's winners and quarantine, ``merged/scores`` and
    ``merged/grades`` under ``out``; the input folder is only read.
    """
    root = output_folder(spark, out, "nightly_grade_run")
    admitted = os.path.join(root, "book")
    load_book(spark, folder, out=admitted)
    _merge_stream(spark, folder, root, book_folder=admitted)
    book = read_book(spark, admitted)
    winners = winners_of(_read_parts(spark, root, "winners", _WINNER_PARTS))
    merged = os.path.join(root, "merged")
    placed = stage(placed_scores(book.scores, winners), "placed-scores")
    book = book.with_tables(scores=persist(spark, merged_scores(placed, max_id(book.scores, "score_id")), merged, "scores"))
    graded = grades.both_grades(book, "n").withColumnRenamed("n", "scores_counted")
    return persist(spark, graded.select(*(name for name in graded.columns if name != "scores_counted"), "scores_counted"), merged, "grades")


def daily_submission_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Submissions and distinct students per course per UTC day of submission, late rows included.

    Each batch writes its distinct submissions, and copies and students are counted once when the
    table is made, so the stream keeps no state and a row that arrives weeks late still counts in its day.
    """
    root = output_folder(spark, out, "daily_submission_counts")
    day = F.window("submitted_at", "1 day").start.alias("window_start")
    received = submission_stream(spark, folder).select("course_id", day, "student_id", "submission_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.distinct(), root, "received", batch_id)

    _run(_start(received, root, "daily", handle))
    _require_finished(spark, root, "daily", ("received",))
    once = _read_parts(spark, root, "received", _RECEIVED).distinct()
    per_student = once.groupBy("course_id", "window_start", "student_id").agg(F.count("submission_id").alias("n"))
    counts = per_student.groupBy("course_id", "window_start").agg(
        F.sum("n").cast("bigint").alias("submissions"),
        F.count(F.lit(1)).cast("bigint").alias("students"),
    )
    return persist(spark, counts, _run_folder(root), "daily_counts")


_RECEIVED = "course_id bigint, window_start timestamp, student_id bigint, submission_id bigint"
