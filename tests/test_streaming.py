"""The submission stream: restarting from the checkpoint loses nothing and applies nothing twice."""

import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from markbook.plans import reference_sql
from markbook.session import new_folder
from markbook.sources.schema import BOOK_TABLES
from markbook.streaming import submissions
from markbook.streaming.state import BucketedState
from tests.compare import same_rows

JOBS = {
    "merge_score_submissions": submissions.merge_score_submissions,
    "live_final_grades": submissions.live_final_grades,
    "rolling_assignment_stats": submissions.rolling_assignment_stats,
    "daily_submission_counts": submissions.daily_submission_counts,
}


def _feed_folder(source: str, parts: int) -> tuple[str, list]:
    """A copy of the book with the submission feed as a folder; returns it and the feed split by arrival."""
    folder = tempfile.mkdtemp(prefix="markbook-feed-")
    for name in BOOK_TABLES:
        shutil.copy(os.path.join(source, f"{name}.parquet"), folder)
    feed = pq.read_table(os.path.join(source, "score_submissions.parquet"))
    order = pc.sort_indices(feed, sort_keys=[("recorded_at", "ascending")])
    feed = feed.take(order)
    size = -(-feed.num_rows // parts)
    os.makedirs(os.path.join(folder, "score_submissions.parquet"))
    return folder, [feed.slice(i * size, size) for i in range(parts)]


def _arrive(folder: str, part, index: int) -> None:
    pq.write_table(part, os.path.join(folder, "score_submissions.parquet", f"part-{index}.parquet"))


def test_stop_within_a_batch_loses_and_repeats_nothing(spark, sf0001, monkeypatch):
    """The first run stops after a batch's winners are written and before its quarantine is."""
    out = new_folder(spark, "test-stopped")
    write = submissions._write_batch

    def stopping(df, root, part, batch_id):
        if part == "quarantine":
            raise RuntimeError("stopped by the test")
        write(df, root, part, batch_id)

    monkeypatch.setattr(submissions, "_write_batch", stopping)
    with pytest.raises(Exception, match="stopped by the test"):
        submissions.merge_score_submissions(spark, sf0001, out=out)
    monkeypatch.undo()
    same_rows(submissions.merge_score_submissions(spark, sf0001, out=out), sf0001, reference_sql("merge_score_submissions"))


def test_missing_record_of_a_passed_batch_is_an_error(spark, sf0001, monkeypatch):
    out = new_folder(spark, "test-unrecorded")
    monkeypatch.setattr(submissions, "make_dir", lambda *_: None)
    with pytest.raises(RuntimeError, match="never finished"):
        submissions.merge_score_submissions(spark, sf0001, out=out)


def test_first_batch_and_stored_scores_are_written_once(spark, sf0001):
    """The stored scores are not kept by themselves first, and no bucket is dealt out again to be written."""
    out = new_folder(spark, "test-first-batch")
    submissions.live_final_grades(spark, sf0001, out=out)
    state = BucketedState(spark, os.path.join(out, "state"), "student_id")
    assert state.versions() == [0]
    for bucket in state.version(0)["tables"]["scores"]["buckets"].values():
        assert len([name for name in os.listdir(bucket) if name.endswith(".parquet")]) == 1


def test_merging_keeps_copies_and_repeated_pairs_apart(spark):
    scores = [(1, 10, 7, 3, "5.00"), (1, 10, 7, 3, "5.00"), (2, 10, 7, 3, "6.00"), (3, 11, 7, 3, "7.00"), (4, 11, 7, 3, "8.00"), (5, 12, 7, 3, None)]
    stored = spark.createDataFrame(scores, "score_id long, assignment_id long, student_id long, course_id long, score string")
    won = [(7, 11, 3, "9.00", 50), (8, 11, 3, "1.00", 60)]
    winners = spark.createDataFrame(won, "student_id long, assignment_id long, course_id long, score string, submission_id long")
    stored, winners = (rows.withColumn("score", rows.score.cast("decimal(7,2)")) for rows in (stored, winners))
    placed = submissions.placed_scores(stored, winners)
    assert placed._jdf.queryExecution().executedPlan().toString().count("Scan ExistingRDD") == 2  # each table is read once
    merged = submissions.merged_scores(placed, first_id=5).select("score_id", "assignment_id", "student_id", "score")
    found = sorted((*row[:3], row.score and str(row.score)) for row in merged.collect())
    assert found == [(1, 10, 7, "5.00"), (2, 10, 7, "6.00"), (3, 11, 7, "9.00"), (5, 12, 7, None), (6, 11, 8, "1.00")]
