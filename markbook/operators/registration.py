"""Students who leave courses, alone or mixed with those who join them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markbook.functions.ids import max_id, sequence_ids
from markbook.operators.checks import violations
from markbook.sources.book import Book, unique_scores
from markbook.sources.schema import SCHEMAS
from markbook.sources.store import stage

PAIR = ["student_id", "course_id"]


@dataclass(frozen=True)
class Departure:
    """What a change of enrollments leaves: its report, the two tables, the archived scores and the refused requests."""

    rows: DataFrame
    enrollments: DataFrame
    scores: DataFrame
    archived: DataFrame
    refused: DataFrame


def _counts(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy(*PAIR).agg(F.count(F.lit(1)).alias(name))


def _number(name: str) -> Column:
    return F.coalesce(name, F.lit(0)).cast("long")


def withdraw_enrollments(book: Book, requests: DataFrame) -> Departure:
    """Take students out of courses: the first request for an enrolled pair removes its enrollments and archives its scores.

    Requests count once however often they were sent. Those for a pair that is not enrolled, or no longer, are refused.
    """
    once = requests.dropDuplicates(["request_id"])
    first = once.groupBy(*PAIR).agg(F.min(F.struct("requested_at", "request_id"))["request_id"].alias("request_id"))
    enrolled = _counts(book.enrollments, "enrollments_removed")
    left = stage(first.join(enrolled, PAIR), "withdrawals")
    scores = unique_scores(book.scores)
    archived = scores.join(left, PAIR, "left_semi").select(*SCHEMAS["scores"].names)
    moved = left.join(_counts(archived, "scores_archived"), PAIR, "left").drop(*PAIR)
    accepted = F.col("enrollments_removed").isNotNull()
    rows = once.join(moved, "request_id", "left").select(
        "request_id", *PAIR, accepted.alias("accepted"), _number("enrollments_removed").alias("enrollments_removed"), _number("scores_archived").alias("scores_archived")
    )
    return Departure(
        rows,
        book.enrollments.join(left, PAIR, "left_anti").select(*SCHEMAS["enrollments"].names),
        scores.join(left, PAIR, "left_anti").select(*SCHEMAS["scores"].names),
        archived,
        violations(rows.where("not accepted"), "withdrawal_requests", "not_enrolled", "request_id"),
    )


def registration_run(book: Book, joining: DataFrame, leaving: DataFrame) -> Departure:
    """Take enrollment and withdrawal requests in the order they were made; of equal times, enrollments come first.

    After a valid request to enroll, a pair is enrolled, whether the request was needed or not, and after one to withdraw it isn't. So each
    request needs only the kind of the one before it, or the stored enrollments if it is the first, and no pair waits for another.

    ``rows`` has the enrollments after the last request, with the ``request_id`` of new ones and ``scores_kept``.
    """
    known = book.students.select("student_id").distinct().withColumn("_student", F.lit(True))
    offered = book.courses.select("course_id").distinct().withColumn("_course", F.lit(True))
    joins = joining.dropDuplicates(["request_id"]).join(known, "student_id", "left").join(offered, "course_id", "left")
    unknown = F.when(F.col("_student").isNull(), "fk_enrollment_student").when(F.col("_course").isNull(), "fk_enrollment_course")
    columns = ["request_id", *PAIR, "requested_at", "leaves", "rule"]
    asked = stage(
        joins.withColumns({"leaves": F.lit(0), "rule": unknown})
        .select(*columns)
        .unionByName(leaving.dropDuplicates(["request_id"]).withColumns({"leaves": F.lit(1), "rule": F.lit(None).cast("string")}).select(*columns)),
        "registrations",
    )
    order = Window.partitionBy(*PAIR).orderBy("requested_at", "leaves", "request_id")
    stored = book.enrollments.select(*PAIR).distinct().withColumn("_stored", F.lit(True))
    before = F.coalesce(F.lag("leaves").over(order) == 0, F.col("_stored"), F.lit(False))
    valid = asked.where("rule is null").join(stored, PAIR, "left").withColumn("_before", before)
    needless = F.when(F.col("_before") & (F.col("leaves") == 0), "uq_enrollment").when(~F.col("_before") & (F.col("leaves") == 1), "not_enrolled")
    last = F.lead("request_id").over(order).isNull()
    judged = stage(valid.withColumns({"rule": needless, "_after": last & (F.col("leaves") == 0)}).select(*columns, "_after"), "registrations")

    accepted = judged.where("rule is null")
    left = accepted.where("leaves = 1").select(*PAIR).distinct()
    new = sequence_ids(accepted.where("leaves = 0").select(*columns), ["requested_at", "request_id"], max_id(book.enrollments, "enrollment_id"), "enrollment_id")
    # Of a pair's accepted enrollments only the last can still hold, and it does if the pair's last request was to enroll.
    standing = judged.where("_after").select(*PAIR)
    latest = new.groupBy(*PAIR).agg(F.max(F.struct("enrollment_id", "request_id")).alias("last")).join(standing, PAIR, "left_semi")
    columns = ["enrollment_id", *PAIR, "request_id"]
    kept = book.enrollments.join(left, PAIR, "left_anti").withColumn("request_id", F.lit(None).cast("long")).select(*columns)
    now = stage(kept.unionByName(latest.select("last.enrollment_id", *PAIR, "last.request_id")), "enrollments-after")

    scores = unique_scores(book.scores).select(*SCHEMAS["scores"].names)
    still = scores.join(left, PAIR, "left_anti").select(*SCHEMAS["scores"].names)
    rows = now.join(_counts(still, "scores_kept"), PAIR, "left").select(*columns, _number("scores_kept").alias("scores_kept"))
    refused = asked.where("rule is not null").unionByName(judged.where("rule is not null").select(*asked.columns))
    table = {0: "enrollment_requests", 1: "withdrawal_requests"}
    by_kind = [violations(refused.where(F.col("leaves") == kind), name, F.col("rule"), "request_id") for kind, name in table.items()]
    archived = scores.join(left, PAIR, "left_semi").select(*SCHEMAS["scores"].names)
    return Departure(rows, now.select(*SCHEMAS["enrollments"].names), still, archived, by_kind[0].unionByName(by_kind[1]))
