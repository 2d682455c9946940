"""The audit equals the union of the separate checks, which it computes with fewer passes."""

from decimal import Decimal

import pytest

from markbook.operators import checks
from markbook.sources.book import read_book
from tests.fixtures import edge_book, frame


def _separate(book):
    frames = [
        checks.check_not_null(book),
        checks.check_primary_keys(book),
        checks.check_unique_keys(book),
        checks.check_foreign_keys(book),
        checks.check_composite_keys(book),
        checks.check_ranges(book),
        checks.check_score_course(book),
        checks.check_score_cap(book),
        checks.course_totals_above_100(book.categories),
    ]
    return checks.distinct_violations(checks.union_all(frames))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder_name", ["sf0001", "odd"])
def test_audit_equals_separate_checks_on_tables(spark, request, folder_name):
    book = read_book(spark, request.getfixturevalue(folder_name))
    assert _rows(checks.audit(book)) == _rows(_separate(book))


def test_audit_equals_separate_checks_on_broken_scores(spark):
    """Scores that break each row rule once: null score, negative, unenrolled, wrong course, above the cap."""
    base = edge_book(spark)
    extra = [
        (9001, 101, 1, 1, None),
        (9002, 101, 1, 1, Decimal("-1.00")),
        (9003, 101, 999, 1, Decimal("5.00")),
        (9004, 101, 1, 999, Decimal("5.00")),
        (9005, 101, 1, 1, Decimal("99999.00")),
        (9005, 101, 1, 1, Decimal("99999.00")),
    ]
    book = base.with_tables(scores=base.scores.unionByName(frame(spark, "scores", extra)))
    audited = _rows(checks.audit(book))
    assert audited == _rows(_separate(book))
    rules = {(r[1], r[2]) for r in audited}
    assert {("chk_score_nonnegative", "9002"), ("fk_score_enrollment", "9003"),
            ("score_course_mismatch", "9004"), ("score_above_max", "9005"), ("pk_scores", "9005")} <= rules
