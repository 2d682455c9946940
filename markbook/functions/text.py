"""Text comparison under the book's collation.

The book compares names ignoring case and accents (but not blanks). Spark's
``UNICODE_CI_AI`` collation gives exactly that for equality, grouping, joins,
sorting and substring tests, and stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COLLATION = "UNICODE_CI_AI"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci(c: Column | str) -> Column:
    """The column compared ignoring case and accents; blanks still count."""
    return F.collate(_col(c), COLLATION)


def contains_ci(haystack: Column | str, needle: Column | str) -> Column:
    """Literal substring test ignoring case and accents (``%`` and ``_`` are plain)."""
    return F.contains(ci(haystack), ci(needle))


def id_text(c: Column | str) -> Column:
    """An id rendered as decimal text, the ``row_key`` of violation reports."""
    return _col(c).cast("string")
