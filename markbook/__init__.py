"""markbook: weighted assessment analytics on Spark.

Reports, weighted final grades, validated bulk changes and integrity audits over
a course grading book (students, courses, enrollments, categories, assignments
and scores), written as DataFrame jobs that scale with the fact table.
"""

from markbook.sources.book import Book, read_book, read_table

__all__ = ["Book", "read_book", "read_table"]
