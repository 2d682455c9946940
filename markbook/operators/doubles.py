"""Students who were probably entered twice, misspellings included."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from markbook.sources.book import Book
from markbook.sources.store import stage


@F.arrow_udf(StringType())
def plain_text(texts: pa.Array) -> pa.Array:
    """Texts in lower case and without accents, so that their characters can be compared one by one."""

    def plain(text: str | None) -> str | None:
        return None if text is None else "".join(c for c in unicodedata.normalize("NFD", text.casefold()) if not unicodedata.combining(c))

    return pa.array([plain(text) for text in texts.to_pylist()], pa.string())


def _keys(text: Column) -> Column:
    """Hashes of the text and of all texts with one character less: two texts that differ in one character have one in common."""
    shorter = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(text))), lambda at: F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text))))
    return F.array_distinct(F.transform(F.array_append(shorter, text), lambda one: F.xxhash64(one)))


def alike_pairs(rows: DataFrame, texts: DataFrame, *within: str) -> DataFrame:
    """Pairs ``student_id_1 < student_id_2`` of ``rows`` whose texts are equal or one added, removed or replaced character apart.

    ``rows`` has ``student_id``, ``text`` and the columns ``within`` that both must share; ``texts`` has each student's text once. Only
    students that share a key are compared, and nearly all of those are alike, however common the parts of a name are.
    A text has as many keys as characters, so the keys are shuffled and sorted: a small table of students would seem fit to be broadcast.
    """
    keyed = rows.where("text is not null").select("student_id", *within, F.explode(_keys(F.col("text"))).alias("key"))
    one, two = keyed.withColumnRenamed("student_id", "student_id_1"), keyed.withColumnRenamed("student_id", "student_id_2")
    pairs = one.join(two.hint("merge"), [*within, "key"]).where("student_id_1 < student_id_2").select("student_id_1", "student_id_2").distinct()
    for side in ("1", "2"):
        pairs = pairs.join(texts.select(F.col("student_id").alias(f"student_id_{side}"), F.col("text").alias(f"text_{side}")), f"student_id_{side}")
    return pairs.where(F.levenshtein("text_1", "text_2", 1) >= 0).select("student_id_1", "student_id_2")


def double_students(book: Book) -> DataFrame:
    """Pairs of students with alike emails, or with alike full names and a course in common.

    Case, accents and blanks around a text don't count. Pairs are not chained.
    """
    name = F.concat(F.trim("first_name"), F.lit(" "), F.trim("last_name"))
    people = stage(book.students.select("student_id", plain_text(F.trim("email")).alias("email"), plain_text(name).alias("name")), "plain-students")
    emails, names = (people.select("student_id", F.col(column).alias("text")) for column in ("email", "name"))
    enrolled = book.enrollments.select("student_id", "course_id").distinct().join(names, "student_id")
    pair = ["student_id_1", "student_id_2"]
    by_email = alike_pairs(emails, emails).withColumn("by_email", F.lit(True))
    by_name = alike_pairs(enrolled, names, "course_id").withColumn("by_name", F.lit(True))
    flags = (F.coalesce(old, F.lit(False)).alias(new) for old, new in (("by_email", "email_alike"), ("by_name", "name_alike")))
    return by_email.join(by_name, pair, "full").select(*pair, *flags)
