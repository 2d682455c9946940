"""Secrets in texts: long random-looking strings, with false findings removed by a random forest.

All work on texts is done by DataFrame functions.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.sources.store import stage

_WORD = r"[^ \t\n\x0B\f\r]"
_GAP = r"[ \t\n\x0B\f\r]"
VALUE = "[A-Za-z0-9+/_-]{16,}"
#: A word that holds values, with up to two words before it.
_FOUND = f"(?<!{_WORD})(?:{_WORD}++{_GAP}++){{0,2}}?(?={_WORD}{{16}}){_WORD}*?{VALUE}{_WORD}*"

#: The most labelled findings that a forest is grown from. From more, so many are drawn by a hash of their value.
MOST_LABELLED = 200_000
#: Labelled findings with which a word or path must occur before it tells for or against a secret.
LEAST_SEEN = 10
FEATURES = ("length", "digits", "capitals", "turns", "coverage", "word_rate", "path_rate")
KEYS = ("id", "n")


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Every string of 16 or more letters, digits and ``+/_-`` in the texts, one row each.

    Returns ``id``, ``n`` (its place among the text's candidates, from 0), ``path``, ``value`` and ``word``, the nearest word before
    the value, in lower case (empty: none within two words). Names inside longer words count, such as ``token`` in ``"a":1,"token":``.
    Words before one candidate are not repeated for the next. Null and empty texts have none; repeated rows are repeated.
    """
    matches = F.regexp_extract_all(F.col(text_col), F.lit(_FOUND), F.lit(0))
    # Only the last word of a match holds values, so each piece between them is the text before one value.
    pairs = F.transform(
        matches,
        lambda match: F.zip_with(
            F.regexp_extract_all(match, F.lit(VALUE), F.lit(0)), F.split(match, VALUE), lambda value, before: F.struct(value.alias("value"), before.alias("before"))
        ),
    )
    whole = F.filter(F.flatten(pairs), lambda pair: pair["value"].isNotNull())  # behind the last value of a word is none
    found = docs.select(F.col(id_col).alias("id"), F.col(path_col).alias("path"), F.posexplode(whole).alias("n", "pair"))
    names = F.transform(F.split("pair.before", "[^A-Za-z'_-]+"), lambda name: F.lower(F.regexp_replace(name, "[^A-Za-z]", "")))
    nearest = F.get(F.reverse(F.filter(names, lambda name: name != "")), F.lit(0))
    return found.select("id", "n", "path", "pair.value", F.coalesce(nearest, F.lit("")).alias("word"))


def letter_triples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The triples of letters a-z that the words of all texts have more often than by chance, at most 17,576."""
    words = docs.select(F.explode(F.split(F.lower(F.col(text_col)), "[^a-z]+")).alias("word")).where("length(word) >= 4")
    triples = words.groupBy("word").count().select(F.explode(_triples(F.col("word"))).alias("triple")).groupBy("triple").count()
    counted = stage(triples, "letter-triples")
    total = counted.agg(F.sum("count")).first()[0] or 0
    return counted.where(F.col("count") * 26**3 > total).select("triple")


def _triples(word: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(word) - 2)), lambda at: F.substring(word, at, F.lit(3)))


def describe(candidates: DataFrame, triples: DataFrame) -> DataFrame:
    """``candidates`` with ``length``, shares of ``digits`` and ``capitals``, ``turns`` and ``coverage``.

    ``turns`` is how often the value changes between small letters, capitals, digits and signs, for each sign; ``coverage`` the share of its
    triples of signs that are common in words.
    """
    value, length = F.col("value"), F.length("value")
    borders = "(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])|(?<=[+/_-])(?=[^+/_-])"

    def share(signs: str) -> Column:
        return F.length(F.regexp_replace(value, f"[^{signs}]", "")) / length

    distinct = candidates.select("value").distinct()
    parts = distinct.select("value", F.explode(_triples(F.lower(value))).alias("triple"))
    known = parts.join(triples.withColumn("common", F.lit(1.0)), "triple", "left")
    coverage = known.groupBy("value").agg(F.avg(F.coalesce("common", F.lit(0.0))).alias("coverage"))
    shapes = {"length": length.cast("double"), "digits": share("0-9"), "capitals": share("A-Z")}
    turns = (F.length(F.regexp_replace(value, borders, " ")) - length) / length
    return candidates.join(coverage, "value").withColumns({**shapes, "turns": turns})


def judge_candidates(described: DataFrame, labelled: DataFrame, trees: int = 40, depth: int = 8, seed: int = 3) -> DataFrame:
    """``described`` with ``score``, the forest's probability that a candidate is a secret.

    ``labelled`` has some of the candidates by :data:`KEYS`, with ``is_secret`` (1 or 0; null: not labelled). Besides its own shape, a candidate is
    judged by the word before it and by its path, each by the share of secrets among the labelled candidates that have it. No labels
    at all, or of one kind only, give that kind's share as every score (none: 0.5).
    """
    wanted = labelled.where("is_secret is not null").groupBy(*KEYS).agg(F.max("is_secret").cast("double").alias("label"))
    known = stage(described.join(wanted, list(KEYS)), "labelled-candidates")
    count, share, kinds = known.agg(F.count("label"), F.avg("label"), F.count_distinct("label")).first()
    if kinds < 2:
        return described.withColumn("score", F.lit(0.5 if share is None else float(share)))

    rates = {}
    for name in ("word", "path"):
        labels = known.groupBy(F.col(name).alias("_key")).agg(F.sum("label").alias("_secrets"), F.count("label").alias("_labels"))
        rates[name] = stage(labels.where(F.col("_labels") >= LEAST_SEEN), f"{name}-rates")

    def rated(frame: DataFrame, own: Column) -> DataFrame:
        """``frame`` with its features; ``own`` is the row's label if it was counted, which is left out of the row's own rates."""
        for name, table in rates.items():
            others = F.col("_labels") - own.isNotNull().cast("int")
            rate = F.when(others >= LEAST_SEEN, (F.col("_secrets") - F.coalesce(own, F.lit(0.0)) + 1) / (others + 2))
            joined = frame.join(table, F.col(name).eqNullSafe(F.col("_key")), "left")
            frame = joined.withColumn(f"{name}_rate", F.coalesce(rate, F.lit(share))).drop("_key", "_secrets", "_labels")
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(frame)

    drawn = F.pmod(F.xxhash64("value", F.lit(seed)), F.lit(1 << 20)) < (1 << 20) * min(1.0, MOST_LABELLED / count)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(rated(known.where(drawn), F.col("label")).select("features", "label"))
    scored = forest.transform(rated(described, F.lit(None).cast("double"))).withColumn("score", vector_to_array("probability")[1])
    return scored.select(*described.columns, "score")
