"""Quality rules whose cutoffs are proven on labelled documents not to reject many good ones."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.llm.rows import add_columns
from markbook.llm.words import utf8, windows, words
from markbook.sources.store import stage

SYMBOLS = b"#*$%&|<>"
#: Words in a window whose repetition within a text is counted.
REPEAT_WORDS = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals", "n_lines")

#: Each rule rejects a document whose share is above the rule's cutoff.
RULES: dict[str, tuple[str, str]] = {
    "symbols": ("n_symbols", "word_chars"),
    "marks": ("n_marks", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
#: Cutoffs tried are 0, 0.01, ... 1.
STEPS = 100


def measure(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the counts :data:`COUNTS` of each whole text (null or empty: all 0); columns of these names are replaced.

    ``word_chars`` are the characters in words, ``n_symbols`` those of :data:`SYMBOLS`, ``n_marks`` all ASCII signs
    that are no letter, digit or white space, ``n_capitals`` A-Z. ``n_dup_lines`` are lines with a word that equal
    an earlier line, of ``n_lines`` lines with a word. ``n_repeat_words`` are words in
    a window of five that the text holds twice or more, the first time included.
    """
    return add_columns(docs, text_col, _counts, ", ".join(f"{name} long" for name in COUNTS), keep)


def _counts(texts: pa.Array) -> list[pa.Array]:
    raw, offsets = utf8(texts)
    found = words(texts)
    table = np.zeros((4, 256), bool)
    breaks = list(b" \t\n\v\f\r")
    table[0] = (np.arange(256) & 0xC0) != 0x80  # the first byte of a character
    table[0, breaks] = False
    table[1, list(SYMBOLS)] = True
    table[2, [c for c in range(33, 127) if not chr(c).isalnum()]] = True
    table[3, ord("A") : ord("Z") + 1] = True
    by_kind = []
    for kind in table:
        sums = np.concatenate([[0], np.cumsum(kind[raw], dtype=np.int64)])
        by_kind.append(sums[offsets[1:]] - sums[offsets[:-1]])
    repeated = [_repeated(found.hashes[a:b]) for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
    lines = [[line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")] for text in texts.to_pylist()]
    chars, symbols, marks, capitals = by_kind
    dup_lines = [len(own) - len(set(own)) for own in lines]
    counts = [np.diff(found.first), chars, symbols, dup_lines, repeated, marks, capitals, [len(own) for own in lines]]
    return [pa.array(column, pa.int64()) for column in counts]


def _repeated(hashes: np.ndarray) -> int:
    """Words covered by windows that occur twice or more."""
    runs = windows(hashes, REPEAT_WORDS)
    if len(runs) < 2:
        return 0
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(len(runs), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(len(hashes) + 1, np.int64)
    edges[: len(runs)] += twice
    edges[REPEAT_WORDS:] -= twice
    return int(np.count_nonzero(np.cumsum(edges)[:-1]))


def certified_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    id_col: str = "doc_id",
    most_rejected: float = 0.05,
    doubt: float = 0.05,
) -> DataFrame:
    """One row ``stratum, <rule>...`` for each stratum: the cutoff of each rule, in hundredths.

    ``measured`` comes from :func:`measure`, best without the texts. ``labels`` has ``id_col`` and ``quality``
    (1 good, 0 bad; null: not labelled). An id labelled both ways counts as good. With a probability of
    ``1 - doubt``, in all strata at once, the rules together reject at most ``most_rejected`` of a stratum's good
    documents. Each rule gets an equal part of both, and ``doubt`` is also shared among the strata. Cutoffs are
    tested from the mildest down with the exact binomial test, and a rule stops at the first that fails, so testing
    many costs nothing. Among those that pass, the one that best parts bad from good is taken, and of equals the
    mildest. A stratum with too few good documents to prove anything gets cutoffs of 100, which reject nothing.
    """
    marked = labels.where("quality is not null").groupBy(id_col).agg(F.max("quality").alias("_good"))
    held = measured.select(id_col, F.col(stratum_col).alias("stratum"), *COUNTS).join(marked, id_col)
    bins = F.array(*(F.struct(F.lit(name).alias("rule"), _share(name).alias("share")) for name in RULES))
    shares = held.where("n_words > 0").select("stratum", "_good", F.inline(bins))
    counts = stage(
        shares.groupBy("stratum", "rule", "share").agg(
            F.sum(F.when(F.col("_good") == 1, 1).otherwise(0)).alias("good"),
            F.sum(F.when(F.col("_good") == 1, 0).otherwise(1)).alias("bad"),
        ),
        "rule-counts",
    )
    tests = len(RULES) * max(1, counts.select("stratum").distinct().count())

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        good, bad = (np.bincount(group["share"], group[kind], STEPS + 1) for kind in ("good", "bad"))
        cutoff = _cutoff(good, bad, most_rejected / len(RULES), doubt / tests)
        return pd.DataFrame({"stratum": group["stratum"].iloc[:1], "rule": group["rule"].iloc[:1], "cutoff": [cutoff]})

    chosen = counts.groupBy("stratum", "rule").applyInPandas(choose, "stratum string, rule string, cutoff long")
    by_rule = (F.max(F.when(F.col("rule") == name, F.col("cutoff"))).alias(name) for name in RULES)
    return stage(chosen.groupBy("stratum").agg(*by_rule), "cutoffs")


def _share(rule: str) -> Column:
    """The rule's share in hundredths, rounded up, so that a cutoff of 0 lets only 0 pass."""
    part, whole = RULES[rule]
    return F.when(F.col(whole) > 0, F.least(F.lit(STEPS), F.ceil(STEPS * F.col(part) / F.col(whole)))).otherwise(0).cast("int")


def _cutoff(good: np.ndarray, bad: np.ndarray, most: float, doubt: float) -> int:
    """The best cutoff proven to reject at most ``most`` of the good, given counts for each hundredth."""
    n = int(good.sum())
    best, chosen = 0.0, STEPS
    for cutoff in range(STEPS - 1, -1, -1):
        rejected = int(good[cutoff + 1 :].sum())
        if binomial_tail(rejected, n, most) > doubt:
            break
        gain = bad[cutoff + 1 :].sum() / max(1, bad.sum()) - rejected / max(1, n)
        if gain > best + 1e-12:
            best, chosen = gain, cutoff
    return chosen


def binomial_tail(k: int, n: int, p: float) -> float:
    """The probability of at most ``k`` of ``n``, each with probability ``p``."""
    if k >= n:
        return 1.0
    logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p) for i in range(k + 1)]
    return min(1.0, math.fsum(map(math.exp, logs)))


def judge(measured: DataFrame, cutoffs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """``measured`` (from :func:`measure`) with ``base_failed`` and ``kept``; columns of these names are replaced.

    ``base_failed``: fewer than ten words, or over a fifth of the words in repeated windows. Such documents are not
    kept. Others are kept unless a share is above its cutoff from :func:`certified_cutoffs`; a stratum
    without labelled documents has no cutoffs. Every row is returned once.
    """
    limits = cutoffs.select(F.col("stratum").alias("_stratum"), *(F.col(name).alias(f"_{name}") for name in RULES))
    rows = measured.drop("base_failed", "kept")
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rejected = base
    for name in RULES:
        rejected = rejected | F.coalesce(_share(name) > F.col(f"_{name}"), F.lit(False))
    joined = rows.join(limits, F.col(stratum_col).eqNullSafe(F.col("_stratum")), "left")
    return joined.select(*rows.columns, base.alias("base_failed"), (~rejected).alias("kept"))
