"""Personal data in texts: fixed patterns, and identifiers known only by the words in front of them.

E-mail and IP addresses, card and phone numbers are found by their form. They then serve as seeds: the word and the two words
before a seed are contexts, and a context that is nearly always followed by seeds, such as
"your number" or "Phone:", marks the other identifiers behind it as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.llm.rows import add_columns
from markbook.llm.words import slices, windows, words
from markbook.sources.store import stage

KINDS = ("email", "ip", "card", "phone")

# Each pattern can only begin where a run of its signs begins, so long runs are read once.
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?<![0-9][0-9])(?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
# Letters on both sides of signs other than hyphen and apostrophe, as in "jane[at]mail", begun at the first sign.
_SIGNS = r"!-&(-,./:-@\[-`{-~"
_JOINED = rf"(?<=[^\W\d_].)[{_SIGNS}]*+[^\W\d_]"
_ADDRESS = re.compile(f"[{_SIGNS}]{_JOINED}")
_CLUE = re.compile(f"[0-9{_SIGNS}](?:(?<=[0-9])|{_JOINED})")
# Groups of digits with blanks between them, as in "(212) 555-0100"; a comma or full stop ends them.
_GROUP = r"[(+]{0,2}[0-9](?:[0-9()/-]|\.(?=[0-9]))*+(?=[ \t\n\v\f\r.,;:!?\"'\]}>]|\Z)"
_GROUPS = re.compile(rf"{_GROUP}(?:[ \t]++(?:[/-][ \t]++)?{_GROUP})*+")
_BREAK = re.compile(r"[ \t\n\v\f\r]|\Z")
_BLANKS = " \t\n\v\f\r"
_TRIM = ".,;:!?\"'()[]{}<>"

#: An identifier without a known form has at least so many signs and digits; an address needs no digits.
LEAST_SIGNS, LEAST_DIGITS = 6, 3
#: A context counts if so many different identifiers follow it, and if seeds follow it so often.
LEAST_VALUES, LEAST_SCORE = 5, 0.8
ROUNDS = 3
#: Kinds of identifiers without a known form. Addresses have few digits or none, and only contexts of e-mail addresses tell them.
OTHER, ADDRESS = -1, -2
_FILTER_BITS = 1 << 22

_SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
_USE = pa.struct([*_SPAN, pa.field("value", pa.int64()), pa.field("context", pa.int64())])


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of what has a known form, by kind, then start; ends are exclusive."""
    spans = [(0, start, end) for start, end in _emails(text)]
    if _DIGIT.search(text):
        spans += [(1, *m.span()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x) < 256 for x in m[0].split("."))]
        spans += [(2, *m.span()) for m in _CARD.finditer(text) if _is_card(m[0])]
        if "+" in text:
            spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= _digits(m[0]) <= 15]
    return spans


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def _digits(text: str) -> int:
    return sum(map("0123456789".__contains__, text))


def _is_card(text: str) -> bool:
    """16 to 19 digits whose Luhn sum ends in 0."""
    digits = [int(sign) for sign in reversed(text.replace(" ", "").replace("-", ""))] if len(text) <= 2 * 19 else []
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])) % 10 == 0


def _other_identifiers(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """``(kind, start, end)`` of what may be an identifier outside the spans already taken, without the punctuation around it.

    These are words with several digits, groups of digits with blanks between them, and words that signs join like an address.
    """
    taken = sorted((start, end) for _, start, end in taken)
    done = behind = 0
    free = whole = -1  # where the next taken span begins, and the word that it begins in
    while found := _CLUE.search(text, done):
        start, end = found.start(), _BREAK.search(text, found.end()).start()
        while start > done and not _BREAK.match(text, start - 1):
            start -= 1
        while behind < len(taken) and taken[behind][1] <= start:
            behind += 1
        if free != (free := taken[behind][0] if behind < len(taken) else len(text)):
            whole = free
            while start < whole < len(text) and not _BREAK.match(text, whole - 1):
                whole -= 1
        if (groups := _GROUPS.match(text, start, whole)) and end < groups.end():
            end = _BREAK.search(text, groups.end()).start()
        done = end
        if free < end:
            continue
        start, end = _trimmed(text, start, end)
        if end - start >= LEAST_SIGNS:
            word = text[start:end]
            if _digits(word) >= LEAST_DIGITS:
                yield OTHER, start, end
            elif _ADDRESS.search(word):
                yield ADDRESS, start, end


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without punctuation at its ends; a bracket stays if its partner is inside."""
    word = text[start:end]
    first, last = len(word) - len(word.lstrip(_TRIM)), len(word.rstrip(_TRIM))
    inner = word[first:last]
    if first and word[first - 1] == "(" and inner.count(")") > inner.count("("):
        first -= 1
    elif word[last : last + 1] == ")" and inner.count("(") > inner.count(")"):
        last += 1
    return start + first, start + max(first, last)


def _scan(texts: pa.Array) -> list[pa.Array]:
    """For each text its base spans, and every identifier with a hash of its value and of its context, once for each context."""
    spans, uses, contexts, values = [], [], [], []
    for text in texts.to_pylist():
        text = text or ""
        own = base_spans(text)
        spans.append(own)
        uses.append([])
        for kind, start, end in [*own, *_other_identifiers(text, own)]:
            edge = start
            while edge and text[edge - 1] in _TRIM:
                edge -= 1
            if not edge or not _BREAK.match(text, edge - 1):
                continue
            before = _words_before(text, edge)
            if before:
                uses[-1].append((kind, start, end, len(contexts), len(before)))
                contexts.append(" ".join([".", *before][-2:]))
                values.append(re.sub(r"\s", "", text[start:end]))
    if contexts:
        hashes = words(pa.array(contexts), fold_case=True).hashes
        context = [x.tolist() for x in (_one_word(hashes[1::2]), _two_words(hashes)[::2])]
        value = words(pa.array(values), fold_case=True).hashes.view(np.int64).tolist()
        uses = [[(*use, value[at], context[width][at]) for *use, at, widths in own for width in range(widths)] for own in uses]
    return [pa.array(spans, pa.list_(_SPAN)), pa.array(uses, pa.list_(_USE))]


def _words_before(text: str, end: int) -> list[str]:
    """The last two words before ``end``, or fewer, in their order."""
    found: list[str] = []
    while len(found) < 2:
        while end and text[end - 1] in _BLANKS:
            end -= 1
        if not end:
            break
        start = end
        while start and text[start - 1] not in _BLANKS:
            start -= 1
        found.insert(0, text[start:end])
        end = start
    return found


def _one_word(hashes: np.ndarray) -> np.ndarray:
    """The contexts that each word is; they are odd numbers."""
    return (windows(hashes, 1) | np.uint64(1)).view(np.int64)


def _two_words(hashes: np.ndarray) -> np.ndarray:
    """The contexts that each word is with the next one; they are even numbers."""
    return (windows(hashes, 2) & ~np.uint64(1)).view(np.int64)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id, ``base`` and ``spans``, both arrays of ``(kind, start, end)``.

    Kinds are places in :data:`KINDS`; starts and ends count characters, ends are exclusive. ``base`` has what is found by form
    in the whole text, in order of kind and start. ``spans`` adds, in the same order, what :func:`learned_spans`
    finds. Null and empty texts have none. Other columns are not read.
    """
    rows, learned = _found(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), ["id"])
    spans = F.array_sort(F.concat("base", F.coalesce("learned", F.array().cast("array<struct<kind:int,start:int,end:int>>"))))
    return rows.join(learned, "text_key", "left").select(F.col("id").alias(id_col), "base", spans.alias("spans"))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each span of :func:`find_personal_data` in the text replaced by its kind, as in ``[EMAIL]``.

    Where spans overlap, the one that starts first is replaced and the others are dropped with what they share. A null text
    stays null. All rows and columns are kept.
    """
    _, learned = _found(docs.select(F.col(text_col).alias("text")), [])
    names, schema = docs.columns, docs.schema
    own = [f"own_{name}" for name in names]  # no column that is added here has such a name
    text = f"own_{text_col}"
    keyed = docs.toDF(*own).withColumn("text_key", _text_key(text)).join(learned, "text_key", "left")

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            pairs = zip(batch.column(text).to_pylist(), batch.column("learned").to_pylist(), strict=True)
            texts = [None if text is None else _masked(text, learned or []) for text, learned in pairs]
            made = [pa.array(texts, batch.schema.field(name).type) if name == text else batch.column(name) for name in own]
            yield pa.RecordBatch.from_arrays(made, names=names)

    return keyed.select(*own, "learned").mapInArrow(masked, schema)


def _masked(text: str, learned: list[dict]) -> str:
    spans = [*base_spans(text), *((span["kind"], span["start"], span["end"]) for span in learned)]
    parts, done = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def _text_key(column: str) -> Column:
    """128 bits that stand for a text; texts are matched by it, so that they need not be shuffled."""
    return F.unhex(F.md5(F.col(column)))


def _found(texts: DataFrame, keep: list[str]) -> tuple[DataFrame, DataFrame]:
    """The scanned rows (``keep``, ``text_key``, ``base``, ``uses``) and what :func:`learned_spans` makes of them."""
    keyed = texts.withColumn("text_key", _text_key("text"))
    span = "kind: int, start: int, end: int"
    fields = f"base array<struct<{span}>>, uses array<struct<{span}, value: long, context: long>>"
    rows = stage(add_columns(keyed, "text", _scan, fields, [*keep, "text_key"]), "identifiers")
    return rows, learned_spans(texts, rows)


def learned_spans(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """``text_key`` and ``learned``: spans of identifiers without a known form, found by their contexts.

    Contexts and identifiers form a graph that is scored in rounds. Seeds have a confidence of 1. A
    context's score for a kind is the confidence of the identifiers behind it over all its uses in all texts, ordinary words
    included; an identifier is as sure as at least one of its contexts being right, among those of one word or those of two. New
    identifiers count for other contexts in the next round. In the end, contexts that score :data:`LEAST_SCORE` or more and
    have :data:`LEAST_VALUES` different sure identifiers give their kind to every identifier behind them; of two
    contexts of one identifier, the one with the higher score does.
    """
    uses = rows.select("text_key", F.inline("uses"))
    edges = uses.groupBy("context", "value", "kind").agg(F.count(F.lit(1)).alias("n"))
    wide = edges.groupBy("context").agg(F.count(F.lit(1)).alias("values")).where(F.col("values") >= LEAST_VALUES)
    graph = stage(edges.join(wide.select("context"), "context"), "identifier-graph")
    totals = _context_uses(texts, graph)
    seeds = graph.where("kind >= 0").select("value", F.col("kind").alias("as_kind"), F.lit(1.0).alias("sure")).distinct()
    sure, contexts = seeds, None
    fits = (F.col("kind") != ADDRESS) | (F.col("as_kind") == KINDS.index("email"))
    for _ in range(ROUNDS):
        scores = (
            graph.join(sure, "value")
            .groupBy("context", "as_kind")
            .agg(F.sum(F.col("n") * F.col("sure")).alias("weight"), F.count(F.lit(1)).alias("values"))
            .join(totals, "context")
            .select("context", "as_kind", "values", F.least(F.lit(1.0), F.col("weight") / F.col("total")).alias("score"))
        )
        contexts = stage(scores.where((F.col("score") >= LEAST_SCORE) & (F.col("values") >= LEAST_VALUES)), "contexts")
        wrong = F.sum(F.log(F.greatest(F.lit(1e-9), 1 - F.col("score"))))
        told = graph.where("kind < 0").join(contexts, "context").where(fits)
        new = told.groupBy("value", "as_kind", F.expr("context & 1L")).agg((1 - F.exp(wrong)).alias("sure"))
        sure = seeds.unionByName(new.groupBy("value", "as_kind").agg(F.max("sure").alias("sure")))
    best = contexts.groupBy("context").agg(F.max(F.struct("score", -F.col("as_kind"))).alias("best"))
    kinds = stage(best.select("context", "best.score", (-F.col("best")["col2"]).cast("int").alias("as_kind")), "contexts")
    told = uses.where("kind < 0").join(kinds, "context").where(fits)
    one_each = told.groupBy("text_key", "start", "end").agg(F.max_by("as_kind", F.struct("score", -F.col("as_kind"))).alias("kind"))
    return stage(one_each.groupBy("text_key").agg(F.collect_list(F.struct("kind", "start", "end")).alias("learned")), "learned")


def _context_uses(texts: DataFrame, graph: DataFrame) -> DataFrame:
    """``context`` and ``total``: how often each context of the graph occurs in all texts, whatever follows.

    The tasks know the contexts by a bitmap of half a megabyte, whatever their number. Others that share a bit fall out in the join.
    """
    contexts = graph.select("context").distinct()
    low = f"(context & {_FILTER_BITS - 1}L)"
    packed = contexts.groupBy(F.expr(f"shiftright({low}, 6)").alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(context & 63L as int)))").alias("bits"))
    bitmap = np.zeros(_FILTER_BITS // 64, np.int64)
    for row in packed.collect():  # no more rows than the bitmap has numbers
        bitmap[row["at"]] = row["bits"]
    bits = bitmap.view(np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = words(batch.column("text"), fold_case=True)
            pairs = _two_words(found.hashes)
            inside = np.ones(len(pairs) + 1, bool)
            inside[np.clip(found.first[1:] - 1, 0, len(pairs))] = False  # a pair across two texts
            every = np.concatenate([_one_word(found.hashes), pairs[inside[:-1]]])
            low = every.view(np.uint64) & np.uint64(_FILTER_BITS - 1)
            known = bits[(low >> np.uint64(6)).astype(np.int64)] >> (low & np.uint64(63)) & np.uint64(1)
            context, n = np.unique(every[known.astype(bool)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(context), pa.array(n, pa.int64())], names=["context", "n"])

    counted = texts.select("text").mapInArrow(count, "context long, n long") if bitmap.any() else graph.select("context", "n").limit(0)
    return stage(counted.join(contexts, "context").groupBy("context").agg(F.sum("n").alias("total")), "context-uses")
